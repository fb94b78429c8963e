"""Encode texts as token ids with a `tokenizers` vocabulary, using a segment cache to avoid most of the encoding cost.

Most tokenizers never merge across the start of a word, and most words in a corpus recur. Texts are therefore split
into segments at these boundaries, and each segment is encoded once and then served from the cache.
"""

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelstrata.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    read_uint64_prefixes,
    from_binary_array,
    concat_utf8,
    mix64,
    counts_to_offsets,
)

# Token ids are passed between operators as packed little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

_KEY_BYTES = 23
_MOST_SEGMENTS = 3 * 2**19
_MAX_CACHED_IDS = 2**24
_SLOT_BITS = 22
_SEGMENTS_AT_ONCE = 2**18

_BREAK, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "One, two.\nIt's  a test;\n\n of the www.example.com in 2024: café \u00a0 привет мир!? \n(End)\r\n\tok "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file from the driver to the executors, for use with `encoder_for`."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this process's encoder, whose segment cache is reused across tasks."""
    # Disable tokenizer threads by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_str(definition))


def _classify_bytes(added_lead_bytes: bytes) -> bytes:
    """Build the lookup table of byte classes used to find segment boundaries.

    Tokenizers split whitespace differently before an added token, so no boundary is placed there.
    """
    return bytes(
        _BREAK * (byte in b" \n")
        | _VISIBLE
        * (
            (0x20 < byte < 0x7F or byte >= 0xC0)
            and byte not in _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )
        | _LETTER * bytes([byte]).isalpha()
        | _STOP * (byte in b".,;:!?")
        for byte in range(256)
    )


class Encoder:
    """A caching equivalent of `tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Falls back to encoding whole texts if segmenting a probe text changes its ids, as happens when the tokenizer merges
    across words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memo = _SegmentCache()
        self.cuts_texts = True
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._kinds = _classify_bytes(
            b"".join(token.encode()[:1] for token in added_tokens)
        )
        probe_text = "a\n\n".join([_PROBE_TEXT, *added_tokens])
        segmented_ids = self.encode(pa.array([probe_text]), 0)[0][:-1].tolist()
        self.cuts_texts = (
            segmented_ids == tokenizer.encode(probe_text, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with `end_id` after each text, and per-text offsets. Nulls count as empty."""
        data, text_offsets = concat_utf8(texts)
        boundaries = self._cuts(data, text_offsets)
        padded = data + bytes(_KEY_BYTES + 1)
        batches = [
            self._segment_ids(padded, boundaries[start : start + _SEGMENTS_AT_ONCE + 1])
            for start in range(0, len(boundaries), _SEGMENTS_AT_ONCE)
        ]
        ids, counts = map(np.concatenate, zip(*batches, strict=True))
        offsets = counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the segment boundaries.

        These fall between texts, before a space or newline that precedes a word, and between a letter and punctuation.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_texts:
            byte_classes = np.frombuffer(data.translate(self._kinds), np.uint8)
            current_class = byte_classes[:-1]
            next_class = byte_classes[1:]
            is_boundary[:-2] = (current_class == _BREAK) & (next_class & _VISIBLE > 0)
            is_boundary[1:-1] |= (current_class & _LETTER > 0) & (
                next_class & _STOP > 0
            )
            # Don't split at a text's last byte, since the lookahead byte belongs to the next text.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _segment_ids(
        self, padded: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the segments between `boundaries`, and each segment's token count."""
        if not self._memo.has_room(len(boundaries)):
            self._memo = _SegmentCache()
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        keys = np.stack(
            [
                read_uint64_prefixes(padded, starts + pos, sizes - pos)
                for pos in (0, 8, 16)
            ],
            axis=1,
        )
        keys[:, 2] = keys[:, 2] << 8 | np.minimum(sizes, _KEY_BYTES + 1).view(np.uint64)
        entries = self._memo.find(keys)

        misses = np.flatnonzero(entries == 0)
        distinct = (
            to_binary_array(np.frombuffer(padded, np.uint8), boundaries)
            .take(misses)
            .dictionary_encode()
        )
        inverse = distinct.indices.to_numpy()
        unique_idx = np.empty(len(distinct.dictionary), np.int64)
        unique_idx[inverse] = misses
        segments = distinct.dictionary.cast(pa.large_string()).to_pylist()
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]
        entries[misses] = self._memo.add(
            keys[unique_idx], encoded, findable=sizes[unique_idx] <= _KEY_BYTES
        )[inverse]
        return self._memo.ids_of(entries)


class _SegmentCache:
    """A bounded, linear-probing hash table of token ids, keyed by a segment's bytes and length."""

    def __init__(self) -> None:
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._keys = np.zeros((_MOST_SEGMENTS, 3), np.uint64)
        # Entry 0 is reserved to mark an empty slot.
        self._offsets = array("q", [0, 0])
        self._ids = array("I")

    def has_room(self, n_segments: int) -> bool:
        return (
            len(self._offsets) + n_segments <= _MOST_SEGMENTS
            and len(self._ids) <= _MAX_CACHED_IDS
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index for each key, or 0 on a cache miss."""
        entries = np.zeros(len(keys), np.int32)
        pending = np.arange(len(keys))
        slots = self._first_slots(keys)
        while len(pending):
            entries[pending] = candidates = self._slots[slots]
            key_diff = self._keys.take(candidates, axis=0) ^ keys
            collisions = np.flatnonzero(
                ((key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]) != 0)
                & (candidates != 0)
            )
            pending = pending[collisions]
            keys = keys[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return entries

    def add(
        self, keys: np.ndarray, encoded: list[list[int]], findable: np.ndarray
    ) -> np.ndarray:
        """Insert new segments and return their entry indices. Only segments that fit in a key can be looked up."""
        entries = len(self._offsets) - 1 + np.arange(len(keys))
        for ids in encoded:
            self._ids.extend(ids)
            self._offsets.append(len(self._ids) * ID_BYTES)
        self._keys[entries] = keys
        pending = entries[findable]
        slots = self._first_slots(keys[findable])
        while len(pending):
            is_empty = self._slots[slots] == 0
            self._slots[slots[is_empty]] = pending[is_empty]
            is_collision = self._slots[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._slots)
        return entries

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._ids)]
        cached_ids = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        )
        ids, offsets = from_binary_array(cached_ids.take(entries), "=u4")
        return ids.astype(ID_TYPE, copy=False), np.diff(offsets)

    @staticmethod
    def _first_slots(keys: np.ndarray) -> np.ndarray:
        return (
            mix64((keys[:, 2] * GOLDEN_GAMMA + keys[:, 1]) * GOLDEN_GAMMA + keys[:, 0])
            >> (64 - _SLOT_BITS)
        ).view(np.int64)
