"""Vectorised tokenisation of text batches into arrays of word offsets and hashes, with no Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from reelstrata.llm.arrays import (
    GOLDEN_GAMMA,
    read_uint64_prefixes,
    concat_utf8,
    mix64,
    concat_ranges,
    find_true_runs,
)

SPACE = 0x20
WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
# Longer words are rare, so they are hashed individually with xxhash.
_MAX_MIX_HASH_BYTES = 32


def spelling(separators: bytes, *, lower: bool = False) -> bytes:
    """Build a `bytes.translate` table that maps the ASCII separators to spaces, and A-Z to a-z if `lower` is set."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


AS_WRITTEN = spelling(WHITESPACE)
LOWER_CASE = spelling(WHITESPACE, lower=True)
LETTERS_AND_DIGITS = spelling(_PUNCTUATION, lower=True)
LETTERS = spelling(_PUNCTUATION + b"0123456789", lower=True)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words indexed across the batch. Word `i` is `data[starts[i]:ends[i]]`."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = AS_WRITTEN) -> "Words":
        """Tokenise texts using a translation table built by `spelling`. Null texts produce no words."""
        data, offsets = concat_utf8(texts, b" ")
        data = data.translate(translation_table) + b" " * 8
        return cls(
            data, offsets, *find_true_runs(np.frombuffer(data, np.uint8) != SPACE)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def between(self, start: int, end: int) -> bytes:
        """Return the words in the index range `[start, end)`, separated by one or more spaces."""
        return self.data[self.starts[start] : self.ends[end - 1]]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        sizes = self.ends - self.starts
        hashes = mix64((sizes.view(np.uint64) + (seed << 32)) * GOLDEN_GAMMA)
        hashes = mix64(hashes ^ read_uint64_prefixes(self.data, self.starts, sizes))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_MIX_HASH_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ read_uint64_prefixes(
                    self.data, self.starts[pending] + offset, sizes[pending] - offset
                )
            )
            pending = pending[sizes[pending] > offset + 8]
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(self.between(i, i + 1), seed) for i in pending],
            np.uint64,
        )
        return hashes

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every sliding window of `window_size` words that fits within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def without(self, text: bytes, row_index: int, remove_mask: np.ndarray) -> bytes:
        """Remove each run of words flagged in `remove_mask` from a row's original `text`, keeping surrounding bytes."""
        first_word = self.offsets[row_index]
        run_starts, run_ends = find_true_runs(remove_mask)
        keep_starts = [
            0,
            *(self.ends[first_word + run_ends - 1] - self.text_offsets[row_index]),
        ]
        keep_ends = [
            *(self.starts[first_word + run_starts] - self.text_offsets[row_index]),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(keep_starts, keep_ends, strict=True)
        )
