"""Substring deduplication: remove passages that occur in an earlier document, using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so any duplicate window contains a full block of the earlier text. The
block hashes (anchors) form a distributed index, which is probed with the rolling hash at every word position. Each hit
is then extended in both directions:

- For a rare anchor, the hit is compared word by word with each earlier block that has the same anchor.
- For a frequent (`crowded`) anchor, typical of boilerplate and heavily duplicated text, pairwise comparison would be
  quadratic. Instead, every window containing the hit gets a 128-bit fingerprint, and the earliest document is found
  for each fingerprint.

The extensions of adjacent hits overlap, so they merge into maximal duplicate spans. Texts are shuffled once, into
chunks of bounded size. Each chunk pre-aggregates across its texts, which limits skew from very common passages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, takewhile
from operator import eq, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ifnull, lit, octet_length, pmod, xxhash64

from reelstrata.llm.arrays import (
    find_hash_positions,
    to_binary_array,
    to_list_array,
    spans_to_mask,
    distinct_per_segment,
    from_binary_array,
    is_run_start,
    counts_to_offsets,
    find_true_runs,
    rolling_hashes,
)
from reelstrata.llm.tasks import Columns, map_batches, map_groups, sanitise_utf8
from reelstrata.llm.words import Words
from reelstrata.session import get_parallelism

WINDOW = 50
CHUNK_BYTES = 4 * 2**20
# An anchor is frequent if its text count, or its count within one chunk, exceeds this. Affects performance only.
FREQUENT_ANCHOR_THRESHOLD = 4

_ROW_OVERHEAD_BYTES = 16
_SENTINEL = -1
_PROBES_SCHEMA = (
    "bucket long, chunk long, blocks binary, probes binary, frequent binary"
)
_ANCHORS_SCHEMA = "chunk long, anchors array<long>, crowded array<boolean>"
_HITS_SCHEMA = "anchor long, doc_id long, is_block boolean, chunk long, start long, lead long, context binary"
# Spans are word offsets within a chunk. If `follows` is set, the span is a duplicate only if a duplicate starts there.
_SPANS_SCHEMA = "chunk long, start long, end long, follows long"
_WINDOWS_SCHEMA = f"high long, low long, doc_id long, {_SPANS_SCHEMA}"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    crowd: int = FREQUENT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove from each `text` every run of at least `window` words that occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, always against the original input. Each output row has
    the `doc_id`, the remaining `text`, the original `n_words`, `n_removed`, and the `removed` spans as word offsets.

    Null and empty texts have no words and are left unchanged. Rows that share an id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Empty input gives empty output. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_utf8())
    total_bytes = (
        texts.agg(
            F.sum(ifnull(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    finder = _RepeatFinder(
        window,
        max(math.ceil(total_bytes / chunk_bytes), get_parallelism(docs.sparkSession)),
        crowd,
    )
    chunks = texts.withColumn("chunk", pmod(xxhash64("doc_id", "text"), finder.parts))

    probes = map_groups(finder.probes, _PROBES_SCHEMA, "chunk", chunks)
    anchors = map_groups(finder.anchors_hit, _ANCHORS_SCHEMA, "bucket", probes)

    hits = map_groups(finder.rare_hits, _HITS_SCHEMA, "chunk", chunks, anchors)
    rare_spans = map_batches(
        hits.repartition("anchor").sortWithinPartitions("anchor"),
        finder.extend,
        _SPANS_SCHEMA,
    )

    windows = map_groups(
        finder.crowded_windows, _WINDOWS_SCHEMA, "chunk", chunks, anchors
    )
    with_earliest = windows.withColumn(
        "earliest", F.min("doc_id").over(Window.partitionBy("high", "low"))
    )
    frequent_spans = with_earliest.filter("doc_id is null or doc_id > earliest").select(
        rare_spans.columns
    )

    return map_groups(
        _remove_spans, _RESULT_SCHEMA, "chunk", chunks, rare_spans.union(frequent_spans)
    )


class _Chunk:
    """A chunk's rows, sorted deterministically so that word offsets are stable across reads."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.texts = rows["text"].combine_chunks()
        self.words = Words.of(self.texts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.words.hashes()

    def starts(self, size: int) -> np.ndarray:
        """Return the start of each `size`-word window within a text, skipping rows with a null id (sorted last)."""
        starts = self.words.window_starts(size)
        return starts[
            : np.searchsorted(starts, self.words.offsets[-1 - self.doc_ids.null_count])
        ]


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side deduplication steps. `parts` is the number of both text chunks and index buckets."""

    window: int
    parts: int
    crowd: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, chunk_id: int, rows: pa.Table) -> Columns:
        """Return a chunk's block keys, distinct probe keys per text, and frequent keys, grouped by bucket.

        Only 32 bits of each key are shuffled. Collisions are harmless because a false hit fails to extend.
        """
        chunk = _Chunk(rows)
        starts, keys = self._keys(chunk)
        probes = np.sort(
            distinct_per_segment(keys, np.searchsorted(starts, chunk.words.offsets))[0]
        )
        sorted_keys = np.sort(keys)
        columns = {
            "blocks": np.unique(keys[self._is_block(chunk, starts)]),
            "probes": probes[~_has_preceding_duplicates(probes, self.crowd + 2)],
            "frequent": np.unique(
                sorted_keys[_has_preceding_duplicates(sorted_keys, self.crowd)]
            ),
        }
        buckets = (probes >> 32)[is_run_start(probes >> 32)]
        bounds = np.append(buckets, self.parts) << 32
        by_bucket = {
            name: to_binary_array(col.astype("<u4"), np.searchsorted(col, bounds))
            for name, col in columns.items()
        }
        return {"bucket": buckets, "chunk": chunk_id, **by_bucket}

    def anchors_hit(self, bucket: int, rows: pa.Table) -> Columns:
        """Return each chunk's probes that match an anchor shared by multiple texts, flagging frequent anchors."""
        (probes, offsets), (blocks, _), (frequent, _) = (
            from_binary_array(rows[name].combine_chunks(), "<u4")
            for name in ("probes", "blocks", "frequent")
        )
        hit_idx = find_hash_positions(probes, blocks)
        _, inverse, counts = np.unique(
            probes[hit_idx], return_inverse=True, return_counts=True
        )
        hit_idx = hit_idx[counts[inverse] > 1]
        counts = counts[inverse][counts[inverse] > 1]
        hits_per_chunk = np.diff(np.searchsorted(hit_idx, offsets))
        offsets = counts_to_offsets(hits_per_chunk[hits_per_chunk > 0])
        return {
            "chunk": rows["chunk"].to_numpy()[hits_per_chunk > 0],
            "anchors": to_list_array(
                probes[hit_idx].astype(np.int64) | bucket << 32, offsets
            ),
            "crowded": to_list_array(
                (counts > self.crowd) | np.isin(probes[hit_idx], frequent), offsets
            ),
        }

    def rare_hits(self, chunk_id: int, rows: pa.Table, anchors: pa.Table) -> Columns:
        """Return each occurrence of a rare anchor, with enough context to cover any window that contains it."""
        chunk = _Chunk(rows)
        lookback = self.window - self.block
        starts, keys = self._hits(chunk, anchors, crowded=False)
        row_idx = chunk.words.owners[starts]
        context_starts = np.maximum(starts - lookback, chunk.words.offsets[row_idx])
        context_ends = np.minimum(
            starts + self.window, chunk.words.offsets[row_idx + 1]
        )
        return {
            "anchor": keys,
            "doc_id": chunk.doc_ids.take(row_idx),
            "is_block": self._is_block(chunk, starts),
            "chunk": chunk_id,
            "start": starts,
            "lead": starts - context_starts,
            "context": list(map(chunk.words.between, context_starts, context_ends)),
        }

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Extend each hit against earlier blocks with the same anchor, in both directions up to the first mismatch."""
        spans = []
        for _, anchor_hits in groupby(
            (hit for batch in batches for hit in batch.to_pylist()),
            itemgetter("anchor"),
        ):
            hits = [(hit, hit["context"].split()) for hit in anchor_hits]
            for hit, hit_words in hits:
                for block, block_words in hits:
                    if block["is_block"] and block["doc_id"] < hit["doc_id"]:
                        n_left = _common_prefix_length(
                            hit_words[: hit["lead"]][::-1],
                            block_words[: block["lead"]][::-1],
                        )
                        n_right = _common_prefix_length(
                            hit_words[hit["lead"] :], block_words[block["lead"] :]
                        )
                        if n_left + n_right >= self.window:
                            spans.append(
                                (
                                    hit["chunk"],
                                    hit["start"] - n_left,
                                    hit["start"] + n_right,
                                    _SENTINEL,
                                )
                            )
            if len(spans) >= 10_000:
                yield _spans_to_columns(spans)
                spans = []
        yield _spans_to_columns(spans)

    def crowded_windows(
        self, chunk_id: int, rows: pa.Table, anchors: pa.Table
    ) -> Columns:
        """Return the windows that contain a frequent anchor, keyed by fingerprint.

        Only the first occurrence of each fingerprint in the chunk has a `doc_id`. Occurrences in later documents are
        always duplicates, and those in the same document reference the first through `follows`. Both get a synthetic
        (chunk, start) key in place of the fingerprint.
        """
        chunk = _Chunk(rows)
        hits, _ = self._hits(chunk, anchors, crowded=True)
        starts = chunk.starts(self.window)
        starts = starts[
            spans_to_mask(
                np.maximum(hits - self.window + self.block, 0),
                hits + 1,
                len(chunk.words),
            )[starts]
        ]
        word_idx = np.flatnonzero(
            spans_to_mask(starts, starts + self.window, len(chunk.words))
        )
        start_idx = np.searchsorted(word_idx, starts)
        high, low = (
            rolling_hashes(h[word_idx], self.window)[start_idx]
            for h in (chunk.hashes, chunk.words.hashes(seed=1))
        )
        doc_ids = chunk.doc_ids.take(chunk.words.owners[starts]).to_numpy()

        order = np.argsort(high, kind="stable")
        high, low, doc_ids, starts = (
            values[order].view(np.int64) for values in (high, low, doc_ids, starts)
        )
        is_first = is_run_start(high) | is_run_start(low)
        first_idx = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
        is_later = doc_ids > doc_ids[first_idx]
        is_same_doc = ~is_first & ~is_later
        dup_starts, dup_ends = find_true_runs(
            spans_to_mask(
                starts[is_later], starts[is_later] + self.window, len(chunk.words)
            )
        )
        synthetic_starts = np.concatenate([dup_starts, starts[is_same_doc]])
        return {
            "high": np.concatenate(
                [high[is_first], np.full(len(synthetic_starts), chunk_id)]
            ),
            "low": np.concatenate([low[is_first], synthetic_starts]),
            "doc_id": pa.concat_arrays(
                [
                    pa.array(doc_ids[is_first]),
                    pa.nulls(len(synthetic_starts), pa.int64()),
                ]
            ),
            "chunk": chunk_id,
            "start": np.concatenate([starts[is_first], synthetic_starts]),
            "end": np.concatenate(
                [
                    starts[is_first] + self.window,
                    dup_ends,
                    starts[is_same_doc] + self.window,
                ]
            ),
            "follows": np.concatenate(
                [
                    np.full(is_first.sum() + len(dup_starts), _SENTINEL),
                    starts[first_idx[is_same_doc]],
                ]
            ),
        }

    def _keys(self, chunk: _Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's start offset and key. The high 32 bits are the index bucket, the low 32 are hash bits."""
        starts = chunk.starts(self.block)
        hashes = rolling_hashes(chunk.hashes, self.block)[starts]
        return starts, (
            (hashes >> 32) * self.parts >> 32 << 32 | hashes & 0xFFFFFFFF
        ).view(np.int64)

    def _is_block(self, chunk: _Chunk, starts: np.ndarray) -> np.ndarray:
        return (
            starts - chunk.words.offsets[chunk.words.owners[starts]]
        ) % self.block == 0

    def _hits(
        self, chunk: _Chunk, anchors: pa.Table, *, crowded: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        anchor_keys, is_frequent = (
            pc.list_flatten(anchors[name]).to_numpy() for name in ("anchors", "crowded")
        )
        starts, keys = self._keys(chunk)
        hit_idx = find_hash_positions(keys, anchor_keys[is_frequent == crowded])
        return starts[hit_idx], keys[hit_idx]


def _has_preceding_duplicates(sorted_values: np.ndarray, min_count: int) -> np.ndarray:
    """Return a mask of the values preceded by at least `min_count` equal values."""
    mask = np.zeros(len(sorted_values), bool)
    mask[min_count:] = (
        sorted_values[min_count:] == sorted_values[: len(mask[min_count:])]
    )
    return mask


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    return len(left) if left == right else sum(takewhile(bool, map(eq, left, right)))


def _spans_to_columns(spans: list[tuple[int, int, int]]) -> Columns:
    return dict(
        zip(
            ("chunk", "start", "end", "follows"),
            np.array(spans, np.int64).reshape(-1, 4).T,
            strict=True,
        )
    )


def _remove_spans(_: int, rows: pa.Table, spans: pa.Table) -> Columns:
    chunk = _Chunk(rows)
    words = chunk.words
    texts = chunk.texts.cast(pa.binary()).to_pylist()
    starts, ends, follows = (
        spans[name].to_numpy() for name in ("start", "end", "follows")
    )
    is_duplicate = np.isin(follows, np.append(starts[follows == _SENTINEL], _SENTINEL))
    is_removed = spans_to_mask(starts[is_duplicate], ends[is_duplicate], len(words))
    counts = np.bincount(words.owners[is_removed], minlength=len(texts))
    merged = [[]] * len(texts)
    for row in np.flatnonzero(counts):
        mask = is_removed[words.offsets[row] : words.offsets[row + 1]]
        texts[row], merged[row] = words.without(texts[row], row, mask), list(
            zip(*find_true_runs(mask), strict=True)
        )
    return {
        "doc_id": chunk.doc_ids,
        "text": texts,
        "n_words": words.counts,
        "n_removed": counts,
        "removed": merged,
    }
