"""Detect and remove test set contamination in training texts.

Test items are indexed in a word-level suffix automaton, and each text is streamed through it to find the longest match
ending at each word. A match must cover a full window, or an entire item if the item is shorter. Words consist of ASCII
letters, digits and any non-ASCII characters, with A-Z lowercased. The corpus is scanned without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    isnotnull,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from reelstrata.llm.arrays import spans_to_mask, find_true_runs
from reelstrata.llm.automaton import ROOT, SuffixAutomaton
from reelstrata.llm.tasks import Columns, annotate, unique_column_name
from reelstrata.llm.words import LETTERS_AND_DIGITS, Words
from reelstrata.operators.joins import lookup
from reelstrata.storage.scratch import materialize

WINDOW = 13
COVERAGE_PERCENT = 5
# Each task's automaton uses about 150 times as much memory as the items it indexes.
BLOCK_BYTES = 2 * 2**20

_ITEM_OVERHEAD_BYTES = 16
_HASH_FILTER_MASK = 2**22 - 1
_MATCHES_TYPE = "array<struct<start: long, end: long, item_ids: array<string>>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, matches {_MATCHES_TYPE}, clean_text string"
)


@dataclass
class ItemIndex:
    """An index over a block of test items. The automaton is built lazily, so only the items are broadcast."""

    item_ids: list[str | None]
    texts: list[str]
    window: int

    @cached_property
    def _sequences(self) -> list[list[bytes]]:
        return [
            text.encode().translate(LETTERS_AND_DIGITS).split() for text in self.texts
        ]

    @cached_property
    def _automaton(self) -> SuffixAutomaton:
        return SuffixAutomaton(self._sequences)

    @cached_property
    def _holders(self) -> dict[tuple[int, int], list[str | None]]:
        """Inverted index from each window, keyed by (state, size), to the ids of the items that contain it."""
        item_ids_by_window = defaultdict(list)
        for item_id, words in zip(self.item_ids, self._sequences, strict=True):
            size = min(len(words), self.window)
            for state in set(self._automaton.windows(words, size)):
                item_ids_by_window[state, size].append(item_id)
        return item_ids_by_window

    @cached_property
    def _endings(self) -> list[tuple[tuple[int, int], ...]]:
        """The windows that are suffixes of each state's longest substring, at most one per window size."""
        automaton = self._automaton
        suffix_windows = [()] * len(automaton.link)
        for window in self._holders:
            suffix_windows[window[0]] += (window,)
        for state in sorted(
            range(ROOT + 1, len(suffix_windows)), key=automaton.length.__getitem__
        ):
            suffix_windows[state] += suffix_windows[automaton.link[state]]
        return suffix_windows

    @cached_property
    def _known(self) -> np.ndarray:
        prefilter = np.zeros(_HASH_FILTER_MASK + 1, bool)
        prefilter[
            Words.of(pa.array(self.texts, pa.string()), LETTERS_AND_DIGITS).hashes()
            & _HASH_FILTER_MASK
        ] = True
        return prefilter

    @cached_property
    def _shortest(self) -> int:
        return min((size for _, size in self._holders), default=1)

    def matches(self, words: Words) -> Iterator[tuple[int, dict]]:
        """Yield (row index, match) pairs, merging overlapping matched windows into a single match."""
        for row, first, end in self._stretches(words):
            spans: list[tuple[int, int, set]] = []
            longest_matches = self._automaton.stream(words.between(first, end).split())
            for stop, (state, match_length) in enumerate(
                longest_matches, first - words.offsets[row] + 1
            ):
                for window in self._endings[state]:
                    if window[1] <= match_length:
                        _merge_span(spans, stop - window[1], stop, {window})
            for start, stop, windows in spans:
                item_ids = {
                    item_id for window in windows for item_id in self._holders[window]
                } - {None}
                yield row, {"start": start, "end": stop, "item_ids": sorted(item_ids)}

    def _stretches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Find candidate spans long enough to match, splitting on out-of-vocabulary words, which reset the automaton."""
        in_vocab = self._known[words.hashes() & _HASH_FILTER_MASK]
        starts, ends = find_true_runs(np.insert(in_vocab, words.offsets[1:], False))
        long_enough = ends - starts >= self._shortest
        starts = starts[long_enough]
        ends = ends[long_enough]
        rows = (
            np.searchsorted(
                words.offsets + np.arange(len(words.offsets)), starts, side="right"
            )
            - 1
        )
        return zip(
            rows.tolist(), (starts - rows).tolist(), (ends - rows).tolist(), strict=True
        )


def _merge_span(
    spans: list[tuple[int, int, set]], start: int, stop: int, windows: set
) -> None:
    """Append a span in place, merging it with any it overlaps. It must not end before any existing span."""
    while spans and spans[-1][1] > start:
        prev_start, _, prev_windows = spans.pop()
        prev_windows |= windows
        start = min(start, prev_start)
        windows = prev_windows
    spans.append((start, stop, windows))


def with_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    *,
    window: int = WINDOW,
    coverage_percent: int = COVERAGE_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns measuring the overlap between each full `text` and the test items in `items_df` (`item_id`, `text`).

    The new columns are `n_words`, `matches` (word spans and their matching items), `n_hit` (number of matched words),
    the sorted `item_ids`, `contaminated` (at least `coverage_percent` of the words match) and `clean_text` (the text
    with matches removed). Existing columns with these names are overwritten; all others are preserved.

    Null and empty texts have no words and are left unchanged. Items without words match nothing, items with a null id
    are matched but not listed, and duplicate items count once. Rows are processed independently. Items are broadcast
    in blocks of about `block_bytes`; each additional block requires another scan of the corpus.
    """
    *prior_blocks, last_block = _broadcast_item_blocks(items_df, window, block_bytes)
    no_matches = array().cast(_MATCHES_TYPE)
    if prior_blocks:
        join_key = unique_column_name(docs_df, "text_digest")
        prior_col = unique_column_name(docs_df, "earlier_matches")
        digest = unhex(sha2("text", 256))
        scan_dfs = (
            _scan_against_block(docs_df.select("text"), block, no_matches).filter(
                "n_hit > 0"
            )
            for block in prior_blocks
        )
        hit_dfs = [
            materialize(
                df.select(digest.alias(join_key), explode("matches").alias("match"))
            )
            for df in scan_dfs
        ]
        matches_df = (
            reduce(DataFrame.union, hit_dfs)
            .groupBy(join_key)
            .agg(collect_set("match").alias(prior_col))
        )
        joined_df = lookup(docs_df.withColumn(join_key, digest), matches_df, [join_key])
        scanned_df = _scan_against_block(
            joined_df, last_block, coalesce(prior_col, no_matches)
        ).drop(join_key, prior_col)
    else:
        scanned_df = _scan_against_block(docs_df, last_block, no_matches)
    n_hit = col("n_hit")
    return scanned_df.withColumns(
        {
            "matches": array_sort("matches"),
            "item_ids": array_sort(array_distinct(flatten("matches.item_ids"))),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= coverage_percent * col("n_words")),
        }
    )


def _broadcast_item_blocks(
    items_df: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Deduplicate the items, hash-partition them into blocks of about `block_bytes` and broadcast each block."""
    distinct_df = (
        items_df.select(col("item_id").cast("string"), "text")
        .filter(isnotnull("text"))
        .distinct()
    )
    total_bytes = (
        distinct_df.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        block = distinct_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).collect()
        index = ItemIndex(
            [item.item_id for item in block], [item.text for item in block], window
        )
        yield items_df.sparkSession.sparkContext.broadcast(index)


def _scan_against_block(
    docs_df: DataFrame, block: Broadcast, prior_matches: Column
) -> DataFrame:
    def scan_batch(texts: pa.Array, batch_prior_matches: pa.Array) -> Columns:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        matches = batch_prior_matches.to_pylist()
        for row, match in block.value.matches(words):
            matches[row].append(match)
        # Only modified texts are sent back to the JVM.
        hit_counts = np.zeros(len(texts), np.int64)
        clean_texts = [None] * len(texts)
        for row in (row for row, row_matches in enumerate(matches) if row_matches):
            hit_mask = spans_to_mask(
                *np.array([(match["start"], match["end"]) for match in matches[row]]).T,
                words.counts[row],
            )
            hit_counts[row], clean_texts[row] = hit_mask.sum(), words.without(
                texts[row].as_py().encode(), row, hit_mask
            )
        return {
            "n_words": words.counts,
            "n_hit": hit_counts,
            "matches": matches,
            "clean_text": clean_texts,
        }

    scanned_df = annotate(
        docs_df, scan_batch, _CONTAMINATION_SCHEMA, "text", prior_matches
    )
    return scanned_df.withColumn("clean_text", coalesce("clean_text", "text"))
