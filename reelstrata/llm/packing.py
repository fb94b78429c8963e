"""Packing tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

A document is split into chunks only if it exceeds the sequence capacity. Each sequence starts with the longest
remaining chunk, and a subset-sum search over the other lengths fills it as tightly as possible. Chunks of equal length
are interchangeable, so the search needs only a length histogram and covers the whole corpus at a cost that depends
only on the capacity. Chunks are then assigned to sequences by their rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
    when,
    xxhash64,
)

from reelstrata.llm.arrays import to_binary_array, counts_to_offsets, concat_ranges
from reelstrata.llm.positions import (
    cell,
    compute_cell_sizes,
    hash_range_bucket,
    row_hash,
    with_position,
)
from reelstrata.llm.tasks import Columns, map_batches, pieces, sanitise_utf8
from reelstrata.llm.tokens import ID_BYTES, encoder_for, broadcast_tokenizer
from reelstrata.session import get_parallelism
from reelstrata.storage.scratch import materialize

SEQUENCE_LENGTH = 2048

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode each `text` with a `tokenizers` file, append `eos_id`, and split into chunks of up to `capacity` tokens.

    Each chunk has the `doc_id`, its `start` in the document, its `length`, the document's `doc_tokens` count, and its
    `ids` as little-endian unsigned 32-bit integers. A null or empty text yields only the EOS token. Every row is
    treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[row_slice] for batch in batches for row_slice in pieces(batch["text"])
        ):
            ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                rows["text"], eos_id
            )
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(rows)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            yield {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(ids, counts_to_offsets(lengths)),
            }

    texts = docs.select(col("doc_id").cast("long"), sanitise_utf8())
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk (`doc_id`, `start`, `length`) a zero-based `sequence_id` and an `offset` in that sequence.

    The input is materialised once. Chunks of equal length are assigned in hash order, so the result does not depend on
    partitioning, and duplicate rows each get their own slot. Empty input returns no rows. Existing `sequence_id` and
    `offset` columns are overwritten, and all others are preserved.
    """
    spark = chunks.sparkSession
    staged = materialize(chunks)
    counts = dict(
        staged.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = np.array(list(_plan_placements(counts, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = spark.createDataFrame(pa.table(list(plan.T), names=_PLACEMENT_COLUMNS))

    sort_key = xxhash64("doc_id", "start")
    keyed = staged.select(
        struct("*").alias("piece"),
        "length",
        cell(col("length"), hash_range_bucket(sort_key, get_parallelism(spark))),
        sort_key.alias("draw"),
        row_hash(staged).alias("tie"),
    )
    ranked = with_position(keyed, compute_cell_sizes(keyed), "draw", "tie")
    # Safe to broadcast: each pattern at least halves the count of some length, so the capacity bounds the table size.
    assigned = ranked.join(broadcast(placements), "length").filter(
        "position >= first_rank and position < end_rank"
    )
    chunk = (
        col("piece")
        .withField(
            "sequence_id",
            expr("first_sequence + (position - first_rank) div per_sequence"),
        )
        .withField(
            "offset",
            expr("first_offset + (position - first_rank) % per_sequence * length"),
        )
    )
    return assigned.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence, with its `ids` padded to `capacity` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    columns = (
        padded.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
    return sequences.select("sequence_id", *columns)


def _plan_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per packing pattern and chunk length, with its rank range and starting position."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in generate_packing_patterns(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, count, sequence_id, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences


def generate_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield `(pattern, n_sequences)` until all chunks are packed. A pattern counts one sequence's chunks by length."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to `capacity`, preferring lengths listed first.

    Bit `s` of `reachable` is set if some multiset sums to `s`. Each length's count is split into groups of 1, 2, 4 and
    so on (binary splitting). The solution is recovered by backtracking through the bitsets saved before each group.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        available = min(count, capacity // length)
        group_size = 1
        while available:
            group_size = min(group_size, available)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            available = available - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
