from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstrata.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    generate_packing_patterns,
    pack_chunks,
    tokenize_into_chunks,
)
from reelstrata.llm.tokens import resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    pack_token_ids,
    plain_ids,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY_FILE = "word_bpe_49k.json"
PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def filled(multiset):
    return sum(length * count for length, count in multiset.items())


def collect_validated_sequences(packed_chunks, capacity):
    """Group chunks by sequence in offset order, asserting that they are contiguous and fit the capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *starts, end = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == starts and end <= capacity
    return sequences


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_matches_brute_force(counts, capacity):
    candidates = (
        dict(zip(counts, quantities, strict=True))
        for quantities in product(*(range(n + 1) for n in counts.values()))
    )
    solution = solve_subset_sum(counts, capacity)
    assert filled(solution) == max(
        total for total in map(filled, candidates) if total <= capacity
    )
    assert solution <= Counter(counts)


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**9)))
def test_packing_patterns_use_each_chunk_once(counts):
    used_counts = Counter()
    for pattern, repeats in generate_packing_patterns(counts, 64):
        assert filled(pattern) <= 64
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == counts


def test_packing_avoids_padding_left_by_greedy_fit():
    assert (
        sum(
            repeats
            for _, repeats in generate_packing_patterns(
                {5: 10, 4: 10, 3: 30, 2: 10}, 10
            )
        )
        == 20
    )


def test_each_token_is_packed_into_exactly_one_sequence(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(60))]),
        (None, "no id"),
        (3, "one"),
        (3, "again"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "length")
    packed_df = pack_chunks(
        tokenize_into_chunks(docs, resolve_tokenizer_path(VOCABULARY_FILE), 1, 256), 256
    )
    chunks = packed_df.collect()
    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + 256]))
        for doc_id, ids in (
            (doc_id, plain_ids(VOCABULARY_FILE, text, 1)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 256)
    ]
    assert Counter(
        (chunk.doc_id, chunk.start, chunk.doc_tokens, bytes(chunk.ids))
        for chunk in chunks
    ) == Counter(expected)
    sequences = collect_validated_sequences(chunks, 256)
    assert len(sequences) <= sum(chunk.length for chunk in chunks) / 256 + 3
    padding = pack_token_ids([9] * 256)
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df, 9, 256).collect()
    } == {
        sequence_id: b"".join([*(chunk.ids for chunk in sequence), padding])[:1024]
        for sequence_id, sequence in sequences.items()
    }


def test_tie_breaking_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, 3 if doc_id % 2 else doc_id % 16 + 1) for doc_id in range(900)]
    chunks_df = with_conflicting_columns(
        make_df(spark, PIECES_SCHEMA, rows), "piece", "cell", "position", "offset"
    )
    packed_df = pack_chunks(chunks_df, 16)
    collect_validated_sequences(packed_df.collect(), 16)
    assert collect_rows(packed_df.select("piece", "cell", "position").distinct()) == [
        ("mine",) * 3
    ]
    expected = collect_rows(packed_df)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_same_rows(pack_chunks(chunks_df.repartition(7), 16), expected)


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert (
        pack_chunks(
            tokenize_into_chunks(
                documents(spark, []), resolve_tokenizer_path(VOCABULARY_FILE), 1
            )
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            make_df(spark, PIECES_SCHEMA, [(1, 0, 17), (2, 0, None), (3, 0, 16)]), 16
        )
