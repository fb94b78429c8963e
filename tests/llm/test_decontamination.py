import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstrata.llm.automaton import SuffixAutomaton
from reelstrata.llm.decontamination import with_contamination
from tests.helpers import assert_same_rows, get_executed_plan, make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlap(text, items, window):
    words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item_words in (
        (item_id, reference_words(item)) for item_id, item in items
    ):
        size = min(window, len(item_words))
        for start in range(len(item_words) - size + 1 if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + size]), set()).add(
                item_id
            )
    for size in range(1, window + 1):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids
    clean_words = [
        word for position, word in enumerate(words) if position not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        clean_words,
    )


@given(st.lists(st.text("abc", max_size=9), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(sequences, text):
    expected = [
        max(
            size
            for size in range(end + 1)
            if not size or any(text[end - size : end] in seq for seq in sequences)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        match_length for _, match_length in SuffixAutomaton(sequences).stream(text)
    ] == expected


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_overlap_matches_reference_regardless_of_block_size(spark, block_bytes):
    items = [
        (item_id, generate_text(item_id, 3 + item_id % 9, 7)) for item_id in range(30)
    ]
    items += [
        items[4],
        (31, items[5][1]),
        (None, "ONE!"),
        (33, None),
        (34, "?!"),
        (35, "İstanbul, ΟΔΟΣ"),
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(100 + n, 3 * n, 7) for n in range(60))]
        ),
        (None, "one"),
        (3, "one"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows),
        "matches",
        "n_hit",
        "text_digest",
        "earlier_matches",
        "match",
    )
    actual = with_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, items), window=5, block_bytes=block_bytes
    ).collect()
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                r.n_hit,
                r.item_ids,
                r.contaminated,
                reference_words(r.clean_text),
            )
            for r in actual
        ],
        [(doc_id, *reference_overlap(text, items, 5)) for doc_id, text in rows],
    )
    assert all(row.clean_text == row.text for row in actual if not row.n_hit)
    assert {(row.text_digest, row.earlier_matches, row.match) for row in actual} == {
        ("mine",) * 3
    }


def test_match_length_and_coverage_threshold_boundaries(spark):
    item_words = generate_text(0, 20).split()
    passage = ", ".join(item_words[2:15]).upper()
    too_short = " ".join(item_words[:12])
    rows = [
        (1, f"{generate_text(1, 247)} {passage}"),
        (2, f"{generate_text(2, 248)} {passage}"),
    ]
    rows += [(3, too_short), (4, f"A\n({passage}) z")]
    result_df = with_contamination(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, [(7, " ".join(item_words))]),
    ).orderBy("doc_id")
    assert collect_rows(result_df.select("n_hit", "contaminated")) == [
        (13, True),
        (13, False),
        (0, False),
        (13, True),
    ]
    last_row = result_df.collect()[-1]
    assert (last_row.clean_text, list(map(tuple, last_row.matches))) == (
        "A\n() z",
        [(1, 14, ["7"])],
    )


def test_empty_inputs_have_no_matches_and_corpus_is_scanned_once(spark):
    assert (
        with_contamination(
            documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    clean_df = with_contamination(
        spark.range(3).selectExpr("'a b' as text"), make_df(spark, ITEMS_SCHEMA, [])
    ).filter("n_hit = 0")
    plan = get_executed_plan(clean_df)
    assert (
        clean_df.count() == 3
        and plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )
