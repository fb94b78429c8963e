import random

import pytest

from reelstrata.llm.repeats import remove_repeats
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def reference_repeat_removal(rows, window):
    def hash_windows(words):
        return [
            hash(tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_hash = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_hash.update(
            dict.fromkeys(hash_windows(split_words(text)), doc_id)
        )
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        starts = [
            i
            for i, window_hash in enumerate(hash_windows(words))
            if doc_id is not None and min_doc_id_by_hash[window_hash] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_positions), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_reference_removal(result_df, rows, window):
    actual = result_df.collect()
    assert_same_rows(
        [(r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in actual],
        reference_repeat_removal(rows, window),
    )
    assert all(
        sum(span.end - span.start for span in row.removed) == row.n_removed
        for row in actual
    )
    return actual


@pytest.mark.parametrize(
    ("window", "crowd"), [(8, 0), (8, 4), (8, 1000), (9, 20), (1, 4)]
)
def test_both_match_extension_strategies_find_all_random_repeats(spark, window, crowd):
    rows = [(n * 7 % 50, generate_text(n, n * 2, 3)) for n in range(60)]
    result_df = remove_repeats(
        documents(spark, rows), window, chunk_bytes=900, crowd=crowd
    )
    assert any(
        row.n_removed
        for row in assert_matches_reference_removal(result_df, rows, window)
    )


def test_removes_repeats_of_at_least_fifty_words_at_any_offset(spark):
    rng = random.Random(0)
    boilerplate = generate_text(-1, 30)
    rows = []
    for i in range(90):
        passage = generate_text(1000 + i, 49 + i % 3)
        rows += [(i, f"{generate_text(i + 2, i // 3)} {passage} x")]
        rows += [(200 - i, f"y {passage}\n{generate_text(500 + i, 9)}")]
    # The boilerplate is shorter than a window, so documents match only if the adjacent words also match.
    suffixes = [generate_text(3000 + i, 20) for i in range(60)]
    rows += [
        (
            300 + n,
            f"{generate_text(700 + n, n % 27)} {boilerplate} {rng.choice(suffixes)}",
        )
        for n in range(150)
    ]
    rows += [(500 + n, generate_text(4000, 120)) for n in range(40)]
    actual = assert_matches_reference_removal(
        remove_repeats(documents(spark, rows), chunk_bytes=9000), rows, 50
    )
    assert {row.n_removed for row in actual} == {0, 50, 51, 120}


def test_handles_edge_case_rows(spark):
    duplicate_text = generate_text(1, 60)
    null_id_text = generate_text(2, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, duplicate_text),
        (20, duplicate_text),
        (None, duplicate_text),
        (None, null_id_text),
        (21, null_id_text),
    ]
    rows += [
        (22, f"Title\n\n{duplicate_text}\tend "),
        (23, EDGE_CASE_TEXTS[-1][500_000:600_000]),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "chunk", "n_words", "start")
    texts = {
        row.doc_id: row.text
        for row in assert_matches_reference_removal(remove_repeats(docs), rows, 50)
    }
    assert [texts[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert texts[22] == "Title\n\n\tend "
    assert remove_repeats(documents(spark, [])).count() == 0


def test_corpus_is_scanned_once(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": n, "text": generate_text(min(n, 9) // 2, 60)} for n in range(20)
        ],
    )
    plan = get_executed_plan(
        remove_repeats(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1
