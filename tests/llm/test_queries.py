"""Tests that run every corpus query against a real corpus and an empty one."""

import hashlib
import zlib
from itertools import accumulate

import pytest

from reelstrata.llm import queries
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    pack_token_ids,
    plain_ids,
    read_table_rows,
    write_corpus,
)
from tests.llm.test_packing import collect_validated_sequences
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_quality import reference_signals
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous

QUERIES_WITH_REFERENCE_SQL = [
    "benchmark_overlap",
    "repeated_passages",
    "archived_pages",
    "near_duplicate_components",
]
OTHER_QUERIES = [
    "interleaved_shards",
    "quality_verdicts",
    "packed_pieces",
    "stored_token_ids",
    "personal_data_spans",
    "predicted_languages",
]


@pytest.fixture(scope="module")
def texts(exports):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(exports, "documents")
        )
    )


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, exports, name):
    assert_matches_corpus_sql(getattr(queries, name)(spark, exports), exports, name)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL + OTHER_QUERIES)
def test_empty_corpus_returns_no_rows(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_corpus(tmp_path)).collect() == []


def test_shards_contain_every_document(spark, exports, texts):
    sharded_rows = queries.interleaved_shards(spark, exports).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 40)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in sharded_rows], expected)


def test_quality_rules_reject_bad_documents_and_keep_good_ones(spark, test_data):
    corpus_dir = str(test_data / "sf0.1")
    results_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus_dir).collect()
    }
    for row in read_table_rows(corpus_dir, "documents")[::9]:
        assert results_by_id[row["doc_id"]][1:7] == reference_signals(row["text"])
    labelled_results = [
        (row["quality"], results_by_id[row["doc_id"]])
        for row in read_table_rows(corpus_dir, "labels")
    ]
    good_kept, bad_kept = (
        [
            row.kept
            for quality, row in labelled_results
            if quality == label and not row.base_failed
        ]
        for label in (1, 0)
    )
    assert sum(good_kept) > 0.98 * len(good_kept) and sum(bad_kept) < 0.5 * len(
        bad_kept
    )


def test_packing_keeps_padding_below_one_percent(spark, exports, texts):
    chunks = queries.packed_pieces(spark, exports).collect()
    token_ids = {
        doc_id: plain_ids(queries.PACKING_TOKENIZER, text, 1)
        for doc_id, text in texts.items()
    }
    assert all(
        row.ids_crc32
        == zlib.crc32(pack_token_ids(token_ids[row.doc_id][row.start :][: row.length]))
        for row in chunks
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in chunks)
        == total_tokens
        > 0.99 * 2048 * len(collect_validated_sequences(chunks, 2048))
    )


def test_stored_token_ids_match_tokenizer_output(spark, exports, texts):
    token_ids = [
        plain_ids(queries.STREAM_TOKENIZER, text, 0) for text in texts.values()
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        texts,
        starts,
        map(len, token_ids),
        (zlib.crc32(pack_token_ids(doc_tokens)) for doc_tokens in token_ids),
        strict=False,
    )
    assert_same_rows(queries.stored_token_ids(spark, exports), expected)


def test_personal_data_spans_are_superset_of_reference(spark, exports, texts):
    actual = queries.personal_data_spans(spark, exports).collect()
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in queries.COUNTED_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert len(actual) == len(texts) and any("secret" in row.spans for row in actual)


def test_language_prediction_is_accurate_on_held_out_documents(spark, exports):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(exports, "documents")
    }
    predictions = queries.predicted_languages(spark, exports).collect()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in languages
    }
    assert {row.doc_id: row.held_out for row in predictions} == held_out
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
