"""Tests for invalid UTF-8 handling, using synthetic, deliberately corrupted texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelstrata.llm import queries
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import generate_text, write_corpus

PASSAGE = generate_text(0, 60)
MALFORMED_TEXTS = [
    b"caf\xe9 ann@example.org " + PASSAGE.encode(),
    b"\xff\xfe " + PASSAGE.encode(),
    b"half a pair \xed\xa0\x80 10.0.0.1",
    b"cut short \xe6\x97",
]


@pytest.fixture(scope="module")
def corpora(tmp_path_factory):
    """Return the paths of a malformed corpus and a copy repaired with replacement characters."""
    repaired_texts = [
        text.decode(errors="replace").encode() for text in MALFORMED_TEXTS
    ]
    corpus_dirs = []
    for texts in (MALFORMED_TEXTS, repaired_texts):
        corpus_dirs.append(
            write_corpus(tmp_path_factory.mktemp("corpus"), benchmark=[(1, PASSAGE)])
        )
        columns = {
            "doc_id": range(len(texts)),
            "text": pa.array(texts).view(pa.string()),
            "lang": ["en"] * len(texts),
        }
        pq.write_table(pa.table(columns), f"{corpus_dirs[-1]}/documents.parquet")
    return corpus_dirs


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.packed_pieces,
        queries.stored_token_ids,
        queries.personal_data_spans,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.predicted_languages,
        queries.near_duplicate_components,
    ],
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, corpora, query):
    malformed_rows, repaired_rows = (
        collect_rows(query(spark, corpus_dir)) for corpus_dir in corpora
    )
    assert len(malformed_rows) == len(MALFORMED_TEXTS)
    assert_same_rows(malformed_rows, repaired_rows)
