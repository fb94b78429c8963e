from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstrata.llm.grammar import Grammar
from reelstrata.llm.token_files import read_index, read_span, read_tokens, write_tokens
from reelstrata.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    pack_token_ids,
    plain_ids,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


@given(
    st.lists(st.integers(0, 2), min_size=1),
    st.integers(1, 40),
    st.sampled_from([1, 40_000]),
    st.data(),
)
@settings(deadline=None)
def test_grammar_compression_round_trips_any_span(pattern, repeats, scale, data):
    token_ids = np.array(pattern * repeats, np.uint32) * scale
    start = data.draw(st.integers(0, len(token_ids) - 1))
    count = data.draw(st.integers(1, len(token_ids) - start))
    grammar = Grammar.compress(token_ids)
    assert grammar.extract(0, len(token_ids)).tolist() == token_ids.tolist()
    assert (
        grammar.extract(start, count).tolist()
        == token_ids[start : start + count].tolist()
    )


def test_most_frequent_pair_is_first_rule_and_rules_nest():
    grammar = Grammar.compress(np.array([1, 2, 3] * 64 + [1, 2] * 9, np.uint32))
    assert grammar.rules[0].tolist() == [1, 2]
    assert (
        grammar.lengths.max() >= 24 and len(grammar.symbols) + grammar.rules.size <= 30
    )
    assert len(Grammar.compress(np.zeros(100_000, np.uint32)).symbols) < 30


def test_extracts_spans_across_seek_points_when_symbol_space_is_exhausted():
    rng = np.random.default_rng(0)
    token_ids = rng.integers(0, 61_000, (3000, 4), dtype=np.uint32)[
        rng.integers(0, 3000, 40_000)
    ].ravel()
    grammar = Grammar.compress(token_ids)
    assert grammar.terminals + len(grammar.rules) == 2**16 and len(
        grammar.symbols
    ) < 0.7 * len(token_ids)
    for start in [
        *grammar.marks[:9],
        *(grammar.marks[1:9] - 1),
        *rng.integers(0, len(token_ids) - 5000, 20),
    ]:
        for count in (1, 2, 4999):
            assert np.array_equal(
                grammar.extract(start, count), token_ids[start : start + count]
            )


def test_token_files_contain_every_document_in_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 200, 20) for n in range(200))]
    sorted_rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *((n * 2**40, text) for n, text in enumerate(texts)),
    ]
    docs = with_conflicting_columns(documents(spark, sorted_rows[::-1]), "start", "ids")
    output_dir = str(tmp_path / "a b")
    write_tokens(
        docs, output_dir, resolve_tokenizer_path(VOCABULARY_FILE), 0, shard_tokens=4000
    )

    token_ids = [plain_ids(VOCABULARY_FILE, text, 0) for _, text in sorted_rows]
    starts = list(accumulate(map(len, token_ids), initial=0))
    actual = [
        (*row[:3], bytes(row.ids))
        for row in read_tokens(spark, output_dir).orderBy("start").collect()
    ]
    expected = zip(sorted_rows, starts, token_ids, strict=False)
    assert actual == [
        (doc_id, start, len(doc_tokens), pack_token_ids(doc_tokens))
        for (doc_id, _), start, doc_tokens in expected
    ]
    index = read_index(spark, output_dir).collect()
    assert len(index) > len({shard.file for shard in index}) > 1
    stream = [token for doc_tokens in token_ids for token in doc_tokens]
    for start, count in [
        (0, 1),
        (len(stream) - 20_000, 15_000),
        (len(stream) - 3, 10),
        (5, 0),
    ]:
        assert (
            read_span(spark, output_dir, start, count).tolist()
            == stream[start : start + count]
        )


def test_empty_input_writes_empty_store_and_overwrite_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, []), output_dir, resolve_tokenizer_path(VOCABULARY_FILE), 0
    )
    assert read_tokens(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, []), output_dir, resolve_tokenizer_path(VOCABULARY_FILE), 0
        )
