import corpus_pipeline
from reelstrata.llm.queries import PACKING_TOKENIZER, read_table
from reelstrata.storage.scratch import materialize
from tests.llm.corpus import (
    pack_token_ids,
    plain_ids,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_language import generate_language_text
from tests.llm.test_packing import collect_validated_sequences


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_language_text("ka", 0, 20)
    base_text = generate_language_text("ka", 1, 300)
    long_text = generate_language_text("st", 2, 150_000)
    # The email address is synthetic.
    texts = {
        1: base_text,
        2: f"{base_text} kata",
        3: None,
        4: "",
        5: "12 34",
        6: f"{generate_language_text('ka', 3, 30)} {benchmark_text}",
        7: f"{long_text}\n{benchmark_text}",
        8: f"{generate_language_text('st', 4, 60)} ann@example.org",
        9: "αυτό είναι ένα κείμενο στα ελληνικά " * 10,
        None: generate_language_text("ka", 5, 40),
    }
    lang_overrides = {7: "st", 8: None, 9: None}
    rows = [
        (doc_id, text, lang_overrides.get(doc_id, "ka"), None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[0]],
        benchmark=[(1, benchmark_text), (None, None)],
    )
    docs = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"),
        "doc",
        "score",
        "contaminated",
        "spans",
        "row",
    )

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    input_dtypes, doc_ids_per_stage = docs.dtypes, []
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_per_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_per_stage == [
        [None, 1, 1, 2, 6, 7, 8],
        [None, 1, 6, 7, 8],
        [None, 1, 7, 8],
        [None, 1, 7, 8],
    ]

    expected_texts = {
        None: texts[None],
        1: base_text,
        7: f"{long_text}\n",
        8: texts[8].replace("ann@example.org", "[EMAIL]"),
    }
    assert {
        row.doc_id: (row.text, row.n_chars, row.lang, row.score)
        for row in docs.collect()
    } == {
        doc_id: (text, len(text), "st" if doc_id in lang_overrides else "ka", "mine")
        for doc_id, text in expected_texts.items()
    }
    chunks = sorted(
        pack_stage(spark, docs, corpus_dir).collect(), key=lambda chunk: chunk.start
    )
    collect_validated_sequences(chunks, 2048)
    for doc_id, text in expected_texts.items():
        packed_ids = b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        assert packed_ids == pack_token_ids(plain_ids(PACKING_TOKENIZER, text, 1))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
