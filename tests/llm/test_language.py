"""Tests for language identification, using three synthetic languages."""

import random

import numpy as np
import pytest

from reelstrata.llm.language import (
    fit_mixture_weights,
    train_language_model,
    select_language_mixture,
    with_languages,
)
from tests.helpers import make_df, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "ka": "ka ki ku ta ti mo no ra",
    "st": "str eng ish th wo ld ra no",
    "cy": "да не по ра ви ст ло ко",
}


def generate_language_text(language, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, seed, 200))
        for language in SYLLABLES
        for seed in range(9)
    ]
    rows += [rows[0], (None, "unlabelled"), ("none", None), ("digits", "1 €")]
    return train_language_model(make_df(spark, LABELLED_SCHEMA, rows))


def test_expectation_maximisation_recovers_mixture_weights():
    emission_probs = np.array([[0.8, 0.1, 0.1], [0.1, 0.8, 0.1], [0.1, 0.1, 0.8]])
    observations = np.random.default_rng(0).choice(
        3, 20_000, p=np.array([0.6, 0.3, 0.1]) @ emission_probs
    )
    weights, _ = fit_mixture_weights(
        emission_probs[:, observations],
        np.array([len(observations)]),
        np.ones((3, 1), bool),
    )
    assert weights.ravel() == pytest.approx([0.6, 0.3, 0.1], abs=0.02)


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    assert model.languages == ("cy", "ka", "st")
    mixtures = [
        {"ka": 300},
        {"st": 3},
        {"ka": 300, "st": 100},
        {"cy": 200, "st": 150, "ka": 60},
    ]
    segments_per_doc = [
        {
            language: generate_language_text(language, 99, num_words)
            for language, num_words in mixture.items()
        }
        for mixture in mixtures
    ]
    texts = [" ".join(segments.values()).upper() for segments in segments_per_doc]
    texts.append(
        f"{generate_language_text('ka', 1, 90)} strength {generate_language_text('ka', 2, 90)}"
    )
    *predictions, loanword_row = (
        with_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, segments in zip(predictions, segments_per_doc, strict=True):
        expected = {
            language: len(segment.encode()) / len(row.text.encode())
            for language, segment in segments.items()
        }
        assert dict(map(tuple, row.languages)) == pytest.approx(expected, abs=0.03)
        assert (row.lang_pred, row.score) == (
            next(iter(segments)),
            pytest.approx(max(expected.values()), abs=0.03),
        )
    assert list(map(tuple, loanword_row.languages)) == [("ka", 1.0)]


def test_edge_case_predictions_are_independent_of_partitioning(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 € 🙂",
        "k",
        "k",
        generate_language_text("ka", 0, 50) + generate_language_text("st", 0, 200_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score", "measured"
    )
    single_partition_rows, multi_partition_rows = (
        with_languages(docs.repartition(n), model).collect() for n in (1, 16)
    )
    assert len(single_partition_rows) == len(texts) and {
        row.measured for row in single_partition_rows
    } == {"mine"}
    predictions = {
        row.text: (row.lang_pred, row.score) for row in single_partition_rows
    }
    assert predictions == {
        row.text: (row.lang_pred, row.score) for row in multi_partition_rows
    }
    undetermined = {
        text for text, prediction in predictions.items() if prediction == ("und", 0.0)
    }
    assert undetermined == {None, "", " \t\r\n", "12 + 3 € 🙂"}
    assert (
        all(0 <= score <= 1 for _, score in predictions.values())
        and predictions[texts[-1]][0] == "st"
    )


def test_unknown_language_text_is_excluded_from_language_shares(spark, model):
    known_text = generate_language_text("ka", 7, 200)
    greek_text = "αυτό είναι ένα κείμενο στα ελληνικά " * 10
    texts = [
        greek_text,
        "これは日本語で書かれた文章です",
        "qzx vvkj wpqq zzxk jjqv " * 9,
        f"{known_text} {greek_text}",
    ]
    *unknown_rows, mixed_row = (
        with_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.score, row.coverage, row.languages) for row in unknown_rows] == [
        (0.0, 0.0, [])
    ] * 3
    assert all(row.lang_pred in model.languages for row in unknown_rows)
    share = pytest.approx(len(known_text) / len(mixed_row.text.encode()), abs=0.03)
    assert (
        mixed_row.lang_pred,
        mixed_row.score,
        list(map(tuple, mixed_row.languages)),
    ) == ("ka", share, [("ka", share)])


def test_single_language_is_selected_by_likelihood_not_mixture_weight():
    likelihoods = np.array([[1, 1, 1e-4], [0.1, 0.1, 1]])
    assert select_language_mixture(likelihoods, np.array([3])).ravel().tolist() == [
        0,
        1,
    ]


def test_bilingual_score_is_not_lowered_by_language_with_overlapping_vocabulary(spark):
    rows = [
        (language, generate_language_text(language, 0, 3000)) for language in SYLLABLES
    ]
    overlap_model = train_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [
                *rows,
                (
                    "st",
                    generate_language_text("ka", 1, 300)
                    + generate_language_text("cy", 1, 300),
                ),
            ],
        )
    )
    texts = [
        f"{generate_language_text('ka', 2, 300)} {generate_language_text('cy', 2, 120)}"
    ]
    texts.append(
        f"{generate_language_text('ka', 3, 180)} {generate_language_text('cy', 3, 100)} {generate_language_text('st', 3, 160)}"
    )
    bilingual, trilingual = (
        with_languages(documents(spark, enumerate(texts)), overlap_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [entry.lang for entry in bilingual.languages] == ["ka", "cy"]
    assert bilingual.score == pytest.approx(bilingual.languages[0].share)
    assert trilingual.score < 0.4 and (
        bilingual.coverage,
        trilingual.coverage,
    ) == pytest.approx((1, 1))


def test_ties_are_broken_alphabetically(spark):
    tied_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    assert collect_rows(
        with_languages(documents(spark, [(1, "same")]), tied_model).select(
            "lang_pred", "score"
        )
    ) == [("a", 0.5)]


def test_handles_empty_inputs_and_rejects_too_many_languages(spark, model):
    empty_model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    undetermined_df = with_languages(documents(spark, [(1, "text")]), empty_model)
    assert collect_rows(undetermined_df.select("lang_pred", "score")) == [("und", 0.0)]
    assert with_languages(documents(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            make_df(spark, LABELLED_SCHEMA, [("a", "x"), ("b", "y")]), most_languages=1
        )
