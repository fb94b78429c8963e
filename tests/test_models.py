"""Tests that the models beat baselines on the holdout set, avoid label leakage and handle edge cases."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, trim, when

from reelstrata.models import queries
from reelstrata.plain_sql import load_plain_sql
from reelstrata.sources.exports import read_export
from tests.helpers import assert_same_rows, collect_rows, fetch_sql_rows, write_exports

TITLES_SQL = f"({load_plain_sql('silver_titles')})"
LABEL_SQL_BY_QUERY = {
    queries.score_imputation: f"""
        SELECT id, max(imdbScore) FILTER (imdbScore BETWEEN 1 AND 10), id[-1] IN ('0', '1')
        FROM {TITLES_SQL} WHERE lower(type) = 'movie' AND id IS NOT NULL GROUP BY id""",
    queries.age_certification_prediction: f"""
        SELECT id, min(nullif(ageCertification, '')), id[-1] IN ('0', '1')
        FROM {TITLES_SQL} WHERE id IS NOT NULL GROUP BY id""",
    queries.genre_from_description: f"""
        SELECT id, min(nullif(regexp_extract(genres, '''([^'']*)''', 1), '')), id[-1] IN ('0', '1')
        FROM {TITLES_SQL} WHERE id IS NOT NULL AND description <> '' GROUP BY id""",
}
MEASURES_SQL = f"""
    SELECT id, max(releaseYear) AS year, max(runtime) AS length, max(imdbScore) AS score, max(imdbVotes) AS votes
    FROM {TITLES_SQL} WHERE lower(type) = 'movie' AND id IS NOT NULL GROUP BY id
    HAVING year IS NOT NULL AND length IS NOT NULL AND score IS NOT NULL AND votes >= 0
"""
FILM_FEATURES_SQL = rf"""
    SELECT title, releaseYear, list_concat(
        regexp_extract_all(lower(description), '[\pL\pN]+'),
        ['genre ' || trim(x) FOR x IN regexp_extract_all(genres, '\x27([^\x27]*)\x27', 1) IF trim(x) <> ''],
        (SELECT list('person ' || person_id) FROM catalog_credits c
         WHERE trim(c.id, ' ') = w.id AND person_id NOT NULL))
    FROM ({load_plain_sql("winning_rows")}) w
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def catalog(request, test_data) -> str:
    return str(test_data / request.param)


def split_train_and_holdout(rows: list[tuple]) -> tuple[list, list[tuple]]:
    labelled = [row[1:] for row in rows if row[1] is not None]
    train_labels = [label for label, is_holdout, _ in labelled if not is_holdout]
    return train_labels, [
        (label, prediction) for label, is_holdout, prediction in labelled if is_holdout
    ]


@pytest.mark.parametrize("query", LABEL_SQL_BY_QUERY)
def test_every_title_has_expected_label_and_valid_prediction(spark, data_dir, query):
    rows = collect_rows(query(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(data_dir, LABEL_SQL_BY_QUERY[query])
    )
    train_labels, _ = split_train_and_holdout(rows)
    assert all(
        (
            1 <= row[3] <= 10
            if query is queries.score_imputation
            else row[3] in train_labels
        )
        for row in rows
    )


def test_score_imputation_beats_mean_baseline(spark, catalog):
    train_labels, holdout = split_train_and_holdout(
        collect_rows(queries.score_imputation(spark, catalog))
    )
    labels, predictions = np.array(holdout).T
    assert np.linalg.norm(labels - predictions) <= 0.8 * np.linalg.norm(
        labels - np.mean(train_labels)
    )


@pytest.mark.parametrize(
    ("query", "margin"),
    [
        (queries.age_certification_prediction, 0.1),
        (queries.genre_from_description, 0.15),
    ],
)
def test_classifiers_beat_majority_class_baseline(spark, catalog, query, margin):
    train_labels, holdout = split_train_and_holdout(collect_rows(query(spark, catalog)))
    labels, predictions = np.array(holdout).T
    assert (
        np.mean(labels == predictions)
        >= np.mean(labels == Counter(train_labels).most_common(1)[0][0]) + margin
    )


@pytest.mark.parametrize(
    ("query", "label", "other_value"),
    [
        (queries.score_imputation, "imdb_score", 1.0),
        (queries.age_certification_prediction, "age_certification", "X"),
        (queries.genre_from_description, "genres", "['opera']"),
    ],
)
def test_predictions_ignore_holdout_labels_and_row_order(
    spark, exports, tmp_path, query, label, other_value
):
    altered_label = when(trim("id").rlike(r"[01]\z"), other_value).otherwise(col(label))
    titles = read_export(spark, exports, "catalog_titles").withColumn(
        label, altered_label
    )
    titles.repartition(5).write.parquet(f"{tmp_path}/catalog_titles.parquet")
    expected, actual = (
        [(row[0], row[3]) for row in query(spark, folder).collect()]
        for folder in (exports, tmp_path)
    )
    assert_same_rows(expected, actual)


@pytest.mark.parametrize(
    ("only_id", "predictions"),
    [("tm10", [5.5, None, None]), ("tm12", [7.0, "R", "drama"])],
)
def test_models_handle_single_title_catalog(spark, tmp_path, only_id, predictions):
    title = {
        "id": only_id,
        "type": "MOVIE",
        "description": "?",
        "genres": "['drama']",
        "age_certification": "R",
    }
    measures = {
        "release_year": "2020",
        "runtime": "90",
        "imdb_score": 7.0,
        "imdb_votes": 5.0,
    }
    folder = write_exports(tmp_path, catalog_titles=[title | measures])
    assert [
        query(spark, folder).first()[3] for query in LABEL_SQL_BY_QUERY
    ] == predictions
    assert collect_rows(queries.movie_segments(spark, folder)) == [
        (only_id, 2020, 90, 7.0, 5, 0)
    ]


def test_movies_with_complete_features_are_assigned_a_segment(spark, data_dir):
    rows = collect_rows(queries.movie_segments(spark, data_dir))
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(data_dir, MEASURES_SQL))
    assert {row[5] for row in rows} <= set(range(8))


def test_segments_have_low_inertia_and_are_deterministic(spark, catalog):
    rows = collect_rows(queries.movie_segments(spark, catalog))
    points = np.array([(*row[1:4], math.log1p(row[4])) for row in rows])
    points, segments = points / points.std(axis=0), np.array([row[5] for row in rows])

    def compute_inertia(cluster: np.ndarray) -> float:
        return ((cluster - cluster.mean(axis=0)) ** 2).sum()

    assert sum(
        compute_inertia(points[segments == label]) for label in set(segments)
    ) <= 0.5 * compute_inertia(points)
    assert_same_rows(queries.movie_segments(spark, catalog), rows)


def test_genre_model_supports_many_classes_and_uses_all_descriptions(spark, tmp_path):
    def make_title(genre_index: int, id_suffix: int, description: str) -> dict:
        return {
            "id": f"tm{genre_index}{id_suffix}",
            "description": description,
            "genres": f"['genre{genre_index}']",
        }

    # The predictive token is in the shorter of each id's two descriptions.
    titles = [
        make_title(n, suffix, text)
        for n in range(150)
        for suffix in (0, 2)
        for text in (f"word{n}", "a longer text")
    ]
    rows = collect_rows(
        queries.genre_from_description(
            spark, write_exports(tmp_path, catalog_titles=titles)
        )
    )
    assert len(rows) == 300 and all(
        label == prediction for _, label, _, prediction in rows
    )


def pairwise_cosine_similarity(features: dict[object, set]) -> dict[object, dict]:
    """Return the exact IDF-weighted cosine similarity for every pair of items, using all their features."""
    doc_frequencies = Counter(
        feature for feature_set in features.values() for feature in feature_set
    )
    weights = {
        feature: math.log1p(len(features) / count) ** 2
        for feature, count in doc_frequencies.items()
    }
    norms = {
        item: math.sqrt(sum(map(weights.get, feature_set))) or 1
        for item, feature_set in features.items()
    }
    return {
        a: {
            b: sum(map(weights.get, features[a] & features[b])) / norms[a] / norms[b]
            for b in features
            if b != a
        }
        for a in features
    }


def recall_at_k(
    results: list[tuple], exact_scores: dict[object, dict], k: int
) -> float:
    """Assert that the result scores match the exact scores, then return recall against the true top k per item."""
    assert [score for _, _, score in results] == pytest.approx(
        [exact_scores[a][b] for a, b, _ in results], abs=1e-3
    )
    kth_scores = {
        item: sorted(scores.values())[-k] for item, scores in exact_scores.items()
    }
    return sum(exact_scores[a][b] >= kth_scores[a] - 1e-4 for a, b, _ in results) / (
        k * len(exact_scores)
    )
