"""Queries that train a model on the exports in `data_dir` and apply it to the same data."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.models import labels, scores, segments
from reelstrata.plans.snapshot import Snapshot
from reelstrata.sources.datasets import TITLES


def score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every movie's score from its other catalogue fields."""
    return scores.impute_scores(Snapshot(spark, data_dir).bronze(TITLES))


def age_certification_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an age certification for every title."""
    return labels.predict_certifications(Snapshot(spark, data_dir).titles())


def genre_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's main genre from its description alone."""
    return labels.predict_genres(Snapshot(spark, data_dir).titles())


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the movies into eight segments by release year, runtime, score and vote count."""
    return segments.segment_movies(Snapshot(spark, data_dir).titles())
