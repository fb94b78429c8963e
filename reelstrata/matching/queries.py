"""Provider matching queries over the exports in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from reelstrata.matching import by_id, by_title, identity
from reelstrata.plans.silver import clean_ratings
from reelstrata.plans.snapshot import Snapshot
from reelstrata.sources.datasets import MERGED


def unmatched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue movies that have no rating from the ratings provider, with the reason."""
    snapshot = Snapshot(spark, data_dir)
    return by_id.unrated_movies(
        snapshot.titles(), clean_ratings(snapshot.bronze(MERGED), years=None)
    )


def ratings_outside_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rated films excluded from gold because they are not in the catalogue."""
    snapshot = Snapshot(spark, data_dir)
    return by_id.uncatalogued_films(snapshot.titles(), snapshot.ratings())


def score_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies whose catalogue score differs from the ratings provider's latest score."""
    snapshot = Snapshot(spark, data_dir)
    return by_id.score_gaps(snapshot.titles(), snapshot.ratings())


def gold_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings provider's certification and runtime for the gold films that are missing them."""
    snapshot = Snapshot(spark, data_dir)
    return by_id.fillable_gaps(snapshot.winners(), snapshot.ratings())


def id_vs_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare matching the providers by id with matching them by title and year."""
    snapshot = Snapshot(spark, data_dir)
    return by_title.match_outcomes(snapshot.titles(), snapshot.ratings())


def title_year_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover a movie's missing ratings id when its title and year match exactly one rated film."""
    snapshot = Snapshot(spark, data_dir)
    return by_title.recovered_ids(snapshot.titles(), snapshot.ratings())


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate ratings ids for movies without one, within two title edits and one release year."""
    snapshot = Snapshot(spark, data_dir)
    return by_title.proposed_ids(snapshot.titles(), snapshot.ratings())


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalogue ids that share a ratings id or a title and year, directly or transitively."""
    return identity.identity_clusters(Snapshot(spark, data_dir).titles())
