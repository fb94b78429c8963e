"""Point-in-time history of gold, built from the catalogue, its change log, and the current ratings and credits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, ifnull, lit

from reelstrata.operators.joins import semi_join, anti_join, lookup
from reelstrata.operators.ordered import first_per_key_over_time, with_next_time
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys
from reelstrata.plans.gold import (
    MOVIE_COLUMNS,
    join_candidate_ratings,
    titled_movies,
    gold_dedup_order,
    with_director,
)
from reelstrata.storage.keyed import DELETED_COLUMN
from reelstrata.storage.lakehouse import FILM_KEY, Lakehouse
from reelstrata.storage.scratch import materialize
from reelstrata.storage.tables import Table


def movie_periods(
    titles: DataFrame, changes: DataFrame, ratings: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return each gold row version with its maximal validity period [`validFrom`, `validTo`); null means unbounded.

    The inputs must be cleaned. A change that does not affect the gold row does not start a new period.
    """
    rated_versions = join_candidate_ratings(
        titled_movies(_build_title_versions(titles, changes)), ratings
    )
    candidates = materialize(
        with_director(rated_versions, credits).select(
            *MOVIE_COLUMNS, "id", "validFrom", "validTo"
        )
    )
    bounded_versions = candidates.filter(coalesce("validFrom", "validTo").isNotNull())
    unchanged_movies = first_per_key(
        anti_join(candidates, bounded_versions, FILM_KEY, nulls_match=True),
        FILM_KEY,
        gold_dedup_order(),
    )
    value_columns = [name for name in MOVIE_COLUMNS if name not in FILM_KEY]
    affected_candidates = semi_join(
        candidates, bounded_versions, FILM_KEY, nulls_match=True
    )
    return unchanged_movies.drop("id").unionByName(
        first_per_key_over_time(
            affected_candidates, FILM_KEY, gold_dedup_order(), value_columns
        )
    )


def _build_title_versions(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each title id with its validity period."""
    deduplicated = first_per_key(
        changes, ["id", "changedAt"], desc_nulls_last_keys("changeId")
    )
    change_versions = with_next_time(
        deduplicated.withColumnRenamed("changedAt", "validFrom"),
        ["id"],
        "validFrom",
        "validTo",
    )
    initial_versions = lookup(
        titles, changes.groupBy("id").agg(F.min("changedAt").alias("validTo")), ["id"]
    )
    return initial_versions.unionByName(
        change_versions.filter(~col(DELETED_COLUMN)), allowMissingColumns=True
    )


def get_periods_table(lake: Lakehouse) -> Table:
    """Return the table that stores the output of `movie_periods`."""
    return lake.table("gold", "movie_periods")


def read_movies_as_of(lake: Lakehouse, as_of: datetime) -> DataFrame:
    """Read gold as of a UTC timestamp from the periods table, including changes made at exactly that time."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    is_active = ifnull(col("validFrom") <= as_of_ts, lit(True)) & ifnull(
        as_of_ts < col("validTo"), lit(True)
    )
    return get_periods_table(lake).read().filter(is_active).select(*MOVIE_COLUMNS)
