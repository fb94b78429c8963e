"""Merge catalogue changes and redelivered ratings into silver, and propagate them to gold.

A change is either a full replacement record for an id or a delete. The change with the latest effective time wins,
regardless of when it arrives, so batches are idempotent and can be applied in any order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from reelstrata.operators.joins import semi_join
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys
from reelstrata.plans import lookups
from reelstrata.plans.bronze import from_export
from reelstrata.plans.gold import (
    MOVIE_COLUMNS,
    conform_movies,
    get_film_keys,
    build_gold_step,
)
from reelstrata.plans.reports import update_reports
from reelstrata.plans.silver import (
    RATING_YEARS,
    RedeliveredYears,
    YearRange,
    clean_titles,
)
from reelstrata.session import run_concurrently
from reelstrata.storage.keyed import MAX_REVISION, DELETED_COLUMN, KeyedTable
from reelstrata.storage.lakehouse import CHANGE_ORDER, FILM_KEY, Lakehouse
from reelstrata.storage.scratch import materialize, release_materialized
from reelstrata.storage.tables import Table


def clean_changes(export_df: DataFrame) -> DataFrame:
    """Rename the columns of raw changes to camelCase and apply the same cleaning as for titles."""
    return clean_titles(from_export(export_df))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each id by effective time."""
    return first_per_key(changes, ["id"], desc_nulls_last_keys(*CHANGE_ORDER))


def merge_title_changes(titles: KeyedTable, changes: DataFrame) -> None:
    """Upsert a batch of cleaned changes into `titles`. The cost is proportional to the batch size only."""
    titles.upsert(get_latest_changes(changes))


def get_affected_films(
    titles: KeyedTable, changes: DataFrame, before: int = MAX_REVISION
) -> DataFrame:
    """Return the old and new film keys (title and year) for the ids in a materialized batch of changes."""
    cols = "type", *FILM_KEY
    current = lookups.titles_by_id(titles).rows_for(changes, before=before)
    return get_film_keys(
        current.select(*cols).union(changes.filter(~col(DELETED_COLUMN)).select(*cols))
    )


def apply_changes(lake: Lakehouse, changes: DataFrame) -> None:
    """Recompute only the gold films affected by a batch of changes, then merge the batch into the silver titles.

    Only those films' buckets are read from each silver table. Silver is written last, so retrying a run that failed
    before that write finds the same films.
    """
    indexes = lookups.titles_by_id(lake.titles), lookups.movies_by_film(lake.titles)
    indexes += lookups.ratings_by_id(lake), lookups.directors_by_id(lake)
    setup_tasks = [
        lambda: materialize(get_latest_changes(changes)),
        *(index.refresh for index in indexes),
    ]
    latest_changes, *_ = run_concurrently(lake.spark, setup_tasks)
    recompute_films(
        lake,
        get_affected_films(lake.titles, latest_changes),
        pending_titles=latest_changes,
    )
    lake.titles.upsert(latest_changes)
    release_materialized(latest_changes)


def apply_ratings(
    lake: Lakehouse,
    delivery: DataFrame,
    years: YearRange = RATING_YEARS,
    file_years: Collection[str] = (),
) -> None:
    """Reload ratings as `reload_rating_years` does, and recompute the gold films whose ratings changed.

    Silver is written last, so retrying a run that failed before that write finds the same films.
    """
    incoming = RedeliveredYears.of(lake, delivery, years, file_years)
    existing = lake.ratings.read()
    is_replaced = col("fileYear").isin(incoming.years)
    cols = ["imdbId", "movieLink", "imdbScore", "imdbVotes"]
    changed_ratings = materialize(
        diff_rows(existing.filter(is_replaced).select(cols), incoming.rows.select(cols))
    )
    affected_films = get_film_keys(
        lookups.movies_by_ratings_id(lake.titles).rows_for(changed_ratings)
    )
    recompute_films(
        lake,
        affected_films,
        ratings=existing.filter(~is_replaced).unionByName(incoming.rows),
    )
    incoming.store(lake)
    release_materialized(changed_ratings)


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows in the symmetric difference, flagging those found only in `old` as `deleted`."""
    combined = old.withColumn(DELETED_COLUMN, lit(True)).unionByName(
        new.withColumn(DELETED_COLUMN, lit(False))
    )
    is_deleted = when(
        F.min(DELETED_COLUMN) == F.max(DELETED_COLUMN), F.min(DELETED_COLUMN)
    ).alias(DELETED_COLUMN)
    return (
        combined.groupBy(*old.columns).agg(is_deleted).filter(isnotnull(DELETED_COLUMN))
    )


def recompute_films(
    lake: Lakehouse,
    film_keys: DataFrame,
    *,
    pending_titles: DataFrame | None = None,
    ratings: DataFrame | None = None
) -> None:
    """Recompute the given gold films from all their candidate rows, and update any stored reports.

    If a film's selected row was removed, the next best replaces it; if none remains, the film is deleted. Pass
    `pending_titles` (title changes) or `ratings` (all ratings) to use data that has not been written yet.
    """
    film_keys = materialize(film_keys)
    candidates = materialize(
        lookups.movies_by_film(lake.titles).rows_for(film_keys, pending=pending_titles)
    )
    if ratings is None:
        ratings, directors = lookups.lookup_ratings_and_directors(lake, candidates)
    else:
        ratings = semi_join(ratings, lookups.get_imdb_ids(candidates), ["imdbId"])
        directors = lookups.directors_by_id(lake).rows_for(candidates)
    lake.movies.replace(film_keys, conform_movies(candidates, ratings, directors))
    release_materialized(film_keys, candidates)
    update_reports(lake)


def movie_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the films added, removed or changed between two gold versions, with old and new score and director."""
    values = struct(*(name for name in MOVIE_COLUMNS if name not in FILM_KEY))
    film_key = struct(*FILM_KEY).alias("film")
    joined = old.select(film_key, values.alias("old")).join(
        new.select(film_key, values.alias("new")), "film", "full"
    )
    return joined.filter(~col("old").eqNullSafe(col("new"))).select(
        "film.*",
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("changed")
        .alias("change"),
        col("old.imdbScore").alias("oldScore"),
        col("new.imdbScore").alias("newScore"),
        col("old.director").alias("oldDirector"),
        col("new.director").alias("newDirector"),
    )


def get_diff_table(lake: Lakehouse) -> Table:
    """Return the table that holds the `movie_differences` from the latest rebuild."""
    return lake.table("gold", "movie_differences")


def rebuild_gold_with_diff(lake: Lakehouse) -> Table:
    """Fully rebuild gold from the current silver tables, and write the diff to the returned table.

    The diff is written first, so a failure cannot lose both the diff and the previous gold data.
    """
    new_movies = materialize(build_gold_step(lake).rows())
    diff_table = get_diff_table(lake)
    diff_table.overwrite(movie_differences(lake.movies.read(), new_movies))
    lake.movies.overwrite(new_movies)
    release_materialized(new_movies)
    update_reports(lake)
    return diff_table
