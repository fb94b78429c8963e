"""Streaming jobs as queries: each backfills an export from `data_dir` across restarts and returns the final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelstrata.plans.snapshot import Snapshot
from reelstrata.sources.archive import restore_files
from reelstrata.sources.datasets import MERGED
from reelstrata.sources.deliveries import deliveries
from reelstrata.sources.exports import read_export
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.scratch import new_scratch_path
from reelstrata.streaming import jobs
from reelstrata.streaming.inbox import backfill


def stream_bronze_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each merged ratings file into bronze exactly once as it arrives."""
    lake = Lakehouse.scratch(spark)
    landing_dir = new_scratch_path(spark, "landing")
    for file_batch in deliveries(
        read_export(spark, data_dir, "landing_files"), arrival="modified_at"
    ):
        restore_files(file_batch, landing_dir)
        jobs.follow_landing(lake, landing_dir, MERGED).awaitTermination()
    return jobs.get_landed_table(lake, MERGED).read().drop("batch")


def stream_silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming ratings and append them to silver, deduplicating across the entire stream."""
    lake = Lakehouse.scratch(spark)
    backfill(spark, data_dir, "ratings_merged", partial(jobs.follow_ratings, lake))
    return jobs.get_ratings_table(lake).read()


def stream_film_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each title's top-ranked director as credits arrive."""
    lake = Lakehouse.scratch(spark)
    backfill(spark, data_dir, "catalog_credits", partial(jobs.follow_directors, lake))
    return jobs.get_directors_table(lake).read()


def stream_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the films-per-year report as catalogue changes arrive."""
    lake = Snapshot(spark, data_dir).stored_silver("titles")
    backfill(
        spark,
        data_dir,
        "title_changes",
        partial(jobs.follow_movies_per_year, lake),
        arrival="received_at",
    )
    return jobs.get_movies_per_year_table(lake).read()


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue changes by event date, including late arrivals."""
    lake = Lakehouse.scratch(spark)
    backfill(
        spark,
        data_dir,
        "title_changes",
        partial(jobs.follow_daily_changes, lake),
        arrival="received_at",
    )
    return jobs.get_daily_changes_table(lake).read()


def stream_change_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new or updated movie with its preferred rating and director as it arrives."""
    lake = Snapshot(spark, data_dir).stored_silver("ratings", "credits")
    backfill(
        spark,
        data_dir,
        "title_changes",
        partial(jobs.follow_enriched_changes, lake),
        arrival="received_at",
    )
    return jobs.get_enriched_changes_table(lake).read().drop("batch")
