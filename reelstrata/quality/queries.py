"""Data quality checks exposed as queries over the exports in `data_dir`."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelstrata.operators.columns import camel_case_columns
from reelstrata.plans.bronze import LandingConfig, bronze_steps
from reelstrata.plans.gold import run_gold, winning_rows
from reelstrata.plans.silver import run_silver
from reelstrata.plans.snapshot import Snapshot
from reelstrata.plans.steps import run_steps
from reelstrata.quality import audit, catalog, columns, landing, merged, values
from reelstrata.sources.archive import read_archived_headers
from reelstrata.sources.datasets import ADVANCED, CREDITS, MERGED, MOVIES, TITLES
from reelstrata.sources.exports import read_export
from reelstrata.sources.listing import list_files
from reelstrata.storage.lakehouse import Lakehouse


def landing_csv_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the CSV files in the landing directory, each with its target dataset, if any."""
    return landing.build_csv_inventory(
        list_files(spark, Snapshot(spark, data_dir).landing_folder())
    )


def header_camel_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw header name to its camelCase column name and flag collisions."""
    return landing.map_header_names(
        read_archived_headers(read_export(spark, data_dir, "landing_files"))
    )


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landing file's header with its dataset's most common header."""
    return landing.detect_header_drift(
        read_archived_headers(read_export(spark, data_dir, "landing_files"))
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's column types from all its CSV values."""
    return landing.infer_field_types(Snapshot(spark, data_dir).landed_files().records())


def csv_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV records with too few or too many fields."""
    records = Snapshot(spark, data_dir).landed_files().records()
    return (
        landing.quarantine_ragged_records(Lakehouse.scratch(spark), records)
        .read()
        .drop("record")
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every column found in any landing file into bronze and silver, and count its non-null values in both."""
    lake = Lakehouse.scratch(spark)
    files = Snapshot(spark, data_dir).landed_files()
    run_steps(
        spark, bronze_steps(lake, LandingConfig(files.root, by_name=True), files=files)
    )
    run_silver(lake)
    return columns.reconcile_column_counts(lake, files.headers())


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows with numbers or links that silver cannot parse, and count each invalid value."""
    sources = {
        name: camel_case_columns(read_export(spark, data_dir, name))
        for name in values.COLUMN_VALIDATORS
    }
    return values.count_unparseable_values(
        values.quarantine_unparseable_rows(Lakehouse.scratch(spark), sources).read()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string columns of titles, credits and ratings."""
    table_names = (dataset.table for dataset in (TITLES, CREDITS, MERGED))
    return reduce(
        DataFrame.union,
        (
            values.profile_string_columns(name, read_export(spark, data_dir, name))
            for name in table_names
        ),
    )


def conflicting_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalogue ids with more than one distinct row and list the conflicting columns."""
    return catalog.conflicting_ids(Snapshot(spark, data_dir).titles())


def credit_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits without a title and movies that will have no director in gold."""
    snapshot = Snapshot(spark, data_dir)
    return catalog.credit_problems(snapshot.titles(), snapshot.credits())


def merged_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the merged ratings from the film lists and the advanced details."""
    return merged.rebuild_merged(
        *map(Snapshot(spark, data_dir).bronze, (MOVIES, ADVANCED))
    )


def merged_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the merged ratings with their two source datasets, counting matches and mismatches per file year."""
    return merged.reconcile_merged(
        *map(Snapshot(spark, data_dir).bronze, (MERGED, MOVIES, ADVANCED))
    )


def gold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the gold table, then count the rows at each stage from silver to gold."""
    lake = Snapshot(spark, data_dir).stored_silver()
    run_gold(lake)
    audit.validate_gold(lake)
    return audit.count_rows_by_stage(lake)


def rating_source_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per release year, the gold scores sourced from the ratings provider and from the catalogue."""
    return audit.score_sources_by_year(Snapshot(spark, data_dir).winners())


def gold_dropped_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue ids dropped when gold is deduplicated by title and year."""
    snapshot = Snapshot(spark, data_dir)
    titles = snapshot.titles()
    return audit.dropped_ids(titles, winning_rows(titles, snapshot.ratings()))
