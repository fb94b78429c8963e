"""The layer jobs as queries: each runs on the exports in `data_dir`, in a scratch lakehouse, and returns its result."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelstrata.operators.filters import (
    Condition,
    at_least,
    between,
    containing,
    filter_by,
    one_of,
)
from reelstrata.plans import (
    bronze,
    changes,
    gold,
    history,
    lineage,
    normalise,
    periods,
    refresh,
    silver,
)
from reelstrata.plans.reports import report
from reelstrata.plans.snapshot import Snapshot
from reelstrata.plans.steps import run_steps
from reelstrata.sources.datasets import (
    ADVANCED,
    CREDITS,
    MERGED,
    MOVIES,
    TITLES,
    Dataset,
)
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.scratch import materialize

RECENT_ADULT_DRAMAS = {
    "releaseYear": between(2012, 2024),
    "ageCertification": one_of("PG-13", "R"),
    "genres": containing("drama"),
    "imdbScore": at_least(6),
}
_FIRST_LOAD = silver.YearRange(2010, 2024)
_REDELIVERY = silver.YearRange(2024, 2026)


def bronze_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing CSV files into five bronze tables with inferred types, and count their rows per file year."""
    lake = Lakehouse.scratch(spark)
    bronze.run_bronze(
        lake,
        bronze.LandingConfig(
            Snapshot(spark, data_dir).landing_folder(), infer_types=True
        ),
    )
    return bronze.bronze_inventory(lake)


def bronze_ratings_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly merged ratings files into bronze."""
    return _load_bronze_dataset(spark, data_dir, MERGED)


def bronze_merged_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merged ratings using each file's own header, merging the schemas by column name."""
    return _load_bronze_dataset(spark, data_dir, MERGED, by_name=True)


def bronze_ratings_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly film lists into bronze."""
    return _load_bronze_dataset(spark, data_dir, MOVIES)


def bronze_ratings_advanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly budget and box office files into bronze."""
    return _load_bronze_dataset(spark, data_dir, ADVANCED)


def bronze_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue's title files, which have multiline descriptions, into bronze."""
    return _load_bronze_dataset(spark, data_dir, TITLES)


def bronze_catalog_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue's credit files, one record per line, into bronze."""
    return _load_bronze_dataset(spark, data_dir, CREDITS)


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze ratings for 2010 to 2025 into silver, with parsed vote counts and film ids."""
    return _build_silver_table(spark, data_dir, "ratings")


def silver_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze titles into a typed, deduplicated silver table."""
    return _build_silver_table(spark, data_dir, "titles")


def silver_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze credits into a deduplicated silver table."""
    return _build_silver_table(spark, data_dir, "credits")


def silver_clean_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver layer on stored bronze tables and reconcile input and output row counts."""
    lake = Lakehouse.scratch(spark)
    run_steps(spark, list(Snapshot(spark, data_dir).bronze_steps(lake).values()))
    silver.run_silver(lake)
    return silver.reconcile_silver_counts(lake)


def gold_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from stored silver tables: one row per film, with its best rating and its director."""
    lake = Snapshot(spark, data_dir).stored_silver()
    gold.run_gold(lake)
    return lake.movies.read()


def movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of gold films per release year, newest first."""
    return report(Snapshot(spark, data_dir).stored_gold(), "movies_per_year")


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten directors with the most gold films."""
    return report(Snapshot(spark, data_dir).stored_gold(), "top_directors")


def top_age_certifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most common age certifications of gold films."""
    return report(Snapshot(spark, data_dir).stored_gold(), "top_age_certifications")


def gold_filter(
    spark: SparkSession,
    data_dir: str,
    conditions: Mapping[str, Condition] = RECENT_ADULT_DRAMAS,
) -> DataFrame:
    """Filter the gold table by any of its columns; by default, well-rated recent dramas for older audiences."""
    return filter_by(Snapshot(spark, data_dir).stored_gold().movies.read(), conditions)


def files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from landing CSV files to the gold table and its reports, and return the gold rows."""
    lake = Lakehouse.scratch(spark)
    refresh.refresh_from_landing(
        lake, bronze.LandingConfig(Snapshot(spark, data_dir).landing_folder())
    )
    return lake.movies.read()


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop a refresh after one silver table, resume it, run another, and count rows per table."""
    lake = Lakehouse.scratch(spark)
    steps = list(Snapshot(spark, data_dir).bronze_steps(lake).values())
    refresh.refresh_layers(lake, steps, run_id="first", stop_after=lake.ratings.name)
    refresh.refresh_layers(lake, steps, run_id="first")
    refresh.refresh_layers(lake, steps, run_id="second")
    return refresh.count_table_rows(lake)


def storage_format_switch(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = ("parquet", "orc", "json"),
) -> DataFrame:
    """Refresh the same tables in each file format, and union the gold rows read by table name after each refresh."""
    lake, results = Lakehouse.scratch(spark), []
    for file_format in formats:
        lake = replace(lake, file_format=file_format)
        refresh.refresh_layers(
            lake, list(Snapshot(spark, data_dir).bronze_steps(lake).values())
        )
        results.append(
            materialize(
                spark.table(lake.movies.name).select(
                    lit(file_format).alias("format"), "*"
                )
            )
        )
    return reduce(DataFrame.union, results)


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the landing files, and write the lineage of each film's title, rating and director."""
    lake = Lakehouse.scratch(spark)
    landing_config = bronze.LandingConfig(
        Snapshot(spark, data_dir).landing_folder(), keep_origin=True
    )
    refresh.refresh_layers(
        lake, bronze.bronze_steps(lake, landing_config, [MERGED, TITLES, CREDITS])
    )
    return lineage.write_lineage(lake).read()


def film_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each title's primary director (lowest person id) and count its credited directors."""
    return gold.counted_directors(Snapshot(spark, data_dir).credits())


def rating_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every movie-rating match before gold deduplication, with the source of each score."""
    snapshot = Snapshot(spark, data_dir)
    return gold.rating_choices(
        snapshot.titles().distinct(), snapshot.ratings().distinct()
    )


def silver_ratings_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings' runtimes, budgets and box office figures as numeric columns."""
    return normalise.write_rating_measures(
        Lakehouse.scratch(spark), Snapshot(spark, data_dir).ratings()
    ).read()


def title_list_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the titles' genre and country lists as bridge tables, and return their union."""
    tables = normalise.write_bridge_tables(
        Lakehouse.scratch(spark), Snapshot(spark, data_dir).titles()
    )
    bridge_dfs = (
        table.read().select("id", lit(item_type).alias("kind"), "item", "position")
        for item_type, table in tables.items()
    )
    return reduce(DataFrame.union, bridge_dfs)


def person_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the credits into a person dimension and a bridge table, and return the dimension."""
    return normalise.write_person_tables(
        Lakehouse.scratch(spark), Snapshot(spark, data_dir).credits()
    ).read()


def titles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalogue's changes into the silver titles, one batch at a time."""
    snapshot = Snapshot(spark, data_dir)
    titles = snapshot.stored_silver("titles").titles
    for batch in snapshot.change_deliveries():
        changes.merge_title_changes(titles, batch)
    return titles.read()


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of changed titles from successive change batches."""
    lake = Lakehouse.scratch(spark)
    for batch in Snapshot(spark, data_dir).change_deliveries():
        history.update_history(lake, batch)
    return history.title_versions(lake)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the gold table incrementally, recomputing only the films affected by each change batch."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.stored_silver()
    gold.run_gold(lake)
    for batch in snapshot.change_deliveries():
        changes.apply_changes(lake, batch)
    return lake.movies.read()


def gold_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite gold from the updated catalogue and report the films added, removed or changed."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.stored_silver()
    gold.run_gold(lake)
    changes.merge_title_changes(
        lake.titles, changes.clean_changes(snapshot.export("title_changes"))
    )
    return changes.rebuild_gold_with_diff(lake).read()


def gold_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of the gold rows across the catalogue's changes, each with its validity period."""
    snapshot = Snapshot(spark, data_dir)
    table = periods.get_periods_table(Lakehouse.scratch(spark))
    all_changes = changes.clean_changes(snapshot.export("title_changes"))
    table.overwrite(
        periods.movie_periods(
            snapshot.titles(), all_changes, snapshot.ratings(), snapshot.credits()
        )
    )
    return table.read()


def ratings_year_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver ratings through 2024, apply a batch for 2024 to 2026, and summarise each stored year."""
    lake = Lakehouse.scratch(spark)
    ratings = Snapshot(spark, data_dir).bronze(MERGED)
    for batch_years in (_FIRST_LOAD, _REDELIVERY):
        silver.reload_rating_years(lake, ratings.filter(batch_years.cover()))
    return silver.summarise_ratings_by_file_year(lake.ratings.read())


def gold_ratings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the ratings through 2024, then apply a batch for 2024 to 2026 to the affected films only."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.stored_silver("titles", "credits")
    ratings = snapshot.bronze(MERGED)
    silver.reload_rating_years(lake, ratings.filter(_FIRST_LOAD.cover()))
    gold.run_gold(lake)
    changes.apply_ratings(lake, ratings.filter(_REDELIVERY.cover()))
    return lake.movies.read()


def _load_bronze_dataset(
    spark: SparkSession, data_dir: str, dataset: Dataset, by_name: bool = False
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    bronze.run_bronze(
        lake,
        bronze.LandingConfig(Snapshot(spark, data_dir).landing_folder(), by_name),
        [dataset],
    )
    return bronze.bronze_table(lake, dataset).read()


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    Snapshot(spark, data_dir).bronze_steps(lake)[name].run()
    step = silver.build_silver_step(lake, silver.build_silver_specs(lake)[name])
    step.run()
    return step.table.read()
