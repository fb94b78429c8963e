"""Tests for the bronze, silver and gold jobs: end-to-end refreshes, resumed runs and partial reloads."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from reelstrata.plans import bronze, gold, refresh, silver
from reelstrata.plans.reports import report
from reelstrata.plans.snapshot import Snapshot
from reelstrata.quality.audit import AuditError, validate_gold
from reelstrata.sources.datasets import CREDITS, MERGED
from reelstrata.storage.tables import MissingTableError
from tests.helpers import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_rows,
    settings,
    write_files,
)
from tests.sample import EXPECTED_GOLD_ROWS, LANDED_FILES, EXPECTED_REPORT_ROWS


def list_data_files(location: str) -> set[Path]:
    """Return the data files under a location. Each write uses new file names, so equal sets imply no rewrite."""
    return set(Path(location.removeprefix("file:")).rglob("part-*"))


@pytest.mark.parametrize(
    ("file_format", "options"),
    [("parquet", {}), ("orc", {"infer_types": True}), ("parquet", {"by_name": True})],
)
def test_refresh_builds_gold_and_reports_from_landed_files(
    lake, tmp_path, file_format, options
):
    lake = replace(lake, file_format=file_format)
    refresh.refresh_from_landing(
        lake, bronze.LandingConfig(write_files(tmp_path, LANDED_FILES), **options)
    )
    assert_same_rows(lake.movies.read(), EXPECTED_GOLD_ROWS)
    for name, expected in EXPECTED_REPORT_ROWS.items():
        assert collect_rows(report(lake, name)) == expected
        assert_same_rows(lake.table("gold", name).read(), expected)
    validate_gold(lake)


def test_inferred_types_match_column_values(spark, tmp_path):
    landing = bronze.LandingConfig(
        write_files(tmp_path, LANDED_FILES), infer_types=True
    )
    types = dict(landing.rows(landing.find_files(spark), MERGED).dtypes)
    assert (types["year"], types["rating"], types["fileYear"]) == (
        "int",
        "string",
        "string",
    )


def test_type_inference_is_lossless(lake, tmp_path):
    credits = "person_id,id,name,character,role\n9007199254740993,1,1.10,007,2.5\n9007199254740992,2,2,8,3\n 5,3,3,9,\n"
    bronze.run_bronze(
        lake,
        bronze.LandingConfig(
            write_files(tmp_path, {"c/credits.csv": credits}), infer_types=True
        ),
    )
    types = [dtype for _, dtype in bronze.bronze_table(lake, CREDITS).read().dtypes]
    assert types == ["bigint", "int", "string", "string", "double"]
    silver.run_silver(lake)
    expected = [
        (9007199254740993, "1", "1.10", "007"),
        (9007199254740992, "2", "2", "8"),
        (5, "3", "3", "9"),
    ]
    assert_same_rows(lake.credits.read().drop("role"), expected)


def test_layer_fails_when_upstream_table_is_missing(lake):
    with pytest.raises(MissingTableError, match="ratings_merged"):
        silver.run_silver(lake)


def test_resumed_refresh_skips_completed_steps(spark, lake, awkward):
    steps = list(Snapshot(spark, awkward).bronze_steps(lake).values())
    refresh.refresh_layers(lake, steps, run_id="monday", stop_after=lake.ratings.name)
    assert (
        bronze.bronze_table(lake, CREDITS).exists()
        and lake.ratings.exists()
        and not lake.titles.exists()
    )
    initial_files = list_data_files(lake.root)

    refresh.refresh_layers(lake, steps, run_id="monday")
    assert initial_files < list_data_files(lake.root)
    assert_matches_reference_sql(lake.movies.read(), awkward, "gold_movies")

    refresh.refresh_layers(lake, steps, run_id="tuesday")
    tables = [*(step.table for step in steps), lake.ratings]
    assert all(
        initial_files.isdisjoint(list_data_files(table.base.folder)) for table in tables
    )
    assert_matches_reference_sql(lake.movies.read(), awkward, "gold_movies")


def test_reload_overwrites_only_incoming_year_partitions(spark, lake, awkward):
    ratings = Snapshot(spark, awkward).bronze(MERGED)
    silver.reload_rating_years(lake, ratings.filter("fileYear <= '2024'"))
    initial_files = list_data_files(f"{lake.ratings.base.folder}/fileYear=2012")
    updates = ratings.filter("fileYear >= '2024'").withColumn("title", lit("Corrected"))
    for _ in range(2):
        silver.reload_rating_years(lake, updates)
    expected = silver.clean_ratings(
        ratings.filter("fileYear < '2024'").union(updates)
    ).distinct()
    assert_same_rows(lake.ratings.read().select(*expected.columns), expected)
    assert initial_files and initial_files == list_data_files(
        f"{lake.ratings.base.folder}/fileYear=2012"
    )


def test_audit_reports_all_failed_checks(spark, awkward):
    lake = Snapshot(spark, awkward).stored_silver("titles")
    lake.ratings.overwrite(
        make_df(spark, "imdbId string, fileYear string", [("tt1", "2009")])
    )
    lake.movies.overwrite(
        make_df(
            spark,
            "title string, releaseYear int",
            [(None, 1), ("Twin", 1), ("Twin", 1)],
        )
    )
    with pytest.raises(AuditError) as exc_info:
        validate_gold(lake)
    assert str(exc_info.value) == (
        "failed checks: gold_title_not_null (1), gold_title_unique_per_year (1), gold_film_in_catalog (3), "
        "silver_ratings_within_years (1)"
    )


def test_gold_prunes_partitions_and_columns(spark, exports):
    plan = get_executed_plan(Snapshot(spark, exports).movies())
    assert "budget" not in plan and "character" not in plan
    lake = Snapshot(spark, exports).stored_silver("ratings")
    ratings_plan = get_executed_plan(
        lake.ratings.read().filter(silver.YearRange(2020, 2021).cover())
    )
    assert "InMemoryFileIndex(2 paths)" in ratings_plan


def test_hot_join_key_does_not_produce_cartesian_product(spark):
    """A Cartesian product would have ten billion rows."""
    row_id = col("id").cast("int")
    columns = {
        "imdbId": lit("tt1"),
        "imdbScore": when(row_id % 3 > 0, row_id % 10 / 1),
        "imdbVotes": row_id,
    }
    titles = spark.range(100_000).withColumns(columns)
    ratings = titles.withColumns({"movieLink": lit("link"), "fileYear": lit("2020")})
    assert gold.join_candidate_ratings(titles, ratings).count() == 200_000


def test_null_join_keys_do_not_skew_partitions(spark):
    df = spark.range(4000).withColumns({"imdbScore": lit(5.0), "imdbVotes": lit(1)})
    ratings = df.withColumns(
        {"imdbId": lit("tt1"), "movieLink": lit("link"), "fileYear": lit("2020")}
    )
    titles = df.withColumn("imdbId", when(col("id") == 0, "tt1"))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        by_partition = gold.join_candidate_ratings(titles, ratings).groupBy(
            spark_partition_id()
        )
        _, sizes, match_counts = zip(
            *collect_rows(by_partition.agg(count("*"), count("movieLink"))), strict=True
        )
    assert (sum(sizes), sum(match_counts)) == (4000, 1) and max(sizes) < 1000
