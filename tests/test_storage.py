"""Tests for tables, upserts and scratch storage."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error

from reelstrata.storage import keyed
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.lakehouse import Lakehouse, Namespaces
from reelstrata.storage.scratch import (
    materialize,
    release_materialized,
    get_checkpoint_root,
)
from reelstrata.storage.tables import MissingTableError, Table
from tests.helpers import assert_same_rows, get_executed_plan, make_df, settings


def reopen_lakehouse(lake: Lakehouse) -> Lakehouse:
    """Reopen the lakehouse root under new namespaces to simulate a process with an empty catalog."""
    return Lakehouse.open(
        lake.spark,
        lake.root,
        Namespaces(*(f"{name}_later" for name in lake.namespaces)),
    )


def test_overwrite_replaces_rows_and_schema(spark, lake):
    table = lake.table("bronze", "t")
    table.overwrite(make_df(spark, "a int", [(1,), (2,)]))
    table.overwrite(make_df(spark, "b string", [("x",)]))
    assert_same_rows(spark.sql(f"SELECT b FROM {table.name}"), [("x",)])


def test_reopened_lakehouse_discovers_tables_and_partitions(spark, lake):
    lake.ratings.overwrite(
        make_df(spark, "a int, fileYear string", [(1, "2010"), (2, "2011")])
    )
    assert_same_rows(reopen_lakehouse(lake).ratings.read(), [(1, "2010"), (2, "2011")])


def with_failing_column(df):
    return df.withColumn("x", raise_error("stop").cast("int"))


def test_failed_first_write_does_not_create_table(spark, lake):
    table = lake.table("bronze", "t")
    with pytest.raises(SparkRuntimeException):
        table.overwrite(with_failing_column(spark.range(3)), run_id="monday")
    assert table.written_by() is None
    with pytest.raises(MissingTableError):
        table.read()


def test_failed_overwrite_keeps_previous_rows_readable_by_table_name(spark, lake):
    table = KeyedTable(lake.table("silver", "t"), key=("id",))
    for _ in range(2):
        table.overwrite(spark.range(2), run_id="monday")
        table.upsert(spark.range(5, 6))
        with pytest.raises(SparkRuntimeException):
            table.overwrite(with_failing_column(spark.range(3)), run_id="tuesday")
        assert table.written_by() == "monday"
        for df in (spark.table(table.name), table.read()):
            assert_same_rows(df, [(0,), (1,), (5,)])


def test_read_detects_file_format(spark, lake):
    rows = [
        (2**63 - 1, "", None, "2010"),
        (None, 'a\r\n"ü"', None, "2011"),
        (0, None, None, "2011"),
    ]
    reopened_lake = reopen_lakehouse(lake)
    for file_format, suffix in (
        ("orc", "orc"),
        ("json", "json.gz"),
        ("parquet", "parquet"),
    ):
        table = replace(lake, file_format=file_format).ratings
        table.overwrite(
            make_df(spark, "a bigint, b string, c double, fileYear string", rows)
        )
        assert all(
            path.endswith(suffix) for path in spark.table(table.name).inputFiles()
        )
        assert_same_rows(spark.table(table.name), rows)
        assert_same_rows(reopened_lake.ratings.read(), rows)


def test_json_tables_are_compressed(spark, lake):
    table = replace(lake, file_format="json").table("bronze", "t", ("part",))
    df = spark.range(20_000).select("id", lit("a value of 20 bytes.").alias("text"))
    table.overwrite(df.withColumn("part", lit(0)))
    table.replace_partitions(df.withColumn("part", lit(1)))
    table.write_partition(2, df)
    assert table.read().count() == 60_000
    assert (
        sum(
            Path(path.removeprefix("file:")).stat().st_size
            for path in table.read().inputFiles()
        )
        < 60_000 * 5
    )


def test_session_compression_codec_overrides_default(spark, lake):
    table = lake.table("bronze", "t")
    for conf, suffix in (
        ({}, ".zstd.parquet"),
        ({"spark.sql.parquet.compression.codec": "gzip"}, ".gz.parquet"),
    ):
        with settings(spark, conf):
            table.overwrite(spark.range(3))
        assert {path.endswith(suffix) for path in table.read().inputFiles()} == {True}


def test_scratch_namespaces_are_dropped_at_exit(spark):
    with patch("atexit.register") as mock_register:
        lake = Lakehouse.scratch(spark)
    lake.movies.overwrite(spark.range(1))
    exit_handler, *args = mock_register.call_args.args
    exit_handler(*args)
    assert not any(map(spark.catalog.databaseExists, lake.namespaces))


def test_rejects_invalid_namespace_names(spark, tmp_path):
    with pytest.raises(ValueError, match="not a valid namespace"):
        Lakehouse.open(spark, str(tmp_path), Namespaces(bronze="a b"))


def test_existing_namespaces_are_reused_unless_owned_by_another_lakehouse(
    spark, tmp_path
):
    namespaces = Namespaces("by_hand", "shared_silver", "shared_gold")
    root = f"{tmp_path}/one lake"
    spark.sql(f"CREATE SCHEMA by_hand LOCATION '{tmp_path}/elsewhere'")
    Lakehouse.open(spark, root, namespaces).table("bronze", "t").overwrite(
        spark.range(1)
    )
    assert (
        Lakehouse.open(spark, root, namespaces).table("bronze", "t").read().count() == 1
    )
    with pytest.raises(ValueError, match="shared_silver belongs to"):
        Lakehouse.open(spark, f"{tmp_path}/another", namespaces)


def test_upsert_updates_inserts_and_deletes_by_key(spark, lake):
    table = KeyedTable(lake.table("silver", "t"), key=("k",))
    table.overwrite(
        make_df(
            spark,
            "k int, v string",
            [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")],
        )
    )
    table.upsert(
        make_df(spark, "k int, v string", [(1, "new"), (4, "added"), (None, None)])
    )
    table.upsert(
        make_df(
            spark,
            "k int, v string, deleted boolean",
            [(2, "", True), (4, "again", False), (9, "", True)],
        )
    )
    expected = [(1, "new"), (3, "d"), (4, "again"), (None, None)]
    assert_same_rows(spark.table(table.name), expected)
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.read(before=1, only=make_df(spark, "k int", [(2,), (4,)])),
        [(2, "c"), (4, "added")],
    )
    assert_same_rows(
        KeyedTable(reopen_lakehouse(lake).table("silver", "t"), key=("k",)).read(),
        expected,
    )
    table.compact()
    assert_same_rows(spark.table(table.name), expected)
    assert_same_rows(table.read(), expected)
    table.upsert(make_df(spark, "k int, v string", [(1, "forgotten")]))
    table.overwrite(make_df(spark, "k int, v string", [(1, "fresh")]))
    assert_same_rows(table.read(), [(1, "fresh")])


def test_stale_updates_are_ignored_after_compaction(spark, lake):
    table = KeyedTable(lake.table("silver", "t"), ("k",), ("at",))
    schema = "k int, v string, at int, deleted boolean"
    table.overwrite(make_df(spark, "k int, v string", [(1, "a"), (2, "b")]))
    table.upsert(make_df(spark, schema, [(1, "new", 5, False), (2, None, 5, True)]))
    table.compact()
    table.upsert(make_df(spark, schema, [(1, "old", 4, False), (2, "old", 4, False)]))
    assert_same_rows(table.read(), [(1, "new")])


@pytest.mark.parametrize("stopped_in", ["t_base", "t_revisions"])
def test_failed_compaction_does_not_lose_data(spark, lake, stopped_in):
    table = KeyedTable(lake.table("silver", "t"), ("k",), ("at",))
    schema = "k int, v string, at int"
    table.overwrite(make_df(spark, "k int, v string", [(1, "a"), (2, "b")]))
    table.upsert(make_df(spark, schema, [(1, "new", 5)]))
    overwrite = Table.overwrite

    def failing_overwrite(target: Table, df, *args, **kwargs):
        overwrite(
            target,
            with_failing_column(df) if target.name.endswith(f".{stopped_in}") else df,
            *args,
            **kwargs,
        )

    with patch.object(Table, "overwrite", failing_overwrite), pytest.raises(
        SparkRuntimeException
    ):
        table.compact()
    assert_same_rows(spark.table(table.name), [(1, "new"), (2, "b")])
    table.upsert(make_df(spark, schema, [(1, "old", 4), (3, "c", 4)]))
    assert_same_rows(table.read(), [(1, "new"), (2, "b"), (3, "c")])


def test_revision_count_is_bounded_and_latest_revision_can_be_replayed(spark, lake):
    table = KeyedTable(lake.table("silver", "t"), ("k",))
    schema = "k int, v int, deleted boolean"
    table.overwrite(make_df(spark, "k int, v int", [(-1, 0), (-2, 0)]))
    table.upsert(make_df(spark, schema, [(-1, 0, True)]), revision=0)
    with patch.object(keyed, "MOST_REVISIONS", 3):
        for batch_id in range(1, 10):
            for value in (-1, batch_id):
                table.upsert(
                    make_df(spark, schema, [(batch_id % 2, value, False)]),
                    revision=batch_id,
                )
            assert len(table.revision_numbers()) <= 3
    assert_same_rows(spark.table(table.name), [(-2, 0), (0, 8), (1, 9)])
    assert_same_rows(table.read(before=9), [(-2, 0), (0, 8), (1, 7)])


def test_release_accepts_only_dataframes_returned_by_materialize(spark):
    materialized_df = materialize(spark.range(5))
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(str(folder)))
    release_materialized(materialized_df)
    assert not folder.exists()


def test_read_after_small_upsert_does_not_shuffle_base_table(spark, lake):
    table = KeyedTable(lake.table("silver", "t"), key=("id",))
    table.overwrite(spark.range(100))
    table.upsert(spark.range(3))
    assert "hashpartitioning(coalesce(id" not in get_executed_plan(table.read())


def test_materialize_writes_under_checkpoint_root(spark):
    checkpoint_root = Path(get_checkpoint_root(spark).removeprefix("file:"))
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        Path(path.removeprefix("file:")).is_relative_to(checkpoint_root)
        for path in files
    )


def test_cluster_requires_checkpoint_dir():
    def mock_cluster_session(conf: dict[str, str]) -> Mock:
        return Mock(
            conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
        )

    assert (
        get_checkpoint_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_cluster_session({}))
