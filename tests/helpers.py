"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelstrata.plain_sql import load_plain_sql
from reelstrata.sources.exports import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(fields.names) for record in records)
    return pa.Table.from_pylist(records, fields)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def change(sequence_number: int, **overrides: object) -> dict:
    """Build a raw catalogue change record. A higher sequence number gives a later event time."""
    timestamp = datetime(2026, 1, 1) + timedelta(hours=sequence_number)
    return {
        "change_id": sequence_number,
        "changed_at": timestamp,
        "received_at": timestamp,
        "deleted": False,
        **overrides,
    }


def write_exports(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every export to `folder` as Parquet. Omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(root: Path, contents: Mapping[str, str]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content.encode())
    return str(root)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with each export registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""

    def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [
                f"{x + 0.0:.6g}" if isinstance(x, float) else repr(x) for x in row
            ],
        )

    def values_match(a: object, b: object) -> bool:
        return (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_reference_sql(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that `result` has the same columns, types and rows as the named reference SQL query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_plain_sql(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, types, strict=True)
        ), f"{result.dtypes} are not {types}"
        assert_same_rows(result, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by the session's tasks."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
