"""Distributed file listing and byte-range reads on the executors.

Spark's file sources skip empty files and folders starting with `_` or `.`, and do not accept a DataFrame of paths.
The functions that run on executors do not depend on this package, so it need not be installed there.
"""

import io
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, substr

from reelstrata.operators.joins import spread
from reelstrata.storage import files

# Folders down to this depth (provider, `Data`, year) are distributed across tasks, which list the rest recursively.
_PARALLEL_LISTING_DEPTH = 3
_ENTRY_SCHEMA = "path string, isFolder boolean, sizeBytes bigint, modifiedNanos bigint"
_BATCH_BYTES = 4 * 2**20


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under `root`, with their relative `path`, `sizeBytes` and `modifiedNanos`."""
    file_system, base_path = files.resolve_arrow_location(spark, root)

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["sizeBytes"].is_valid())
                for folder in batch.filter(batch["isFolder"])["path"].to_pylist():
                    entries = file_system.get_file_info(
                        fs.FileSelector(folder, recursive=recursive)
                    )
                    columns = [
                        [entry.path for entry in entries],
                        [entry.type == fs.FileType.Directory for entry in entries],
                        [entry.size for entry in entries],
                        [entry.mtime_ns for entry in entries],
                    ]
                    yield pa.record_batch(columns, batch.schema)

        return entries_df.mapInArrow(list_entries, _ENTRY_SCHEMA)

    null_bigint = lit(None).cast("bigint")
    entries_df = spark.range(1, numPartitions=1).select(
        lit(base_path), lit(True), null_bigint, null_bigint
    )
    entries_df = entries_df.toDF("path", "isFolder", "sizeBytes", "modifiedNanos")
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries_df = spread(expand_folders(entries_df, recursive=False), "path")
    files_df = expand_folders(entries_df, recursive=True).filter(isnotnull("sizeBytes"))
    return files_df.withColumn("path", substr("path", lit(len(base_path) + 2))).drop(
        "isFolder"
    )


def with_lines(ranges_df: DataFrame, root: str) -> DataFrame:
    """Add a binary `lines` column with the lines of each `path` that start in the byte range [`begin`, `end`).

    `begin` is advanced to the first such line. A byte order mark is stripped, and a missing final newline is added.
    """
    file_system, base_path = files.resolve_arrow_location(ranges_df.sparkSession, root)

    def read_range(row: dict) -> dict:
        with io.BufferedReader(
            file_system.open_input_file(f"{base_path}/{row['path']}")
        ) as file:
            if row["begin"]:
                file.seek(row["begin"] - 1)
                file.readline(row["end"] - file.tell())
            lines = file.read(max(row["end"] - file.tell(), 0))
            if lines and not lines.endswith(b"\n"):
                lines += file.readline()
            start_offset = file.tell() - len(lines)
        lines = lines if start_offset else lines.removeprefix(BOM_UTF8)
        return {
            **row,
            "begin": start_offset,
            "lines": lines + b"\n" if lines and not lines.endswith(b"\n") else lines,
        }

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = batch.schema.append(pa.field("lines", pa.binary()))
            buffered_rows = []
            buffered_bytes = 0
            for row in map(read_range, batch.to_pylist()):
                buffered_rows.append(row)
                if (
                    buffered_bytes := buffered_bytes + len(row["lines"])
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                    buffered_rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)

    repartitioned_df = spread(ranges_df, "path", "begin").sortWithinPartitions(
        "path", "begin"
    )
    return repartitioned_df.mapInArrow(
        read_ranges, ranges_df.schema.toNullable().add("lines", "binary")
    )
