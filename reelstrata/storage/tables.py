"""External catalog tables at fixed locations."""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from reelstrata.storage import files

_ALTERNATING_FOLDERS = ("even", "odd")
# By default Spark compresses Parquet lightly and leaves text formats uncompressed. Other formats keep their defaults.
_CODECS = {"parquet": "zstd", "json": "gzip", "csv": "gzip", "xml": "gzip"}


class MissingTableError(LookupError):
    """Raised when a job requires a table that no upstream job has committed."""


@dataclass(frozen=True)
class Table:
    """An external table in the session's catalog.

    Overwrites alternate between two directories, and the catalog entry is swapped only after the write completes. A
    failed overwrite therefore leaves the previous version readable, and a table can be overwritten from its own data.

    Each commit writes a small manifest next to the data. It lets a later process re-register the table if the catalog
    is not persistent, and lets a restarted run detect which tables it has already written.
    """

    spark: SparkSession
    name: str
    location: str
    # Any format the session can write. Takes effect on the next overwrite; readers do not need to specify it.
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self.notes())

    def notes(self) -> dict:
        """Return the latest committed manifest, or an empty dict if there is none."""
        paths = (
            f"{self.location}/{folder}/_manifest.json"
            for folder in _ALTERNATING_FOLDERS
        )
        manifests = (
            json.loads(files.read_text(self.spark, path))
            for path in paths
            if files.exists(self.spark, path)
        )
        return max(manifests, key=lambda manifest: manifest["version"], default={})

    def written_by(self) -> str | None:
        """Return the run ID of the last overwrite, if one was recorded."""
        return self.notes().get("runId")

    def stamp(self) -> str:
        """Return a token that changes on every `overwrite` and `replace_partitions`."""
        return files.read_text(self.spark, f"{self.folder}/_stamp")

    @property
    def folder(self) -> str:
        """The data directory of the current version."""
        return self._folder(self._stored()["version"])

    @property
    def schema(self) -> StructType:
        """The table schema, with columns in the order they were written."""
        return StructType.fromJson(self._stored()["schema"]).toNullable()

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows appended by a stream since the last read."""
        self.register()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partition_values(self) -> list[str]:
        """List the values of the table's single partition column from the catalog."""
        if not self.exists():
            return []
        self.register()
        return [
            row.partition.partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def create_if_absent(self, schema: StructType, **metadata: object) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._finish(0, schema, metadata)
        self.register()

    def overwrite(
        self, rows: DataFrame, run_id: str | None = None, **metadata: object
    ) -> None:
        """Overwrite the entire table, including its schema and file format."""
        version = self.notes().get("version", -1) + 1
        staging_table = f"{self.name}_draft"
        if version:
            # If the last run stopped just before the rename, the catalog still points to the directory reused here.
            self.register()
        self._writer(rows, self.file_format, "static").option(
            "path", self._folder(version)
        ).saveAsTable(staging_table)
        self._finish(version, rows.schema, {**metadata, "runId": run_id})
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")

    def replace_partitions(
        self, rows: DataFrame, partitions_to_truncate: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate `partitions_to_truncate`. Others are untouched."""
        (partition_column,) = self.partition_by
        self.create_if_absent(rows.schema)
        folder = self.folder
        file_format = self._stored()["format"]
        self._restamp(folder)
        for value in partitions_to_truncate:
            empty_df = rows.drop(partition_column).limit(0)
            self._file_writer(empty_df, file_format).save(
                f"{folder}/{partition_column}={value}"
            )
        self._writer(rows, file_format, "dynamic").save(folder)
        self.spark.catalog.recoverPartitions(self.name)
        self._restamp(folder)

    def write_partition(self, value: int, rows: DataFrame) -> None:
        """Overwrite one partition with `rows`. The table must be partitioned by a single integer column."""
        (partition_column,) = self.partition_by
        self.create_if_absent(
            StructType([*rows.schema, StructField(partition_column, IntegerType())])
        )
        self._file_writer(rows, self._stored()["format"]).save(
            f"{self.folder}/{partition_column}={value:d}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({partition_column} = {value:d})"
        )

    def register(self) -> None:
        """Ensure the catalog entry points to the current data directory."""
        manifest = self._stored()
        folder = self._folder(manifest["version"])
        if self.spark.catalog.tableExists(self.name):
            table_info = dict(
                row[:2]
                for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
            )
            if table_info["Location"].rpartition("/")[2] == folder.rpartition("/")[2]:
                return
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        definition = (
            f"({self.schema.toDDL()}) USING {manifest['format']} {partition_clause}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} {definition} LOCATION :path",
            args={"path": folder},
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def _file_writer(self, rows: DataFrame, file_format: str) -> DataFrameWriter:
        """Build a writer with compression. A session-level codec for the format takes precedence."""
        writer = rows.write.format(file_format).mode("overwrite")
        format_name = file_format.lower()
        if format_name not in _CODECS or self.spark.conf.get(
            f"spark.sql.{format_name}.compression.codec", None
        ):
            return writer
        return writer.option("compression", _CODECS[format_name])

    def _writer(
        self, rows: DataFrame, file_format: str, overwrite_mode: str
    ) -> DataFrameWriter:
        writer = self._file_writer(rows, file_format).option(
            "partitionOverwriteMode", overwrite_mode
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _folder(self, version: int) -> str:
        return f"{self.location}/{_ALTERNATING_FOLDERS[version % 2]}"

    def _stored(self) -> dict:
        if manifest := self.notes():
            return manifest
        raise MissingTableError(f"{self.name} has not been written to {self.location}")

    def _restamp(self, folder: str) -> None:
        files.write_file(self.spark, f"{folder}/_stamp", uuid.uuid4().hex.encode())

    def _finish(self, version: int, schema: StructType, metadata: dict) -> None:
        manifest = {
            **metadata,
            "version": version,
            "format": self.file_format,
            "schema": schema.jsonValue(),
        }
        self._restamp(self._folder(version))
        files.create_file(
            self.spark,
            f"{self._folder(version)}/_manifest.json",
            json.dumps(manifest).encode(),
        )
