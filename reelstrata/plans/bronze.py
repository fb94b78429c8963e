"""Bronze layer: all ingested records, unfiltered, with camelCase column names and the source file's year."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, trim

from reelstrata.functions.numbers import decimal_number, integer
from reelstrata.functions.text import file_year
from reelstrata.operators.columns import camel_case_columns, infer_types
from reelstrata.plans.steps import Step, run_steps
from reelstrata.sources.datasets import DATASETS, Dataset
from reelstrata.sources.headers import read_by_name
from reelstrata.sources.landing import (
    LINEAGE_COLUMNS,
    SPLIT_THRESHOLD_BYTES,
    LandedFiles,
)
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.scratch import materialize


class LandingConfig(NamedTuple):
    """A landing directory and its ingestion options."""

    root: str
    # Whether to read every column in each file's header by name, as strings, rather than by position.
    by_name: bool = False
    # Whether to infer the narrowest lossless type for each column instead of using the declared types.
    infer_types: bool = False
    # File size in bytes above which a file is split across tasks.
    split_above: int = SPLIT_THRESHOLD_BYTES
    # Whether to keep the lineage columns: the source file path and the record number within that file.
    keep_origin: bool = False

    def find_files(self, spark: SparkSession) -> LandedFiles:
        """List the files currently in the landing directory."""
        return LandedFiles.find(spark, self.root, self.split_above)

    def rows(self, files: LandedFiles, dataset: Dataset) -> DataFrame:
        """Read a dataset's bronze rows from `files`."""
        df = read_by_name(files, dataset) if self.by_name else files.read(dataset)
        df = df if self.keep_origin else df.drop(*LINEAGE_COLUMNS)
        if self.infer_types:
            return infer_types(
                materialize(df), df.drop("fileYear", *LINEAGE_COLUMNS).columns
            )
        parsers = {"double": decimal_number, "bigint": integer}
        numeric_types = {} if self.by_name else dataset.numbers
        return df.withColumns(
            {name: parsers[dtype](trim(name)) for name, dtype in numeric_types.items()}
        )


def bronze_table(lake: Lakehouse, dataset: Dataset) -> KeyedTable:
    """Return a dataset's bronze table. If lineage columns are kept, records can be replaced per source file.

    No partitioning is needed: each source file's rows stay together, so `fileYear` filters skip data using statistics.
    """
    return KeyedTable(lake.table("bronze", dataset.table), key=("path",))


def from_export(export_df: DataFrame) -> DataFrame:
    """Convert already parsed records to bronze rows, replacing any `file_path` column with `fileYear`."""
    df = camel_case_columns(export_df)
    return (
        df.withColumn("fileYear", file_year("filePath")).drop("filePath")
        if "filePath" in df.columns
        else df
    )


def bronze_steps(
    lake: Lakehouse,
    landing: LandingConfig,
    datasets: Sequence[Dataset] = DATASETS,
    files: LandedFiles | None = None,
) -> list[Step]:
    """Build the steps that ingest `datasets`, listing the landing directory unless `files` is provided."""
    load = partial(landing.rows, files or landing.find_files(lake.spark))
    return [
        Step(bronze_table(lake, dataset), partial(load, dataset))
        for dataset in datasets
    ]


def run_bronze(
    lake: Lakehouse, landing: LandingConfig, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Overwrite the bronze tables from a landing directory."""
    run_steps(lake.spark, bronze_steps(lake, landing, datasets))


def bronze_inventory(lake: Lakehouse) -> DataFrame:
    """Count bronze rows per dataset and file year. The year is null for catalogue datasets."""

    def read_file_years(dataset: Dataset) -> DataFrame:
        year = col("fileYear") if dataset.yearly else lit(None).cast("string")
        return (
            bronze_table(lake, dataset)
            .read()
            .select(lit(dataset.name).alias("dataset"), year.alias("fileYear"))
        )

    df = reduce(DataFrame.union, map(read_file_years, DATASETS))
    return df.groupBy("dataset", "fileYear").agg(count("*").alias("rowCount"))
