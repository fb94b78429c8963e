"""Read dataset files from a landing folder.

Paths are relative to the landing root, so the root's own name is never mistaken for a dataset or a year.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from reelstrata.functions.text import file_year
from reelstrata.operators.joins import lookup
from reelstrata.sources.csv_files import (
    CsvDialect,
    read_file_headers,
    read_file_records,
)
from reelstrata.sources.datasets import Dataset, filter_dataset_files
from reelstrata.sources.listing import list_files
from reelstrata.storage.scratch import materialize

# Files up to this size are read by a single task; larger files are split into blocks of this size.
SPLIT_THRESHOLD_BYTES = 16 * 2**20
# Columns that identify a record's source. Record numbers start at 1 after the header.
LINEAGE_COLUMNS = ("path", "recordNumber")


@dataclass(frozen=True)
class LandedFiles:
    """A set of dataset files under `root`. `listing` has the `list_files` columns plus `dataset`."""

    root: str
    listing: DataFrame
    split_above: int = SPLIT_THRESHOLD_BYTES

    @classmethod
    def find(
        cls, spark: SparkSession, root: str, split_above: int = SPLIT_THRESHOLD_BYTES
    ) -> "LandedFiles":
        """List the folder once and materialize the result for subsequent loads and checks."""
        return cls(
            root,
            materialize(filter_dataset_files(list_files(spark, root))),
            split_above,
        )

    def of(self, dataset: Dataset) -> "LandedFiles":
        """Return only the files of the given dataset."""
        return replace(
            self, listing=self.listing.filter(col("dataset") == dataset.name)
        )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's fields by position as strings, with `LINEAGE_COLUMNS` and, if yearly, `fileYear`."""
        records_df = read_file_records(
            self.root, self.of(dataset).listing, dataset.dialect, self.split_above
        )
        fields = dataset.dialect.fields(col("record"), dataset.columns)
        year_columns = [file_year("path").alias("fileYear")] if dataset.yearly else []
        return (
            records_df.filter("recordNumber > 0")
            .withColumn("record", fields)
            .select("record.*", *year_columns, *LINEAGE_COLUMNS)
        )

    def headers(self, dialect: CsvDialect = CsvDialect.MULTI_LINE) -> DataFrame:
        """Return each file's `path`, `dataset` and `header`. The header is null for a file without records."""
        return read_file_headers(self.root, self.listing, dialect).select(
            "path", "dataset", "header"
        )

    def records(self) -> DataFrame:
        """Return every raw `record`, including headers, with `LINEAGE_COLUMNS` and `dataset`.

        `expectedFields` is the number of fields in the file's header.
        """
        field_counts_df = self.headers().select(
            "path", "dataset", array_size("header").alias("expectedFields")
        )
        return lookup(
            read_file_records(
                self.root, self.listing, CsvDialect.MULTI_LINE, self.split_above
            ),
            field_counts_df,
            ["path"],
        )

    def has_records(self, dataset: Dataset) -> bool:
        """Return whether the dataset has any records. Files over `SPLIT_THRESHOLD_BYTES` are assumed to have some."""
        large_files_df = self.of(dataset).listing.filter(
            col("sizeBytes") > SPLIT_THRESHOLD_BYTES
        )
        return not (large_files_df.isEmpty() and self.read(dataset).isEmpty())

    def file_years(self) -> list[str]:
        """Return the distinct file years, including those of files without records."""
        return [
            year
            for (year,) in self.listing.select(file_year("path")).distinct().collect()
            if year
        ]
