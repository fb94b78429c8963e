"""Resolve columns by header name to handle schema drift: reordered, dropped or added columns."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    size,
    transform,
)

from reelstrata.functions.names import bare_name, to_camel_case
from reelstrata.operators.joins import lookup, filter_not_null
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys, lowest
from reelstrata.sources.datasets import Dataset
from reelstrata.sources.landing import LINEAGE_COLUMNS, LandedFiles

# More distinct labels than this indicates that data rows of headerless files are being read as headers.
MAX_HEADER_LABELS = 5000
# Column names added by downstream steps.
_RESERVED_COLUMNS = (
    *LINEAGE_COLUMNS,
    "fileYear",
    "deleted",
    "revision",
    "changedAt",
    "changeId",
)


def get_most_common_headers(headers_df: DataFrame) -> DataFrame:
    """Return each dataset's most frequent header as `usual` (at most five rows), breaking ties by lowest path."""
    variants_df = (
        filter_not_null(headers_df, "header")
        .groupBy("dataset", col("header").alias("usual"))
        .agg(count("*").alias("files"), F.min("path").alias("firstPath"))
    )
    return first_per_key(
        variants_df, ["dataset"], desc_nulls_last_keys("files") + lowest("firstPath")
    ).select("dataset", "usual")


def extract_header_labels(headers_df: DataFrame) -> DataFrame:
    """Return one original `spelling` and the `fileCount` for each `dataset` and `label`.

    A label is a header name normalized to ignore case, spaces and punctuation. Names with no letter or digit are skipped.
    """
    names_df = headers_df.select("dataset", "path", explode("header").alias("spelling"))
    labels_df = names_df.withColumn("label", bare_name(col("spelling"))).filter(
        col("label") != ""
    )
    return labels_df.groupBy("dataset", "label").agg(
        F.min("spelling").alias("spelling"), count_distinct("path").alias("fileCount")
    )


def map_labels_to_columns(headers_df: DataFrame, dataset: Dataset) -> dict[str, str]:
    """Map labels to column names: the dataset's declared columns, then any extra columns found in its files.

    Underscores are appended to an extra column's name until it no longer collides with an existing or downstream name.
    """
    label_rows = (
        extract_header_labels(headers_df.filter(col("dataset") == dataset.name))
        .orderBy("label")
        .take(MAX_HEADER_LABELS + 1)
    )
    if len(label_rows) > MAX_HEADER_LABELS:
        raise ValueError(
            f"the headers of the {dataset.name} files name more than {MAX_HEADER_LABELS} columns"
        )
    label_to_column = {name.lower(): name for name in dataset.columns}
    used_names = {
        name.lower()
        for name in (*dataset.columns, *dataset.later_columns, *_RESERVED_COLUMNS)
    }
    for row in (row for row in label_rows if row.label not in label_to_column):
        name = to_camel_case(row.spelling)
        while name.lower() in used_names:
            name += "_"
        label_to_column[row.label] = name
        used_names.add(name.lower())
    return label_to_column


def read_by_name(landed_files: LandedFiles, dataset: Dataset) -> DataFrame:
    """Read like `LandedFiles.read`, but resolve fields by each file's header using `map_labels_to_columns`.

    Columns missing from a file are null. If a header has duplicate labels, the first occurrence is used.
    """
    headers_df = filter_not_null(
        landed_files.of(dataset).headers(dataset.dialect), "header"
    )
    label_to_column = map_labels_to_columns(headers_df, dataset)
    max_field_count = headers_df.agg(F.max(size("header"))).first()[0] or 1
    positional_dataset = replace(
        dataset, header=tuple(f"field{index}" for index in range(max_field_count))
    )

    labels_df = headers_df.select(
        "path", transform("header", bare_name).alias("labels")
    )
    field_indices = transform(
        lit(list(label_to_column)),
        lambda label: array_position("labels", label).cast("int") - 1,
    )
    joined_df = lookup(
        landed_files.read(positional_dataset),
        labels_df.select("path", field_indices.alias("at")),
        ["path"],
        "inner",
    )
    data_columns = (
        get("fields", col("at")[index]).alias(name)
        for index, name in enumerate(label_to_column.values())
    )
    year_columns = ["fileYear"] if dataset.yearly else []
    return joined_df.withColumn("fields", array(*positional_dataset.columns)).select(
        *data_columns, *year_columns, *LINEAGE_COLUMNS
    )
