"""Pre-ingestion checks for landing files.

Each check takes a file listing, headers or records, which `sources` reads from a directory or an archive table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from reelstrata.functions import csv_text
from reelstrata.functions.names import bare_name, camel_cased
from reelstrata.functions.numbers import infer_narrowest_type
from reelstrata.functions.text import file_year
from reelstrata.sources.datasets import dataset_name_from_path
from reelstrata.sources.headers import get_most_common_headers
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.scratch import materialize
from reelstrata.storage.tables import Table


def build_csv_inventory(listing: DataFrame) -> DataFrame:
    """Return the listed files ending in `.csv` (case-insensitive), each with its target dataset, if any."""
    path = col("path")
    return listing.filter(lower(path).endswith(".csv")).select(
        path,
        dataset_name_from_path(path).alias("dataset"),
        file_year(path).alias("fileYear"),
        "sizeBytes",
    )


def map_header_names(headers: DataFrame) -> DataFrame:
    """Map each dataset's raw header names to camelCase and flag names that would collide within any one file."""
    variants = (
        headers.groupBy("dataset", "header")
        .count()
        .withColumn("camelNames", transform("header", camel_cased))
    )
    names = variants.select(
        "*",
        inline(array_distinct(arrays_zip("header", "camelNames"))).alias(
            "rawName", "camelName"
        ),
    )
    has_collision = (
        size("camelNames") - size(array_remove("camelNames", col("camelName"))) > 1
    )
    return (
        names.filter(col("rawName") != "")
        .groupBy("dataset", "rawName", "camelName")
        .agg(F.sum("count").alias("fileCount"), bool_or(has_collision).alias("clashes"))
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Classify schema drift by comparing each file's header with its dataset's most common header.

    Loading by position is safe for 'respelled' files, but misaligns the columns of 'reordered' or 'changed' files.
    """
    actual_names = transform("header", bare_name)
    expected_names = transform("usual", bare_name)
    status = (
        when(isnull("header"), "empty")
        .when(col("header") == col("usual"), "same")
        .when(actual_names == expected_names, "respelled")
        .when(sort_array(actual_names) == sort_array(expected_names), "reordered")
        .otherwise("changed")
    )
    materialized_headers = materialize(headers)
    # Safe to broadcast: there is one most common header per dataset, five rows in total.
    return materialized_headers.join(
        broadcast(get_most_common_headers(materialized_headers)), "dataset", "left"
    ).select(
        "path",
        "dataset",
        coalesce(array_size("header"), lit(0)).alias("fieldCount"),
        status.alias("status"),
    )


def infer_field_types(records: DataFrame) -> DataFrame:
    """For each dataset and field position, infer the narrowest type that fits all non-empty values and count them."""
    header_fields = F.slice(csv_text.fields(col("record")), 1, col("expectedFields"))
    fields = records.select(
        "dataset", "recordNumber", posexplode(header_fields).alias("index", "field")
    )
    # Keep the header record with null values so that positions with no data still appear in the output.
    values = fields.withColumn(
        "value", when(col("recordNumber") > 0, _field_text_or_null(col("field")))
    )
    return values.groupBy("dataset", (col("index") + 1).alias("position")).agg(
        infer_narrowest_type(col("value")).alias("inferredType"),
        count("value").alias("valueCount"),
    )


def find_ragged_records(records: DataFrame) -> DataFrame:
    """Return the records whose field count differs from their file's header, with the raw text in `record`."""
    fields = csv_text.fields(col("record"))
    return records.filter(size(fields) != col("expectedFields")).select(
        "path",
        "recordNumber",
        "dataset",
        "expectedFields",
        size(fields).alias("foundFields"),
        _field_text_or_null(get(fields, 0)).alias("firstField"),
        "record",
    )


def get_ragged_records_table(lake: Lakehouse) -> Table:
    """Return the quarantine table for the output of `find_ragged_records`."""
    return lake.table("bronze", "quarantined_records")


def quarantine_ragged_records(lake: Lakehouse, records: DataFrame) -> Table:
    """Overwrite the quarantine table with the ragged records found in `records` and return the table."""
    table = get_ragged_records_table(lake)
    table.overwrite(find_ragged_records(records))
    return table


def _field_text_or_null(field: Column) -> Column:
    """Return the field's unquoted text, or null if it is empty."""
    return when(~field.isin("", '""'), csv_text.unquoted(field))
