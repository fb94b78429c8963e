"""Profile raw values and detect those that cleaning would fail to parse."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    to_json,
    trim,
    when,
)

from reelstrata.functions.names import to_camel_case
from reelstrata.functions.numbers import (
    decimal_number,
    scaled_count,
    whole_part,
    strip_unit_suffix,
)
from reelstrata.functions.text import link_id
from reelstrata.operators.columns import column, get_string_columns
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.tables import Table


def _decimal_parse_error(text: Column) -> Column:
    return when(decimal_number(text).isNull(), "not_a_number")


def _int_parse_error(text: Column) -> Column:
    return when(
        whole_part(text).isNull(), _decimal_parse_error(text).otherwise("overflow")
    )


def _count_parse_error(text: Column) -> Column:
    return when(
        scaled_count(text).isNull(),
        _decimal_parse_error(strip_unit_suffix(text)).otherwise("overflow"),
    )


def _link_parse_error(text: Column) -> Column:
    return when(link_id(text) == "", "no_id")


# Validators for the string columns that silver parses. Each returns the failure reason, or null for a valid value.
COLUMN_VALIDATORS: Mapping[str, Mapping[str, Callable[[Column], Column]]] = {
    "ratings_merged": {
        "year": _int_parse_error,
        "rating": _decimal_parse_error,
        "votes": _count_parse_error,
        "movie_link": _link_parse_error,
    },
    "catalog_titles": {
        "release_year": _int_parse_error,
        "runtime": _int_parse_error,
        "seasons": _int_parse_error,
    },
}


def find_unparseable_rows(source_table: str, df: DataFrame) -> DataFrame:
    """Return one row per non-empty value that silver cannot parse, with the reason and the source row as JSON.

    `df` must have camelCase column names, as in bronze.
    """

    def validate_column(name: str, validator: Callable[[Column], Column]) -> Column:
        text = trim(col(to_camel_case(name)).cast("string"))
        reason = when(text != "", validator(text))
        return struct(
            lit(name).alias("sourceColumn"),
            text.alias("rawValue"),
            reason.alias("reason"),
        )

    results = array(
        *(
            validate_column(name, validator)
            for name, validator in COLUMN_VALIDATORS[source_table].items()
        )
    )
    invalid_df = df.select("*", inline(results)).filter(isnotnull("reason"))
    source_row = to_json(struct(*df.columns)).alias("sourceRow")
    return invalid_df.select(
        lit(source_table).alias("sourceTable"),
        "sourceColumn",
        "rawValue",
        "reason",
        source_row,
    )


def get_unparseable_rows_table(lake: Lakehouse) -> Table:
    """Return the quarantine table for the output of `find_unparseable_rows`."""
    return lake.table("silver", "quarantined_rows")


def quarantine_unparseable_rows(
    lake: Lakehouse, sources: Mapping[str, DataFrame]
) -> Table:
    """Overwrite the quarantine table with the `find_unparseable_rows` output of all sources and return the table."""
    table = get_unparseable_rows_table(lake)
    table.overwrite(
        reduce(
            DataFrame.union,
            (find_unparseable_rows(name, df) for name, df in sources.items()),
        )
    )
    return table


def count_unparseable_values(quarantined: DataFrame) -> DataFrame:
    """Count the quarantined rows for each unparseable value."""
    return quarantined.groupBy("sourceTable", "sourceColumn", "rawValue", "reason").agg(
        count("*").alias("rowCount")
    )


def profile_string_columns(source_table: str, df: DataFrame) -> DataFrame:
    """Profile every string column in a single scan: null, blank, padded and exact distinct counts, and max length."""
    string_columns = get_string_columns(df)
    unpivoted = df.select(
        posexplode(array(*map(column, string_columns))).alias("index", "raw"),
        lit(1).alias("weight"),
    )
    # Add a zero-weight null for each column so that an empty table still produces one output row per column.
    placeholders = df.sparkSession.range(len(string_columns), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    value_stats = (
        unpivoted.union(placeholders)
        .groupBy("index", trim("raw").alias("value"))
        .agg(
            F.sum("weight").alias("rows"),
            count_if(col("raw") != trim("raw")).alias("padded"),
            F.max(length("raw")).alias("length"),
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    source_column = get(lit(string_columns), col("index")).alias("sourceColumn")
    return value_stats.groupBy(
        lit(source_table).alias("sourceTable"), source_column
    ).agg(
        F.sum("rows").alias("rowCount"),
        count_rows_where(isnull("value")).alias("nulls"),
        count_rows_where(col("value") == "").alias("blanks"),
        F.sum("padded").alias("padded"),
        count("value").alias("distinctValues"),
        F.max("length").alias("maxLength"),
    )
