"""Operators that rename, trim, cast and coalesce columns. Each is a single projection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, posexplode, trim

from reelstrata.functions.names import to_camel_case
from reelstrata.functions.numbers import (
    decimal_number,
    finite_or_null,
    infer_lossless_type,
    whole_part,
)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `ValueError` if any of the given columns is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; there are {df.columns}")


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike Spark, fail fast on a missing column or a case-insensitive name collision."""
    require_columns(df, list(mapping))
    new_names = [mapping.get(old, old) for old in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names, strict=True):
        if new.lower() in seen:
            raise ValueError(
                f"columns {seen[new.lower()]!r} and {old!r} would both be called {new!r}"
            )
        seen[new.lower()] = old
    return df.toDF(*new_names)


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to camelCase."""
    return rename_columns(df, {name: to_camel_case(name) for name in df.columns})


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces, but not tabs or line breaks, from every string column."""
    return df.withColumns({name: trim(column(name)) for name in get_string_columns(df)})


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Integer casts truncate; invalid, infinite or overflowing values become null."""
    require_columns(df, list(dtypes))
    string_cols = get_string_columns(df)

    def cast_column(name: str, dtype: str) -> Column:
        value = column(name)
        if dtype == "double":
            return (
                decimal_number(value)
                if name in string_cols
                else finite_or_null(value.cast(dtype))
            )
        if dtype in ("int", "bigint") and name in string_cols:
            return whole_part(value, dtype)
        return value.try_cast(dtype)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in dtypes.items()}
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given string columns to their narrowest lossless types. Inference requires an extra scan of the data."""
    values = df.select(posexplode(array(*map(column, columns))).alias("index", "value"))
    inferred_types = (
        values.groupBy("index").agg(infer_lossless_type(col("value"))).collect()
    )
    return df.withColumns(
        {
            columns[index]: column(columns[index]).cast(dtype)
            for index, dtype in inferred_types
        }
    )


def coalesce_columns(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Overwrite each column with the non-null values of its override column, then drop the override columns."""
    coalesced = {
        name: coalesce(column(override), column(name))
        for name, override in overrides.items()
    }
    return df.withColumns(coalesced).drop(*overrides.values())
