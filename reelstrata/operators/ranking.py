"""Top-N rows per key.

Spark optimizes a filter on a row number into a per-key limit that runs both before and after the shuffle, so each task
shuffles at most `n` rows per key, however skewed the key is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def desc_nulls_last_keys(*cols: str) -> list[Column]:
    """Return descending sort keys with nulls last."""
    return [desc_nulls_last(name) for name in cols]


def lowest(*cols: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(name) for name in cols]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. `order_by` must break all ties that matter, or the result is nondeterministic."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
