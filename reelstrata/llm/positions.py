"""Exact row positions within groups that are too large to sort in a single task.

Each row has a `cell`: its group and a range bucket covering a small part of that group's sort order. Cell sizes are
computed first, and their prefix sums give each cell's starting offset. Rows are then sorted only within their cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64


def cell(group: Column, bucket: Column) -> Column:
    """Build a row's `cell` key from its group and range bucket. Null is a valid group."""
    return struct(group.alias("group"), bucket.alias("stretch")).alias("cell")


def hash_range_bucket(key: Column, min_buckets: int) -> Column:
    """Bucket a 64-bit hash by its leading bits into at least `min_buckets` equal-width, ordered ranges."""
    return shiftright(key, 64 - max(min_buckets - 1, 1).bit_length())


def row_hash(df: DataFrame) -> Column:
    """Hash all columns for use as a tie-breaker. Spark can hash maps and variants only after a cast to string."""
    row = struct("*")
    schema = df.schema.simpleString()
    return xxhash64(
        row.cast("string") if "map<" in schema or "variant" in schema else row
    )


def compute_cell_sizes(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each cell's `size` (row count or sum of `weight`), offset in its group (`before`) and group `total`."""
    cell_sizes = df.groupBy("cell").agg(F.sum(_weight_column(weight)).alias("size"))
    group_window = Window.partitionBy("cell.group").orderBy("cell.stretch")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("size").over(group_window) - col("size")
    return cell_sizes.select(
        "*", offset.alias("before"), F.sum("size").over(unbounded_window).alias("total")
    )


def with_position(
    df: DataFrame, cell_sizes: DataFrame, *order_by: str, weight: str | None = None
) -> DataFrame:
    """Add `position`, the count or summed `weight` of the preceding rows in the group, and the group's `total`."""
    window = (
        Window.partitionBy("cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (
        col("before")
        + F.sum(_weight_column(weight)).over(window)
        - _weight_column(weight)
    )
    return (
        df.join(cell_sizes.drop("size"), "cell", "left")
        .withColumn("position", position)
        .drop("before")
    )


def _weight_column(name: str | None) -> Column:
    return col(name) if name else lit(1)
