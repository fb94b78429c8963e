"""Joins that stay parallel when the join keys are heavily skewed."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelstrata.session import get_parallelism

PAIRS_PER_TILE = 2_000_000
# Five small values are broadcast per tiled key, so this caps the broadcast at a few megabytes.
_MAX_TILED_KEYS = 50_000
_NULL_KEY_BANDS = 2**20
_KEY_HASH_COLUMNS = ["_keyHigh", "_keyLow"]


def filter_not_null(rows: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of `cols`, using a predicate that can be pushed down to the scan."""
    return rows.filter(_all_not_null(cols))


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition across many tasks, for work that is far more expensive than the input size suggests.

    Adaptive query execution (AQE) goes by data size, so it would otherwise coalesce these rows into a few partitions.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *partition_cols)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, to a lookup `table` with few rows per key.

    Spark broadcasts the table if its measured size is small. Otherwise AQE splits the skewed partitions of `rows`, but
    only if each side comes directly from a shuffle whose partitioning no other operator shares. A plain join to an
    aggregate on the same key breaks that condition; null-safe equality gives the join its own partitioning keys.
    Another lookup on the same key would share those, so neither side may come directly from one.
    """
    aliases = {name: f"_table_{name}" for name in on}
    lookup_df = (
        table if nulls_match else filter_not_null(table, *on)
    ).withColumnsRenamed(aliases)
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(lookup_df, join_condition, how).drop(*aliases.values())


def semi_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key appears in `other`."""
    return lookup(
        rows, other.select(*on).distinct(), on, "left_semi", nulls_match=nulls_match
    )


def anti_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose join key does not appear in `other`."""
    return lookup(
        rows, other.select(*on).distinct(), on, "left_anti", nulls_match=nulls_match
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Perform an inner, left or full join on keys that may be skewed on both sides. Each side is read twice.

    A hot key can have little input yet produce too many pairs for one task, which AQE cannot detect. Its rows are
    therefore salted into bands on each side, and every pair of bands (a tile) is joined separately. The result matches
    a plain join regardless of which keys are tiled. The join keys must have the same types on both sides.
    """
    grids = broadcast(_plan_tile_grids(left, right, on, pairs_per_tile))
    salted_keys = [*on, "_leftBand", "_rightBand"]

    def add_salt(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        side_bands = when(
            _all_not_null(on), coalesce(f"_{side}Bands", lit(1))
        ).otherwise(_NULL_KEY_BANDS)
        other_bands = coalesce(f"_{other_side}Bands", lit(1))
        with_grid = _with_key_hash(rows, on).join(grids, _KEY_HASH_COLUMNS, "left")
        replicated = with_grid.select(
            *rows.columns,
            pmod(F.hash(*rows.columns), side_bands).alias(f"_{side}Band"),
            explode(sequence(lit(0), other_bands - 1)).alias(f"_{other_side}Band"),
            col("_hasPairs").alias(f"_{side}HasPairs"),
        )
        return spread(replicated, *salted_keys)

    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it could wrongly broadcast a side.
    joined = (
        add_salt(left, "left", "right")
        .hint("merge")
        .join(add_salt(right, "right", "left"), salted_keys, how)
    )
    if how != "inner":
        # Drop rows that are unmatched in their own tile but have matches in other tiles.
        joined = joined.filter(col("_leftHasPairs").eqNullSafe(col("_rightHasPairs")))
    return joined.drop("_leftBand", "_rightBand", "_leftHasPairs", "_rightHasPairs")


def _plan_tile_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str], pairs_per_tile: int
) -> DataFrame:
    """For the keys with the largest join output, choose band counts per side that make the tiles roughly square."""

    def tag_keys(rows: DataFrame, is_left: bool) -> DataFrame:
        return _with_key_hash(rows, on).select(
            *_KEY_HASH_COLUMNS, when(_all_not_null(on), is_left).alias("left")
        )

    key_counts = (
        tag_keys(left, True)
        .union(tag_keys(right, False))
        .groupBy(*_KEY_HASH_COLUMNS)
        .agg(count_if("left").alias("lefts"), count_if(~col("left")).alias("rights"))
    )
    # Sorting a row costs as much as emitting many pairs, so even an empty side counts as a fraction of a tile's edge.
    tile_edge = math.sqrt(pairs_per_tile)
    left_count, right_count = (
        greatest(name, lit(max(tile_edge / 16, 1))) for name in ("lefts", "rights")
    )
    num_tiles = left_count / pairs_per_tile * right_count
    hot_keys = (
        key_counts.filter(num_tiles > 1)
        .orderBy(num_tiles.desc(), *_KEY_HASH_COLUMNS)
        .limit(_MAX_TILED_KEYS)
    )
    left_bands = ceil(least(left_count / tile_edge, num_tiles))
    return hot_keys.select(
        *_KEY_HASH_COLUMNS,
        left_bands.cast("int").alias("_leftBands"),
        ceil(num_tiles / left_bands).cast("int").alias("_rightBands"),
        when(least("lefts", "rights") > 0, True).alias("_hasPairs"),
    )


def _with_key_hash(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add a 128-bit hash that represents a join key of any length."""
    return rows.withColumns(
        {name: xxhash64(lit(name), *on) for name in _KEY_HASH_COLUMNS}
    )


def _all_not_null(cols: Sequence[str]) -> Column:
    return reduce(and_, (isnotnull(name) for name in cols))
