"""Order-dependent operations per key, computed without sorting all of a key's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    col,
    explode,
    expr,
    floor,
    ifnull,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    nullif,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from reelstrata.functions.measures import epoch_seconds
from reelstrata.operators.joins import lookup
from reelstrata.operators.ranking import first_per_key
from reelstrata.storage.scratch import materialize

_SLICE_SECONDS = 60
_RADIX_BITS = 21
_MIN_TIMESTAMP = "0001-01-01 00:00:00"


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Add the key's next timestamp as column `name`, or null for its last row. Timestamps must be unique per key.

    This is a two-level `lead`. Each of a key's non-empty one-minute slices gets a sentinel row with the first timestamp
    of the next such slice, so only the rows within one minute are sorted together.
    """
    sliced = df.withColumn(
        "_slice", floor(epoch_seconds(col(time_col)) / _SLICE_SECONDS)
    )
    slice_starts = sliced.groupBy(*keys, "_slice").agg(F.min(time_col).alias(time_col))
    next_start = lead(time_col).over(Window.partitionBy(*keys).orderBy("_slice"))
    sentinels = slice_starts.withColumns({time_col: next_start, "_isEnd": lit(True)})
    window = Window.partitionBy(*keys, "_slice").orderBy(asc_nulls_last(time_col))
    with_next = sliced.unionByName(sentinels, allowMissingColumns=True).withColumn(
        name, lead(time_col).over(window)
    )
    return with_next.filter(isnull("_isEnd")).drop("_slice", "_isEnd")


def first_per_key_over_time(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `value_cols` of each key's first valid row by `order_by`, for each maximal period in which they are constant.

    A row is valid from `validFrom` until `validTo` (exclusive); null means unbounded. Its interval is decomposed into a
    few segment tree nodes over the key's time points. The first row is selected per node, and each time point then
    checks only the few nodes that cover it. This avoids a cross product of a key's rows and time points.
    """
    min_time = lit(_MIN_TIMESTAMP).cast("timestamp_ntz") - expr("INTERVAL 1 DAY")
    intervals = df.withColumns(
        {"_key": struct(*keys), "validFrom": ifnull("validFrom", min_time)}
    )
    endpoints = explode(array_compact(array("validFrom", "validTo"))).alias("validFrom")
    time_points = materialize(
        _with_time_index(intervals.select("_key", endpoints).distinct())
    )
    for end in ("validFrom", "validTo"):
        indexes = time_points.select("_key", "validFrom", "_number").toDF(
            "_key", end, f"_{end}"
        )
        intervals = lookup(intervals, indexes, ["_key", end]).drop(end)

    levels = explode(sequence(lit(0), length(F.bin("_moments")) - 1)).alias("_level")
    first = expr("shiftright(_validFrom - 1, _level) + 1")
    end = expr("shiftright(ifnull(_validTo, _moments), _level)")
    boundary_nodes = array_compact(
        array(when(first % 2 == 1, first), when(end % 2 == 1, end - 1))
    )
    with_counts = lookup(
        intervals,
        time_points.filter("_number = 0").select("_key", "_moments"),
        ["_key"],
    )
    nodes = (
        with_counts.select("*", levels)
        .filter(first < end)
        .withColumn("_run", explode(boundary_nodes))
        .drop("_moments")
    )
    node_key = ["_key", "_level", "_run"]
    ancestors = time_points.select("*", levels).withColumn(
        "_run", expr("shiftright(_number, _level)")
    )
    top_rows = first_per_key(
        lookup(ancestors, first_per_key(nodes, node_key, order_by), node_key, "inner"),
        ["_key", "_number"],
        order_by,
    )
    current = materialize(
        top_rows.select("_key", "_number", struct(*value_cols).alias("_now"))
    )

    previous = current.select(
        "_key", (col("_number") + 1).alias("_number"), col("_now").alias("_before")
    )
    joined = time_points.join(current, ["_key", "_number"], "left").join(
        previous, ["_key", "_number"], "left"
    )
    periods = with_next_time(
        joined.filter("not _now <=> _before"), ["_key"], "validFrom", "validTo"
    )
    valid_from = nullif("validFrom", min_time).alias("validFrom")
    return periods.filter(isnotnull("_now")).select(
        "_key.*", "_now.*", valid_from, "validTo"
    )


def _with_time_index(time_points: DataFrame) -> DataFrame:
    """Add each time point's zero-based index per `_key` (`_number`) and the key's count (`_moments`), in two levels."""
    sliced = time_points.withColumn(
        "_slice", floor(epoch_seconds(col("validFrom")) / _SLICE_SECONDS)
    )
    slices = sliced.groupBy("_key", "_slice").count()
    window = Window.partitionBy("_key")
    offset = F.sum("count").over(window.orderBy("_slice")) - col("count")
    offsets = slices.select(
        "_key",
        "_slice",
        offset.alias("_earlier"),
        F.sum("count").over(window).alias("_moments"),
    )
    index = (
        col("_earlier")
        + row_number().over(Window.partitionBy("_key", "_slice").orderBy("validFrom"))
        - 1
    )
    return sliced.join(offsets, ["_key", "_slice"]).select(
        "_key", "validFrom", index.alias("_number"), "_moments"
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the median of a non-null bigint column per key: the middle value, or the mean of the middle two.

    Spark's `median` holds all of a key's values in one task's memory. This uses radix selection instead: three
    histograms, each 21 bits finer than the last, locate the middle values. A task never sorts more than one histogram,
    which has at most about four million bins.
    """
    counts = df.groupBy(*keys, value_col).count()

    def build_histogram(shift: int) -> DataFrame:
        return counts.groupBy(*keys, shiftright(value_col, shift).alias("bin")).agg(
            F.sum("count").alias("size")
        )

    def select_median_bins(bins: DataFrame) -> DataFrame:
        """Keep the bin that contains each target `rank`, and make the rank relative to that bin's start."""
        running_total = F.sum("size").over(
            Window.partitionBy(*keys, "middle").orderBy("bin")
        )
        ranked = bins.withColumn("rank", col("rank") - running_total + col("size"))
        selected = ranked.filter(col("rank").between(1, col("size")))
        return selected.select(*keys, "middle", "rank", col("bin").alias("prefix"))

    total = col("total")
    mid_ranks = posexplode(
        array(shiftright(total + 1, 1), shiftright(total, 1) + 1)
    ).alias("middle", "rank")
    coarse_bins = build_histogram(2 * _RADIX_BITS).withColumn(
        "total", F.sum("size").over(Window.partitionBy(*keys))
    )
    median_bins = select_median_bins(coarse_bins.select("*", mid_ranks))
    for shift in (_RADIX_BITS, 0):
        fine_bins = build_histogram(shift).withColumn(
            "prefix", shiftright("bin", _RADIX_BITS)
        )
        median_bins = select_median_bins(
            lookup(fine_bins, median_bins, [*keys, "prefix"], "inner", nulls_match=True)
        )
    return median_bins.groupBy(*keys).agg(
        avg(col("prefix").cast("decimal(20,0)")).cast("double").alias(name)
    )
