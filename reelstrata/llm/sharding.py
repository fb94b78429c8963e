"""Build shuffled training shards that preserve the corpus's source mix, using proportional stratified interleaving.

The rows of each source are ranked in a seeded random order. Rank `r` of `n` maps to the fraction `(r + phase) / n`, so
sorting by that fraction spreads every source evenly across the corpus, and any contiguous range has the same source
mix as the whole. Shards are equal-sized ranges. Only Spark built-ins are used, and no task sorts an entire source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelstrata.llm.positions import (
    cell,
    compute_cell_sizes,
    hash_range_bucket,
    row_hash,
    with_position,
)
from reelstrata.session import get_parallelism

_CELLS_PER_TASK = 8


def interleave(
    docs: DataFrame,
    n_shards: int,
    *,
    stratum: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive zero-based `slot` within that shard.

    Shard sizes differ by at most one row. The result is deterministic for the given rows and seed, regardless of
    partitioning. Null, empty and long texts get no special treatment. Null `stratum` values form their own stratum.
    Rows with a null or duplicate key are all kept, with ties broken by a hash of their other columns. Empty input gives
    empty output. Existing `shard` and `slot` columns are replaced, and all other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_buckets = _CELLS_PER_TASK * get_parallelism(docs.sparkSession)
    sort_hash = xxhash64(lit(seed), key)
    hashed = docs.select(
        struct("*").alias("row"),
        cell(col(stratum), hash_range_bucket(sort_hash, n_buckets)),
        sort_hash.alias("draw"),
        row_hash(docs).alias("tie"),
    )
    sizes = compute_cell_sizes(hashed)
    with_fraction = _ranks_to_fractions(
        with_position(hashed, sizes, "draw", "tie"), seed, n_buckets, "row"
    )

    # Derive the ranks from the cell sizes to avoid ranking the rows again just to size the new cells.
    ranks = explode(sequence("before", col("before") + col("size") - 1)).alias(
        "position"
    )
    global_sizes = compute_cell_sizes(
        _ranks_to_fractions(sizes.select("cell", "total", ranks), seed, n_buckets)
    )
    interleaved = with_position(with_fraction, global_sizes, "fraction", "stratum")

    sharded = interleaved.withColumn(
        "shard", expr(f"position * {n_shards:d} div total")
    )
    sharded = sharded.withColumn(
        "slot", expr(f"position - (shard * total + {n_shards - 1:d}) div {n_shards:d}")
    )
    row = (
        col("row")
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("slot"))
    )
    return sharded.select(row.alias("row")).select("row.*")


def _ranks_to_fractions(
    ranked: DataFrame, seed: int, n_buckets: int, *passthrough_cols: str
) -> DataFrame:
    """Convert ranks to fractions. A per-stratum phase keeps small strata from clustering in the middle."""
    stratum = col("cell.group")
    phase = shiftrightunsigned(xxhash64(lit(seed), stratum), 32) / 2.0**32
    fraction = (col("position") + phase) / col("total")
    global_cell = cell(lit(0), floor(fraction * n_buckets))
    return ranked.select(
        *passthrough_cols,
        global_cell,
        fraction.alias("fraction"),
        stratum.alias("stratum"),
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by `shard`. Reading a shard's files in name order gives its rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
