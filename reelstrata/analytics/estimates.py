"""Approximate aggregations using sketches, whose size does not grow with the input row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    trim,
)

from reelstrata.functions.numbers import scaled_count
from reelstrata.functions.text import equals_ignore_case
from reelstrata.operators.joins import lookup, filter_not_null
from reelstrata.plans.gold import filter_movies
from reelstrata.plans.silver import RATING_YEARS, YearRange

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Keeps the normalised rank error of quantiles below 0.1%.
_KLL_SIZE = 4096
# The count error per name is at most 3.5 / 16384, or 0.02%, of all credits.
_MAX_TRACKED_NAMES = 12_000
# Per-task sketches are pre-merged into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256

_VOTE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def people_per_year(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Estimate the number of distinct people credited on movies, per release year and cumulatively."""
    movie_years = (
        filter_not_null(filter_movies(titles), "releaseYear")
        .select("id", "releaseYear")
        .distinct()
    )
    # Collect an id's conflicting years into one array so that the join does not fan out its credits.
    years_by_id = movie_years.groupBy("id").agg(
        sort_array(collect_list("releaseYear")).alias("years")
    )
    movie_credits = lookup(
        filter_not_null(credits, "personId", "id").select("id", "personId"),
        years_by_id,
        ["id"],
        "inner",
    )
    grouped = _with_merge_group(movie_credits).groupBy("years", "mergeGroup")
    yearly_sketches = (
        grouped.agg(hll_sketch_agg("personId", _HLL_BITS).alias("sketch"))
        .select(explode("years").alias("releaseYear"), "sketch")
        .groupBy("releaseYear")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    # The unpartitioned window holds only one sketch of at most 16 kB per year.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("releaseYear"))
    return yearly_sketches.select(
        "releaseYear",
        hll_sketch_estimate("sketch").alias("people"),
        hll_sketch_estimate(cumulative_sketch).alias("peopleToDate"),
    )


def vote_quantiles(
    bronze_ratings: DataFrame, years: YearRange = RATING_YEARS
) -> DataFrame:
    """Estimate vote quantiles per file year. Counts are parsed as bigint to include those that overflow in silver."""
    votes = bronze_ratings.filter(years.cover()).withColumn(
        "votes", scaled_count(trim("votes"), "bigint")
    )
    partial_sketches = (
        _with_merge_group(votes)
        .filter(isnotnull("votes"))
        .groupBy("fileYear", "mergeGroup")
        .agg(
            kll_sketch_agg_bigint("votes", _KLL_SIZE).alias("sketch"),
            F.max("votes").alias("most"),
        )
    )
    yearly_sketches = partial_sketches.groupBy("fileYear").agg(
        kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        F.max("most").alias("maxVotes"),
    )
    return yearly_sketches.select(
        "fileYear",
        kll_sketch_get_n_bigint("sketch").alias("valueCount"),
        "maxVotes",
        *(
            kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
            for name, q in _VOTE_QUANTILES.items()
        ),
    )


def frequent_directors(credits: DataFrame, share: float = 0.0015) -> DataFrame:
    """Estimate credit counts for names with about `share` or more of all director credits, including duplicates."""
    names = filter_not_null(
        credits.filter(equals_ignore_case("role", "director")), "name"
    ).select("name")
    max_tracked = lit(_MAX_TRACKED_NAMES)
    sketch = call_function("approx_top_k_accumulate", col("name"), max_tracked)
    partial_sketches = (
        _with_merge_group(names)
        .groupBy("mergeGroup")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
    )
    # Group by a constant so that empty input returns no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("total"),
    )
    tracked_names = inline(
        call_function("approx_top_k_estimate", col("sketch"), max_tracked)
    )
    counts = merged_sketch.select(tracked_names.alias("director", "credits"), "total")
    return counts.filter(col("credits") >= share * col("total")).drop("total")


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("mergeGroup", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
