"""Validate silver's assumption that the merged ratings equal the film lists joined with the advanced details.

All inputs are bronze rows. The join key is the file year and the movie link; null or empty links never match.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from reelstrata.operators.columns import trim_string_columns
from reelstrata.operators.joins import lookup, tiled_join
from reelstrata.sources.datasets import ADVANCED, MERGED, MOVIES, Dataset

_JOIN_KEY = ["fileYear", "movieLink"]


def rebuild_merged(movies: DataFrame, advanced: DataFrame) -> DataFrame:
    """Rebuild the distinct merged rows with a full outer join of the film lists and the advanced details."""
    movies_df = _select_distinct_rows(movies, MOVIES)
    advanced_df = _select_distinct_rows(advanced, ADVANCED)
    joined_df = tiled_join(
        movies_df.filter(_has_movie_link()),
        advanced_df.filter(_has_movie_link()),
        _JOIN_KEY,
        "full",
    )
    no_link_df = movies_df.filter(~_has_movie_link()).unionByName(
        advanced_df.filter(~_has_movie_link()), allowMissingColumns=True
    )
    # Joining distinct inputs yields distinct rows, but rows without a link can be duplicated across the two sources
    # if all their non-key columns are null.
    return joined_df.unionByName(no_link_df.distinct()).select(
        *MERGED.columns, "fileYear"
    )


def reconcile_merged(
    merged: DataFrame, movies: DataFrame, advanced: DataFrame
) -> DataFrame:
    """Per file year, count the distinct rows in both `merged` and the `rebuild_merged` output, and in only one of them.

    The joined pairs are never materialized. Their count per key is the product of the two sources' row counts, and a
    merged row matches a pair if it has a match in both sources. The cost therefore stays linear even for links that
    are skewed on both sides.
    """
    movies_df = _select_distinct_rows(movies, MOVIES)
    advanced_df = _select_distinct_rows(advanced, ADVANCED)
    merged_df = _select_distinct_rows(merged, MERGED)
    for source_df, flag in ((movies_df, "listed"), (advanced_df, "detailed")):
        merged_df = lookup(
            merged_df,
            source_df.withColumn(flag, lit(True)),
            source_df.columns,
            nulls_match=True,
        )
    in_movies = col("listed")
    in_advanced = col("detailed")
    flag_specs = [
        (
            movies_df,
            {"lists": lit(True), "blankLists": _exclusive_columns_are_null(MOVIES)},
        ),
        (
            advanced_df,
            {
                "details": lit(True),
                "blankDetails": _exclusive_columns_are_null(ADVANCED),
            },
        ),
        (
            merged_df,
            {
                "merged": lit(True),
                "equalPairs": in_movies & in_advanced,
                "equalLones": in_movies & _exclusive_columns_are_null(ADVANCED)
                | in_advanced & _exclusive_columns_are_null(MOVIES),
            },
        ),
    ]
    flagged_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumns(flags).select(*_JOIN_KEY, *flags) for df, flags in flag_specs),
    )
    counts = flagged_df.groupBy(*_JOIN_KEY).agg(
        *(count_if(name).alias(name) for _, flags in flag_specs for name in flags)
    )

    pair_count = counts["lists"] * counts["details"]
    unpaired_count = (
        counts["lists"]
        + counts["details"]
        - counts["blankLists"] * counts["blankDetails"]
    )
    is_paired = _has_movie_link() & (pair_count > 0)
    match_count = F.sum(
        when(is_paired, counts["equalPairs"]).otherwise(counts["equalLones"])
    )
    return counts.groupBy("fileYear").agg(
        match_count.alias("matching"),
        (F.sum("merged") - match_count).alias("onlyMerged"),
        (
            F.sum(when(is_paired, pair_count).otherwise(unpaired_count)) - match_count
        ).alias("onlyRebuilt"),
    )


def _select_distinct_rows(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the dataset's declared columns as trimmed strings, plus `fileYear`, and deduplicate."""
    return trim_string_columns(
        bronze_df.select(
            *(col(name).cast("string") for name in dataset.columns), "fileYear"
        )
    ).distinct()


def _has_movie_link() -> Column:
    return isnotnull("movieLink") & (col("movieLink") != "")


def _exclusive_columns_are_null(dataset: Dataset) -> Column:
    """Return whether all columns exclusive to this dataset (those outside the join key) are null."""
    return reduce(
        and_, (isnull(name) for name in dataset.columns if name not in _JOIN_KEY)
    )
