"""Aggregations and rankings of the gold films."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    floor,
    grouping,
    lit,
    struct,
    try_divide,
)

from reelstrata.functions.text import list_items
from reelstrata.operators.joins import lookup, filter_not_null
from reelstrata.operators.ranking import desc_nulls_last_keys, lowest, top_per_key
from reelstrata.plans.normalise import LIST_COLUMNS
from reelstrata.storage.scratch import materialize

# Maps each gold filter dimension to the flag column indicating whether a cube row is grouped by it.
_FACETS = {
    "releaseYear": "byYear",
    "ageCertification": "byCertification",
    "scoreBand": "byScore",
}


def facet_cube(movies: DataFrame) -> DataFrame:
    """Compute a cube of film count and mean score over release year, certification and integer score band.

    Films are pre-aggregated so that the cube's eightfold expansion applies to only a few rows.
    """
    pre_aggregated = (
        movies.withColumn("scoreBand", floor("imdbScore").try_cast("int"))
        .groupBy(*_FACETS)
        .agg(
            F.count("*").alias("films"),
            F.count("imdbScore").alias("scored"),
            F.sum("imdbScore").alias("scoreSum"),
        )
    )
    cube = pre_aggregated.cube(*_FACETS).agg(
        *((grouping(facet) == 0).alias(flag) for facet, flag in _FACETS.items()),
        F.sum("films").alias("Movies"),
        try_divide(F.sum("scoreSum"), F.sum("scored")).alias("avgScore"),
    )
    return cube.select(*_FACETS.values(), *_FACETS, "Movies", "avgScore")


def yearly_shares(movies: DataFrame, kind: str) -> DataFrame:
    """Compute film count, yearly share, mean score and total votes per release year and 'genre' or 'country'."""
    # Append a null item to every film so that the null group's count is the yearly total.
    items = array_append(
        coalesce(array_distinct(list_items(LIST_COLUMNS[kind])), array()), lit(None)
    )
    summary = (
        movies.withColumn(kind, explode(items))
        .groupBy(kind, "releaseYear")
        .agg(
            F.count("*").alias("Movies"),
            avg("imdbScore").alias("avgScore"),
            F.sum("imdbVotes").alias("totalVotes"),
        )
    )
    shares = summary.withColumn(
        "share", col("Movies") / F.max("Movies").over(Window.partitionBy("releaseYear"))
    )
    return filter_not_null(shares, kind).select(
        kind, "releaseYear", "Movies", "share", "avgScore", "totalVotes"
    )


def best_per_year(movies: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` films by score for each release year, with their rank in `place`."""
    sort_keys = desc_nulls_last_keys("imdbScore", "imdbVotes") + lowest("title")
    top_movies = top_per_key(
        filter_not_null(movies, "releaseYear", "imdbScore"),
        ["releaseYear"],
        sort_keys,
        count,
    )
    return top_movies.select(
        "releaseYear", "place", "title", "director", "imdbScore", "imdbVotes"
    )


def best_by_weighted_score(
    movies: DataFrame, count: int = 10, prior_votes: int = 5000
) -> DataFrame:
    """Return each year's top films by Bayesian average, so that high scores with few votes do not dominate.

    The prior adds `prior_votes` votes to each film, at the mean score of that year's films that have votes.
    """
    scored = filter_not_null(movies, "releaseYear").filter(
        col("imdbScore").between(1, 10) & (col("imdbVotes") > 0)
    )
    candidates = materialize(
        scored.select("releaseYear", "title", "imdbScore", "imdbVotes")
    )
    yearly_means = candidates.groupBy("releaseYear").agg(avg("imdbScore").alias("mean"))
    votes = col("imdbVotes").cast("double")
    # Round so that floating-point error in the mean, which varies with summation order, does not affect the ranking.
    weighted_score = F.round(
        (votes * col("imdbScore") + prior_votes * col("mean")) / (votes + prior_votes),
        6,
    )
    weighted = lookup(
        candidates, materialize(yearly_means), ["releaseYear"]
    ).withColumn("weightedScore", weighted_score)
    top_movies = top_per_key(
        weighted,
        ["releaseYear"],
        desc_nulls_last_keys("weightedScore") + lowest("title"),
        count,
    )
    return top_movies.select(
        "releaseYear", "place", "title", "imdbScore", "imdbVotes", "weightedScore"
    )


def careers(movies: DataFrame) -> DataFrame:
    """Return the film count, first and last year, mean score and top-rated film for each director name."""
    score = col("imdbScore")
    votes = col("imdbVotes").cast("bigint")
    sort_key = struct(score.isNull(), -score, votes.isNull(), -votes, "title")
    return (
        filter_not_null(movies, "director")
        .groupBy("director")
        .agg(
            F.count("*").alias("Movies"),
            F.min("releaseYear").alias("firstYear"),
            F.max("releaseYear").alias("lastYear"),
            avg(score).alias("avgScore"),
            F.min(sort_key)["title"].alias("bestTitle"),
        )
    )
