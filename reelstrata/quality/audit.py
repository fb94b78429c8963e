"""Validate the gold table's invariants and account for rows dropped before gold."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from reelstrata.functions.text import equals_ignore_case, normalise_join_key
from reelstrata.operators.joins import anti_join, lookup, filter_not_null
from reelstrata.plans.gold import FROM_RATINGS, filter_movies, titled_movies
from reelstrata.plans.silver import RATING_YEARS, YearRange
from reelstrata.session import run_concurrently
from reelstrata.storage.lakehouse import FILM_KEY, Lakehouse


class AuditError(Exception):
    """Raised when the stored tables fail a data quality check."""


def validate_gold(lake: Lakehouse, years: YearRange = RATING_YEARS) -> None:
    """Run the audit checks and, if any fail, raise `AuditError` with their names and violation counts."""
    movies = lake.movies.read()
    violations = {
        "gold_title_not_null": movies.filter(isnull("title")),
        "gold_title_unique_per_year": movies.groupBy(*FILM_KEY)
        .count()
        .filter(col("count") > 1),
        "gold_film_in_catalog": anti_join(
            movies, filter_movies(lake.titles.read()), FILM_KEY, nulls_match=True
        ),
        "silver_ratings_within_years": lake.ratings.read().filter(
            ~years.cover() | isnull("fileYear")
        ),
    }
    counts = run_concurrently(lake.spark, [df.count for df in violations.values()])
    failed = [
        f"{check} ({count})"
        for check, count in zip(violations, counts, strict=True)
        if count
    ]
    if failed:
        raise AuditError(f"failed checks: {', '.join(failed)}")


def count_rows_by_stage(lake: Lakehouse) -> DataFrame:
    """Count the rows at each stage from silver titles to gold, without materializing the title-rating pairs."""
    rating_counts = (
        lake.ratings.read().groupBy("imdbId").agg(F.count("*").alias("ratings"))
    )
    titles = lookup(
        lake.titles.read().withColumn("imdbId", normalise_join_key("imdbId")),
        rating_counts,
        ["imdbId"],
    )
    is_movie = equals_ignore_case("type", "movie")
    is_titled_movie = is_movie & isnotnull("title")
    upstream_counts = titles.agg(
        F.count("*").alias("titles"),
        count_if(is_movie).alias("movies"),
        count_if(is_titled_movie).alias("titled"),
        coalesce(
            F.sum(when(is_titled_movie, coalesce("ratings", lit(1)))), lit(0)
        ).alias("paired"),
    )
    totals = upstream_counts, lake.movies.read().agg(F.count("*").alias("gold"))
    return reduce(
        DataFrame.union,
        (df.unpivot([], df.columns, "stage", "rowCount") for df in totals),
    )


def score_sources_by_year(winners: DataFrame) -> DataFrame:
    """Count gold films per release year: in total, with a matched rating, and by score source."""
    from_ratings = col("imdbRatingSource") == FROM_RATINGS
    return winners.groupBy("releaseYear").agg(
        F.count("*").alias("Movies"),
        F.count("movieLink").alias("linked"),
        count_if(from_ratings).alias("scoreFromRatings"),
        count_if(~from_ratings & isnotnull("imdbScore")).alias("scoreFromCatalog"),
        count_if(isnull("imdbScore")).alias("unscored"),
    )


def dropped_ids(titles: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the movie ids dropped when gold is deduplicated by title and year, each with the id that was kept."""
    candidates = filter_not_null(titled_movies(titles), "id").select(
        *FILM_KEY, col("id").alias("droppedId")
    )
    gold_ids = winners.select(*FILM_KEY, col("id").alias("keptId"))
    joined = lookup(candidates, gold_ids, FILM_KEY, "inner", nulls_match=True)
    return joined.filter(~col("droppedId").eqNullSafe(col("keptId"))).distinct()
