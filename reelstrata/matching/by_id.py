"""Reconciliation of the id join behind gold: unmatched rows, conflicts and missing values. Inputs are cleaned rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, struct, when

from reelstrata.functions.measures import minutes
from reelstrata.functions.text import normalise_join_key, null_if_empty
from reelstrata.operators.joins import anti_join, lookup, filter_not_null
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys, lowest
from reelstrata.plans.gold import identified, filter_movies
from reelstrata.plans.silver import RATING_YEARS, YearRange
from reelstrata.storage.lakehouse import FILM_KEY


def unrated_movies(
    titles: DataFrame, all_ratings: DataFrame, years: YearRange = RATING_YEARS
) -> DataFrame:
    """Return the movies with no matching rating in `years`, with the reason. `all_ratings` covers every file year."""
    rated_ids = (
        identified(all_ratings)
        .groupBy("imdbId")
        .agg(bool_or(years.cover()).alias("inYears"))
    )
    movies = filter_not_null(filter_movies(titles), "id").select(
        "id", normalise_join_key("imdbId").alias("imdbId")
    )
    reason = (
        when(isnull("imdbId"), "no_id")
        .when(isnull("inYears"), "unknown_id")
        .when(~col("inYears"), "outside_years")
    )
    with_reason = lookup(movies, rated_ids, ["imdbId"]).select(
        "id", "imdbId", reason.alias("reason")
    )
    return filter_not_null(with_reason, "reason").distinct()


def uncatalogued_films(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the latest rating of each film whose IMDb id is not in the catalogue."""
    latest_first = desc_nulls_last_keys("fileYear", "imdbVotes", "imdbScore") + lowest(
        "title", "releaseYear"
    )
    films = identified(ratings).select(
        "imdbId", "title", "releaseYear", "fileYear", "imdbScore", "imdbVotes"
    )
    unmatched = anti_join(
        films, titles.select(normalise_join_key("imdbId").alias("imdbId")), ["imdbId"]
    )
    return first_per_key(unmatched, ["imdbId"], latest_first)


def score_gaps(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return movies whose catalogue score differs from the provider's highest in their latest scored file year."""
    scored = filter_not_null(identified(ratings), "imdbScore").withColumnRenamed(
        "imdbScore", "ratingsScore"
    )
    latest_scores = first_per_key(
        scored.select("imdbId", "ratingsScore", "fileYear"),
        ["imdbId"],
        desc_nulls_last_keys("fileYear", "ratingsScore"),
    )
    movies = filter_not_null(filter_movies(titles), "id").select(
        "id",
        normalise_join_key("imdbId").alias("imdbId"),
        col("imdbScore").alias("catalogScore"),
    )
    mismatches = lookup(movies, latest_scores, ["imdbId"], "inner").filter(
        col("ratingsScore") != col("catalogScore")
    )
    return mismatches.distinct().withColumn(
        "gap", col("ratingsScore") - col("catalogScore")
    )


def fillable_gaps(winners: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the ratings provider's values that can fill a gold film's missing certification or runtime.

    Each value comes from the latest file year in which it is not null. Ties are broken by the highest value.
    """
    normalised_ratings = identified(ratings).withColumns(
        {
            "ageCertification": null_if_empty(col("ageCertification")),
            "runtime": minutes(col("runtime")),
        }
    )

    def latest_non_null(col_name: str) -> Column:
        return F.max(when(isnotnull(col_name), struct("fileYear", col_name)))[col_name]

    latest_values = normalised_ratings.groupBy("imdbId").agg(
        latest_non_null("ageCertification").alias("mpa"),
        latest_non_null("runtime").alias("minutes"),
    )
    fill_values = lookup(winners, latest_values, ["imdbId"], "inner").select(
        *FILM_KEY,
        when(null_if_empty(col("ageCertification")).isNull(), col("mpa")).alias(
            "ageCertification"
        ),
        when(isnull("runtime"), col("minutes")).alias("runtime"),
    )
    return fill_values.dropna(how="all", subset=["ageCertification", "runtime"])
