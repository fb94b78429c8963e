"""Bucketed lookups that let incremental jobs read only the silver rows affected by a batch."""

from pyspark.sql import DataFrame

from reelstrata.functions.text import normalise_join_key
from reelstrata.plans.gold import filter_credits_by_role, identified, titled_movies
from reelstrata.session import run_concurrently
from reelstrata.storage.buckets import BucketedCopy
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.lakehouse import FILM_KEY, Lakehouse


def titles_by_id(titles: KeyedTable) -> BucketedCopy:
    """Return all titles, bucketed by catalogue id."""
    return BucketedCopy(titles, "by_id", ("id",))


def movies_by_film(titles: KeyedTable) -> BucketedCopy:
    """Return the movies eligible for gold, bucketed by title and release year."""
    return BucketedCopy(titles, "by_film", FILM_KEY, titled_movies)


def movies_by_ratings_id(titles: KeyedTable) -> BucketedCopy:
    """Return movie keys bucketed by normalised `imdbId`, for finding the movies that a rating affects."""

    def select_movie_keys(df: DataFrame) -> DataFrame:
        return titled_movies(df).select(
            "id", "type", *FILM_KEY, normalise_join_key("imdbId").alias("imdbId")
        )

    return BucketedCopy(titles, "by_ratings_id", ("imdbId",), select_movie_keys)


def ratings_by_id(lake: Lakehouse) -> BucketedCopy:
    """Return the ratings that have an `imdbId`, bucketed by that id."""
    return BucketedCopy(lake.ratings, "by_id", ("imdbId",), identified)


def directors_by_id(lake: Lakehouse) -> BucketedCopy:
    """Return the director credits, bucketed by title id."""
    return BucketedCopy(
        lake.credits,
        "of_directors",
        ("id",),
        lambda credits: filter_credits_by_role(credits, "director"),
    )


def get_imdb_ids(titles: DataFrame) -> DataFrame:
    """Return each title's normalised `imdbId`, the join key for ratings."""
    return titles.select(normalise_join_key("imdbId").alias("imdbId"))


def lookup_ratings_and_directors(lake: Lakehouse, titles: DataFrame) -> list[DataFrame]:
    """Look up the stored ratings and director credits for `titles`, which should already be materialized."""
    ratings = ratings_by_id(lake)
    directors = directors_by_id(lake)
    return run_concurrently(
        lake.spark,
        [
            lambda: ratings.rows_for(get_imdb_ids(titles)),
            lambda: directors.rows_for(titles),
        ],
    )
