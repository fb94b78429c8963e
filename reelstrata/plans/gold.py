"""Gold layer: catalogue movies with their best rating and primary director, one row per title and release year.

The catalogue is the source of truth for which films exist; the ratings provider only overrides score and votes. Inputs
must be cleaned but need not be deduplicated, as duplicates do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    struct,
    when,
)

from reelstrata.functions.text import equals_ignore_case, normalise_join_key
from reelstrata.operators.columns import coalesce_columns
from reelstrata.operators.joins import lookup, tiled_join, filter_not_null
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys, lowest
from reelstrata.plans.reports import update_reports
from reelstrata.plans.steps import Step
from reelstrata.storage.lakehouse import FILM_KEY, Lakehouse

# The columns of the gold table, in order.
MOVIE_COLUMNS = (
    "title",
    "description",
    "releaseYear",
    "ageCertification",
    "runtime",
    "genres",
    "productionCountries",
    "movieLink",
    "imdbScore",
    "imdbVotes",
    "tmdbPopularity",
    "tmdbScore",
    "director",
)

# Values of `imdbRatingSource`: whether the score came from the ratings provider or the catalogue.
FROM_RATINGS, FROM_CATALOG = "imdb", "netflix"

# Columns present in both sources, mapped to their aliases on the ratings side of the join.
_RATING_OVERRIDE_COLUMNS = {"imdbScore": "ratedScore", "imdbVotes": "ratedVotes"}


def filter_movies(titles: DataFrame) -> DataFrame:
    """Return the titles of type movie."""
    return titles.filter(equals_ignore_case("type", "movie"))


def titled_movies(titles: DataFrame) -> DataFrame:
    """Return the movies eligible for gold: those with a non-null title."""
    return filter_not_null(filter_movies(titles), "title")


def get_film_keys(titles: DataFrame) -> DataFrame:
    """Return the distinct gold keys (title and release year) for the given titles."""
    return titled_movies(titles).select(*FILM_KEY).distinct()


def identified(ratings: DataFrame) -> DataFrame:
    """Return the ratings with a non-empty `imdbId` parsed from their link."""
    return ratings.filter(col("imdbId") != "")


def filter_credits_by_role(credits: DataFrame, role: str) -> DataFrame:
    """Return the credits with the given role and a non-null title `id`."""
    return filter_not_null(credits.filter(equals_ignore_case("role", role)), "id")


def credit_sort_key() -> Column:
    """Return the ascending sort key for director credits: `personId` (nulls first), then `name` (nulls last)."""
    return struct("personId", isnull("name").alias("unnamed"), "name")


def select_primary_directors(credits: DataFrame) -> DataFrame:
    """Return the `personId` and name (as `director`) of the top-ranked director credit for each title `id`."""
    primary_credit = F.min(credit_sort_key())
    return (
        filter_credits_by_role(credits, "director")
        .groupBy("id")
        .agg(
            primary_credit["personId"].alias("personId"),
            primary_credit["name"].alias("director"),
        )
    )


def counted_directors(credits: DataFrame) -> DataFrame:
    """Return the same rows as `select_primary_directors`, plus the number of distinct directors per title."""
    directors = (
        filter_credits_by_role(credits, "director")
        .groupBy("id", "personId")
        .agg(F.min("name").alias("name"))
    )
    primary_credit = F.min(credit_sort_key())
    return directors.groupBy("id").agg(
        primary_credit["personId"].alias("personId"),
        primary_credit["name"].alias("director"),
        count("personId").alias("directorCount"),
    )


def join_all_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join titles to ratings on `imdbId`, giving one row per match, or a single row for an unmatched title."""
    return _apply_rating_overrides(
        tiled_join(
            _normalise_join_key(titles),
            _prepare_ratings_for_join(ratings),
            ["imdbId"],
            "left",
        )
    )


def rating_choices(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every movie-rating match from `join_all_ratings` with its score source. Input duplicates are preserved."""
    movies = filter_movies(titles).select(
        "id", *FILM_KEY, "imdbId", *_RATING_OVERRIDE_COLUMNS
    )
    return join_all_ratings(movies, ratings).select(
        "id",
        *FILM_KEY,
        "movieLink",
        "fileYear",
        *_RATING_OVERRIDE_COLUMNS,
        "imdbRatingSource"
    )


def join_candidate_ratings(
    titles: DataFrame, ratings: DataFrame, rating_lineage_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `join_all_ratings` that can rank first by `rating_match_order`, at most four per title.

    A null score or vote count falls back to the title's value, so the best rating depends on the title. However,
    ratings with the same null pattern rank the same for every title. Keeping only the top rating per null pattern
    before the join avoids a many-to-many row explosion for films with many ratings and many catalogue rows.

    `rating_lineage_columns` are carried through from the ratings and used as final tie-breakers.
    """
    dedup_keys = ["imdbId", isnull("ratedScore"), isnull("ratedVotes")]
    sort_keys = desc_nulls_last_keys("ratedScore", "ratedVotes") + lowest(
        "movieLink", *rating_lineage_columns
    )
    candidates = first_per_key(
        _prepare_ratings_for_join(ratings, *rating_lineage_columns),
        dedup_keys,
        sort_keys,
    ).withColumnRenamed("imdbId", "ratedId")
    # Salt null `imdbId` keys to avoid skewing one task. The upper-case prefix never matches a real, lower-case id.
    salted_titles = _normalise_join_key(titles).withColumn(
        "ratedId", coalesce("imdbId", concat(lit("NONE"), "id"))
    )
    return _apply_rating_overrides(
        lookup(salted_titles, candidates, ["ratedId"]).drop("ratedId")
    )


def rating_match_order() -> list[Column]:
    """Return sort keys that rank the best match first: highest score and votes, then lowest id and link."""
    return desc_nulls_last_keys("imdbScore", "imdbVotes") + lowest("id", "movieLink")


def gold_dedup_order() -> list[Column]:
    """Extend `rating_match_order` with the other gold columns as tie-breakers, making deduplication deterministic."""
    excluded_columns = {*FILM_KEY, "imdbScore", "imdbVotes", "movieLink", "director"}
    return rating_match_order() + lowest(
        *(name for name in MOVIE_COLUMNS if name not in excluded_columns)
    )


def winning_rows(
    titles: DataFrame,
    ratings: DataFrame,
    title_lineage_columns: Sequence[str] = (),
    rating_lineage_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the top-ranked title-rating match for each gold film, retaining `id` and `imdbRatingSource`.

    Ties between matches that produce the same gold row are broken by the lowest values in the lineage columns.
    """
    sort_keys = gold_dedup_order() + lowest(
        *title_lineage_columns, *rating_lineage_columns, "imdbRatingSource"
    )
    return first_per_key(
        join_candidate_ratings(titled_movies(titles), ratings, rating_lineage_columns),
        FILM_KEY,
        sort_keys,
    )


def with_director(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Add the name of each title's primary director, or null if it has none."""
    return lookup(
        titles, select_primary_directors(credits).select("id", "director"), ["id"]
    )


def conform_movies(
    titles: DataFrame, ratings: DataFrame, credits: DataFrame
) -> DataFrame:
    """Build the gold movie rows from cleaned titles, ratings and credits."""
    return with_director(winning_rows(titles, ratings), credits).select(*MOVIE_COLUMNS)


def build_gold_step(lake: Lakehouse) -> Step:
    """Build the step that populates the gold table from the stored silver tables."""
    return Step(
        lake.movies,
        lambda: conform_movies(
            lake.titles.read(), lake.ratings.read(), lake.credits.read()
        ),
    )


def run_gold(lake: Lakehouse) -> None:
    """Overwrite the gold table from the stored silver tables, then refresh any existing report tables."""
    build_gold_step(lake).run()
    update_reports(lake)


def _normalise_join_key(titles: DataFrame) -> DataFrame:
    return titles.withColumn("imdbId", normalise_join_key("imdbId"))


def _prepare_ratings_for_join(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and alias the columns to join from ratings with an id. Ids parsed from links are already lower case."""
    projected = identified(ratings).select(
        "imdbId", "movieLink", "fileYear", *_RATING_OVERRIDE_COLUMNS, *extra_columns
    )
    return projected.withColumnsRenamed(_RATING_OVERRIDE_COLUMNS)


def _apply_rating_overrides(joined: DataFrame) -> DataFrame:
    rating_source = when(isnull("ratedScore"), FROM_CATALOG).otherwise(FROM_RATINGS)
    return coalesce_columns(
        joined.withColumn("imdbRatingSource", rating_source), _RATING_OVERRIDE_COLUMNS
    )
