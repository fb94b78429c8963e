"""Record linkage between the providers on lower-cased title and release year. Inputs are cleaned rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    shiftright,
    when,
)

from reelstrata.functions.text import normalise_join_key
from reelstrata.operators.edit_distance import edit_distance_join
from reelstrata.operators.joins import lookup, tiled_join, filter_not_null
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys
from reelstrata.plans.gold import identified, filter_movies
from reelstrata.storage.scratch import materialize, materialize_all

_TITLE_YEAR_KEY = ["title", "releaseYear"]


def match_outcomes(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count movies by match outcome: id only, title and year only, both (agreeing or conflicting), or neither."""
    rated = materialize(
        _normalise_join_keys(identified(ratings)).select("imdbId", *_TITLE_YEAR_KEY)
    )
    movies = _normalise_join_keys(
        filter_movies(titles).withColumn("exactTitle", col("title"))
    )
    flagged = movies.select("id", "exactTitle", "imdbId", *_TITLE_YEAR_KEY).distinct()
    for flag, join_key in {
        "byId": ["imdbId"],
        "byTitle": _TITLE_YEAR_KEY,
        "byBoth": [*_TITLE_YEAR_KEY, "imdbId"],
    }.items():
        flagged = lookup(
            flagged,
            rated.select(*join_key).distinct().withColumn(flag, lit(True)),
            join_key,
        )
    outcome = (
        when(col("byBoth"), "agree")
        .when(col("byId") & col("byTitle"), "conflict")
        .when(col("byId"), "id_only")
        .when(col("byTitle"), "title_only")
        .otherwise("neither")
    )
    return flagged.groupBy(outcome.alias("outcome")).agg(count("*").alias("Movies"))


def recovered_ids(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count the title and year matches of each movie without a ratings id, and return the id if the match is unique.

    Titles such as 'Untitled' are skewed on both sides, so movies are joined to per-key counts to avoid a many-to-many
    join. Individual films are joined only for a movie's alternate keys, to count those its main key does not match.
    """
    unmatched, rated = materialize_all(
        _unmatched_movies(titles), _rated_film_keys(ratings)
    )
    key_counts = rated.groupBy(*_TITLE_YEAR_KEY).agg(
        count("*").alias("films"), F.min("imdbId").alias("onlyId")
    )
    main_keys = first_per_key(
        lookup(unmatched, key_counts, _TITLE_YEAR_KEY),
        ["id"],
        desc_nulls_last_keys("films", *_TITLE_YEAR_KEY),
    )

    main_key_cols = ["mainTitle", "mainYear"]
    alternate_keys = lookup(
        unmatched,
        main_keys.select("id", *_TITLE_YEAR_KEY).toDF("id", *main_key_cols),
        ["id"],
    ).filter(
        (col("title") != col("mainTitle")) | (col("releaseYear") != col("mainYear"))
    )
    alternate_matches = tiled_join(materialize(alternate_keys), rated, _TITLE_YEAR_KEY)
    extra_films = lookup(
        alternate_matches,
        rated.toDF(*main_key_cols, "imdbId"),
        [*main_key_cols, "imdbId"],
        "left_anti",
    )
    extra_counts = extra_films.groupBy("id").agg(
        count_distinct("imdbId").alias("extraFilms")
    )

    match_counts = main_keys.join(extra_counts, "id", "left").fillna(
        0, ["films", "extraFilms"]
    )
    num_candidates = col("films") + col("extraFilms")
    recovered_id = when(num_candidates == 1, col("onlyId"))
    return match_counts.select(
        "id", num_candidates.alias("candidates"), recovered_id.alias("imdbId")
    )


def proposed_ids(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Fuzzy-match each movie without a ratings id to all rated films within two title edits and one release year.

    Title and year keys are deduplicated before matching, so duplicates add no cost until the ids are joined back.
    """
    unmatched, rated = materialize_all(
        filter_not_null(_unmatched_movies(titles), *_TITLE_YEAR_KEY),
        _rated_film_keys(ratings),
    )
    year = col("releaseYear").cast("bigint")
    films = rated.select(
        col("title").alias("ratedTitle"), year.alias("ratedYear"), "imdbId"
    )
    # Block on two-year buckets: three consecutive years span two buckets, so each key needs two probes, not three.
    year_buckets = array(shiftright(year - 1, 1), shiftright(year + 1, 1))
    probe_keys = (
        unmatched.select(*_TITLE_YEAR_KEY)
        .distinct()
        .withColumn("biennium", explode(year_buckets))
    )
    rated_keys = (
        films.drop("imdbId")
        .distinct()
        .withColumn("biennium", shiftright("ratedYear", 1))
    )
    candidate_pairs = edit_distance_join(
        probe_keys, rated_keys, "title", "ratedTitle", ["biennium"]
    )
    matched_keys = materialize(
        candidate_pairs.filter(F.abs(year - col("ratedYear")) <= 1)
    )
    matched_films = tiled_join(matched_keys, films, ["ratedTitle", "ratedYear"])
    min_edits = materialize(
        matched_films.groupBy(*_TITLE_YEAR_KEY, "imdbId").agg(
            F.min("edits").alias("edits")
        )
    )
    return (
        tiled_join(unmatched, min_edits, _TITLE_YEAR_KEY)
        .groupBy("id", "imdbId")
        .agg(F.min("edits").alias("edits"))
    )


def _normalise_join_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"title": normalise_join_key("title"), "imdbId": lower("imdbId")}
    )


def _unmatched_movies(titles: DataFrame) -> DataFrame:
    """Return the distinct id, title and year of the movie rows that have no ratings id."""
    unmatched = filter_not_null(filter_movies(titles), "id").filter(
        normalise_join_key("imdbId").isNull()
    )
    return _normalise_join_keys(unmatched).select("id", *_TITLE_YEAR_KEY).distinct()


def _rated_film_keys(ratings: DataFrame) -> DataFrame:
    """Return the distinct title, year and id of the rated films, excluding rows with a null title or year."""
    return filter_not_null(
        _normalise_join_keys(identified(ratings)).select(*_TITLE_YEAR_KEY, "imdbId"),
        *_TITLE_YEAR_KEY
    ).distinct()
