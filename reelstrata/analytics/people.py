"""Collaboration analyses keyed by person id. Inputs are cleaned rows; duplicates do not affect the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from reelstrata.functions.text import equals_ignore_case
from reelstrata.operators.graphs import bipartite_distances, bipartite_page_rank
from reelstrata.operators.joins import semi_join, lookup, filter_not_null
from reelstrata.operators.overlap import overlapping_pairs
from reelstrata.plans.gold import (
    select_primary_directors,
    filter_credits_by_role,
    filter_movies,
)
from reelstrata.storage.scratch import materialize


def lost_director_credits(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Count each director's movies: in total, attributed to them in gold, and attributed to a co-director."""
    director_credits = filter_credits_by_role(credits, "director").select(
        "id", "personId"
    )
    pairs = semi_join(director_credits, filter_movies(titles), ["id"]).distinct()
    # Wrap the person id in a struct so that null sorts first; a plain `min` would ignore it.
    primary_directors = pairs.groupBy("id").agg(
        F.min(struct("personId"))["personId"].alias("personId")
    )
    flagged = pairs.withColumn("isChosen", lit(False)).unionByName(
        primary_directors.withColumn("isChosen", lit(True))
    )
    n_directed = count_if(~col("isChosen"))
    n_primary = count_if("isChosen")
    return (
        filter_not_null(flagged, "personId")
        .groupBy("personId")
        .agg(
            n_directed.alias("directed"),
            n_primary.alias("chosen"),
            (n_directed - n_primary).alias("lost"),
        )
    )


def busiest_directors(
    winners: DataFrame, credits: DataFrame, count: int = 10
) -> DataFrame:
    """Return the directors with the most gold films by person id, each with the most frequent name on those films.

    Grouping by name, as the standard report does, splits a person across spellings and merges people who share a name.
    """
    movie_directors = lookup(
        winners.select("id"),
        filter_not_null(select_primary_directors(credits), "personId"),
        ["id"],
        "inner",
    )
    name_counts = movie_directors.groupBy("personId", "director").count()
    most_common_name = F.min(
        when(isnotnull("director"), struct(-col("count"), "director"))
    )["director"]
    directors = name_counts.groupBy("personId").agg(
        most_common_name.alias("director"),
        F.count("director").alias("spellings"),
        F.sum("count").alias("Movies"),
    )
    return directors.orderBy(desc("Movies"), "personId").limit(count)


def regular_actors(
    titles: DataFrame, credits: DataFrame, at_least: int = 2
) -> DataFrame:
    """Return pairs of primary director and actor with `at_least` or more movies in common."""
    primary_directors = select_primary_directors(
        semi_join(credits, filter_movies(titles), ["id"])
    )
    directors = filter_not_null(primary_directors, "personId").select(
        "id", col("personId").alias("directorId")
    )
    actors = filter_credits_by_role(credits, "actor").select(
        "id", col("personId").alias("actorId")
    )
    return (
        lookup(actors, directors, ["id"], "inner")
        .filter(col("actorId") != col("directorId"))
        .groupBy("directorId", "actorId")
        .agg(count_distinct("id").alias("Movies"))
        .filter(col("Movies") >= at_least)
    )


def costars(credits: DataFrame, at_least: int = 3) -> DataFrame:
    """Return pairs of actors with `at_least` or more titles in common, with no limit on cast size."""
    actor_credits = filter_not_null(
        filter_credits_by_role(credits, "actor"), "personId"
    ).select("personId", "id")
    return overlapping_pairs(actor_credits, at_least).toDF(
        "personA", "personB", "sharedTitles"
    )


def influence(
    credits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each person's title count and PageRank in the bipartite graph of people and titles."""
    valid_credits = filter_not_null(credits, "personId", "id")
    # Assign numeric title ids up front, because every iteration sorts and shuffles them.
    title_index = materialize(
        valid_credits.select("id")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    edges = (
        lookup(valid_credits, title_index, ["id"], "inner")
        .select("personId", "number")
        .distinct()
    )
    return bipartite_page_rank(edges, iterations, damping).toDF(
        "personId", "titles", "influence"
    )


def distances_from_busiest_director(credits: DataFrame) -> DataFrame:
    """Compute each person's distance in shared titles from the director with the most titles; null if unreachable."""
    edges = materialize(
        filter_not_null(credits, "personId", "id")
        .groupBy("personId", "id")
        .agg(bool_or(equals_ignore_case("role", "director")).alias("directs"))
    )
    top_director = (
        edges.filter("directs")
        .groupBy("personId")
        .count()
        .orderBy(desc("count"), "personId")
        .limit(1)
    )
    distances = bipartite_distances(
        edges.select("personId", "id"), top_director.select("personId")
    )
    return edges.select("personId").distinct().join(distances, "personId", "left")
