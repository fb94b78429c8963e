"""Entity resolution for catalogue ids that may refer to the same film."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, explode, lit

from reelstrata.functions.text import normalise_join_key, null_if_empty
from reelstrata.operators.components import connected_components
from reelstrata.operators.joins import lookup, filter_not_null
from reelstrata.plans.gold import filter_movies
from reelstrata.storage.scratch import materialize


def identity_clusters(titles: DataFrame) -> DataFrame:
    """Cluster movie ids that are transitively linked by a shared ratings id or a shared title and year.

    Each id is linked to the lowest id with the same match key, which connects the group without generating all pairs.
    """
    movies = filter_not_null(filter_movies(titles), "id")
    id_key = concat(lit("id "), normalise_join_key("imdbId"))
    title_year_key = concat(
        col("releaseYear").cast("string"), lit(" "), null_if_empty(col("title"))
    )
    match_keys = filter_not_null(
        movies.select("id", explode(array(id_key, title_year_key)).alias("mark")),
        "mark",
    )
    id_ranges = match_keys.groupBy("mark").agg(
        F.min("id").alias("lowestId"), F.max("id").alias("highestId")
    )
    shared_keys = materialize(id_ranges.filter(col("lowestId") != col("highestId")))
    components = connected_components(
        lookup(match_keys, shared_keys, ["mark"], "inner").select("id", "lowestId")
    )

    clusters = components.groupBy("component").agg(
        F.min("node").alias("clusterId"), count("*").alias("size")
    )
    members = lookup(components, clusters, ["component"]).withColumnRenamed(
        "node", "id"
    )
    all_movies = movies.select("id").distinct().join(members, "id", "left")
    return all_movies.select(
        "id",
        coalesce("clusterId", "id").alias("clusterId"),
        coalesce("size", lit(1)).alias("clusterSize"),
    )
