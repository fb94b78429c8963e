"""Consistency and referential integrity checks for the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from reelstrata.functions.text import equals_ignore_case
from reelstrata.operators.joins import filter_not_null
from reelstrata.sources.datasets import TITLES


def conflicting_ids(titles: DataFrame) -> DataFrame:
    """Return the ids with more than one distinct cleaned row, and the source columns that conflict."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    conflicting_columns = (
        when(has_conflict(name), source_name)
        for source_name, name in zip(TITLES.header, TITLES.columns, strict=True)
        if name != "id"
    )
    return (
        filter_not_null(titles, "id")
        .distinct()
        .groupBy("id")
        .agg(
            count("*").alias("versions"),
            concat_ws(",", *conflicting_columns).alias("differing"),
        )
        .filter(col("versions") > 1)
    )


def credit_problems(titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Return the ids of orphaned credits (no matching title) and of movies with no credits or no director."""
    title_flags = titles.select(
        "id",
        lit(True).alias("isTitle"),
        equals_ignore_case("type", "movie").alias("isMovie"),
    )
    credit_flags = credits.select(
        "id",
        lit(True).alias("isCredit"),
        equals_ignore_case("role", "director").alias("directs"),
    )

    def none_match(flag: str) -> Column:
        return count_if(flag) == 0

    problem = (
        when(none_match("isTitle"), "no_title")
        .when(none_match("isMovie"), None)
        .when(none_match("isCredit"), "no_credits")
        .when(none_match("directs"), "no_director")
    )
    grouped_by_id = filter_not_null(
        title_flags.unionByName(credit_flags, allowMissingColumns=True), "id"
    ).groupBy("id")
    return filter_not_null(
        grouped_by_id.agg(
            problem.alias("problem"), count_if("isCredit").alias("creditRows")
        ),
        "problem",
    )
