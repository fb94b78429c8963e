"""Analyses of the ratings provider's cleaned rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, try_sum

from reelstrata.functions.measures import dollars
from reelstrata.operators.joins import lookup, filter_not_null
from reelstrata.operators.ordered import exact_median
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys, lowest
from reelstrata.plans.gold import identified
from reelstrata.storage.scratch import materialize


def yearly_drift(ratings: DataFrame) -> DataFrame:
    """Compute the change in each film's score and votes since the previous file year it appears in.

    Ratings are deduplicated by highest vote count, so the window has one row per film and file year.
    """
    yearly = first_per_key(
        identified(ratings),
        ["imdbId", "fileYear"],
        desc_nulls_last_keys("imdbVotes", "imdbScore"),
    )

    def lag_by_year(name: str) -> Column:
        return lag(name).over(Window.partitionBy("imdbId").orderBy("fileYear"))

    drift = yearly.select(
        "imdbId",
        "fileYear",
        lag_by_year("fileYear").alias("previousFileYear"),
        "imdbScore",
        "imdbVotes",
        (col("imdbScore") - lag_by_year("imdbScore")).alias("scoreChange"),
        (col("imdbVotes").cast("bigint") - lag_by_year("imdbVotes")).alias(
            "votesChange"
        ),
    )
    return filter_not_null(drift, "previousFileYear")


def box_office(ratings: DataFrame) -> DataFrame:
    """Aggregate worldwide gross in dollars per release year, using each film's latest non-estimated figure.

    A total that overflows bigint is null.
    """
    raw_gross = col("grossWorldwide")
    reported = (
        identified(ratings)
        .filter(~raw_gross.endswith("(estimated)"))
        .withColumn("gross", dollars(raw_gross))
    )
    latest_first = desc_nulls_last_keys("fileYear", "gross") + lowest("releaseYear")
    latest = first_per_key(filter_not_null(reported, "gross"), ["imdbId"], latest_first)
    films = materialize(latest.select("releaseYear", "imdbId", "gross"))
    totals = films.groupBy("releaseYear").agg(
        count("*").alias("films"),
        try_sum("gross").alias("totalGross"),
        F.min(struct(-col("gross"), "imdbId"))["imdbId"].alias("topImdbId"),
    )
    medians = exact_median(films, ["releaseYear"], "gross", "medianGross")
    return lookup(totals, medians, ["releaseYear"], nulls_match=True).select(
        "releaseYear", "films", "totalGross", "medianGross", "topImdbId"
    )


def budget_returns(ratings: DataFrame) -> DataFrame:
    """Compute worldwide gross per budget dollar and the number of films grossing above budget, by release year.

    Each film is counted once, using its latest rating with both figures in dollars.
    """
    parsed = identified(ratings).withColumns(
        {name: dollars(col(name)) for name in ("budget", "grossWorldwide")}
    )
    valid = filter_not_null(parsed, "grossWorldwide").filter(col("budget") > 0)
    films = first_per_key(
        valid,
        ["imdbId"],
        desc_nulls_last_keys("fileYear", "grossWorldwide", "budget")
        + lowest("releaseYear"),
    )
    total_budget, total_gross = (
        F.sum(col(name).cast("double")) for name in ("budget", "grossWorldwide")
    )
    return films.groupBy("releaseYear").agg(
        count("*").alias("films"),
        count_if(col("grossWorldwide") > col("budget")).alias("aboveBudget"),
        (total_gross / total_budget).alias("grossPerBudgetDollar"),
    )
