"""Normalised silver tables for data the main tables keep as text or denormalised: measures, lists and people."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    posexplode,
    struct,
    when,
)

from reelstrata.functions.measures import amount, currency, dollars, minutes
from reelstrata.functions.text import equals_ignore_case, list_items, null_if_empty
from reelstrata.operators.joins import filter_not_null
from reelstrata.plans.steps import Step, run_steps
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.tables import Table

# Maps each list item type to its source column in the titles table.
LIST_COLUMNS = {"genre": "genres", "country": "productionCountries"}


def rating_measures(ratings: DataFrame) -> DataFrame:
    """Parse the ratings' runtime, budget and USD box office figures into numeric columns, and deduplicate the rows."""
    box_office_columns = (
        dollars(col(name)).alias(name)
        for name in ("grossWorldwide", "grossUsCanada", "openingWeekendUsd")
    )
    return ratings.select(
        "movieLink",
        "fileYear",
        minutes(col("runtime")).alias("runtimeMinutes"),
        currency(col("budget")).alias("budgetCurrency"),
        amount(col("budget")).alias("budgetAmount"),
        *box_office_columns,
    ).distinct()


def list_links(titles: DataFrame, list_column: str) -> DataFrame:
    """Explode a list column into one row per title `id` and `item`, with the item's first `position` (1-based)."""
    items = filter_not_null(titles, "id").select(
        "id", posexplode(list_items(list_column)).alias("index", "item")
    )
    return items.groupBy("id", "item").agg((F.min("index") + 1).alias("position"))


def person_credits(credits: DataFrame) -> DataFrame:
    """Return the distinct person-title bridge rows, with role and character but without person names."""
    return (
        filter_not_null(credits, "personId", "id")
        .select("personId", "id", "role", "character")
        .distinct()
    )


def people(credits: DataFrame) -> DataFrame:
    """Return one row per person, with their most frequent name across distinct credits and title counts by role."""
    valid_credits = filter_not_null(credits, "personId")
    name_counts = (
        valid_credits.distinct()
        .groupBy("personId", null_if_empty(col("name")).alias("name"))
        .count()
    )
    most_frequent = F.min(when(isnotnull("name"), struct(-col("count"), "name")))
    names = name_counts.groupBy("personId").agg(
        most_frequent["name"].alias("name"), count("name").alias("spellings")
    )
    role_flags = valid_credits.groupBy("personId", "id").agg(
        *(
            bool_or(equals_ignore_case("role", role) & isnotnull("id")).alias(role)
            for role in ("actor", "director")
        )
    )
    title_counts = role_flags.groupBy("personId").agg(
        count_if("actor").alias("titlesActed"),
        count_if("director").alias("titlesDirected"),
    )
    return names.join(title_counts, "personId")


def get_normalised_tables(lake: Lakehouse) -> dict[str, Table]:
    """Return the normalised silver tables, keyed by name."""
    names = (
        "rating_measures",
        *(f"title_{item_type}" for item_type in LIST_COLUMNS),
        "people",
        "person_credits",
    )
    return {name: lake.table("silver", name) for name in names}


def write_rating_measures(lake: Lakehouse, ratings: DataFrame) -> Table:
    """Overwrite and return the `rating_measures` table."""
    table = get_normalised_tables(lake)["rating_measures"]
    table.overwrite(rating_measures(ratings))
    return table


def write_bridge_tables(lake: Lakehouse, titles: DataFrame) -> dict[str, Table]:
    """Overwrite the title-genre and title-country bridge tables and return them, keyed by item type."""
    tables = {
        item_type: get_normalised_tables(lake)[f"title_{item_type}"]
        for item_type in LIST_COLUMNS
    }
    steps = [
        Step(tables[item_type], partial(list_links, titles, column))
        for item_type, column in LIST_COLUMNS.items()
    ]
    run_steps(lake.spark, steps)
    return tables


def write_person_tables(lake: Lakehouse, credits: DataFrame) -> Table:
    """Overwrite the `people` and `person_credits` tables, and return the `people` table."""
    people_table, bridge_table = (
        get_normalised_tables(lake)[name] for name in ("people", "person_credits")
    )
    run_steps(
        lake.spark,
        [
            Step(people_table, partial(people, credits)),
            Step(bridge_table, partial(person_credits, credits)),
        ],
    )
    return people_table
