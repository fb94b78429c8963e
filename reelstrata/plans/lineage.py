"""Record-level lineage from each gold film back to its source records in the landing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from reelstrata.operators.columns import rename_columns
from reelstrata.operators.joins import lookup
from reelstrata.plans.bronze import bronze_table
from reelstrata.plans.gold import credit_sort_key, filter_credits_by_role, winning_rows
from reelstrata.plans.silver import RATING_YEARS, YearRange, build_silver_specs
from reelstrata.sources.landing import LINEAGE_COLUMNS
from reelstrata.storage.lakehouse import FILM_KEY, Lakehouse
from reelstrata.storage.tables import Table

_TITLE = ("titlePath", "titleRecord")
_RATING = ("ratingPath", "ratingRecord")
_CREDIT = ("creditPath", "creditRecord")


def build_film_lineage(
    titles: DataFrame, ratings: DataFrame, credits: DataFrame
) -> DataFrame:
    """Return each gold film's `id` and the source file and record number of its title, rating and director.

    The inputs must be cleaned rows that still have their `LINEAGE_COLUMNS`. Ties between records that produce the same
    values, such as duplicates, are broken by the lowest path and record number.
    """

    def rename_lineage_columns(df: DataFrame, aliases: tuple[str, str]) -> DataFrame:
        return rename_columns(df, dict(zip(LINEAGE_COLUMNS, aliases, strict=True)))

    best_matches = winning_rows(
        rename_lineage_columns(titles, _TITLE),
        rename_lineage_columns(ratings, _RATING),
        _TITLE,
        _RATING,
    )
    primary_credit = F.min(struct(credit_sort_key(), *_CREDIT))
    directors = (
        filter_credits_by_role(rename_lineage_columns(credits, _CREDIT), "director")
        .groupBy("id")
        .agg(primary_credit.alias("credit"))
    )
    credit_columns = (col("credit")[name].alias(name) for name in _CREDIT)
    return lookup(best_matches, directors, ["id"]).select(
        *FILM_KEY, "id", *_TITLE, *_RATING, *credit_columns
    )


def get_lineage_table(lake: Lakehouse) -> Table:
    """Return the table that stores the output of `build_film_lineage`."""
    return lake.table("gold", "movie_lineage")


def write_lineage(lake: Lakehouse, years: YearRange = RATING_YEARS) -> Table:
    """Overwrite and return the lineage table. The source bronze tables must include the lineage columns."""
    specs = build_silver_specs(lake, years)
    table = get_lineage_table(lake)
    cleaned = {
        name: spec.clean(bronze_table(lake, spec.source).read())
        for name, spec in specs.items()
    }
    table.overwrite(build_film_lineage(**cleaned))
    return table
