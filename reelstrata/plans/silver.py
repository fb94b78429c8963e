"""Silver layer: trimmed, typed and deduplicated rows, with consistent column names across both providers.

The `clean_*` functions are row-level transformations that also work on streams. Deduplication is left to
`SilverSpec.rows`, so that jobs unaffected by duplicates can avoid the shuffle.
"""

from collections.abc import Callable, Collection
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from reelstrata.functions.numbers import integer, scaled_count
from reelstrata.functions.text import link_id
from reelstrata.operators.columns import (
    cast_columns,
    rename_columns,
    trim_string_columns,
)
from reelstrata.operators.distinct import distinct_rows
from reelstrata.plans.bronze import bronze_table
from reelstrata.plans.steps import Step, run_steps
from reelstrata.sources.datasets import CREDITS, MERGED, TITLES, Dataset
from reelstrata.sources.landing import LINEAGE_COLUMNS
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.scratch import materialize, release_materialized


class YearRange(NamedTuple):
    """An inclusive range of file years."""

    first: int
    last: int

    def cover(self) -> Column:
        """Return a predicate that checks whether `fileYear` is in range.

        `fileYear` is four digits or '', so string comparison is exact and allows predicate pushdown.
        """
        return col("fileYear").between(f"{self.first:04d}", f"{self.last:04d}")


# Default range of file years for which ratings are included.
RATING_YEARS = YearRange(2010, 2025)

# Maps the ratings provider's column names to their catalogue equivalents.
RATING_COLUMN_RENAMES = {
    "year": "releaseYear",
    "duration": "runtime",
    "mpa": "ageCertification",
    "rating": "imdbScore",
    "votes": "imdbVotes",
    "grossworldwwide": "grossWorldwide",
}

# The silver types of the catalogue's numeric columns.
TITLE_TYPES = {
    "releaseYear": "int",
    "runtime": "int",
    "seasons": "int",
    "imdbScore": "double",
    "imdbVotes": "int",
    "tmdbPopularity": "double",
    "tmdbScore": "int",
}


def clean_ratings(
    bronze: DataFrame, years: YearRange | None = RATING_YEARS
) -> DataFrame:
    """Clean the merged ratings for `years` (all if None), parsing vote counts and extracting `imdbId` from the link."""
    filtered = _cast_string_columns(
        bronze.filter(years.cover()) if years else bronze, MERGED
    )
    typed = cast_columns(
        rename_columns(trim_string_columns(filtered), RATING_COLUMN_RENAMES),
        {"releaseYear": "int", "imdbScore": "double"},
    )
    return typed.withColumns(
        {"imdbVotes": scaled_count(col("imdbVotes")), "imdbId": link_id("movieLink")}
    )


def clean_titles(bronze: DataFrame) -> DataFrame:
    """Trim strings and cast numeric columns in catalogue titles or their change records."""
    return cast_columns(
        trim_string_columns(_cast_string_columns(bronze, TITLES)), TITLE_TYPES
    )


def clean_credits(bronze: DataFrame) -> DataFrame:
    """Trim strings in catalogue credits and cast `personId` to an integer. Non-integer ids become null."""
    credits = trim_string_columns(_cast_string_columns(bronze, CREDITS))
    person_id = col("personId")
    is_integer = dict(credits.dtypes)["personId"] in ("int", "bigint")
    return credits.withColumn(
        "personId",
        person_id.cast("bigint") if is_integer else integer(person_id.cast("string")),
    )


def _cast_string_columns(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast the dataset's declared text columns back to string, so type inference cannot change the silver schema."""
    string_columns = set(dataset.columns) - set(dataset.numbers)
    columns_to_cast = [
        name
        for name, dtype in bronze.dtypes
        if name in string_columns and dtype != "string"
    ]
    return bronze.withColumns(
        {name: col(name).cast("string") for name in columns_to_cast}
    )


class SilverSpec(NamedTuple):
    """A silver table with its source dataset and cleaning function."""

    table: KeyedTable
    source: Dataset
    clean: Callable[[DataFrame], DataFrame]

    def rows(self, bronze: DataFrame) -> DataFrame:
        """Clean and deduplicate bronze rows. Cleaning runs first, so rows differing only in padding are duplicates."""
        return self.clean(bronze.drop(*LINEAGE_COLUMNS)).distinct()

    def rows_of_stored(self, bronze: DataFrame) -> DataFrame:
        """Return the same result as `rows` for a stored table, scanning it several times to minimise the shuffle."""
        return distinct_rows(self.clean(bronze.drop(*LINEAGE_COLUMNS)))


def build_silver_specs(
    lake: Lakehouse, years: YearRange = RATING_YEARS
) -> dict[str, SilverSpec]:
    """Build the three silver table specs, keyed by name. The ratings provider's other two datasets are bronze-only."""
    return {
        "ratings": SilverSpec(
            lake.ratings, MERGED, partial(clean_ratings, years=years)
        ),
        "titles": SilverSpec(lake.titles, TITLES, clean_titles),
        "credits": SilverSpec(lake.credits, CREDITS, clean_credits),
    }


def build_silver_step(lake: Lakehouse, spec: SilverSpec) -> Step:
    """Build the step that populates one silver table from its stored bronze table."""
    return Step(
        spec.table, lambda: spec.rows_of_stored(bronze_table(lake, spec.source).read())
    )


def build_silver_steps(lake: Lakehouse, years: YearRange = RATING_YEARS) -> list[Step]:
    """Build the steps for the whole silver layer."""
    return [
        build_silver_step(lake, spec)
        for spec in build_silver_specs(lake, years).values()
    ]


def run_silver(lake: Lakehouse, years: YearRange = RATING_YEARS) -> None:
    """Overwrite the silver tables from the stored bronze tables."""
    run_steps(lake.spark, build_silver_steps(lake, years))


def reconcile_silver_counts(
    lake: Lakehouse, years: YearRange = RATING_YEARS
) -> DataFrame:
    """For each silver table, count the bronze rows read, filtered out by year, dropped as duplicates, and written."""

    def reconcile_table(name: str, spec: SilverSpec) -> DataFrame:
        is_out_of_range = ~years.cover() if spec.source.yearly else lit(False)
        bronze_flags = (
            bronze_table(lake, spec.source)
            .read()
            .select(lit(False).alias("stored"), is_out_of_range.alias("outside"))
        )
        all_flags = bronze_flags.union(spec.table.read().select(lit(True), lit(False)))
        rows_in = count_if(~col("stored"))
        outside_years = count_if("outside")
        rows_out = count_if("stored")
        return all_flags.agg(
            lit(name).alias("dataset"),
            rows_in.alias("rowsIn"),
            outside_years.alias("outsideYears"),
            (rows_in - outside_years - rows_out).alias("duplicates"),
            rows_out.alias("rowsOut"),
        )

    return reduce(
        DataFrame.union,
        (
            reconcile_table(name, spec)
            for name, spec in build_silver_specs(lake, years).items()
        ),
    )


class RedeliveredYears(NamedTuple):
    """A ratings batch: its materialized silver `rows`, the `years` it overwrites, and those it leaves `empty`."""

    rows: DataFrame
    years: list[str]
    empty: list[str]

    @classmethod
    def of(
        cls,
        lake: Lakehouse,
        delivery: DataFrame,
        years: YearRange,
        file_years: Collection[str],
    ) -> "RedeliveredYears":
        """Clean a batch of bronze ratings. `file_years` lists the years of its files, including empty files."""
        cleaned = materialize(build_silver_specs(lake, years)["ratings"].rows(delivery))
        populated_years = [
            year for (year,) in cleaned.select("fileYear").distinct().collect()
        ]
        empty_years = [
            year
            for year in file_years
            if year not in populated_years and years.first <= int(year) <= years.last
        ]
        return cls(cleaned, populated_years + empty_years, empty_years)

    def store(self, lake: Lakehouse) -> None:
        """Overwrite the silver partitions for these years, leaving other partitions untouched."""
        lake.ratings.replace_partitions(self.rows, self.empty)
        release_materialized(self.rows)


def reload_rating_years(
    lake: Lakehouse,
    delivery: DataFrame,
    years: YearRange = RATING_YEARS,
    file_years: Collection[str] = (),
) -> None:
    """Overwrite the silver ratings partitions for the years that have rows or files in the batch."""
    RedeliveredYears.of(lake, delivery, years, file_years).store(lake)


def summarise_ratings_by_file_year(ratings: DataFrame) -> DataFrame:
    """Return the row count, distinct film count and total votes per file year, for validating a reload."""
    per_film = ratings.groupBy("fileYear", "imdbId").agg(
        count("*").alias("rows"), F.sum("imdbVotes").alias("votes")
    )
    return per_film.groupBy("fileYear").agg(
        F.sum("rows").alias("rowCount"),
        count_if(col("imdbId") != "").alias("films"),
        F.sum("votes").alias("totalVotes"),
    )
