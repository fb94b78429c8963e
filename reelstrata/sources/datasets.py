"""Definitions of the five CSV datasets that the two providers deliver."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from reelstrata.functions.names import to_camel_case
from reelstrata.sources.csv_files import CsvDialect


@dataclass(frozen=True, eq=False)
class Dataset:
    """A set of CSV files with a common schema, and their target bronze table."""

    name: str
    table: str
    # Case-sensitive glob for the path suffix. `*` matches any text without a slash.
    path_ending: str
    header: tuple[str, ...]
    dialect: CsvDialect = CsvDialect.MULTI_LINE
    # Whether the files are partitioned into one folder per year.
    yearly: bool = False
    # Types of the numeric bronze columns; all other columns remain strings.
    numbers: Mapping[str, str] = field(default_factory=dict)
    # Column names introduced downstream in silver and gold, by renaming or adding columns.
    later_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in camelCase."""
        return [to_camel_case(name) for name in self.header]

    def holds(self, path: Column) -> Column:
        """Return whether the path matches this dataset's file pattern."""
        return path.rlike(
            "[^/]*".join(map(re.escape, self.path_ending.split("*"))) + r"\z"
        )


# Expected headers, spelled exactly as in the providers' files.
_FILM_LIST_HEADER = (
    "Title",
    "Movie Link",
    "Year",
    "Duration",
    "MPA",
    "Rating",
    "Votes",
)
_FINANCIAL_HEADER = (
    "budget",
    "grossWorldWWide",
    "gross_US_Canada",
    " Opening Weekend (USD) ",
)
_CREDITS_HEADER = ("person_id", "id", "name", "character", "role")
_TITLES_HEADER = (
    "id",
    "title",
    "type",
    "description",
    "release_year",
    "age_certification",
    "runtime",
    "genres",
    "production_countries",
    "seasons",
    "imdb_id",
    "imdb_score",
    "imdb_votes",
    "tmdb_popularity",
    "tmdb_score",
)

MERGED = Dataset(
    name="merged",
    table="ratings_merged",
    path_ending="/Data/*/merged_movies_data_*.csv",
    header=(*_FILM_LIST_HEADER, *_FINANCIAL_HEADER),
    yearly=True,
    later_columns=(
        "releaseYear",
        "runtime",
        "ageCertification",
        "imdbScore",
        "imdbVotes",
        "grossWorldwide",
        "imdbId",
    ),
)
MOVIES = Dataset(
    name="movies",
    table="ratings_movies",
    path_ending="/Data/*/imdb_movies_*.csv",
    header=_FILM_LIST_HEADER,
    yearly=True,
)
ADVANCED = Dataset(
    name="advanced",
    table="ratings_advanced",
    path_ending="/Data/*/advanced_movies_details_*.csv",
    header=("Movie Link", *_FINANCIAL_HEADER),
    yearly=True,
)
TITLES = Dataset(
    name="titles",
    table="catalog_titles",
    path_ending="/titles.csv",
    header=_TITLES_HEADER,
    numbers={
        "imdbScore": "double",
        "imdbVotes": "double",
        "tmdbPopularity": "double",
        "tmdbScore": "double",
    },
    later_columns=(
        "movieLink",
        "ratedScore",
        "ratedVotes",
        "imdbRatingSource",
        "director",
    ),
)
CREDITS = Dataset(
    name="credits",
    table="catalog_credits",
    path_ending="/credits.csv",
    header=_CREDITS_HEADER,
    dialect=CsvDialect.SINGLE_LINE,
    numbers={"personId": "bigint"},
)
DATASETS = (MERGED, MOVIES, ADVANCED, TITLES, CREDITS)


def dataset_name_from_path(path: Column) -> Column:
    """Return the name of the dataset that matches the path, or null if none does."""
    return coalesce(*(when(dataset.holds(path), dataset.name) for dataset in DATASETS))


def filter_dataset_files(df: DataFrame) -> DataFrame:
    """Keep the rows whose `path` matches a dataset, and add its name as `dataset`."""
    return df.withColumn("dataset", dataset_name_from_path(col("path"))).filter(
        isnotnull("dataset")
    )
