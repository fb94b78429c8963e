"""Parquet exports of the providers' raw data, one `<name>.parquet` per table in a folder."""

from pyspark.sql import DataFrame, SparkSession

_TITLE_FIELDS = (
    "id string, title string, type string, description string, release_year string, age_certification string, "
    "runtime string, genres string, production_countries string, seasons string, imdb_id string, "
    "imdb_score double, imdb_votes double, tmdb_popularity double, tmdb_score double"
)
_FILM_LIST_FIELDS = "title string, movie_link string, year string, duration string, mpa string, rating string, votes string"
_FINANCIAL_FIELDS = "budget string, grossworldwwide string, gross_us_canada string, opening_weekend_usd string"
_CHANGE_FIELDS = "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, deleted boolean"

SCHEMAS = {
    "catalog_titles": _TITLE_FIELDS,
    "catalog_credits": "person_id bigint, id string, name string, character string, role string",
    "ratings_merged": f"{_FILM_LIST_FIELDS}, {_FINANCIAL_FIELDS}, file_path string",
    "ratings_movies": f"{_FILM_LIST_FIELDS}, file_path string",
    "ratings_advanced": f"movie_link string, {_FINANCIAL_FIELDS}, file_path string",
    "title_changes": f"{_CHANGE_FIELDS}, {_TITLE_FIELDS}",
    "landing_files": "path string, modified_at timestamp_ntz, content string",
}


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named export with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
