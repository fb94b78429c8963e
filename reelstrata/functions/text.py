"""String column helpers for matching text and extracting ids, years, words and list items."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
)

# Patterns for the year in the ratings provider's file paths and the film id in its links.
FILE_YEAR_PATTERN = r"/Data/(\d{4})/"
LINK_ID_PATTERN = r"/title/(tt[0-9]+)/"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalise_join_key(text: Column | str) -> Column:
    """Normalise an id or title for joins across providers: lowercase it and replace empty strings with null."""
    return null_if_empty(lower(text))


def equals_ignore_case(text: Column | str, value: str) -> Column:
    """Check whether the string equals `value`, ignoring case."""
    return lower(text) == value.lower()


def file_year(path: Column | str) -> Column:
    """Extract the four-digit year directory from a path, or '' if there is none."""
    return regexp_extract(path, FILE_YEAR_PATTERN, 1)


def link_id(link: Column | str) -> Column:
    """Extract the film id from a link, or '' if there is none."""
    return regexp_extract(link, LINK_ID_PATTERN, 1)


def words(text: Column | str) -> Column:
    """Tokenise the text into lowercase alphanumeric words, preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def list_items(text: Column | str) -> Column:
    """The trimmed, non-empty items of a list written as `['drama', 'crime']`."""
    return array_remove(regexp_extract_all(text, lit("' *+([^']*[^' ])? *+'"), 1), "")


def extract_first_item(text: Column | str) -> Column:
    """Extract the first quoted item of a list literal, or null if it is missing or empty."""
    return null_if_empty(regexp_extract(text, "'([^']*)'", 1))
