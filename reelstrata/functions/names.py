"""Normalise raw CSV header names to camelCase column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    substr,
    substring,
    transform,
    upper,
    when,
)

from reelstrata.functions.text import words


def to_camel_case(name: str) -> str:
    """Convert a name like `gross_US_Canada` to `grossUsCanada`; a name without letters or digits is unchanged.

    Not idempotent: existing camelCase is lowercased (`movieLink` becomes `movielink`), so apply it only once.
    """
    match re.findall(r"[^\W_]+", name.lower()):
        case [first, *rest]:
            return first + "".join(word[0].upper() + word[1:] for word in rest)
        case _:
            return name


def camel_cased(name: Column) -> Column:
    """Convert a column of names to camelCase, using the same rule as `to_camel_case`."""

    def capitalise_unless_first(word: Column, index: Column) -> Column:
        capitalised = concat(upper(substring(word, 1, 1)), substr(word, lit(2)))
        return when(index == 0, word).otherwise(capitalised)

    joined = array_join(transform(words(name), capitalise_unless_first), "")
    return when(joined != "", joined).otherwise(name)


def bare_name(name: Column) -> Column:
    """Lowercase a name and strip spaces and punctuation, so that formatting variants compare equal."""
    return array_join(words(name), "")
