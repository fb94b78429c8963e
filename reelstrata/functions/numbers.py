"""Parse numbers from unvalidated strings. Invalid values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring_index,
    translate,
    trim,
    when,
)

from reelstrata.functions.text import is_full_match, null_if_empty

# Spark's casts also accept `NaN`, `7d`, `0x1p3` and surrounding tabs, so validate with a regex first.
_INTEGER = r"[+-]?\d++"
_FIXED_POINT = r"[+-]?\d++\.?\d*+"
_DECIMAL = r"([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?"
_SCALED = rf"\A{_DECIMAL}[KM]?\z"
# Numbers without a plus sign or redundant zeros, which a cast would drop.
_PLAIN_INTEGER = r"0|-?[1-9]\d*+"
_PLAIN_DECIMAL = r"-?(?=\.?\d)(?:0|[1-9]\d*+)?(?:\.(?:0|\d*[1-9]))?"
_DOUBLE_DIGITS = 15
_BIGINT_DIGITS = 19
# Strings up to this length stay below 10^15 even with an M suffix, so a double holds the integer part exactly.
_MAX_EXACT_LENGTH = 10

# Column types from narrowest to widest; each can hold the values of the preceding types.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def decimal_number(text: Column) -> Column:
    """Parse a string in decimal or scientific notation as a finite double."""
    number = text.try_cast("double")
    return when(is_full_match(text, _DECIMAL) & (F.abs(number) < math.inf), number)


def integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a bigint."""
    return when(is_full_match(text, _INTEGER), text.try_cast("bigint"))


def whole_part(text: Column, dtype: str = "int") -> Column:
    """Parse and truncate a decimal (`2014.0` to 2014, `7.9` to 7). Return null if it overflows `dtype`."""
    return when(
        is_full_match(text, _FIXED_POINT), substring_index(text, ".", 1).try_cast(dtype)
    ).when(is_full_match(text, _DECIMAL), text.try_cast("double").try_cast(dtype))


def scaled_count(text: Column, dtype: str = "int") -> Column:
    """Parse a count with an optional K (thousands) or M (millions) suffix, truncated to an integer.

    The suffix is parsed as an exponent rather than a multiplier, because 2.01 * 1e6 is slightly less than 2010000.
    """
    fits_double = (octet_length(text) <= _MAX_EXACT_LENGTH) & is_full_match(
        text, f"{_FIXED_POINT}[KM]?"
    )
    scientific = replace(replace(text, lit("K"), lit("e3")), lit("M"), lit("e6"))
    return when(fits_double, scientific.try_cast("double").try_cast(dtype)).when(
        text.rlike(_SCALED), _extract_integer_part(text).try_cast(dtype)
    )


def _extract_integer_part(text: Column) -> Column:
    """Extract the sign and integer digits of an arbitrary-length count by shifting its decimal point."""
    sign, int_part, fraction, exponent = (
        regexp_extract(text, _SCALED, group) for group in (1, 2, 3, 4)
    )
    unit_exponent = when(text.endswith("K"), 3).when(text.endswith("M"), 6).otherwise(0)
    decimal_pos = (
        length(int_part)
        + unit_exponent
        + coalesce(null_if_empty(exponent).cast("double"), lit(0))
    )
    # Cap the padding so that a huge exponent cannot exhaust memory; anything wider would overflow anyway.
    width = least(greatest(decimal_pos, lit(0)), length(text) + _BIGINT_DIGITS).cast(
        "int"
    )
    return concat(sign, lit("0"), rpad(concat(int_part, fraction), width, "0"))


def strip_unit_suffix(text: Column) -> Column:
    """Remove the trailing K or M suffix recognised by `scaled_count`."""
    return regexp_replace(text, r"[KM]\z", "")


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the narrowest type in `TYPE_WIDENING_ORDER` that fits all non-null values, or 'string' if none."""
    # Letters sort after the colon and digits before it, so most non-numeric values skip the regex.
    type_rank = (
        when(
            (text > ":") | ~is_full_match(text, f" *+{_DECIMAL} *+"),
            TYPE_WIDENING_ORDER.index("string"),
        )
        .when(
            integer(text).between(-(2**31), 2**31 - 1), TYPE_WIDENING_ORDER.index("int")
        )
        .when(integer(text).isNotNull(), TYPE_WIDENING_ORDER.index("bigint"))
        .when(text.isNotNull(), TYPE_WIDENING_ORDER.index("double"))
    )
    return _widest_type(type_rank)


def infer_lossless_type(text: Column) -> Column:
    """Aggregate like `infer_narrowest_type`, but for storage: padding may be lost, but never digits (as in `007`)."""
    trimmed = trim(text)
    is_integer = is_full_match(trimmed, _PLAIN_INTEGER)
    fits_double = (
        length(translate(trimmed, "-.", "")) <= _DOUBLE_DIGITS
    ) & is_full_match(trimmed, _PLAIN_DECIMAL)
    type_rank = (
        when(text > ":", TYPE_WIDENING_ORDER.index("string"))
        .when(
            is_integer & trimmed.try_cast("int").isNotNull(),
            TYPE_WIDENING_ORDER.index("int"),
        )
        .when(
            is_integer & trimmed.try_cast("bigint").isNotNull(),
            TYPE_WIDENING_ORDER.index("bigint"),
        )
        .when(text.isNotNull(), TYPE_WIDENING_ORDER.index("double"))
    )
    is_lossless_double = (text <= ":") & (
        fits_double | trimmed.try_cast("double").cast("string").eqNullSafe(trimmed)
    )
    widest = _widest_type(type_rank)
    all_lossless = bool_and(text.isNull() | is_lossless_double)
    return when((widest != "double") | all_lossless, widest).otherwise("string")


def _widest_type(type_rank: Column) -> Column:
    return coalesce(
        get(lit(list(TYPE_WIDENING_ORDER)), F.max(type_rank)), lit("string")
    )
