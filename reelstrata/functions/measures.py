"""Convert durations, monetary amounts and timestamps to numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    when,
)

from reelstrata.functions.text import null_if_empty

_DURATION = r"\A(?=\d)(?:(\d++)h)?(?: ?(\d++)m)?\z"
_AMOUNT = r"(\d[\d,]*+)(?: \(estimated\))?\z"
_MONEY = rf"\A([^\d ]++){_AMOUNT}"


def minutes(duration: Column) -> Column:
    """Parse a duration such as `1h 45m`, `1h45m`, `2h` or `45m` into minutes; null for other formats."""

    def extract_number(group: int) -> Column:
        return concat(lit("0"), regexp_extract(duration, _DURATION, group)).cast(
            "double"
        )

    return when(
        duration.rlike(_DURATION),
        (extract_number(1) * 60 + extract_number(2)).try_cast("int"),
    )


def currency(money: Column) -> Column:
    """Extract the currency symbol, e.g. `CA$` from `CA$1,200,000 (estimated)`; null if unparseable."""
    return null_if_empty(regexp_extract(money, _MONEY, 1))


def amount(money: Column) -> Column:
    """Extract the amount, e.g. 1200000 from `CA$1,200,000 (estimated)`; null if unparseable or on bigint overflow."""
    return null_if_empty(replace(regexp_extract(money, _MONEY, 2), lit(","))).try_cast(
        "bigint"
    )


def dollars(money: Column) -> Column:
    """Return the amount if the currency symbol is exactly `$`, otherwise null."""
    digits = replace(substring_index(substr(money, lit(2)), " ", 1), lit(","))
    return when(money.rlike(rf"\A\${_AMOUNT}"), digits.try_cast("bigint"))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole seconds since the Unix epoch, regardless of the session time zone."""
    return (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
