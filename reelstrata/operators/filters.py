"""Row filters specified as one condition per column."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame

from reelstrata.operators.columns import column, require_columns

Condition = Callable[[Column], Column]


def between(low: object, high: object) -> Condition:
    """Match values between `low` and `high`, inclusive."""
    return lambda value: value.between(low, high)


def at_least(low: object) -> Condition:
    """Match values greater than or equal to `low`."""
    return lambda value: value >= low


def one_of(*choices: object) -> Condition:
    """Match values equal to any of `choices`."""
    return lambda value: value.isin(*choices)


def containing(substring: str) -> Condition:
    """Match values that contain `substring`."""
    return lambda value: value.contains(substring)


def filter_by(df: DataFrame, conditions: Mapping[str, Condition]) -> DataFrame:
    """Keep rows that satisfy every column's condition. Nulls match none of the conditions in this module."""
    require_columns(df, list(conditions))
    return reduce(
        lambda acc, name: acc.filter(conditions[name](column(name))), conditions, df
    )
