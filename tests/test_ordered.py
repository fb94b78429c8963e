"""Tests for operators that depend on per-key ordering, checked against sorting in Python."""

import random
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import zip_longest
from statistics import median

from reelstrata.operators.ordered import exact_median, with_next_time
from reelstrata.operators.ranking import desc_nulls_last_keys, lowest, top_per_key
from tests.helpers import assert_same_rows, get_executed_plan, make_df


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = make_df(
        spark,
        "k int, v int, name string",
        [(1, None, "a"), (1, 5, "c"), (1, 5, "b"), (None, 1, "d")],
    )
    top_df = top_per_key(df, ["k"], desc_nulls_last_keys("v") + lowest("name"), 2)
    assert_same_rows(top_df, [(1, 5, "b", 1), (1, 5, "c", 2), (None, 1, "d", 1)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_with_next_time_handles_minute_boundaries_and_gaps(spark):
    rng = random.Random(5)
    start = datetime(1969, 12, 31, 20)
    timestamps = {
        key: sorted(
            start + timedelta(seconds=n / 2) for n in rng.sample(range(span), count)
        )
        for key, span, count in [
            ("busy", 60_000, 300),
            ("sparse", 10**8, 5),
            ("once", 10, 1),
            (None, 60_000, 9),
        ]
    }
    df = make_df(
        spark,
        "k string, at timestamp_ntz",
        [(key, ts) for key in timestamps for ts in timestamps[key]],
    )
    expected = [
        (key, *pair)
        for key, values in timestamps.items()
        for pair in zip_longest(values, values[1:])
    ]
    assert_same_rows(with_next_time(df, ["k"], "at", "next"), expected)


def test_median_is_exact_across_bigint_range(spark):
    rng = random.Random(6)
    groups = {
        "one": [7],
        "far apart": [-(2**63), 2**63 - 1],
        "repeats": [5] * 40 + [2**21] * 40,
        "odd": [rng.randrange(2**50) for _ in range(101)],
        None: [rng.randrange(-(2**23), 2**23) for _ in range(100)],
    }
    df = make_df(
        spark,
        "k string, v bigint",
        [(key, value) for key in groups for value in groups[key]],
    )
    expected = {
        key: float(median(map(Fraction, values))) for key, values in groups.items()
    }
    assert dict(exact_median(df, ["k"], "v", "median").collect()) == expected
