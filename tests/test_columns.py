"""Tests for multi-column operators and row filters."""

import math

import pytest

from reelstrata.operators import columns, filters
from tests.helpers import make_df, collect_rows


def test_camel_case_columns_handles_special_characters(spark):
    df = make_df(spark, "a int, b int, c int", [(1, 2, 3)]).toDF(
        "Movie Link", "u.s. `gross`", "***"
    )
    assert columns.camel_case_columns(df).columns == ["movieLink", "uSGross", "***"]


def test_camel_case_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="'Movie Link' and 'movie_link'"):
        columns.camel_case_columns(
            make_df(spark, "a int, b int", []).toDF("Movie Link", "movie_link")
        )


def test_rename_columns_rejects_missing_column(spark):
    with pytest.raises(ValueError, match="gross"):
        columns.rename_columns(make_df(spark, "a int", []), {"gross": "takings"})


def test_trim_string_columns_strips_only_spaces(spark):
    df = make_df(
        spark, "a string, b string, n int", [("  x y ", "\tz\n", 1), ("  ", None, None)]
    )
    assert collect_rows(columns.trim_string_columns(df.toDF("a.a", "b", "n"))) == [
        ("x y", "\tz\n", 1),
        ("", None, None),
    ]


def test_cast_columns_truncates_fractions_and_nulls_invalid_values(spark):
    values = [("7.9", 7.9, 7.9), ("TBD", 3e9, math.inf), (None, math.nan, math.nan)]
    cast_df = columns.cast_columns(
        make_df(spark, "a string, b double, c double", values),
        {"a": "int", "b": "int", "c": "double"},
    )
    assert collect_rows(cast_df) == [
        (7, 7, 7.9),
        (None, None, None),
        (None, None, None),
    ]


def test_infer_types_preserves_all_values(spark):
    df = make_df(
        spark,
        "a string, b string, c string, d string",
        [("1",) * 4, (None, "5000000000", " .5", "x")],
    )
    typed_df = columns.infer_types(df, df.columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
    ]
    assert collect_rows(typed_df) == [(1, 1, 1.0, "1"), (None, 5_000_000_000, 0.5, "x")]


def test_columns_are_coalesced_independently(spark):
    df = make_df(
        spark,
        "score double, votes int, newScore double, newVotes int",
        [(5.0, 10, None, 20)],
    )
    assert collect_rows(
        columns.coalesce_columns(df, {"score": "newScore", "votes": "newVotes"})
    ) == [(5.0, 20)]


def test_filter_by_requires_all_conditions_and_excludes_nulls(spark):
    df = make_df(
        spark,
        "year int, genres string",
        [(2012, "drama"), (2011, "drama"), (2012, "crime"), (None, "drama")],
    )
    conditions = {
        "year": filters.between(2012, 2013),
        "genres": filters.containing("ram"),
    }
    assert collect_rows(filters.filter_by(df, conditions)) == [(2012, "drama")]
    with pytest.raises(ValueError, match="score"):
        filters.filter_by(df, {"score": filters.at_least(6)})
