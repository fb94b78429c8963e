"""Tests that deduplication is exact and avoids shuffling unique rows."""

import math
from itertools import product

import pytest
from pyspark.sql.functions import col, concat, lit, md5

from reelstrata.operators.distinct import distinct_rows
from reelstrata.plans.bronze import bronze_table
from reelstrata.plans.silver import build_silver_specs, build_silver_step
from reelstrata.sources.datasets import CREDITS
from tests.helpers import make_df, collect_rows, get_shuffle_write_bytes


@pytest.mark.parametrize("options", [{}, {"words": 1}])
def test_distinct_rows_matches_builtin_distinct(spark, options):
    # Spark's hash functions skip nulls, so rows that differ only in null position have the same fingerprint.
    values = list(
        product([None, "", "a"], [None, "", "a"], [None, 0.0, -0.0, math.nan, 1.5])
    )
    values += [("alone", None, -0.0), *((str(n % 300), "b", 1.0) for n in range(400))]
    df = make_df(
        spark, "a string, count string, c double", values + values[::7]
    ).repartition(5)
    deduplicated_df = distinct_rows(df, **options)
    assert deduplicated_df.dtypes == df.dtypes
    assert sorted(map(repr, collect_rows(deduplicated_df))) == sorted(
        map(repr, collect_rows(df.distinct()))
    )


def test_silver_shuffle_is_small_when_duplicates_are_rare(spark, lake):
    person_id = col("id") % 49_000
    string_cols = (
        md5(concat(lit(name), person_id)).alias(name)
        for name in ("id", "name", "character", "role")
    )
    bronze_table(lake, CREDITS).overwrite(
        spark.range(50_000).select(person_id.alias("personId"), *string_cols)
    )
    bytes_before = get_shuffle_write_bytes(spark)
    build_silver_step(lake, build_silver_specs(lake)["credits"]).run()
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 50_000 * 30
    assert lake.credits.read().count() == 49_000
