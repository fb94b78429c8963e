"""Tests for parallelism settings and concurrent Spark actions."""

import pytest

from reelstrata.session import SHUFFLE_PARTITIONS_KEY, run_concurrently, get_parallelism


def test_parallelism_uses_shuffle_partitions_or_falls_back_to_default(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "37")
    assert get_parallelism(session) == 37
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert get_parallelism(session) == spark.sparkContext.defaultParallelism


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]
