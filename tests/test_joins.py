"""Tests that join operators match standard joins and distribute hot keys across tasks."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    lit,
    sha1,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from reelstrata.analytics.people import regular_actors
from reelstrata.operators import overlap
from reelstrata.operators.edit_distance import (
    SIGNATURE_COST,
    candidate_pairs,
    edit_distance_join,
)
from reelstrata.operators.joins import semi_join, anti_join, lookup, tiled_join
from reelstrata.operators.overlap import overlapping_pairs
from tests.brute_force import edit_distance
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_rows,
    settings,
)

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows trigger skew handling.
FORCE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def test_null_keys_match_only_in_null_safe_joins(spark):
    left_df = make_df(spark, "k string", [("a",), ("",), (None,)])
    right_df = make_df(spark, "k string", [("a",), ("a",), (None,)])
    assert_same_rows(semi_join(left_df, right_df, ["k"]), [("a",)])
    assert_same_rows(
        semi_join(left_df, right_df, ["k"], nulls_match=True), [("a",), (None,)]
    )
    assert_same_rows(anti_join(left_df, right_df, ["k"]), [("",), (None,)])
    assert_same_rows(anti_join(left_df, right_df, ["k"], nulls_match=True), [("",)])


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "k", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with settings(spark, FORCE_SKEW_JOIN_SETTINGS):
        joined_df = (
            lookup(df, df.groupBy("k").count(), ["k"])
            .groupBy("k")
            .agg(F.max(col("id") + col("count")))
        )
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
@pytest.mark.parametrize("pairs_per_tile", [1, 20, 10**6])
def test_tiled_join_matches_builtin_join(spark, how, pairs_per_tile):
    def make_join_input(value_col, key_counts):
        rows = [
            (*key, n // 2) for key, count in key_counts.items() for n in range(count)
        ]
        return make_df(spark, f"k string, j int, {value_col} int", rows)

    left_df = make_join_input(
        "x",
        {
            ("hot", 1): 40,
            ("hot", 2): 1,
            ("lone", 1): 50,
            (None, 1): 30,
            ("hot", None): 9,
            ("a", 1): 1,
        },
    )
    right_df = make_join_input(
        "y",
        {
            ("hot", 1): 25,
            ("hot", 2): 60,
            ("other", 1): 50,
            (None, 1): 30,
            ("hot", None): 9,
            ("a", 1): 1,
        },
    )
    assert_same_rows(
        tiled_join(left_df, right_df, ["k", "j"], how, pairs_per_tile),
        left_df.join(right_df, ["k", "j"], how),
    )


@pytest.mark.parametrize(("key", "partners"), [("hot", 400), ("hot", 0), (None, 400)])
def test_tiled_join_distributes_hot_key_across_partitions(spark, key, partners):
    left_df = make_df(spark, "k string, x int", [(key, n) for n in range(4000)])
    right_df = make_df(
        spark, "k string, y int", [(key, n) for n in range(partners)] + [("other", 0)]
    )
    partition_sizes_df = (
        tiled_join(left_df, right_df, ["k"], "left", pairs_per_tile=100)
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in collect_rows(partition_sizes_df)]
    assert max(sizes) < sum(sizes) / 3


@pytest.mark.parametrize("signature_cost", [0, SIGNATURE_COST])
def test_edit_distance_join_matches_brute_force_for_any_signature_cost(
    spark, signature_cost
):
    rng = random.Random(3)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "🎬"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    short_texts = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab", repeat=length)
    ]
    long_texts = ["".join(rng.choices("abé🎬", k=length)) for length in range(5, 26)]
    references = {*short_texts, *long_texts}
    probes = {*short_texts, *(apply_random_edits(text) for text in long_texts * 25)}
    matches_df = edit_distance_join(
        make_df(spark, "block int, probe string", [(1, text) for text in probes]),
        make_df(
            spark,
            "block int, known string",
            [(block, text) for block in (1, 2) for text in references],
        ),
        "probe",
        "known",
        ["block"],
        signature_cost,
    )
    pairs = [
        (a, b, edit_distance(a, b))
        for a in probes
        for b in references
        if abs(len(a) - len(b)) <= 2
    ]
    assert_same_rows(
        matches_df.select("probe", "known", "edits"),
        [pair for pair in pairs if pair[2] <= 2],
    )


def test_candidate_pairs_are_pruned_despite_long_common_prefix(spark):
    def make_prefixed_titles(count: int, col_name: str):
        suffix = substring(sha1(col("id").cast("string")), 1, 20)
        return spark.range(count).select(
            lit(1).alias("block"), concat(lit("The Saga " * 12), suffix).alias(col_name)
        )

    candidates_df = candidate_pairs(
        make_prefixed_titles(400, "probe"),
        make_prefixed_titles(4000, "known"),
        "probe",
        "known",
        ["block"],
        SIGNATURE_COST,
    )
    assert candidates_df.count() < 400 * 4000 / 10
    assert candidates_df.filter("probe = known").distinct().count() == 400


@pytest.mark.parametrize(
    ("at_least", "crowd_size"), [(3, 1), (3, 12), (2, 12), (1, 12), (3, 1000)]
)
def test_overlapping_pairs_are_exact_for_any_large_group_threshold(
    spark, at_least, crowd_size
):
    rng = random.Random(4)
    groups = [
        rng.sample(range(60), size) for size in (60, 40, 30, 30, 15, *[6] * 60, 1)
    ]
    rows = [
        (member, group) for group, members in enumerate(groups) for member in members
    ]
    overlap_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    assert_same_rows(
        overlapping_pairs(
            make_df(spark, "member int, club int", rows + rows[::5]),
            at_least,
            crowd_size,
        ),
        [(*pair, count) for pair, count in overlap_counts.items() if count >= at_least],
    )


def test_overlapping_pairs_avoids_all_pairs_comparison_in_large_groups(spark):
    """Enumerating all pairs in either large group would take five billion comparisons."""
    groups = array(lit(-1), lit(-2), floor(col("id") / 2))
    pairs_df = overlapping_pairs(
        spark.range(100_000).select("id", explode(groups)), at_least=3
    )
    assert collect_rows(pairs_df.groupBy(col("b") - col("a"), "shared").count()) == [
        (1, 3, 50_000)
    ]


def test_candidate_count_grows_subquadratically_with_group_size(spark, monkeypatch):
    original_pairs = overlap._pairs
    candidate_counts = Counter()
    for size in (300, 600):

        def pairs_spy(*args, size=size, **kwargs):
            candidate_counts[size] += original_pairs(*args, **kwargs).count()
            return original_pairs(*args, **kwargs)

        # Each member of group 0 is also in two larger groups, padded with members who share no other group.
        rng, larger_groups = random.Random(size), range(1, size // 20 + 1)
        memberships = {
            member: {0, *rng.sample(larger_groups, 2)} for member in range(size)
        }
        memberships |= {
            (n := size * group + i): {group, -2 * n, -2 * n - 1}
            for group in larger_groups
            for i in range(size)
        }
        rows = [
            (member, group)
            for member, member_groups in memberships.items()
            for group in member_groups
        ]
        monkeypatch.setattr(overlap, "_pairs", pairs_spy)
        expected = [
            (a, b, 3)
            for a, b in combinations(range(size), 2)
            if memberships[a] == memberships[b]
        ]
        assert_same_rows(
            overlapping_pairs(make_df(spark, "member int, title int", rows), 3),
            expected,
        )
        assert candidate_counts[size] == len(expected)
    assert candidate_counts[600] < 2 * candidate_counts[300]


def test_overlap_counts_are_exact_when_members_share_many_large_groups(spark):
    rows = [(member, group) for member in range(70) for group in range(12)]
    pairs_df = overlapping_pairs(
        make_df(spark, "member int, title int", rows), 3, crowd_size=64
    )
    assert collect_rows(pairs_df.groupBy("shared").count()) == [(12, 70 * 69 // 2)]


def test_regular_actors_uses_skew_join_for_large_cast(spark):
    row_id = col("id")
    credits_df = spark.range(60_000, numPartitions=8).select(
        xxhash64(row_id).alias("personId"),
        when(row_id % 2 == 0, 0).otherwise(row_id % 5000).cast("string").alias("id"),
        lit("Ann").alias("name"),
        when(row_id < 5000, "DIRECTOR").otherwise("ACTOR").alias("role"),
    )
    titles_df = spark.range(5000).select(
        row_id.cast("string"), lit("MOVIE").alias("type")
    )
    with settings(spark, FORCE_SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_executed_plan(
            regular_actors(titles_df, credits_df, at_least=1)
        )
