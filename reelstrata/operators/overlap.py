"""Find pairs of members that share several groups, without self-joining very large groups."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    element_at,
    expr,
    least,
    lit,
)

from reelstrata.operators.joins import anti_join, lookup, tiled_join
from reelstrata.storage.scratch import materialize

LARGE_GROUP_THRESHOLD = 128


def overlapping_pairs(
    memberships: DataFrame, at_least: int, crowd_size: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return all member pairs `a` < `b` with `at_least` or more groups in common, with that count as `shared`.

    `memberships` has a member and a group column, both non-null. The result is exact for any `crowd_size`.

    Regular groups are self-joined, and the hot groups that each resulting pair also shares are looked up. Pairs that
    share only hot groups are found by joining on a composite key of `at_least` hot groups, so only qualifying pairs
    match. A group with more than `crowd_size` members is hot, unless its composite keys cost more than a self-join.
    """
    edges = materialize(
        _filter_by_min_degree(
            memberships.toDF("member", "group").distinct(), at_least
        ).drop("groups")
    )
    large_edges = lookup(
        edges,
        edges.groupBy("group").count().filter(col("count") > crowd_size),
        ["group"],
        "left_semi",
    )
    hot_edges = materialize(_filter_by_min_degree(large_edges, 1))
    keys = None
    if not hot_edges.filter(col("groups") >= at_least).isEmpty():
        hot_edges, keys = _build_hot_group_keys(hot_edges, at_least)

    hot_group_counts = hot_edges.select("member", "groups").distinct()
    regular_edges = lookup(
        anti_join(edges, hot_edges, ["group"]), hot_group_counts, ["member"]
    ).fillna({"groups": 0})
    matches = _pairs(materialize(regular_edges), "group", met=1)
    if keys is not None:
        matches = matches.union(
            _pairs(lookup(keys, hot_group_counts, ["member"]), "key", met=0)
        )
    pair_counts = matches.groupBy("a", "b", "aCrowds", "bCrowds").agg(
        F.sum("met").alias("met")
    )
    candidates = pair_counts.filter(
        col("met") + least("aCrowds", "bCrowds") >= at_least
    )

    probe_cols = {
        "member": expr("if(aCrowds <= bCrowds, a, b)"),
        "partner": expr("if(aCrowds <= bCrowds, b, a)"),
    }
    probes = lookup(
        candidates.withColumns(probe_cols),
        hot_edges.select("member", "group"),
        ["member"],
    )
    partner_edges = hot_edges.select(
        col("member").alias("partner"), "group", lit(True).alias("both")
    )
    pairs = lookup(probes, partner_edges, ["partner", "group"]).groupBy("a", "b", "met")
    return (
        pairs.agg((col("met") + count("both")).alias("shared"))
        .filter(col("shared") >= at_least)
        .drop("met")
    )


def _filter_by_min_degree(edges: DataFrame, at_least: int) -> DataFrame:
    """Keep the edges of members with degree `at_least` or higher, adding the degree as `groups`."""
    degrees = (
        edges.groupBy("member")
        .agg(count("*").alias("groups"))
        .filter(col("groups") >= at_least)
    )
    return lookup(edges.select("member", "group"), degrees, ["member"], "inner")


def _build_hot_group_keys(
    large_edges: DataFrame, at_least: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges of the large groups treated as hot, and each member's composite keys that start with one."""
    keys_per_edge = F.pow(col("groups") - 1, at_least - 1) / math.factorial(
        at_least - 1
    )
    costs = large_edges.groupBy("group").agg(
        F.pow(count("*"), 2).alias("pairing"), F.sum(keys_per_edge).alias("keying")
    )
    eligible_edges = materialize(
        lookup(large_edges, costs.filter("keying <= pairing"), ["group"], "inner")
    )
    keys = eligible_edges.select(
        "member", "group", "pairing", array("group").alias("key")
    )
    for _ in range(at_least - 1):
        extended = tiled_join(
            keys,
            eligible_edges.select("member", col("group").alias("next")),
            ["member"],
        )
        ascending = extended.filter(col("next") > element_at("key", -1))
        keys = materialize(
            ascending.withColumn("key", array_append("key", col("next"))).drop("next")
        )

    # Members that share many hot groups would match on so many keys that a self-join is cheaper after all.
    key_counts = keys.groupBy("group", "pairing", "key").count()
    match_counts = key_counts.groupBy("group", "pairing").agg(
        F.sum(col("count") * (col("count") - 1.0)).alias("meetings")
    )
    expensive_groups = materialize(match_counts.filter("meetings > pairing"))
    hot_edges = materialize(
        _filter_by_min_degree(anti_join(eligible_edges, expensive_groups, ["group"]), 1)
    )
    return hot_edges, anti_join(keys, expensive_groups, ["group"])


def _pairs(rows: DataFrame, on: str, met: int) -> DataFrame:
    """Return the member pairs that share a value of `on`, with each member's hot group count."""
    left, right = (
        rows.select(on, "member", "groups").toDF(on, side, f"{side}Crowds")
        for side in "ab"
    )
    pairs = tiled_join(left, right, [on]).filter("a < b")
    return pairs.select("a", "b", "aCrowds", "bCrowds", lit(met).alias("met"))
