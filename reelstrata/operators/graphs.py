"""PageRank and shortest distances on a bipartite graph of members and groups, using joins and aggregations.

The edges of a hub (a high-degree node) are never collected in one place. Results are checkpointed to shared storage at
least every few iterations, so losing an executor costs only the work since the last checkpoint.
"""

from functools import partial, reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelstrata.operators.joins import anti_join, lookup
from reelstrata.session import run_concurrently
from reelstrata.storage.scratch import materialize, release_materialized

NEIGHBOURS_PER_SHARD = 50_000
_ITERATIONS_PER_CHECKPOINT = 5
# Prune the edges once this fraction of them has been traversed, or this many BFS levels have accumulated.
_PRUNE_FRACTION = 1 / 3
_LEVELS_PER_PRUNE = 6


def bipartite_page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    neighbours_per_shard: int = NEIGHBOURS_PER_SHARD,
) -> DataFrame:
    """Compute the `degree` and PageRank `value` of each `node` in the first of two columns of distinct undirected edges.

    All nodes start at 1 and are updated synchronously. Each side's ranks depend only on the other side's previous ranks,
    so each iteration computes a single side, alternating so that the last one yields the first column's ranks.
    """
    stored_edges = materialize(edges.toDF("node", "neighbour"))
    directions = stored_edges, stored_edges.toDF("neighbour", "node")
    sides = run_concurrently(
        edges.sparkSession,
        [
            partial(_build_adjacency, pairs, neighbours_per_shard)
            for pairs in directions
        ],
    )
    ranks = sides[iterations % 2].degrees.withColumn("value", lit(1.0))
    agg_exprs = F.count("*").alias("degree"), (
        1 - damping + damping * F.sum("share")
    ).alias("value")
    checkpoints = []
    for remaining in range(iterations, 0, -1):
        ranks = sides[remaining % 2].share_out(ranks).groupBy("node").agg(*agg_exprs)
        if remaining > 1 and remaining % _ITERATIONS_PER_CHECKPOINT == 1:
            ranks = materialize(ranks)
            release_materialized(*checkpoints)
            checkpoints = [ranks]
    return ranks


class _ShardedAdjacency(NamedTuple):
    """Adjacency lists for one side of the graph. A hub's list is salted into `shards` spread across partitions."""

    degrees: DataFrame
    lists: DataFrame
    # Number of shards per node, as an expression over `degree`; None if this side has no hubs.
    shards: Column | None

    def share_out(self, ranks: DataFrame) -> DataFrame:
        """Return the rank contribution (`share`) that each edge sends to its destination `node`.

        Without hubs the join key is just the node, so no shuffle is needed after the aggregation that produced `ranks`.
        """
        contribs = ranks.withColumn("share", col("value") / col("degree"))
        keys = ["node"]
        if self.shards is not None:
            contribs = contribs.withColumn(
                "shard", explode(sequence(lit(1), self.shards))
            )
            keys = ["node", "shard"]
        return (
            contribs.hint("merge")
            .join(self.lists, keys)
            .select(explode("neighbours").alias("node"), "share")
        )


def _build_adjacency(pairs: DataFrame, neighbours_per_shard: int) -> _ShardedAdjacency:
    degrees = pairs.groupBy("node").agg(F.count("*").alias("degree"))
    hubs = materialize(degrees.filter(col("degree") > neighbours_per_shard))
    num_shards = ceil(col("degree") / neighbours_per_shard)
    shard_id = coalesce(pmod(xxhash64("neighbour"), num_shards), lit(0)) + 1
    sharded = lookup(pairs, hubs, ["node"]).groupBy("node", shard_id.alias("shard"))
    adjacency_lists = materialize(
        sharded.agg(collect_list("neighbour").alias("neighbours"))
    )
    return _ShardedAdjacency(
        degrees, adjacency_lists, None if hubs.isEmpty() else num_shards
    )


def bipartite_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each reachable member's `distance` from the nearest source, counting a shared group as one hop.

    `edges` has a member and a group column and should be materialized. `sources` has the member column. The
    breadth-first search goes through the groups, so the members of a group are never paired. Traversed edges are pruned
    periodically, so later levels scan only the remainder.
    """
    member_col, group_col = edges.columns

    def expand_frontier(
        src_col: str, dst_col: str, frontier: DataFrame, previous: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the next level and its incoming edge count. Only the previous level can contain revisited nodes."""
        reached = (
            lookup(edges, frontier, [src_col], "left_semi").groupBy(dst_col).count()
        )
        unvisited = materialize(
            lookup(reached, previous.select(dst_col), [dst_col], "left_anti")
        )
        return unvisited, unvisited.agg(F.sum("count")).first()[0] or 0

    members = sources.distinct()
    groups = edges.limit(0)
    levels = [members.withColumn("distance", lit(0))]
    checkpoints = []
    edge_count = edges.count()
    traversed = 0
    for distance in count(1):
        groups, edges_to_groups = expand_frontier(
            member_col, group_col, members, groups
        )
        members, edges_to_members = expand_frontier(
            group_col, member_col, groups, members
        )
        if not edges_to_members:
            break
        traversed += edges_to_groups
        if (
            traversed >= _PRUNE_FRACTION * edge_count
            or len(levels) >= _LEVELS_PER_PRUNE
        ):
            levels = [materialize(reduce(DataFrame.union, levels))]
            edges = materialize(anti_join(edges, levels[0], [member_col]))
            release_materialized(*checkpoints)
            checkpoints = [levels[0], edges]
            edge_count = edge_count - traversed
            traversed = 0
        checkpoints = [*checkpoints, groups, members]
        traversed = traversed + edges_to_members
        levels.append(members.select(member_col, lit(distance).alias("distance")))
    distances = materialize(reduce(DataFrame.union, levels))
    release_materialized(*checkpoints, groups, members)
    return distances
