"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the lowest-hash node it is known to be connected to, until no edges remain. The
graph shrinks by a constant factor each time, so a path of any length takes a logarithmic number of iterations. Each
iteration is materialized to shared storage, so losing an executor only requires recomputing the current one.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from reelstrata.operators.joins import lookup
from reelstrata.storage.scratch import materialize, release_materialized

# Arrow batches per local union-find pass: one million edges at Spark's default batch size.
BATCHES_PER_MERGE = 100


def connected_components(
    edges: DataFrame, batches_per_merge: int = BATCHES_PER_MERGE
) -> DataFrame:
    """Return the `component` of each `node` in a two-column undirected edge list, ignoring self-loops.

    Each component is labelled with one of its nodes. The result is materialized.
    """
    remaining = materialize(_drop_self_loops(edges.toDF("a", "b")))
    mappings = []
    while not mappings or not remaining.isEmpty():
        mappings.append(
            materialize(
                _find_representatives(remaining, len(mappings), batches_per_merge)
            )
        )
        previous = remaining
        remaining = materialize(_contract_edges(remaining, mappings[-1]))
        release_materialized(previous)
    release_materialized(remaining)

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = lookup(earlier, later.toDF("leader", "last"), ["leader"])
        return joined.select("node", coalesce("last", "leader").alias("leader"))

    components = materialize(
        reduce(compose_mappings, reversed(mappings)).toDF("node", "component")
    )
    release_materialized(*mappings)
    return components


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for side in "ab":
        edges = (
            lookup(edges, representatives.toDF(side, "leader"), [side])
            .drop(side)
            .withColumnRenamed("leader", side)
        )
    return _drop_self_loops(edges)


def _find_representatives(
    edges: DataFrame, seed: int, batches_per_merge: int
) -> DataFrame:
    """Map each node to the lowest-hash node that any task can reach from it using only its local edges."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_merge)):
            endpoints = pa.concat_arrays(
                [batch[side] for side in "ab" for batch in chunk]
            ).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = np.concatenate(
                [batch[f"{side}Hash"] for side in "ab" for batch in chunk]
            )
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[endpoints.indices], 2)
            # Vectorised union-find: attach each root to its lowest adjacent root, then apply path compression.
            root = np.arange(len(hash_order))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch(
                {
                    "node": nodes,
                    "hash": hashes[hash_order][root],
                    "leader": nodes.take(root),
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"{side}Hash": xxhash64(side, lit(seed)) for side in "ab"}
    )
    local_roots = hashed_edges.mapInArrow(
        find_local_roots, f"node {node_type}, hash bigint, leader {node_type}"
    )
    return local_roots.groupBy("node").agg(min_by("leader", "hash").alias("leader"))
