"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes that share a MinHash band fall into the same LSH bucket. Members are compared only with the bucket's centre
   (a star graph), so the cost is linear in the bucket size. Candidate edges are verified on the full shingle sets.
3. Two members can match each other without matching the centre. For buckets that still span several connected
   components, an exact similarity join with prefix filtering finds the remaining edges between those components.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from reelstrata.llm.arrays import to_list_array, matrix_to_list_array
from reelstrata.llm.minhash import (
    PARITY_WORDS,
    compute_band_keys,
    choose_band_width,
    compute_parity_bits,
    compute_shingle_sets,
    compute_signatures,
)
from reelstrata.llm.positions import row_hash
from reelstrata.llm.tasks import Columns, map_batches, pieces, sanitise_utf8
from reelstrata.operators.components import connected_components
from reelstrata.operators.joins import PAIRS_PER_TILE, lookup, tiled_join
from reelstrata.session import get_parallelism
from reelstrata.storage.scratch import materialize, release_materialized

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Maximum probability that a pair exactly at the threshold shares no bucket. More similar pairs are missed far less.
MAX_FALSE_NEGATIVE_RATE = 1e-5


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its group) and `kept` flag.

    Text is split on ASCII whitespace, and A-Z is lowercased. Two documents match if the Jaccard similarity of their
    shingle sets is at least `similarity`. A text shorter than `shingle_words` words has one shingle. A null or empty
    text has none and matches nothing. Every input row is returned, including duplicates; rows with the same id but
    different texts are separate documents. Null ids sort last. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, similarity).select(
        "origin.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("origin.doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Deduplicate to one row per `find_near_duplicate_groups` group, keeping the smallest id and all columns."""
    canonical_keys = (
        _assign_components(docs, shingle_words, similarity)
        .filter("origin = first")
        .select("origin")
    )
    rows = docs.select(
        _origin_key(), struct("*").alias("row"), row_hash(docs).alias("tie")
    )
    return _deduplicate_by_origin(
        rows.join(canonical_keys, "origin", "left_semi"), "tie"
    ).select("row.*")


def _origin_key() -> Column:
    """Build a key that identifies documents even with null or duplicate ids, and sorts by id with nulls last."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(
        isnull("doc_id").alias("lacks_id"), doc_id, xxhash64("text").alias("text_hash")
    ).alias("origin")


def _deduplicate_by_origin(rows: DataFrame, order: str) -> DataFrame:
    return rows.withColumn(
        "turn", row_number().over(Window.partitionBy("origin").orderBy(order))
    ).filter("turn = 1")


def _assign_components(
    docs: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Return each row's `origin`, `n_shingles` and `first`, the smallest origin in its connected component."""
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    least = Fraction(similarity).limit_denominator(10_000)
    texts = docs.select(_origin_key(), sanitise_utf8())
    sketches = materialize(
        _compute_sketches(
            texts, shingle_words, choose_band_width(similarity, MAX_FALSE_NEGATIVE_RATE)
        )
    )
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest", "buckets")
    distinct_sets = by_digest.agg(
        F.min("origin").alias("origin"), count("*").alias("copies")
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    members = materialize(_bucket_members(nodes))
    sets = materialize(
        _compute_node_shingles(
            texts, nodes.join(members, "node", "left_semi"), shingle_words
        )
    )
    stars = connected_components(_confirmed(_star_edges(members), sets, least))
    prefixes = materialize(
        _prefix_shingles(
            sets.join(_unresolved_bucket_members(members, stars), "node"), least
        )
    )
    candidates = materialize(
        _filter_candidate_prefixes(prefixes, least).join(
            sets.select("node", "parity"), "node"
        )
    )
    components = connected_components(
        stars.union(
            _confirmed(_pairs_across_components(candidates, least), sets, least)
        )
    )

    labelled = nodes.join(components, "node", "left").filter(
        "copies > 1 or component is not null"
    )
    labelled = labelled.select(
        "digest", "origin", coalesce("component", "node").alias("component")
    )
    min_origins = labelled.groupBy("component").agg(F.min("origin").alias("first"))
    labels = materialize(
        lookup(labelled, min_origins, ["component"]).select("digest", "first")
    )
    release_materialized(nodes, members, sets, stars, prefixes, candidates, components)
    labelled_docs = lookup(sketches, labels, ["digest"])
    return labelled_docs.select(
        "origin", "n_shingles", coalesce("first", "origin").alias("first")
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, band_width: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[row_slice] for batch in batches for row_slice in pieces(batch["text"])
        ):
            shingles, offsets = compute_shingle_sets(rows["text"], shingle_words)
            yield {
                "origin": rows["origin"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
                "buckets": matrix_to_list_array(
                    compute_band_keys(compute_signatures(shingles, offsets), band_width)
                ),
            }

    key_type = texts.schema["origin"].dataType.simpleString()
    return map_batches(
        texts,
        sketch_batches,
        f"origin {key_type}, n_shingles long, digest binary, buckets array<long>",
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. `weight` sums a node's bucket sizes; higher is more representative."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    members = lookup(
        entries,
        entries.groupBy("bucket").count().filter("count > 1").hint("merge"),
        ["bucket"],
        "inner",
    )
    return members.withColumn("weight", F.sum("count").over(Window.partitionBy("node")))


def _star_edges(members: DataFrame) -> DataFrame:
    centres = members.groupBy("bucket").agg(
        F.max(struct("weight", "node"))["node"].alias("centre")
    )
    return (
        lookup(members, centres, ["bucket"], "inner")
        .filter("node != centre")
        .select("node", "centre")
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[row_slice] for batch in batches for row_slice in pieces(batch["text"])
        ):
            shingles, offsets = compute_shingle_sets(rows["text"], shingle_words)
            yield {
                "node": rows["node"],
                "shingles": to_list_array(shingles.view(np.int64), offsets),
                "parity": matrix_to_list_array(compute_parity_bits(shingles, offsets)),
            }

    docs = _deduplicate_by_origin(
        texts.join(nodes.select("origin", "node"), "origin"), "node"
    )
    return map_batches(
        docs.select("node", "text"),
        shingle_batches,
        "node long, shingles array<long>, parity array<long>",
    )


def _meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, least: Fraction
) -> Column:
    """Check whether sets of these sizes with `overlap` shingles in common reach the Jaccard threshold `least`."""
    total_size = size.cast("long") + other_size
    return (
        overlap.cast("long") * (least.numerator + least.denominator)
        >= total_size * least.numerator
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold.

    The second node can be a hot key, so its shingle set is never shuffled with the pairs.
    """
    candidates = pairs.toDF("a", "b").distinct()
    for side in "ab":
        candidates = lookup(
            candidates,
            sets.select("node", "shingles").toDF(side, f"set_{side}"),
            [side],
            "inner",
        )
    overlap = F.size(array_intersect("set_a", "set_b"))
    return candidates.filter(
        _meets_similarity_threshold(overlap, F.size("set_a"), F.size("set_b"), least)
    ).select("a", "b")


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node` and `component` for members of buckets that have over two nodes and span several components."""
    labelled = members.filter("count > 2").join(components, "node", "left")
    labelled = labelled.select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    unresolved = (
        labelled.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("split"))
        .filter("split")
    )
    return (
        lookup(labelled, unresolved, ["bucket"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _prefix_shingles(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest one it shares with a match in another component.

    Shingles that occur in only one component are excluded. `at_most` is the shingle's rank in its set by descending
    frequency, which is an upper bound on the overlap if it is the rarest shared shingle.
    """
    entries = sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    is_shared = (F.min("component") < F.max("component")).alias("spread")
    counts = (
        entries.groupBy("shingle")
        .agg(count("*").alias("holders"), is_shared)
        .filter("spread")
        .hint("merge")
    )
    rank_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    ranked = lookup(entries, counts, ["shingle"], "inner").withColumn(
        "at_most", row_number().over(rank_window)
    )
    max_overlap = col("at_most")
    return ranked.filter(
        _meets_similarity_threshold(max_overlap, col("size"), max_overlap, least)
    ).drop("holders", "spread")


def _can_match_larger_set(least: Fraction) -> Column:
    """Check whether a prefix shingle's overlap bound allows a match with a set of equal or greater size."""
    return _meets_similarity_threshold(col("at_most"), col("size"), col("size"), least)


def _filter_candidate_prefixes(prefixes: DataFrame, least: Fraction) -> DataFrame:
    """Keep prefix shingles that also occur in a set small enough to match.

    Adds `main`, the most frequent component among the shingle's sets that can be the smaller side of a pair.
    """
    component_stats = prefixes.filter(_can_match_larger_set(least)).groupBy(
        "shingle", "component"
    )
    component_stats = component_stats.agg(
        count("*").alias("sets"), F.min("size").alias("size")
    )
    main_component = F.max(struct("sets", "component"))["component"].alias("main")
    shingle_stats = component_stats.groupBy("shingle").agg(
        main_component, F.min("size").alias("smallest")
    )
    joined = lookup(prefixes, shingle_stats, ["shingle"], "inner")
    return joined.filter(
        _meets_similarity_threshold(col("at_most"), col("size"), col("smallest"), least)
    )


def _pairs_across_components(candidates: DataFrame, least: Fraction) -> DataFrame:
    """Generate candidate pairs of nodes from different components.

    Pairs are pruned by prefix and positional filtering (Xiao et al., 2008) and by parity bits, none of which drops a
    true match. The larger set of a pair probes for the smaller one. For each shingle, sets in its main component are
    not joined with each other.
    """
    in_main = col("component") == col("main")
    node = struct("node", "component", "size", "at_most", "parity")
    probe_sides = explode(when(in_main, lit([False])).otherwise(lit([False, True])))
    larger = candidates.select("shingle", probe_sides.alias("in_main"), node.alias("a"))
    smaller = candidates.filter(_can_match_larger_set(least)).select(
        "shingle", in_main.alias("in_main"), node.alias("b")
    )
    # Scale tiles with the rows per task, so that higher parallelism always reduces per-task work on a hot shingle.
    tile_size = max(
        candidates.count() // (8 * get_parallelism(candidates.sparkSession)), 16
    )
    pairs = tiled_join(
        larger,
        smaller,
        ["shingle", "in_main"],
        pairs_per_tile=min(tile_size**2, PAIRS_PER_TILE),
    )
    pairs = pairs.filter("a.component != b.component and a.size >= b.size")
    hamming_distance = sum(
        expr(f"bit_count(a.parity[{word}] ^ b.parity[{word}])")
        for word in range(PARITY_WORDS)
    )
    sizes = col("a.size"), col("b.size")
    max_overlap = F.least(
        "a.at_most", "b.at_most", shiftright(sum(sizes) - hamming_distance, 1)
    )
    return pairs.filter(_meets_similarity_threshold(max_overlap, *sizes, least)).select(
        "a.node", "b.node"
    )
