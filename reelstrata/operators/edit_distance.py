"""An exact similarity join for strings within an edit distance of two.

Each known string is split into six segments, of which two edits leave at least four unchanged. Its signatures are
therefore the 15 ways of omitting two segments, and only strings that share a signature are compared. When many strings
share one, as the titles of a series do, the omitted segments are split into signatures again, until each string has
few candidates or all of them match.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from reelstrata.operators.joins import semi_join, lookup, spread, tiled_join
from reelstrata.storage.scratch import materialize, release_materialized

MAX_EDITS = 2
_SEGMENTS = 6
# Approximate cost of generating and shuffling one signature, measured in string comparisons.
SIGNATURE_COST = 8

# A cut holds the indexes of two segments that may contain the edits, and the change in length of each.
_SEGMENT_PAIRS = list(combinations(range(_SEGMENTS), 2))
_KNOWN_CUTS = [(i, j, 0, 0) for i, j in _SEGMENT_PAIRS]
_PROBE_CUTS = [
    *(
        (i, j, *deltas)
        for i, j in _SEGMENT_PAIRS
        for deltas in product((-1, 0, 1), repeat=2)
    ),
    *((0, 1, delta, 0) for delta in (-2, 2)),
    *((0, j, 0, delta) for j in range(1, _SEGMENTS) for delta in (-2, 2)),
]


def edit_distance_join(
    probe_df: DataFrame,
    known_df: DataFrame,
    probe_col: str,
    known_col: str,
    on: Sequence[str],
    signature_cost: float = SIGNATURE_COST,
) -> DataFrame:
    """Join rows with equal `on` columns whose strings are within two code point edits, adding the distance as `edits`.

    A probe string generates every signature it could share with a known string, ten times as many as a known string
    generates, so `probe_df` should be the smaller side. Duplicate rows waste work and appear only once in the result.
    """
    candidates = candidate_pairs(
        probe_df, known_df, probe_col, known_col, on, signature_cost
    )
    with_distance = candidates.withColumn(
        "edits", levenshtein(probe_col, known_col, MAX_EDITS)
    )
    return with_distance.filter(col("edits") >= 0).distinct()


def candidate_pairs(
    probe_df: DataFrame,
    known_df: DataFrame,
    probe_col: str,
    known_col: str,
    on: Sequence[str],
    signature_cost: float,
) -> DataFrame:
    """Return the row pairs that `edit_distance_join` must compare, once per shared signature."""
    pending = [
        df.withColumns({"_signature": xxhash64(*on), "_rest": col(text_col)})
        for df, text_col in ((probe_df, probe_col), (known_df, known_col))
    ]
    candidates = []
    while pending:
        # Generate signatures once per side. Of the many probe signatures, materialize only those with a known match.
        known_sigs = materialize(_with_signatures(pending[1], _KNOWN_CUTS))
        probe_sigs = materialize(
            semi_join(
                _with_signatures(pending[0], _PROBE_CUTS), known_sigs, ["_signature"]
            )
        )
        shared = materialize(_shared_signatures(probe_sigs, known_sigs, signature_cost))
        join_sides, pending = [
            probe_sigs,
            materialize(_filter_by_signatures(known_sigs, shared)),
        ], []
        release_materialized(known_sigs)
        if not (hot_sigs := shared.filter("crowded")).isEmpty():
            pending = [_filter_by_signatures(df, hot_sigs) for df in join_sides]
            join_sides = [
                _filter_by_signatures(df, shared.filter(~col("crowded")))
                for df in join_sides
            ]
        candidates.append(
            tiled_join(*(df.drop("_rest") for df in join_sides), [*on, "_signature"])
        )
    return reduce(DataFrame.union, candidates).drop("_signature")


def _with_signatures(df: DataFrame, cuts: list[tuple[int, int, int, int]]) -> DataFrame:
    """Emit one row per cut of `_rest`, hashing retained segments into `_signature` and leaving the others in `_rest`."""
    cuts_array = expr(f"array({', '.join(f'struct{cut}' for cut in cuts)})")
    i, j, delta_i, delta_j = map(col, ("_i", "_j", "_growthI", "_growthJ"))
    unedited_length = col("_length") - delta_i - delta_j

    def offset(segment: Column) -> Column:
        return floor(segment * unedited_length / _SEGMENTS)

    bounds = [
        offset(i),
        offset(i + 1) + delta_i,
        offset(j) + delta_i,
        offset(j + 1) + delta_i + delta_j,
    ]
    parts = [
        substr("_rest", start + 1, end - start)
        for start, end in pairwise([lit(0), *bounds, col("_length")])
    ]
    with_length = spread(df, "_signature", "_rest").withColumn(
        "_length", length("_rest")
    )
    exploded = with_length.select(
        "*", inline(cuts_array).alias("_i", "_j", "_growthI", "_growthJ")
    )
    signature = xxhash64("_signature", unedited_length, i, j, *parts[::2])
    return exploded.withColumns(
        {"_signature": signature, "_rest": concat(*parts[1::2])}
    ).select(*df.columns)


def _shared_signatures(
    probe_df: DataFrame, known_df: DataFrame, signature_cost: float
) -> DataFrame:
    """Return signatures found on both sides, flagged `crowded` if splitting again is cheaper than comparing all pairs."""
    lengths = known_df.select("_signature", length("_rest").alias("restLength"))
    counts = (
        lengths.unionByName(probe_df.select("_signature"), allowMissingColumns=True)
        .groupBy("_signature")
        .agg(
            count("*").alias("texts"),
            count("restLength").alias("known"),
            F.min("restLength").alias("restLength"),
        )
    )
    known_count = col("known").cast("double")
    probe_count = col("texts") - col("known")
    split_cost = (
        probe_count * len(_PROBE_CUTS) + known_count * len(_KNOWN_CUTS)
    ) * signature_cost
    is_hot = (probe_count * known_count > split_cost) & (col("restLength") > MAX_EDITS)
    return counts.filter(probe_count * known_count > 0).select(
        "_signature", is_hot.alias("crowded")
    )


def _filter_by_signatures(df: DataFrame, signatures: DataFrame) -> DataFrame:
    return lookup(df, signatures, ["_signature"], "left_semi")
