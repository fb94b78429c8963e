"""Shared utilities for the supervised models: the train/holdout split and a naive Bayes classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    log,
    pmod,
    struct,
    xxhash64,
)

from reelstrata.operators.joins import lookup, spread
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys, lowest
from reelstrata.storage.scratch import materialize, materialize_all

# Logarithms are stored as fixed-point integers at this scale, so results do not depend on summation order.
_LOG_SCALE = 1_000_000
_LABELS_PER_LIST = 1000


def held_out() -> Column:
    """Return whether a title is held out from training for evaluation, which is when its id ends in 0 or 1."""
    return col("id").endswith("0") | col("id").endswith("1")


def training_rows(examples: DataFrame) -> DataFrame:
    """Return the examples that have a `known` label and are not held out."""
    return examples.filter(isnotnull("known") & ~held_out())


def classify(examples: DataFrame, tokens: DataFrame, smoothing: float) -> DataFrame:
    """Train on `known` labels and classify each `id` by its tokens; return `id`, `known`, `heldOut` and `predicted`.

    Uses naive Bayes with counts kept in DataFrames, so it scales to any number of labels and tokens. Each label's token
    probabilities are interpolated with the overall token distribution, which has weight `smoothing`. A token thus only
    raises the scores of labels it co-occurred with, and of the remaining labels only the most frequent needs scoring.
    The prediction is null if there are no training labels.
    """
    examples, tokens = materialize_all(
        examples, tokens.groupBy("id", "token").agg(count("*").alias("times"))
    )
    train_df = training_rows(examples)
    joint_counts = (
        lookup(tokens, train_df, ["id"], "inner")
        .groupBy("token", "known")
        .agg(F.sum("times").alias("both"))
    )
    joint_counts, priors = materialize_all(
        joint_counts,
        train_df.groupBy("known").agg(_fixed_point_log(count("*")).alias("prior")),
    )
    majority_label = (
        priors.orderBy(desc("prior"), "known")
        .select(struct("known", "prior"))
        .limit(1)
        .scalar()
    )

    token_gains = lookup(
        spread(tokens, "id"),
        _compute_token_gains(joint_counts, priors, smoothing),
        ["token"],
        "inner",
    )
    weighted_gains = token_gains.select("id", "times", inline("gains")).selectExpr(
        "id", "known", "prior", "times * gain AS gain"
    )
    fallback = examples.select("id", majority_label.alias("label")).select(
        "id", "label.*", col("label.prior")
    )
    scores = (
        weighted_gains.groupBy("id", "known", "prior")
        .agg((col("prior") + F.sum("gain")).alias("score"))
        .union(fallback)
    )
    predictions = first_per_key(
        scores, ["id"], desc_nulls_last_keys("score") + lowest("known")
    ).selectExpr("id", "known AS predicted")
    return examples.join(predictions, "id", "left").select(
        "id", "known", held_out().alias("heldOut"), "predicted"
    )


def _compute_token_gains(
    joint_counts: DataFrame, priors: DataFrame, smoothing: float
) -> DataFrame:
    """Compute each token's log-likelihood gain per co-occurring label, bucketed into arrays of bounded size."""
    num_buckets = ceil(count("*") / _LABELS_PER_LIST).alias("lists")
    token_totals = joint_counts.groupBy("token").agg(
        F.sum("both").alias("ofToken"), num_buckets
    )
    label_totals = (
        joint_counts.groupBy("known")
        .agg(F.sum("both").alias("ofLabel"))
        .join(priors, "known")
    )
    lift = (
        col("both")
        / col("ofLabel")
        / col("ofToken")
        * joint_counts.agg(F.sum("both")).scalar()
    )
    counts = lookup(
        lookup(joint_counts, token_totals, ["token"]), label_totals, ["known"]
    )
    gains = counts.withColumn(
        "gain", _fixed_point_log(1 + (1 - smoothing) / smoothing * lift)
    )
    bucketed = gains.groupBy(
        "token", pmod(xxhash64("known"), col("lists")).alias("list")
    )
    return materialize(
        bucketed.agg(collect_list(struct("known", "prior", "gain")).alias("gains"))
    )


def _fixed_point_log(value: Column) -> Column:
    return (log(value) * _LOG_SCALE).cast("bigint")
