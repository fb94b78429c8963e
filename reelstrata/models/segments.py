"""Movie segmentation by release year, runtime, score and vote count."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from reelstrata.operators.joins import filter_not_null
from reelstrata.plans.gold import filter_movies
from reelstrata.storage.scratch import materialize

_FEATURE_COLUMNS = ("releaseYear", "runtime", "imdbScore", "imdbVotes")
_MOVIES_PER_TASK = 100_000
_SEED = 1


def segment_movies(titles: DataFrame, segments: int = 8) -> DataFrame:
    """Assign a `segment` to each movie id that has all four features, using k-means on their standardised values.

    K-means initialisation depends on partitioning and row order, so the data is repartitioned and sorted by id first.
    """
    aggregated = (
        filter_not_null(filter_movies(titles), "id")
        .groupBy("id")
        .agg(*(F.max(name).alias(name) for name in _FEATURE_COLUMNS))
    )
    movies = materialize(
        filter_not_null(aggregated, *_FEATURE_COLUMNS).filter(col("imdbVotes") >= 0)
    )
    features = [
        log1p(name) if name == "imdbVotes" else col(name) for name in _FEATURE_COLUMNS
    ]
    num_movies, num_distinct, *moments = movies.agg(
        count("*"),
        approx_count_distinct(struct(*_FEATURE_COLUMNS)),
        *(struct(avg(x), stddev_pop(x)) for x in features),
    ).first()
    if num_distinct < 2:
        return movies.withColumn("segment", lit(0))

    vector = array_to_vector(
        array(
            *(
                _standardise(x, *moment)
                for x, moment in zip(features, moments, strict=True)
            )
        )
    )
    repartitioned = movies.repartition(
        math.ceil(num_movies / _MOVIES_PER_TASK), "id"
    ).sortWithinPartitions("id")
    # K-means fails if initialisation samples fewer than k distinct points, so use more steps when there are few.
    init_steps = 20 if num_distinct < 10 * segments else 2
    kmeans = KMeans(
        k=min(segments, num_distinct),
        initSteps=init_steps,
        seed=_SEED,
        predictionCol="segment",
    )
    model = kmeans.fit(repartitioned.select(vector.alias("features")))
    return model.transform(movies.withColumn("features", vector)).drop("features")


def _standardise(feature: Column, mean: float, stddev: float) -> Column:
    """Scale to zero mean and unit variance. The moments are rounded, as their last digits vary with summation order."""
    mean, stddev = (float(f"{moment:.8g}") for moment in (mean, stddev))
    return (feature - mean) / stddev if 0 < stddev < math.inf else lit(0.0)
