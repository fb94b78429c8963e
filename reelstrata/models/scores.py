"""Movie score imputation, the final fallback when neither provider has a score."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from reelstrata.functions.text import extract_first_item
from reelstrata.models.training import held_out, training_rows
from reelstrata.operators.columns import cast_columns, trim_string_columns
from reelstrata.operators.joins import filter_not_null
from reelstrata.plans.gold import filter_movies
from reelstrata.plans.silver import TITLE_TYPES
from reelstrata.storage.scratch import materialize

LOWEST_SCORE, HIGHEST_SCORE = 1.0, 10.0
_CATEGORY_BUCKETS = 256

# Valid range of each numeric feature. Out-of-range values are treated as missing.
_VALID_RANGES = {
    "tmdbScore": (0, 10),
    "imdbVotes": (0, 10**8),
    "tmdbPopularity": (0, 10**6),
    "runtime": (1, 600),
    "releaseYear": (1880, 2100),
}
_LOG_SCALED_FEATURES = ("imdbVotes", "tmdbPopularity")


def impute_scores(bronze_titles: DataFrame) -> DataFrame:
    """Predict each movie id's score from its other fields using ridge regression, fitted in a single pass.

    Takes bronze data because silver truncates `tmdbScore`, the most predictive feature, to an integer.
    """
    examples = materialize(_build_examples(bronze_titles))
    numeric_cols = [
        name for name in examples.columns if name not in ("id", "known", "categories")
    ]
    hasher = HashingTF(
        inputCol="categories", outputCol="hashed", numFeatures=_CATEGORY_BUCKETS
    )
    features_df = VectorAssembler(
        inputCols=[*numeric_cols, "hashed"], outputCol="features"
    ).transform(hasher.transform(examples))
    if training_rows(examples).isEmpty():
        predictions = features_df.withColumn(
            "prediction", lit((LOWEST_SCORE + HIGHEST_SCORE) / 2)
        )
    else:
        model = LinearRegression(labelCol="known", solver="normal", regParam=0.01).fit(
            training_rows(features_df)
        )
        predictions = model.transform(features_df)
    clipped_score = least(greatest("prediction", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    return predictions.select(
        "id",
        col("known").alias("knownScore"),
        held_out().alias("heldOut"),
        clipped_score.alias("predictedScore"),
    )


def _build_examples(bronze_titles: DataFrame) -> DataFrame:
    """Build one row per movie id with its `known` score, `categories`, numeric features and missing-value flags."""
    titles = cast_columns(
        trim_string_columns(bronze_titles), dict.fromkeys(TITLE_TYPES, "double")
    )

    def max_in_range(name: str, low: float, high: float) -> Column:
        return F.max(when(col(name).between(low, high), col(name)))

    feature_cols = []
    for name, (low, high) in _VALID_RANGES.items():
        value = max_in_range(name, low, high)
        scaled = (
            log1p(value) if name in _LOG_SCALED_FEATURES else value - (low + high) / 2
        )
        feature_cols += [
            coalesce(scaled, lit(0.0)).alias(name),
            value.isNull().alias(f"{name}Missing"),
        ]
    categories = (
        concat_ws("=", lit(name), F.min(extract_first_item(name)))
        for name in ("genres", "productionCountries")
    )
    return (
        filter_not_null(filter_movies(titles), "id")
        .groupBy("id")
        .agg(
            max_in_range("imdbScore", LOWEST_SCORE, HIGHEST_SCORE).alias("known"),
            array(*categories).alias("categories"),
            *feature_cols,
        )
    )
