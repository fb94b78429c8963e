"""Age certification and genre prediction for titles with missing labels. Inputs are cleaned titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lower

from reelstrata.functions.text import extract_first_item, null_if_empty, words
from reelstrata.models.training import classify
from reelstrata.operators.joins import filter_not_null


def predict_certifications(titles: DataFrame) -> DataFrame:
    """Predict each id's age certification from its type and main genre.

    Movies and shows use different certification scales, so genre is used only in a feature cross with type. Type is
    also a standalone feature, to cover combinations not seen in training.
    """
    grouped = filter_not_null(titles, "id").groupBy("id")
    examples = grouped.agg(
        F.min(null_if_empty(col("ageCertification"))).alias("known"),
        F.min(lower("type")).alias("type"),
        F.min(extract_first_item("genres")).alias("genre"),
    ).fillna("", ["type", "genre"])
    tokens = examples.select(
        "id", explode(array("type", concat_ws("/", "type", "genre"))).alias("token")
    )
    predictions = classify(examples.select("id", "known"), tokens, smoothing=0.001)
    return predictions.toDF(
        "id", "knownCertification", "heldOut", "predictedCertification"
    )


def predict_genres(titles: DataFrame) -> DataFrame:
    """Predict the main genre of each id with a description, using a bag of words over its distinct descriptions."""
    with_description = filter_not_null(titles, "id").filter(col("description") != "")
    examples = with_description.groupBy("id").agg(
        F.min(extract_first_item("genres")).alias("known")
    )
    descriptions = with_description.select("id", "description").distinct()
    tokens = descriptions.select("id", explode(words("description")).alias("token"))
    return classify(examples, tokens, smoothing=0.5).toDF(
        "id", "knownGenre", "heldOut", "predictedGenre"
    )
