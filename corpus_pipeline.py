"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous stage's output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct, when

from reelstrata.llm.decontamination import with_contamination
from reelstrata.llm.language import train_language_model, with_languages
from reelstrata.llm.near_duplicates import drop_near_duplicates
from reelstrata.llm.packing import pack_chunks, tokenize_into_chunks
from reelstrata.llm.personal_data import with_personal_data
from reelstrata.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, read_table
from reelstrata.llm.tokens import resolve_tokenizer_path
from reelstrata.storage.scratch import materialize, release_materialized

# Low enough to keep short texts that match two languages equally well.
MIN_LANGUAGE_COVERAGE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents, drop those with low coverage and fill in missing labels.

    A text may mix any number of known languages. Texts that are null, have no letters or are mostly in an unknown
    script are dropped. If no document is labelled, the result is empty.
    """
    predictions = with_languages(_nest_as_struct(docs), train_language_model(docs))
    identified = predictions.filter(col("coverage") >= MIN_LANGUAGE_COVERAGE)
    return _unnest_struct(identified, lang=coalesce("doc.lang", "lang_pred"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% similarity on five-word shingles), keeping the first per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove the matching passages from those with only minor benchmark overlap."""
    scanned = with_contamination(
        _nest_as_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unnest_with_text(scanned.filter(~col("contaminated")), "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, account numbers and secrets with placeholder tags. No documents are dropped."""
    return _unnest_with_text(with_personal_data(_nest_as_struct(docs)), "masked_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and pack them into 2048-token sequences. Null text is treated as empty."""
    chunks = tokenize_into_chunks(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pack_chunks(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized)
        materialized = [docs]
    return docs


def _nest_as_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a `doc` struct so that operator outputs cannot overwrite input columns of the same name."""
    return docs.select(struct("*").alias("doc"), "text")


def _unnest_struct(nested: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the original columns from `doc`, applying `overrides` to existing columns only."""
    doc = col("doc")
    for field in nested.schema["doc"].dataType:
        if field.name in overrides:
            doc = doc.withField(field.name, overrides[field.name].cast(field.dataType))
    return nested.select(doc.alias("doc")).select("doc.*")


def _unnest_with_text(nested: DataFrame, text_col: str) -> DataFrame:
    n_chars = when(col(text_col) != col("text"), length(text_col)).otherwise(
        col("doc.n_chars")
    )
    return _unnest_struct(nested, text=col(text_col), n_chars=n_chars)
