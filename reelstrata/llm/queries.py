"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `benchmark` (item_id, text) and
`pages` (page_id, url, html). For operators that output text or token ids, the query reports their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from reelstrata.llm import packing, quality, token_files, warc
from reelstrata.llm.decontamination import with_contamination
from reelstrata.llm.language import train_language_model, with_languages
from reelstrata.llm.near_duplicates import find_near_duplicate_groups
from reelstrata.llm.personal_data import with_personal_data
from reelstrata.llm.repeats import remove_repeats
from reelstrata.llm.sharding import interleave
from reelstrata.llm.tokens import resolve_tokenizer_path
from reelstrata.storage.scratch import materialize, new_scratch_path

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
STREAM_TOKENIZER = "byte_bpe_50k.json"
STREAM_END_ID = 0
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards with equal row counts, stratified by source."""
    size = ifnull(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents")
    doc_stats = docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        crc32(_encode_utf8("text")).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return interleave(doc_stats, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs calibrated for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    signals = materialize(quality.with_signals(docs).drop("text"))
    cutoffs = materialize(
        quality.calibrate_cutoffs(signals, read_table(spark, data_dir, "labels"))
    )
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failures = array_join("failed_rules", ",").alias("failed_rules")
    return quality.apply_quality_rules(signals, cutoffs).select(
        "doc_id", *signal_cols, "base_failed", "kept", failures
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's placement."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.tokenize_into_chunks(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(chunk_metadata)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids, then read them back and summarise each document."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, output_dir, resolve_tokenizer_path(STREAM_TOKENIZER), STREAM_END_ID
    )
    return (
        token_files.read_tokens(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest for the four most common types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return with_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a summary of matched items, and a contamination flag."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return with_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    normalised = trim(regexp_replace("text", r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " "))
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(_encode_utf8(normalised), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, using revisit records for duplicate payloads, and summarise their contents."""
    output_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), output_dir)
    return warc.summarise_pages(warc.read_records(spark, output_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language with a model trained on all but the 25% `held_out` split."""
    held_out = crc32(_encode_utf8(col("doc_id").cast("string"))) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text", held_out.alias("held_out")
    )
    predictions = with_languages(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )


def _encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return ifnull(text, lit("")).cast("binary")
