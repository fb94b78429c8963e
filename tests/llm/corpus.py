"""Small synthetic corpora for tests."""

import random
import re
import struct
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from reelstrata.llm.tokens import resolve_tokenizer_path
from reelstrata.plain_sql import load_plain_sql
from tests.helpers import make_arrow_table, assert_same_rows, make_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words",
    "nul\x00byte and\x1cseparators\x85that are not ASCII white space",
    "Ünïcödé İstanbul ΟΔΟΣ 日本語のテキスト 🙂 é ́",
    "line\r\nends\vof\fall kinds\n\n\nIt's  'quoted', isn't it?!  \n",
    "x" * 70_000,
    " ".join(f"long{i}" for i in range(150_000)),
]


def generate_text(seed: int, num_words: int, vocab_size: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, a map column, and a column whose name requires quoting."""
    extra_columns = {name: lit("mine") for name in (*names, "odd.name")}
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def write_corpus(folder: Path, **tables: Iterable) -> str:
    """Write every corpus table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, name: str) -> None:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_plain_sql(name))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def plain_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
