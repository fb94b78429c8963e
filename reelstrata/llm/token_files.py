"""Read and write a corpus as a single stream of token ids in `doc_id` order, in Re-Pair compressed binary files.

A file is a sequence of shards, each containing whole documents and its own grammar. All numbers are little-endian:

    header      "RPAIR001", then as 64-bit integers: bytes per symbol, terminals, rules, symbols, marks, documents
    doc ids     64 bits each
    doc ends    64 bits each: the token offset within the shard at which each document ends
    marks       64 bits each: the token offset of every 1024th symbol
    lengths     32 bits each: the number of tokens each rule expands to
    rules       two symbols each
    symbols     the compressed stream
    null flags  one byte per document, 1 if its id is null

The `index` Parquet table in the same folder records each shard's location and its token range in the stream. It is
written last, so its presence marks the output as complete.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from reelstrata.llm.arrays import to_binary_array, counts_to_offsets
from reelstrata.llm.grammar import Grammar
from reelstrata.llm.positions import cell, compute_cell_sizes, with_position
from reelstrata.llm.tasks import Columns, TaskFolder, map_batches, pieces, sanitise_utf8
from reelstrata.llm.tokens import ID_TYPE, Encoder, encoder_for, broadcast_tokenizer
from reelstrata.session import get_parallelism
from reelstrata.storage.scratch import materialize, release_materialized

SHARD_TOKENS = 2**20

_MAGIC = b"RPAIR001"
_HEADER = struct.Struct("<8s6q")
_INDEX_SCHEMA = "file string, byte_offset long, byte_count long, n_tokens long"


@dataclass(frozen=True)
class Shard:
    """A compressed group of documents: their ids, their token end offsets, and the grammar encoding their tokens."""

    doc_ids: pa.Array
    doc_ends: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        grammar = self.grammar
        counts = (
            len(grammar.rules),
            len(grammar.symbols),
            len(grammar.marks),
            len(self.doc_ids),
        )
        int64_fields = np.concatenate(
            [self.doc_ids.fill_null(0), self.doc_ends, grammar.marks]
        ).astype("<i8")
        sections = (
            int64_fields,
            grammar.lengths,
            grammar.rules,
            grammar.symbols,
            np.asarray(self.doc_ids.is_null()),
        )
        header = _HEADER.pack(
            _MAGIC, grammar.symbols.itemsize, grammar.terminals, *counts
        )
        return b"".join([header, *(section.tobytes() for section in sections)])

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        magic, symbol_bytes, n_terminals, n_rules, n_symbols, n_marks, n_docs = (
            _HEADER.unpack_from(data)
        )
        if magic != _MAGIC:
            raise ValueError("not a shard of compressed token ids")
        offset = _HEADER.size

        def read_section(dtype: str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(data, dtype, count, offset)
            offset += values.nbytes
            return values

        doc_ids, doc_ends = read_section("<i8", n_docs), read_section("<i8", n_docs)
        grammar = Grammar(
            n_terminals,
            marks=read_section("<i8", n_marks),
            lengths=read_section("<u4", n_rules),
            rules=read_section(f"<u{symbol_bytes}", 2 * n_rules).reshape(-1, 2),
            symbols=read_section(f"<u{symbol_bytes}", n_symbols),
        )
        return cls(pa.array(doc_ids, mask=read_section("?", n_docs)), doc_ends, grammar)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode each `text` with a `tokenizers` file, append `end_id`, and write the token ids to a new folder.

    A null or empty text produces only `end_id`. Documents are never split, so a very long text enlarges its shard.
    Every row is written as a document: null ids sort first, and rows that share an id are ordered by text. Empty input
    gives an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = TaskFolder.create(spark, folder)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first := next(batches, None)) is None:
            return
        byte_counts, token_counts = [], []
        with target.task_file(".rpair") as (name, stream):
            for shard in _build_shards(
                chain([first], batches),
                encoder_for(tokenizer_bc.value),
                end_id,
                shard_tokens,
            ):
                byte_counts.append(stream.write(shard.to_bytes()))
                token_counts.append(shard.doc_ends[-1])
        yield {
            "file": [name] * len(byte_counts),
            "byte_offset": counts_to_offsets(np.array(byte_counts))[:-1],
            "byte_count": byte_counts,
            "n_tokens": token_counts,
            "part": [TaskContext.get().partitionId()] * len(byte_counts),
        }

    texts = docs.select(col("doc_id").cast("long"), sanitise_utf8())
    ordered = texts.repartitionByRange(
        get_parallelism(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    shard_metadata = materialize(
        map_batches(ordered, write_partition, f"{_INDEX_SCHEMA}, part int")
    )
    shards = shard_metadata.select("*", cell(lit(0), col("part")))
    with_offsets = with_position(
        shards, compute_cell_sizes(shards, "n_tokens"), "byte_offset", weight="n_tokens"
    )
    index = with_offsets.select(
        "file", "byte_offset", "byte_count", "n_tokens", col("position").alias("start")
    )
    index.write.parquet(f"{folder}/index")
    release_materialized(shard_metadata)


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    """Encode and buffer documents, yielding a compressed shard whenever the buffer reaches `shard_tokens` tokens."""

    def compress_buffer() -> Shard:
        doc_ids, ids, sizes = zip(*buffer, strict=True)
        return Shard(
            pa.concat_arrays(doc_ids),
            np.concatenate(sizes).cumsum(),
            Grammar.compress(np.concatenate(ids)),
        )

    buffer = []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in pieces(batch["text"], shard_tokens)
    ):
        ids, offsets = encoder.encode(rows["text"], end_id)
        buffer.append((rows["doc_id"], ids, np.diff(offsets)))
        if sum(len(ids) for _, ids, _ in buffer) >= shard_tokens:
            yield compress_buffer()
            buffer = []
    if buffer:
        yield compress_buffer()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per shard: its `file`, `byte_offset`, `byte_count`, `n_tokens` and `start` offset in the stream."""
    return spark.read.schema(f"{_INDEX_SCHEMA}, start long").parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: its `doc_id`, `start` offset in the stream, `n_tokens` and `ids` as packed uint32."""
    source = TaskFolder.at(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = _load_shard(source, entry)
            offsets = np.concatenate([[0], shard.doc_ends])
            yield {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    shard.grammar.extract(0, offsets[-1]).astype(ID_TYPE), offsets
                ),
            }

    shards = read_index(spark, folder).repartition(get_parallelism(spark))
    return map_batches(
        shards, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_span(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """Read `count` token ids from offset `start`, clipped to the stream's bounds. Only that range is decoded."""
    source = TaskFolder.at(spark, folder)
    end = start + count
    low = greatest("start", lit(start))
    high = least(col("start") + col("n_tokens"), lit(end))
    shard_ranges = read_index(spark, folder).withColumns(
        {"skip": low - col("start"), "take": high - low}
    )
    entries = map(
        lambda row: row.asDict(),
        shard_ranges.filter("take > 0").orderBy("start").collect(),
    )
    parts = [
        _load_shard(source, entry).grammar.extract(entry["skip"], entry["take"])
        for entry in entries
    ]
    return np.concatenate([np.empty(0, ID_TYPE), *parts])


def _load_shard(source: TaskFolder, entry: dict) -> Shard:
    with source.open(entry["file"]) as stream:
        return Shard.from_bytes(
            stream.read_at(entry["byte_count"], entry["byte_offset"])
        )
