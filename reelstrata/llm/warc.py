"""Deduplicating writer and splittable reader for WARC 1.1 archives with one gzip member per record.

Gzip has no index, so the reader assigns each task a byte range. The task scans it for the gzip magic number, accepts an
offset only if valid WARC records decode from it, and reads the records that start inside its range.
"""

import base64
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    endswith,
    explode,
    ifnull,
    length,
    lit,
    lower,
    lpad,
    sequence,
    sha1,
    substring_index,
    translate,
    unhex,
    when,
)

from reelstrata.llm.tasks import BATCH_BYTES, Columns, TaskFolder, map_batches, pieces
from reelstrata.operators.joins import lookup, spread
from reelstrata.sources.listing import list_files
from reelstrata.storage.scratch import materialize, release_materialized

SUFFIX = ".warc.gz"
MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 8 * 2**20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
# Upper bound on the size of a stored (uncompressed) deflate block.
_MAX_STORED_BYTES = 2**16
_READ_BYTES = 2**13
_RECORDS_SCHEMA = "file string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new directory and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response, and the others as revisit records that refer to it and have no payload. Pages with a null id and rows tied
    for the largest id are always responses. Null html becomes an empty payload and a null url becomes `about:blank`.
    Empty input produces an empty directory. Other columns are ignored.
    """
    target = TaskFolder.create(pages.sparkSession, output_dir)
    warc_date = (
        f"{(fetched_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (first := next(batches, None)) is None:
            return
        num_written = 0
        with target.task_file(SUFFIX) as (_, stream):
            for chunk in (
                batch[span]
                for batch in chain([first], batches)
                for span in pieces(batch["payload"])
            ):
                for page in chunk.to_pylist():
                    stream.write(
                        gzip.compress(
                            _build_page_record(warc_date, **page),
                            compression_level,
                            mtime=0,
                        )
                    )
                num_written += len(chunk)
        yield {"records": [num_written]}

    payload = ifnull(col("html").cast("string"), lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    candidates = df.filter(length("payload") >= min_revisit_bytes)
    id_ranges = candidates.groupBy("digest").agg(
        F.min("page_id").alias("lowest"), F.max("page_id").alias("original")
    )
    originals = materialize(id_ranges.filter("lowest < original").drop("lowest"))
    count = (
        map_batches(lookup(df, originals, ["digest"]), write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    release_materialized(originals)
    return count or 0


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}.{digest.hex()}').urn}>"

    is_revisit = None not in (page_id, original) and page_id < original
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _BLANK_LINE + (b"" if is_revisit else payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-ID": original,
    }
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
        **(revisit_headers if is_revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def read_records(
    spark: SparkSession, input_dir: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all records from the `.warc.gz` files under a directory. The result does not depend on `split_bytes`.

    Each row has the `file`, the gzip member's `offset`, the WARC `headers` and `http_headers` (both with lower-case
    keys), and the `payload`. Empty directories and files yield no records. A file that is corrupt or not compressed
    per record fails the read instead of silently dropping records.
    """
    source = TaskFolder.at(spark, input_dir)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with io.BufferedReader(source.open(split["path"]), BATCH_BYTES) as stream:
                reader = _ArchiveReader(split["path"], stream, split["sizeBytes"])
                yield from _batch_records(
                    reader.name,
                    reader.records(split["start"], split["start"] + split_bytes),
                )

    archives = list_files(spark, input_dir).filter(
        endswith("path", lit(SUFFIX)) & (col("sizeBytes") > 0)
    )
    starts = explode(sequence(lit(0), col("sizeBytes") - 1, lit(split_bytes)))
    return map_batches(
        spread(archives.withColumn("start", starts), "path", "start"),
        read_splits,
        _RECORDS_SCHEMA,
    )


def summarise_pages(records: DataFrame) -> DataFrame:
    """Summarise `write_pages` records. Payload size and digest are computed for responses and parsed for revisits."""
    headers = col("headers")
    is_revisit = col("headers")["warc-type"] == "revisit"
    # Convert the digest to hex in chunks: every eight base32 digits map to ten hex digits.
    base32_digits = translate(
        substring_index(headers["warc-payload-digest"], ":", -1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    )
    header_digest = concat(
        *(
            lpad(conv(base32_digits.substr(pos, 8), 32, 16), 10, "0")
            for pos in range(1, 32, 8)
        )
    )
    content_length = col("http_headers")["content-length"].try_cast("long")
    return records.select(
        headers["page-id"].try_cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, lower(header_digest))
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
    )


class _Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class _ArchiveReader(NamedTuple):
    name: str
    stream: BinaryIO
    size: int

    def records(self, start: int, end: int) -> Iterator[_Record]:
        """Yield the records starting in `[start, end)`. Raise unless they end on a boundary the next split accepts."""
        end = min(end, self.size)
        offset = (
            next(filter(self._is_boundary, self._magic_places(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._is_boundary(offset):
            raise ValueError(
                f"{self.name} has no run of whole gzipped WARC records from byte {offset}"
            )

    def _magic_places(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _MAX_STORED_BYTES):
            self.stream.seek(offset)
            data = self.stream.read(
                min(_MAX_STORED_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, data)
            )

    def _is_boundary(self, offset: int) -> bool:
        """Check that enough consecutive records decode from `offset` to rule out an archive embedded in a payload."""
        target_offset = min(offset + _MAX_STORED_BYTES, self.size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _record_at(self, offset: int) -> _Record | None:
        """Decode the gzipped record at `offset`, or return None if its header, length or checksum is invalid."""
        self.stream.seek(offset)
        inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        data = bytearray()
        header_end = None
        expected_size = BATCH_BYTES
        try:
            while (
                not inflater.eof
                and len(data) <= expected_size
                and (compressed := self.stream.read(_READ_BYTES))
            ):
                data += inflater.decompress(compressed)
                if not b"WARC/".startswith(data[:5]):
                    return None
                if header_end is None and _BLANK_LINE in data:
                    header_end = data.index(_BLANK_LINE) + len(_BLANK_LINE)
                    headers = _fields(data[:header_end])
                    expected_size = (
                        header_end + int(headers["content-length"]) + len(_BLANK_LINE)
                    )
        except (zlib.error, KeyError, ValueError):
            return None
        if header_end is None or not inflater.eof or len(data) != expected_size:
            return None
        end = self.stream.tell() - len(inflater.unused_data)
        return _Record(
            offset, end, headers, bytes(data[header_end : -len(_BLANK_LINE)])
        )


def _fields(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, keeping the last value of a repeated name."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.split(":", 1) for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in fields}


def _batch_records(name: str, records: Iterator[_Record]) -> Iterator[Columns]:
    """Group records into columnar batches of roughly `BATCH_BYTES`."""
    for first in records:
        rows, num_bytes = [], 0
        for record in chain([first], records):
            http_header, payload = b"", record.block
            if record.headers.get("content-type", "").startswith("application/http"):
                http_header, _, payload = payload.partition(_BLANK_LINE)
            rows.append(
                (name, record.start, record.headers, _fields(http_header), payload)
            )
            if (
                num_bytes := num_bytes + len(record.block) + record.end - record.start
            ) >= BATCH_BYTES:
                break
        yield dict(
            zip(
                ("file", "offset", "headers", "http_headers", "payload"),
                zip(*rows, strict=True),
                strict=True,
            )
        )
