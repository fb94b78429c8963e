"""Landing files archived as table rows, each with a `path` relative to the landing root and the full `content`."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, ltrim

from reelstrata.functions import csv_text
from reelstrata.functions.text import null_if_empty
from reelstrata.sources.datasets import filter_dataset_files
from reelstrata.storage import files


def read_archived_headers(archive_df: DataFrame) -> DataFrame:
    """Return the same result as `LandedFiles.headers` without restoring the archived files."""
    text = concat(ltrim("content", lit("\N{BYTE ORDER MARK}")), lit("\n"))
    header = csv_text.names(null_if_empty(csv_text.first_record(text)))
    return filter_dataset_files(archive_df).select(
        "path", "dataset", header.alias("header")
    )


def restore_files(archive_df: DataFrame, root: str) -> None:
    """Write each row's `content` to its `path` under the root, from the executors.

    Each file is written under a temporary name and then renamed, so failed or retried tasks never expose partial files.
    """
    spark = archive_df.sparkSession
    files.make_folder(spark, root)
    file_system, base_path = files.resolve_arrow_location(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".draft-{uuid.uuid4().hex}"
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                target = posixpath.normpath(posixpath.join(base_path, path))
                if not target.startswith(f"{base_path}/"):
                    raise ValueError(f"{path!r} lies outside the landing folder")
                folder = posixpath.dirname(target)
                file_system.create_dir(folder)
                with file_system.open_output_stream(
                    f"{folder}/{temp_name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(f"{folder}/{temp_name}", target)
            yield batch.select(["path"])

    archive_df.select("path", "content").mapInArrow(
        write_files, "path string"
    ).write.format("noop").mode("append").save()
