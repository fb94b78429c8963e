"""Streaming sources, and backfilling an export through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reelstrata.sources.deliveries import write_deliveries
from reelstrata.sources.exports import SCHEMAS, read_export
from reelstrata.storage import files
from reelstrata.storage.scratch import new_scratch_path


def build_file_stream_reader(
    spark: SparkSession, max_bytes_per_trigger: int = 256 * 2**30
) -> DataStreamReader:
    """Build a reader that processes each file once, splitting a backlog into batches of `max_bytes_per_trigger`.

    `maxFileAge` is raised because by default Spark skips files with a timestamp over a week older than the newest.
    """
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_bytes_per_trigger
    )


def read_trigger_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one micro-batch per trigger, for jobs that discover their own input.

    The source always has more data, so `processAllAvailable` would block forever. To catch up, start the job without
    a trigger interval.
    """
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def read_inbox(spark: SparkSession, inbox: str, export: str) -> DataFrame:
    """Stream Parquet files recursively from the `inbox` directory, using the schema of the given export."""
    return (
        build_file_stream_reader(spark)
        .schema(SCHEMAS[export])
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    export: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    arrival: str | None = None,
) -> None:
    """Replay a full export through a job in batches. The job stops after each and resumes from its checkpoint."""
    inbox = new_scratch_path(spark, "inbox")
    files.make_folder(spark, inbox)
    for index, delivery_dir in enumerate(
        write_deliveries(read_export(spark, data_dir, export), arrival)
    ):
        files.commit_path(spark, delivery_dir, f"{inbox}/{index}")
        start_query(read_inbox(spark, inbox, export)).awaitTermination()
