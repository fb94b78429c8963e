"""Streaming sinks that each write to one table, with exactly-once semantics across restarts and failures."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelstrata.session import SHUFFLE_PARTITIONS_KEY, default_settings, get_parallelism
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.tables import Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Late data is never dropped, so state never expires and belongs on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_stream(
    df: DataFrame, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Append a streaming DataFrame to a table.

    The query stops after processing all available data, unless a trigger `interval` such as '1 minute' is given.
    """
    table.create_if_absent(df.schema)
    return _start_query(
        df.writeStream.format(table.file_format).option("path", table.folder),
        table,
        interval,
    )


def upsert_stream(
    aggregates: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that were updated in each micro-batch."""
    table.create_if_absent(aggregates.schema)
    return _start_query(
        aggregates.writeStream.outputMode("update").foreachBatch(table.upsert),
        table.base,
        interval,
    )


def for_each_batch(
    df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its ID. It must be idempotent, as failed batches are retried."""
    return _start_query(df.writeStream.foreachBatch(write_batch), table, interval)


def _start_query(
    writer: DataStreamWriter, table: Table, interval: str | None
) -> StreamingQuery:
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(
        table.spark,
        {
            **_ROCKSDB_STATE_SETTINGS,
            SHUFFLE_PARTITIONS_KEY: str(get_parallelism(table.spark)),
        },
    ):
        return writer_with_trigger.option(
            "checkpointLocation", f"{table.location}_checkpoint"
        ).start()
