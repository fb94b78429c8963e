"""Intermediate results, stored on shared storage to survive executor loss and deleted when the application ends."""

import tempfile
from collections.abc import Callable
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelstrata.session import is_local, run_concurrently
from reelstrata.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# By default Parquet checks row group size at most once per 100 rows, and readers buffer thousands of a group's rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, files.OwnedFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it out."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in this application's directory under the checkpoint root."""
    return _new_owned_folder(spark, purpose).path


def _new_owned_folder(spark: SparkSession, purpose: str) -> files.OwnedFolder:
    checkpoint_root = get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_root)
    if cache_key not in _APPLICATION_FOLDERS:
        _APPLICATION_FOLDERS[cache_key] = files.make_temporary_folder(
            spark, checkpoint_root
        )
    return files.OwnedFolder(spark, _APPLICATION_FOLDERS[cache_key], purpose)


def materialize(rows: DataFrame, *, large_rows: bool = False) -> DataFrame:
    """Write `rows` to shared storage and return a DataFrame that reads them back.

    This truncates the lineage. Unlike `checkpoint`, it also gives Spark accurate size statistics before the next job
    is planned, so a join can broadcast a small result without first shuffling the other side.

    Set `large_rows` to write and read multi-megabyte rows one at a time.
    """
    folder = _new_owned_folder(rows.sparkSession, "rows")
    rows.write.options(**(_SMALL_ROW_GROUP_OPTIONS if large_rows else {})).parquet(
        folder.path
    )
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


def make_rolling_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` for streams: each call overwrites the previous result and reads back through `spark`."""
    folder = new_scratch_path(spark, "rows")

    def materialize_batch(rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    return materialize_batch


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
