"""Helpers for running this package's vectorised code in Spark tasks, on batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelstrata
from reelstrata.llm.arrays import is_run_start, counts_to_offsets
from reelstrata.storage import files
from reelstrata.storage.scratch import new_scratch_path

# Maps each column name to an Arrow array, a NumPy array, a list, or an integer constant repeated for every row.
Columns = Mapping[str, object]

BATCH_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256
_SHIPPED: set[str] = set()
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    with _SHIP_LOCK:
        if spark.sparkContext.applicationId in _SHIPPED:
            return
        root = Path(reelstrata.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(root.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'package')}.zip"
        files.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _SHIPPED.add(spark.sparkContext.applicationId)


def pieces(values: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Split a string or binary array into row slices of at most `max_bytes`, not counting each slice's last row."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(
        is_run_start(counts_to_offsets(sizes)[:-1] // max_bytes)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(values)])]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def sanitise_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8, which Spark strings may contain, with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(F.col(name).cast("string")).alias(name)


def annotate(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    text_col: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to batches of `text_col` and `extra_cols`.

    Only these inputs are sent to Python. New columns replace any with the same name, and all others are preserved.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(*inputs: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(func(*(col[rows] for col in inputs)), arrow_schema)
            for rows in pieces(inputs[0])
        )
        result = pa.concat_arrays(
            [
                pa.array([], pa.struct(arrow_schema)),
                *(b.to_struct_array() for b in batches),
            ]
        )
        _release_unused_memory()
        return result

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its output.
    udf = arrow_udf(compute_columns, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "measured")
    with_result = df.withColumn(result_col, udf(sanitise_utf8(text_col), *extra_cols))
    return with_result.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, converting the column mappings it yields to record batches."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    func: Callable[..., Columns],
    schema: str,
    key_col: str,
    df: DataFrame,
    other_df: DataFrame | None = None,
) -> DataFrame:
    """Call `func` with each group's key and rows, cogrouped with `other_df` if given. Group sizes must be bounded."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(key: tuple[pa.Scalar], *tables: pa.Table) -> pa.Table:
        return pa.table(_to_record_batch(func(key[0].as_py(), *tables), arrow_schema))

    if other_df is None:
        return df.groupBy(key_col).applyInArrow(
            lambda key, table: process_group(key, table), schema
        )
    cogrouped = df.groupBy(key_col).cogroup(other_df.groupBy(key_col))
    return cogrouped.applyInArrow(
        lambda key, left, right: process_group(key, left, right), schema
    )


def _release_unused_memory() -> None:
    """Free unused Arrow memory. Spark keeps several idle Python workers per core, each retaining its peak otherwise."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = max(
        len(values) for values in columns.values() if not isinstance(values, int)
    )
    arrays = {
        name: np.full(n_rows, values) if isinstance(values, int) else values
        for name, values in columns.items()
    }
    return pa.record_batch(
        [pa.array(arrays[field.name], field.type) for field in schema], schema
    )


@dataclass(frozen=True)
class TaskFolder:
    """A folder on shared storage that Spark tasks read and write directly."""

    file_system: fs.FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "TaskFolder":
        return cls(*files.resolve_arrow_location(spark, folder))

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> "TaskFolder":
        """Create the folder, raising `FileExistsError` if it already exists."""
        if files.exists(spark, folder):
            raise FileExistsError(folder)
        files.make_folder(spark, folder)
        return cls.at(spark, folder)

    def open(self, name: str) -> pa.NativeFile:
        return self.file_system.open_input_file(f"{self.path}/{name}")

    @contextmanager
    def task_file(self, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
        """Yield the name and output stream of this task's part file.

        Data is written to a temporary file that is renamed on success. A retried task overwrites the earlier output.
        """
        name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
        temp_path = f"{self.path}/.{uuid.uuid4().hex}.draft"
        with self.file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            yield name, stream
        self.file_system.move(temp_path, f"{self.path}/{name}")
