"""Single-path operations on whichever file system Spark resolves a path to."""

import uuid
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    return _resolve_path(spark, path)[1].toString()


def address(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, percent-encoded as in Spark's `_metadata` column."""
    return _resolve_path(spark, qualify_path(spark, path))[1].toUri().toString()


def resolve_arrow_location(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return the equivalent PyArrow file system and path, for use on executors."""
    scheme, _, location = qualify_path(spark, path).partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, target = _resolve_path(spark, path)
    return file_system.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, target = _resolve_path(spark, path)
    file_system.mkdirs(target)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted when the application exits."""
    file_system, target = _resolve_path(
        spark, f"{parent}/reelstrata-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(target)
    file_system.deleteOnExit(target)
    return target.toString()


class OwnedFolder:
    """A unique, randomly named path under `parent`. Only this run writes to it, so this run can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, target = _resolve_path(self._spark, self.path)
        file_system.delete(target, True)


def commit_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    file_system, target = _resolve_path(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    if not file_system.rename(_resolve_path(spark, staging_path)[1], target):
        raise OSError(f"could not rename {staging_path} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small text file."""
    file_system, target = _resolve_path(spark, path)
    with closing(file_system.open(target)) as stream:
        return stream.readAllBytes().decode()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or replace a small file."""
    file_system, target = _resolve_path(spark, path)
    with closing(file_system.create(target)) as stream:
        stream.write(content)


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    write_file(spark, f"{path}.draft", content)
    commit_path(spark, f"{path}.draft", path)
