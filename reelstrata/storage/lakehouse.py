"""Namespaces, storage locations and main tables of the bronze, silver and gold layers."""

import atexit
import re
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from reelstrata.session import is_running
from reelstrata.storage import files
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.scratch import new_scratch_path
from reelstrata.storage.tables import Table

FILM_KEY = ("title", "releaseYear")
CHANGE_ORDER = ("changedAt", "changeId")
_NAMESPACE_COMMENT = "A layer of a film lakehouse"


class Namespaces(NamedTuple):
    """The namespace of each layer, optionally catalog-qualified, as in `films.gold`."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"


@dataclass(frozen=True)
class Lakehouse:
    """Tables named `<namespace>.<table>` and stored in `<root>/<layer>/<table>`."""

    spark: SparkSession
    root: str
    namespaces: Namespaces
    file_format: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        namespaces: Namespaces | None = None,
        file_format: str = "parquet",
    ) -> "Lakehouse":
        """Open the lakehouse at `root`, creating any missing namespaces."""
        lakehouse = cls(
            spark,
            files.qualify_path(spark, root),
            namespaces or Namespaces(),
            file_format,
        )
        for layer, namespace in lakehouse.namespaces._asdict().items():
            _claim_namespace(spark, namespace, f"{lakehouse.root}/{layer}")
        return lakehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the shared scratch space, isolated from other runs.

        Its namespaces are dropped at interpreter exit if the session is still running.
        """
        suffix = uuid.uuid4().hex[:12]
        namespaces = Namespaces(*(f"{layer}_{suffix}" for layer in Namespaces._fields))
        atexit.register(_drop_scratch_namespaces, spark, namespaces)
        return cls.open(spark, new_scratch_path(spark, "lake"), namespaces)

    def table(self, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> Table:
        """Return a table in the 'bronze', 'silver' or 'gold' layer."""
        namespace = getattr(self.namespaces, layer)
        return Table(
            self.spark,
            f"{namespace}.{name}",
            f"{self.root}/{layer}/{name}",
            self.file_format,
            partition_by,
        )

    @property
    def ratings(self) -> KeyedTable:
        """The silver ratings table, partitioned by file year."""
        return KeyedTable(self.table("silver", "ratings", partition_by=("fileYear",)))

    @property
    def titles(self) -> KeyedTable:
        """The silver titles table, with catalogue changes upserted by id."""
        return KeyedTable(
            self.table("silver", "titles"), key=("id",), sequence_by=CHANGE_ORDER
        )

    @property
    def credits(self) -> KeyedTable:
        """The silver credits table."""
        return KeyedTable(self.table("silver", "credits"))

    @property
    def movies(self) -> KeyedTable:
        """The gold movies table, with one row per title and release year."""
        return KeyedTable(self.table("gold", "movies"), key=FILM_KEY)


def _drop_scratch_namespaces(spark: SparkSession, namespaces: Namespaces) -> None:
    if is_running(spark):
        for namespace in namespaces:
            spark.sql(f"DROP SCHEMA IF EXISTS {namespace} CASCADE")


def _claim_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if missing. Reject one owned by another lakehouse, as it would expose that one's tables."""
    if not re.fullmatch(r"\w+(\.\w+)*", namespace):
        raise ValueError(f"{namespace!r} is not a valid namespace")
    if not spark.catalog.databaseExists(namespace):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} COMMENT '{_NAMESPACE_COMMENT}' LOCATION :path",
            {"path": location},
        )
        return
    database = spark.catalog.getDatabase(namespace)
    if (
        database.description == _NAMESPACE_COMMENT
        and database.locationUri != files.address(spark, location)
    ):
        raise ValueError(
            f"the namespace {namespace} belongs to the lakehouse layer in {database.locationUri}"
        )
