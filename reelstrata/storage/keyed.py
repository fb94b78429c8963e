"""Merge-on-read upserts and deletes by key, using a separate change log table for file formats without MERGE."""

import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelstrata.operators.joins import semi_join
from reelstrata.storage.tables import Table

DELETED_COLUMN = "deleted"
REVISION_COLUMN = "revision"
MOST_REVISIONS = 16
MAX_REVISION = 2**31 - 1
_MIN_REVISION = -1


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a base table plus a log of the changes since its last overwrite.

    Changes are spread across all files of a large table, so copy-on-write would rewrite nearly all of it.
    Instead, rows are stored in `<name>_base`, each upsert is a partition of `<name>_revisions`, and `<name>` is a
    view that replaces each key's earlier rows with its latest change. Changes are ordered by the `sequence_by`
    columns, then by revision. Key comparison is null-safe, and if `key` is empty, all columns form the key.
    Concurrent writers are not supported.
    """

    table: Table
    key: tuple[str, ...] = ()
    sequence_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The catalog name of the view that exposes the current rows."""
        return self.table.name

    @property
    def base(self) -> Table:
        """The base table, holding the rows as of the last overwrite or compaction."""
        return replace(self.table, name=f"{self.name}_base")

    @property
    def revisions(self) -> Table:
        """The change log table, with one partition per upsert."""
        return self.sibling("revisions", REVISION_COLUMN)

    def sibling(self, suffix: str, *partition_by: str) -> Table:
        """Return an auxiliary table with `suffix` appended to this table's name and location."""
        name = f"{self.name}_{suffix}"
        location = f"{self.table.location}_{suffix}"
        return replace(
            self.table, name=name, location=location, partition_by=partition_by
        )

    def exists(self) -> bool:
        """Return whether the base table exists."""
        return self.base.exists()

    def written_by(self) -> str | None:
        """Return the id of the run that last overwrote the table, if one was recorded."""
        return self.base.written_by()

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.base.create_if_absent(schema, generation=uuid.uuid4().hex)
        self._publish()

    def overwrite(self, rows: DataFrame, run_id: str | None = None) -> None:
        """Overwrite the whole table. Existing changes are invalidated only once the overwrite succeeds."""
        self.base.overwrite(rows, run_id, generation=uuid.uuid4().hex)
        self._publish()

    def replace_partitions(
        self, rows: DataFrame, partitions_to_clear: Collection[str] = ()
    ) -> None:
        """Compact any changes, then call `Table.replace_partitions` on the base table."""
        self.create_if_absent(rows.schema)
        self.compact()
        self.base.replace_partitions(rows, partitions_to_clear)

    def upsert(self, changes: DataFrame, revision: int | None = None) -> None:
        """Replace all rows of each key with its changes. A change with `deleted` set to true only deletes them.

        `changes` has the table's columns and the `sequence_by` columns. Rewriting the last `revision` replaces it,
        which makes micro-batch retries idempotent; it defaults to the next revision number. Once there are at least
        `MOST_REVISIONS` earlier revisions, they are compacted into one.
        """
        changes = self._conformed(changes)
        existing_revisions = self.revision_numbers()
        revision = (
            max(existing_revisions, default=_MIN_REVISION) + 1
            if revision is None
            else revision
        )
        if existing_revisions:
            self.revisions.write_partition(revision, changes)
        else:
            self._overwrite_revisions(
                changes.withColumn(REVISION_COLUMN, lit(revision))
            )
        if (
            len(
                earlier_revisions := [
                    number for number in existing_revisions if number < revision
                ]
            )
            >= MOST_REVISIONS
        ):
            revisions_df = self.revisions.read()
            is_earlier = col(REVISION_COLUMN) < revision
            compacted_df = self._latest(revisions_df.filter(is_earlier)).withColumn(
                REVISION_COLUMN, lit(max(earlier_revisions))
            )
            self._overwrite_revisions(
                compacted_df.unionByName(revisions_df.filter(~is_earlier))
            )
        self._publish()

    def replace(
        self, keys_df: DataFrame, rows: DataFrame, revision: int | None = None
    ) -> None:
        """Delete the existing rows for `keys_df` and upsert `rows`, in a single revision."""
        tombstones_df = keys_df.withColumn(DELETED_COLUMN, lit(True))
        self.upsert(
            rows.withColumn(DELETED_COLUMN, lit(False)).unionByName(
                tombstones_df, allowMissingColumns=True
            ),
            revision,
        )

    def read(
        self, *, only: DataFrame | None = None, before: int = MAX_REVISION
    ) -> DataFrame:
        """Return the current rows, or the previous snapshot if `before` is the last revision.

        `only` filters the result to the given values of some or all key columns.
        """
        base_df = self.base.read().select(*self.base.schema.names)
        if not self.table.spark.catalog.tableExists(self.name):
            self._publish()
        return self.updated(base_df, only=only, before=before)

    def updated(
        self,
        rows: DataFrame,
        *,
        only: DataFrame | None = None,
        before: int = MAX_REVISION,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        """Apply the stored changes, then the `pending` changes, to a subset of the base rows."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else semi_join(df, only, only.columns, nulls_match=True)
            )

        changes = (
            None
            if pending is None
            else self._conformed(pending).withColumn(REVISION_COLUMN, lit(MAX_REVISION))
        )
        if self._is_revised():
            # The partition filter also gives Spark a size estimate, so a small change log avoids shuffling the base.
            revisions_df = self.revisions.read().filter(col(REVISION_COLUMN) < before)
            changes = (
                revisions_df if changes is None else revisions_df.unionByName(changes)
            )
        if changes is None:
            return filter_by_keys(rows)
        merge_sql = self._merged_sql(rows.columns, "{rows}", "{changes}")
        return self.table.spark.sql(
            merge_sql, rows=filter_by_keys(rows), changes=filter_by_keys(changes)
        )

    def compact(self) -> None:
        """Merge the changes into the base table to speed up reads.

        With `sequence_by`, each key's latest change is retained so that a late-arriving older one cannot override it.
        The current rows stay the same at every step, so an interruption loses no data. Run this between micro-batches
        or syncs, never between a failed one and its retry.
        """
        if max(self.revision_numbers(), default=_MIN_REVISION) == _MIN_REVISION:
            return
        if not self.sequence_by:
            self.overwrite(self.read(), self.written_by())
            return
        self.base.overwrite(
            self.read(), self.written_by(), generation=self._generation()
        )
        self._overwrite_revisions(
            self._latest(self.revisions.read()).withColumn(
                REVISION_COLUMN, lit(_MIN_REVISION)
            )
        )

    def revision_numbers(self) -> list[int]:
        """Return the revision numbers that apply to the current base table."""
        return (
            list(map(int, self.revisions.partition_values()))
            if self._is_revised()
            else []
        )

    def _conformed(self, changes: DataFrame) -> DataFrame:
        """Conform changes to the change log schema, filling missing table columns with null."""
        schema = self.base.schema
        defaults = {field.name: lit(None).cast(field.dataType) for field in schema} | {
            DELETED_COLUMN: lit(False)
        }
        filled_df = changes.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in changes.columns
            }
        )
        return filled_df.select(*schema.names, *self.sequence_by, DELETED_COLUMN)

    def _generation(self) -> str:
        """Return the generation id of the last overwrite. Only revisions written with this id apply."""
        return self.base.notes()["generation"]

    def _is_revised(self) -> bool:
        return (
            self.revisions.exists()
            and self.revisions.written_by() == self._generation()
        )

    def _overwrite_revisions(self, changes: DataFrame) -> None:
        self.revisions.overwrite(changes, self._generation())

    def _publish(self) -> None:
        self.base.register()
        columns = self.base.schema.names
        view_sql = f"SELECT {_build_column_list_sql(columns)} FROM {self.base.name}"
        if self._is_revised():
            self.revisions.register()
            changes_sql = f"(SELECT * FROM {self.revisions.name} WHERE {REVISION_COLUMN} < {MAX_REVISION})"
            view_sql = self._merged_sql(columns, self.base.name, changes_sql)
        self.table.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {view_sql}")

    def _latest(self, changes: DataFrame) -> DataFrame:
        return self.table.spark.sql(self._latest_sql("{changes}"), changes=changes)

    def _latest_sql(self, changes: str) -> str:
        key_columns = self.key or self.base.schema.names
        sequence_expr = (
            f"struct({_build_column_list_sql([*self.sequence_by, REVISION_COLUMN])})"
        )
        max_sequence_sql = f"SELECT {_build_column_list_sql(key_columns)}, max({sequence_expr}) AS _newest FROM {changes} GROUP BY ALL"
        return f"SELECT * FROM {changes} a SEMI JOIN ({max_sequence_sql}) b ON {_build_join_condition_sql(key_columns)} AND {sequence_expr} = _newest"

    def _merged_sql(self, columns: list[str], rows: str, changes: str) -> str:
        join_condition = _build_join_condition_sql(self.key or self.base.schema.names)
        return f"""
            SELECT {_build_column_list_sql(columns)} FROM {rows} a ANTI JOIN {changes} b ON {join_condition}
            UNION ALL
            SELECT {_build_column_list_sql(columns)} FROM ({self._latest_sql(changes)}) WHERE NOT {DELETED_COLUMN}
        """


def _build_column_list_sql(names: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def _build_join_condition_sql(key: Iterable[str]) -> str:
    return " AND ".join(f"a.`{name}` <=> b.`{name}`" for name in key)
