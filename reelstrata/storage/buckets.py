"""Key lookups that use hash bucketing to avoid a full table scan."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelstrata.operators.joins import semi_join
from reelstrata.session import get_parallelism
from reelstrata.storage.keyed import MAX_REVISION, KeyedTable
from reelstrata.storage.tables import Table

_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class BucketedCopy:
    """A copy of a table's base rows, partitioned by a hash of `key`.

    The copy is built lazily and rebuilt only after the base table is rewritten; upserts do not invalidate it.
    The bucket count is the session's number of shuffle partitions at build time.
    """

    source: KeyedTable
    suffix: str
    key: tuple[str, ...]
    # A row-wise filter and projection. It must preserve the source's key columns and be idempotent.
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def table(self) -> Table:
        return self.source.sibling(self.suffix, _BUCKET_COLUMN)

    def refresh(self) -> None:
        """Build the copy if it is missing or stale."""
        if self.table.written_by() != (base_version := self.source.base.stamp()):
            num_buckets = get_parallelism(self.table.spark)
            bucketed_df = self.narrow(self.source.base.read()).withColumn(
                _BUCKET_COLUMN, self._bucket(num_buckets)
            )
            self.table.overwrite(
                bucketed_df.hint("rebalance", _BUCKET_COLUMN),
                base_version,
                buckets=num_buckets,
            )

    def rows_for(
        self,
        keys_df: DataFrame,
        *,
        before: int = MAX_REVISION,
        pending: DataFrame | None = None,
    ) -> DataFrame:
        """Look up source rows by key, applying changes with `KeyedTable.updated`. `keys_df` is evaluated twice."""
        self.refresh()
        bucket_rows = (
            keys_df.select(self._bucket(self.table.notes()["buckets"]))
            .distinct()
            .collect()
        )
        pruned_df = (
            self.table.read()
            .filter(col(_BUCKET_COLUMN).isin([bucket for (bucket,) in bucket_rows]))
            .drop(_BUCKET_COLUMN)
        )
        current_df = self.source.updated(pruned_df, before=before, pending=pending)
        return semi_join(self.narrow(current_df), keys_df, self.key, nulls_match=True)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(num_buckets))
