"""SCD Type 2 history of changed titles, with a validity period for each version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelstrata.operators.ordered import with_next_time
from reelstrata.operators.ranking import first_per_key, desc_nulls_last_keys
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.lakehouse import Lakehouse


def get_history_table(lake: Lakehouse) -> KeyedTable:
    """Return the history table, which has one row per deduplicated change.

    Deletes are kept as `absent` tombstones, since the period of a late-arriving change may end at one.
    """
    return KeyedTable(lake.table("silver", "title_history"), key=("id", "validFrom"))


def update_history(lake: Lakehouse, changes: DataFrame) -> None:
    """Upsert a batch of cleaned changes into the history table.

    A late-arriving change splits the period it falls into. Only new periods and those with a new `validTo` are written.
    """
    table = get_history_table(lake)
    incoming = changes.select(
        "id",
        col("changedAt").alias("validFrom"),
        lit(None).cast("timestamp_ntz").alias("validTo"),
        "changeId",
        "title",
        "ageCertification",
        "imdbScore",
        col("deleted").alias("absent"),
    )
    table.create_if_absent(incoming.schema)
    existing = table.read(only=changes.select("id"))
    combined = existing.withColumn("isStored", lit(True)).unionByName(
        incoming.withColumn("isStored", lit(False))
    )
    deduplicated = first_per_key(
        combined, table.key, desc_nulls_last_keys("changeId", "isStored")
    )
    periods = with_next_time(
        deduplicated.withColumnRenamed("validTo", "storedEnd"),
        ["id"],
        "validFrom",
        "validTo",
    )
    is_unchanged = col("isStored") & col("storedEnd").eqNullSafe(col("validTo"))
    table.upsert(periods.filter(~is_unchanged).select(*incoming.columns))


def title_versions(lake: Lakehouse) -> DataFrame:
    """Read the stored title versions, excluding tombstones. `validTo` is null for the current version."""
    return get_history_table(lake).read().filter(~col("absent")).drop("absent")
