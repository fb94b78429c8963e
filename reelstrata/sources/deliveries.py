"""Split an export into batches (deliveries) to backfill it through the incremental jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, when

from reelstrata.functions.measures import epoch_seconds
from reelstrata.storage import files
from reelstrata.storage.scratch import new_scratch_path

DEFAULT_DELIVERY_COUNT = 3


def deliveries(
    export_df: DataFrame, arrival: str, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split the rows into `num_deliveries` batches of roughly equal size, in order of the `arrival` timestamp column."""
    delivery_index = _delivery_index_by_arrival(export_df, arrival, num_deliveries)
    return [
        export_df.filter(delivery_index == index) for index in range(num_deliveries)
    ]


def write_deliveries(
    export_df: DataFrame,
    arrival: str | None = None,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> list[str]:
    """Write one Parquet folder per delivery in a single pass. Without `arrival`, rows are assigned round-robin."""
    spark = export_df.sparkSession
    delivery_index = (
        _delivery_index_by_arrival(export_df, arrival, num_deliveries)
        if arrival
        else pmod("_metadata.row_index", lit(num_deliveries))
    )
    staging_path = new_scratch_path(spark, "deliveries")
    export_df.withColumn("delivery", delivery_index).write.partitionBy(
        "delivery"
    ).parquet(staging_path)
    folders = [f"{staging_path}/delivery={index}" for index in range(num_deliveries)]
    for folder in folders:
        files.make_folder(spark, folder)
    return folders


def _delivery_index_by_arrival(
    export_df: DataFrame, arrival: str, num_deliveries: int
) -> Column:
    arrival_seconds = epoch_seconds(col(arrival))
    percentiles = [(index + 1) / num_deliveries for index in range(num_deliveries)]
    upper_bounds = (
        export_df.agg(percentile_approx(arrival_seconds, percentiles)).first()[0] or []
    )
    return sum(
        (when(arrival_seconds > bound, 1).otherwise(0) for bound in upper_bounds[:-1]),
        lit(0),
    )
