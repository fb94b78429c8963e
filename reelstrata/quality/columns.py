"""Column-level reconciliation of landing files with bronze and silver after a load by column name."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, explode, lit, map_from_arrays

from reelstrata.operators.columns import column
from reelstrata.plans.bronze import bronze_table
from reelstrata.plans.silver import RATING_COLUMN_RENAMES, build_silver_specs
from reelstrata.sources.datasets import DATASETS, MERGED
from reelstrata.sources.headers import extract_header_labels, map_labels_to_columns
from reelstrata.storage.lakehouse import Lakehouse


def reconcile_column_counts(lake: Lakehouse, headers: DataFrame) -> DataFrame:
    """For each dataset and header label, count the files containing it and its non-null values in bronze and silver."""
    column_maps = {
        dataset: map_labels_to_columns(headers, dataset) for dataset in DATASETS
    }
    bronze_dfs = {dataset: bronze_table(lake, dataset).read() for dataset in DATASETS}
    bronze_counts = [
        _count_values_by_label(dataset.name, df, column_maps[dataset], "bronzeValues")
        for dataset, df in bronze_dfs.items()
    ]
    column_maps[MERGED] = {
        label: RATING_COLUMN_RENAMES.get(name, name)
        for label, name in column_maps[MERGED].items()
    }
    specs = build_silver_specs(lake).values()
    silver_counts = [
        _count_values_by_label(
            spec.source.name,
            spec.table.read(),
            column_maps[spec.source],
            "silverValues",
        )
        for spec in specs
    ]
    result = extract_header_labels(headers).drop("spelling")
    for layer_counts in (bronze_counts, silver_counts):
        result = result.join(
            reduce(DataFrame.union, layer_counts), ["dataset", "label"], "left"
        )
    return result


def _count_values_by_label(
    dataset_name: str, df: DataFrame, column_map: dict[str, str], name: str
) -> DataFrame:
    counts_by_label = map_from_arrays(
        lit(list(column_map)),
        array(*(count(column(col_name)) for col_name in column_map.values())),
    )
    return df.agg(counts_by_label.alias(name)).select(
        lit(dataset_name).alias("dataset"), explode(name).alias("label", name)
    )
