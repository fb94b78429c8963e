"""Incrementally sync all layers with a landing directory as files are added, replaced and deleted.

A manifest tracks the files loaded into bronze. Each run first applies the file changes to bronze and the manifest as
one numbered revision, then propagates that revision to silver, gold and the reports. Both phases are idempotent.
"""

import uuid
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelstrata.operators.joins import semi_join, anti_join
from reelstrata.plans import lookups
from reelstrata.plans.bronze import LandingConfig, bronze_table
from reelstrata.plans.changes import recompute_films, diff_rows
from reelstrata.plans.gold import filter_credits_by_role, get_film_keys, identified
from reelstrata.plans.refresh import refresh_from_landing
from reelstrata.plans.silver import (
    RATING_YEARS,
    SilverSpec,
    YearRange,
    build_silver_specs,
)
from reelstrata.session import run_concurrently
from reelstrata.sources.datasets import CREDITS, DATASETS, TITLES, Dataset
from reelstrata.sources.landing import (
    LINEAGE_COLUMNS,
    SPLIT_THRESHOLD_BYTES,
    LandedFiles,
)
from reelstrata.storage.keyed import DELETED_COLUMN, REVISION_COLUMN
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.scratch import materialize, release_materialized
from reelstrata.storage.tables import Table


def get_manifest_table(lake: Lakehouse) -> Table:
    """Return the manifest table, which holds the path, size and modification time of each file loaded into bronze."""
    return lake.table("bronze", "landed_files")


def sync_landing(
    lake: Lakehouse,
    root: str,
    years: YearRange = RATING_YEARS,
    split_above: int = SPLIT_THRESHOLD_BYTES,
) -> None:
    """Incrementally update all layers and reports to match a full refresh from the landing directory.

    Loads only files that are new or whose size or modification time changed, and recomputes only the films affected
    by those or by deleted files. Falls back to a full refresh on the first run, or if another job overwrote bronze.
    """
    config = LandingConfig(root, split_above=split_above, keep_origin=True)
    manifest = get_manifest_table(lake)
    files, sync_id = config.find_files(lake.spark), manifest.written_by()
    if sync_id and all(
        bronze_table(lake, dataset).written_by() == sync_id for dataset in DATASETS
    ):
        _propagate_pending_changes(lake, years)
        _load_changed_files(lake, config, files)
        _propagate_pending_changes(lake, years)
    else:
        sync_id = f"sync-{uuid.uuid4().hex}"
        refresh_from_landing(lake, config, years, sync_id, files)
        manifest.overwrite(files.listing, sync_id, revision=0, pending=[])
    release_materialized(files.listing)


def _load_changed_files(
    lake: Lakehouse, config: LandingConfig, files: LandedFiles
) -> None:
    """Replace the bronze records of files that differ from the manifest, and mark their datasets as `pending`."""
    manifest = get_manifest_table(lake)
    revision = manifest.notes()["revision"] + 1
    file_diff = materialize(diff_rows(manifest.read(), files.listing))
    changed_names = {
        name for (name,) in file_diff.select("dataset").distinct().collect()
    }
    # A run that failed before updating the manifest may have written this revision to a dataset whose files have
    # since been reverted.
    changed_names |= {
        dataset.name
        for dataset in DATASETS
        if revision in bronze_table(lake, dataset).revision_numbers()
    }
    changed_datasets = [
        dataset for dataset in DATASETS if dataset.name in changed_names
    ]

    def load_dataset(dataset: Dataset) -> None:
        dataset_diff = file_diff.filter(col("dataset") == dataset.name)
        added_files = replace(files, listing=dataset_diff.filter(~col(DELETED_COLUMN)))
        removed_paths = dataset_diff.filter(DELETED_COLUMN).select("path")
        bronze_table(lake, dataset).replace(
            removed_paths, config.rows(added_files, dataset), revision
        )

    if changed_datasets:
        run_concurrently(
            lake.spark, [partial(load_dataset, dataset) for dataset in changed_datasets]
        )
        pending = [dataset.name for dataset in changed_datasets]
        manifest.overwrite(
            files.listing, manifest.written_by(), revision=revision, pending=pending
        )
    release_materialized(file_diff)


def _propagate_pending_changes(lake: Lakehouse, years: YearRange) -> None:
    """Propagate the manifest's current revision of each pending dataset to silver, gold and the reports."""
    manifest = get_manifest_table(lake)
    revision = manifest.notes()["revision"]
    pending = manifest.notes()["pending"]
    if specs := [
        spec
        for spec in build_silver_specs(lake, years).values()
        if spec.source.name in pending
    ]:
        row_diffs = run_concurrently(
            lake.spark,
            [partial(_update_silver, lake, spec, revision) for spec in specs],
        )
        film_keys = run_concurrently(
            lake.spark,
            [
                partial(_get_affected_films, lake, *pair)
                for pair in zip(specs, row_diffs, strict=True)
            ],
        )
        recompute_films(lake, reduce(DataFrame.union, film_keys).distinct())
        manifest.overwrite(
            manifest.read(), manifest.written_by(), revision=revision, pending=[]
        )
        release_materialized(*row_diffs)


def _update_silver(lake: Lakehouse, spec: SilverSpec, revision: int) -> DataFrame:
    """Apply a bronze revision to silver and return the cleaned rows added to or removed from its files."""
    bronze = bronze_table(lake, spec.source)

    def clean_records(records: DataFrame) -> DataFrame:
        return spec.clean(
            records.drop(*LINEAGE_COLUMNS, DELETED_COLUMN, REVISION_COLUMN)
        )

    revision_rows = bronze.revisions.read().filter(col(REVISION_COLUMN) == revision)
    removed_paths = revision_rows.filter(DELETED_COLUMN).select("path")
    # Skip scanning the rest of bronze unless a file was removed from it.
    has_removals = lit(not removed_paths.isEmpty())
    previous_rows = bronze.read(only=removed_paths, before=revision).filter(
        has_removals
    )
    row_diff = materialize(
        diff_rows(
            clean_records(previous_rows),
            clean_records(revision_rows.filter(~col(DELETED_COLUMN))),
        )
    )
    added, removed = (
        row_diff.filter(col(DELETED_COLUMN) == is_deleted).drop(DELETED_COLUMN)
        for is_deleted in (False, True)
    )
    still_in_bronze = semi_join(
        clean_records(bronze.read().filter(has_removals)),
        removed,
        removed.columns,
        nulls_match=True,
    )
    to_delete = anti_join(removed, still_in_bronze, removed.columns, nulls_match=True)
    if spec.source is TITLES:
        candidates = (
            lookups.titles_by_id(spec.table).rows_for(row_diff).unionByName(added)
        )
        # Rows from landing files are treated as older than any catalogue change.
        null_change_columns = {
            "changedAt": lit(None).cast("timestamp_ntz"),
            "changeId": lit(None).cast("bigint"),
        }
        spec.table.replace(
            row_diff.select("id").distinct(),
            candidates.subtract(to_delete).withColumns(null_change_columns),
        )
    else:
        spec.table.replace(to_delete, added)
    return row_diff


def _get_affected_films(
    lake: Lakehouse, spec: SilverSpec, altered: DataFrame
) -> DataFrame:
    """Return the keys of the gold films affected by the changed silver rows."""
    if spec.source is TITLES:
        return get_film_keys(altered)
    if spec.source is CREDITS:
        return get_film_keys(
            lookups.titles_by_id(lake.titles).rows_for(
                filter_credits_by_role(altered, "director")
            )
        )
    return get_film_keys(
        lookups.movies_by_ratings_id(lake.titles).rows_for(identified(altered))
    )
