"""Tests that incrementally syncing a landing folder produces the same tables as a full refresh."""

from unittest.mock import patch

import pytest

from reelstrata.plans import refresh, sync
from reelstrata.plans.bronze import LandingConfig, bronze_table
from reelstrata.plans.reports import REPORTS
from reelstrata.sources.datasets import DATASETS, MERGED
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.tables import Table
from tests.helpers import assert_same_rows, write_files
from tests.sample import LANDED_FILES, RATINGS_HEADER


def assert_matches_full_refresh(lake: Lakehouse, root: str) -> None:
    refreshed_lake = Lakehouse.scratch(lake.spark)
    refresh.refresh_from_landing(refreshed_lake, LandingConfig(root, keep_origin=True))
    layer_tables = [
        [dataset.table for dataset in DATASETS],
        ["ratings", "titles", "credits"],
        ["movies", *REPORTS],
    ]
    for synced_ns, refreshed_ns, names in zip(
        lake.namespaces, refreshed_lake.namespaces, layer_tables, strict=True
    ):
        for name in names:
            assert_same_rows(
                lake.spark.table(f"{synced_ns}.{name}"),
                lake.spark.table(f"{refreshed_ns}.{name}"),
            )


def test_sync_handles_added_modified_and_deleted_files(lake, tmp_path):
    root = write_files(tmp_path, LANDED_FILES)
    sync.sync_landing(lake, root)
    added_files = {
        "catalog/late/titles.csv": "id\ntm7,Ebb,MOVIE,,2010,,,,,,,9.5\n tm4 ,Old,MOVIE,,unknown,R,120,[],[],,tt4,4,7\n",
        "catalog/late/credits.csv": "person_id\n2,tm7,Bo,,DIRECTOR\n8,tm1,An actor,,ACTOR\n",
        "ratings/Data/2020/merged_movies_data_2020.csv": RATINGS_HEADER
        + "Old,/title/tt4/,2009,,,8.5,1K\n",
    }
    sync.sync_landing(lake, write_files(tmp_path, added_files))
    assert_same_rows(
        lake.movies.revisions.read().select("title").distinct(), [("Ebb",), ("Old",)]
    )
    assert_same_rows(
        bronze_table(lake, MERGED).revisions.read().select("title"), [("Old",)]
    )
    assert_matches_full_refresh(lake, root)

    # Deleting the late duplicate of "Old" keeps the film: the original file has an identical record after cleaning.
    (tmp_path / "catalog/late/titles.csv").unlink()
    (tmp_path / "ratings/Data/2025/imdb_movies_2025.csv").unlink()
    modified_files = {
        "catalog/credits.csv": LANDED_FILES["catalog/credits.csv"].replace(
            "7,tm1, Ann ,,Director\n", ""
        ),
        "ratings/Data/2020/merged_movies_data_2020.csv": "",
    }
    sync.sync_landing(lake, write_files(tmp_path, modified_files))
    expected = [
        ("Dawn", 7.5, "Second Director"),
        ("Ebb", 5.5, "Ann"),
        ("Old", 4.0, None),
    ]
    assert_same_rows(
        lake.movies.read().select("title", "imdbScore", "director"), expected
    )
    assert_matches_full_refresh(lake, root)

    revisions = lake.movies.revision_numbers()
    sync.sync_landing(lake, root)
    assert lake.movies.revision_numbers() == revisions


@pytest.mark.parametrize("stopped_in", ["landed_files", "movies_revisions"])
def test_sync_recovers_when_files_change_after_failed_run(lake, tmp_path, stopped_in):
    root = write_files(tmp_path, LANDED_FILES)
    overwrite = Table.overwrite
    sync.sync_landing(lake, root)

    def failing_overwrite(table: Table, *args, **kwargs):
        if table.name.endswith(f".{stopped_in}"):
            raise InterruptedError
        overwrite(table, *args, **kwargs)

    write_files(tmp_path, {"catalog/bad/titles.csv": "id\ntm8,Mistake,MOVIE\n"})
    with patch.object(Table, "overwrite", failing_overwrite), pytest.raises(
        InterruptedError
    ):
        sync.sync_landing(lake, root)
    (tmp_path / "catalog/bad/titles.csv").unlink()
    sync.sync_landing(
        lake,
        write_files(
            tmp_path, {"catalog/good/credits.csv": "person_id\n1,tm4,Cy,,DIRECTOR\n"}
        ),
    )
    assert_matches_full_refresh(lake, root)
