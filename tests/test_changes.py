"""Tests that applying catalog changes is idempotent and independent of delivery order."""

import re
from unittest.mock import patch

import pytest

from reelstrata.plans import changes, gold
from reelstrata.plans.bronze import LandingConfig, from_export
from reelstrata.plans.refresh import refresh_from_landing
from reelstrata.plans.snapshot import Snapshot
from reelstrata.sources.exports import SCHEMAS
from reelstrata.storage.keyed import KeyedTable
from tests.helpers import (
    assert_same_rows,
    change,
    get_executed_plan,
    make_df,
    settings,
    write_exports,
    write_files,
)


def test_retrying_interrupted_batch_rewrites_only_affected_movies(spark, tmp_path):
    def make_movie(movie_id: int, title: str, score: float) -> dict:
        return {
            "id": f"tm{movie_id}",
            "type": "MOVIE",
            "title": title,
            "imdb_score": score,
        }

    titles = [
        make_movie(1, "Dawn", 9.0),
        make_movie(2, "Dawn", 5.0),
        make_movie(3, "Ebb", 6.0),
        make_movie(4, "Untouched", 7.0),
    ]
    lake = Snapshot(
        spark, write_exports(tmp_path, catalog_titles=titles)
    ).stored_silver()
    gold.run_gold(lake)
    renamed = make_movie(1, "Dusk", 9.0)
    reclassified = make_movie(3, "Ebb", 6.0) | {"type": "SHOW"}
    raw_df = make_df(
        spark,
        SCHEMAS["title_changes"],
        [change(1, **renamed), change(2, **reclassified)],
    )
    changes_df = changes.clean_changes(raw_df)

    with patch.object(
        changes, "conform_movies", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        changes.apply_changes(lake, changes_df)
    changes.apply_changes(lake, changes_df)

    movies_df = lake.movies.read().select("title", "imdbScore")
    assert_same_rows(movies_df, [("Dawn", 5.0), ("Dusk", 9.0), ("Untouched", 7.0)])
    assert_same_rows(
        lake.movies.revisions.read().select("title").distinct(),
        [("Dawn",), ("Dusk",), ("Ebb",)],
    )


def test_redelivered_ratings_rewrite_only_changed_movies(spark, tmp_path):
    def make_rating(movie_id: int, year: int, score: str) -> dict:
        return {
            "movie_link": f"/title/tt{movie_id}/",
            "rating": score,
            "file_path": f"r/Data/{year}/x.csv",
        }

    names = ["Corrected", "Withdrawn", "Repeated", "Other year"]
    titles = [
        {"id": name, "title": name, "type": "MOVIE", "imdb_id": f"TT{n}"}
        for n, name in enumerate(names)
    ]
    initial_ratings = [
        *(make_rating(movie_id, 2024, "9") for movie_id in (0, 1, 2)),
        make_rating(1, 2023, "4"),
        make_rating(3, 2023, "5"),
    ]
    lake = Snapshot(
        spark,
        write_exports(tmp_path, catalog_titles=titles, ratings_merged=initial_ratings),
    ).stored_silver()
    gold.run_gold(lake)
    batch_df = from_export(
        make_df(
            spark,
            SCHEMAS["ratings_merged"],
            [make_rating(0, 2024, "6"), make_rating(2, 2024, "9")],
        )
    )
    for _ in range(2):
        changes.apply_ratings(lake, batch_df)

    assert_same_rows(
        lake.movies.read().select("title", "imdbScore"),
        zip(names, [6.0, 4.0, 9.0, 5.0], strict=True),
    )
    assert_same_rows(
        lake.movies.revisions.read().select("title").distinct(),
        [("Corrected",), ("Withdrawn",)],
    )
    assert lake.ratings.read().count() == 4


def test_single_row_change_prunes_unrelated_buckets(spark, exports):
    lake = Snapshot(spark, exports).stored_silver()
    gold.run_gold(lake)
    raw_df = make_df(
        spark,
        SCHEMAS["title_changes"],
        [change(1, id="tm1", type="MOVIE", title="New", imdb_id="tt1")],
    )
    plans = []
    materialize = changes.materialize
    replace = KeyedTable.replace

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return df

    with (
        settings(spark, {"spark.sql.adaptive.enabled": "false"}),
        patch.object(changes, "materialize", lambda df: materialize(capture_plan(df))),
        patch.object(
            KeyedTable,
            "replace",
            lambda table, keys, df: replace(table, keys, capture_plan(df)),
        ),
    ):
        changes.apply_changes(lake, changes.clean_changes(raw_df))
    scans = re.findall(
        r"FileScan parquet \w+\.\w+\.(\w+)\[.*PartitionFilters: \[(.*?)\]",
        "\n".join(plans),
    )
    assert {table for table, _ in scans} == {
        "titles_by_id",
        "titles_by_film",
        "ratings_by_id",
        "credits_of_directors",
    }
    assert all(
        re.search(r"key_bucket#\d+L = \d", partition_filter)
        for _, partition_filter in scans
    )


def test_changes_set_extra_source_columns_to_null(spark, lake, tmp_path):
    root = write_files(
        tmp_path,
        {
            "c/titles.csv": "id,title,type,Studio\ntm1,Dawn,MOVIE,North\ntm2,Ebb,MOVIE,South\n"
        },
    )
    refresh_from_landing(lake, LandingConfig(root, by_name=True))
    raw_df = make_df(
        spark,
        SCHEMAS["title_changes"],
        [change(1, id="tm1", type="MOVIE", title="Dusk")],
    )
    changes.apply_changes(lake, changes.clean_changes(raw_df))
    assert_same_rows(
        lake.titles.read().select("title", "studio"), [("Dusk", None), ("Ebb", "South")]
    )
    assert_same_rows(lake.movies.read().select("title"), [("Dusk",), ("Ebb",)])
