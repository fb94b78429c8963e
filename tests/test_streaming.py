"""Tests for exactly-once processing when a streaming job crashes between writing and committing a batch."""

import os
import time
from pathlib import Path

import pytest
from reelstrata.registry import STREAMS
from reelstrata.sources.datasets import MERGED
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.streaming import jobs
from tests.helpers import assert_same_rows, write_files


def remove_last_batch_commit(lake: Lakehouse) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch's output was written."""
    commits = Path(lake.root.removeprefix("file:")).glob(
        "*/*_checkpoint/commits/[0-9]*"
    )
    last_commit = max(commits, key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_file_is_ingested_exactly_once_regardless_of_modification_time(lake, tmp_path):
    new_path, old_path = (
        f"r/Data/{year}/merged_movies_data_1.csv" for year in (2020, 1990)
    )
    landing = write_files(tmp_path, {new_path: "Title\nNew\n"})
    jobs.follow_landing(lake, landing, MERGED).awaitTermination()
    remove_last_batch_commit(lake)
    write_files(tmp_path, {old_path: "Title\nOld\nOld\n"})
    os.utime(tmp_path / old_path, (1, 1))

    query = jobs.follow_landing(lake, landing, MERGED, every="100 milliseconds")
    deadline = time.monotonic() + 120
    while len(query.recentProgress) < 2 and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    df = jobs.get_landed_table(lake, MERGED).read().select("title", "path")
    assert_same_rows(df, [("New", new_path), ("Old", old_path), ("Old", old_path)])


def test_landed_ratings_are_streamed_to_silver(lake, tmp_path):
    for file_index, records in enumerate(["Dawn,,,,,0\n", " Dawn ,,,,,-0\nEbb\n"]):
        landing = write_files(
            tmp_path,
            {f"r/Data/2020/merged_movies_data_{file_index}.csv": f"Title\n{records}"},
        )
        jobs.follow_landing(lake, landing, MERGED).awaitTermination()
        jobs.start_landed_ratings_stream(lake).awaitTermination()
    assert_same_rows(
        jobs.get_ratings_table(lake).read().select("title"), [("Dawn",), ("Ebb",)]
    )


def test_restarted_stream_ingests_files_in_new_hidden_folders(lake, tmp_path):
    for folder in ("2020", "_late"):
        landing = write_files(
            tmp_path,
            {f"r/Data/{folder}/merged_movies_data_1.csv": f"Title\n{folder}\n"},
        )
        jobs.follow_landing(lake, landing, MERGED).awaitTermination()
        remove_last_batch_commit(lake)
    assert_same_rows(
        jobs.get_landed_table(lake, MERGED).read().select("title"),
        [("2020",), ("_late",)],
    )
