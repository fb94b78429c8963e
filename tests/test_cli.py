"""End-to-end CLI tests against a small lakehouse."""

import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelstrata.cli import main
from reelstrata.registry import LAKE_REPORTS, all_queries
from reelstrata.sources.exports import SCHEMAS
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    change,
    write_exports,
    write_files,
)
from tests.sample import EXPECTED_GOLD_ROWS, LANDED_FILES, RATINGS_HEADER


def make_lake_cli_args(root: Path) -> list[str]:
    return [
        "--root",
        str(root),
        "--namespaces",
        *(f"{layer}{uuid.uuid4().hex}" for layer in "bsg"),
    ]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> list[str]:
    return ["--landing", write_files(tmp_path_factory.mktemp("landing"), LANDED_FILES)]


@pytest.fixture(scope="module")
def refreshed(landing, tmp_path_factory) -> list[str]:
    lake_args = make_lake_cli_args(tmp_path_factory.mktemp("lake"))
    main(["refresh", *lake_args, *landing])
    changes_dir = write_exports(
        tmp_path_factory.mktemp("delivery"),
        title_changes=[change(1, id="tm99", deleted=True)],
    )
    main(["apply-changes", f"{changes_dir}/title_changes.parquet", *lake_args])
    return lake_args


@pytest.fixture
def answer(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Provide a function that runs a CLI command and returns its output rows."""

    def run(*args: str) -> list[tuple]:
        output_path = f"{tmp_path}/{uuid.uuid4().hex}"
        main([*args, "--output", output_path])
        return [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()]

    return run


@pytest.mark.parametrize("name", LAKE_REPORTS)
def test_every_report_runs_on_stored_tables(refreshed, capsys, name):
    main(["report", name, *refreshed])
    assert capsys.readouterr().out.startswith("+--")


def test_gold_supports_filters_and_sql_queries(refreshed, answer):
    assert (
        answer("report", "gold_movies", *refreshed, "--where", "imdbScore > 7")
        == EXPECTED_GOLD_ROWS[:1]
    )
    assert answer(
        "sql", "SELECT count(*) FROM movies m WHERE m.director = 'Ann'", *refreshed
    ) == [(2,)]


def test_refresh_from_empty_landing_dir_leaves_tables_unchanged(
    refreshed, tmp_path, answer
):
    with pytest.raises(SystemExit, match="no records in files that end in"):
        main(["refresh", *refreshed, "--landing", str(tmp_path)])
    assert_same_rows(answer("report", "gold_movies", *refreshed), EXPECTED_GOLD_ROWS)


def test_data_quality_and_normalise_commands(refreshed, landing, answer):
    assert dict(answer("audit", *refreshed)) == {
        "titles": 6,
        "movies": 5,
        "titled": 4,
        "paired": 5,
        "gold": 3,
    }
    assert len(answer("check-landing", "files", *landing)) == 7
    assert {row[-1] for row in answer("check-landing", "headers", *landing)} == {"same"}
    assert len(answer("quarantine-records", *refreshed, *landing)) == 6
    assert {row[2] for row in answer("quarantine-values", *refreshed)} == {
        "N/A",
        "95 min",
        "TBD",
    }
    main(["normalise", *refreshed])
    assert answer(
        "sql", "SELECT name, titlesDirected FROM people WHERE personId = 7", *refreshed
    ) == [("Ann", 2)]


def test_layers_run_individually_and_accept_incremental_changes(
    spark, landing, tmp_path, answer
):
    lake_args = make_lake_cli_args(tmp_path / "lake")
    with pytest.raises(SystemExit, match="has not been written"):
        main(["gold", *lake_args])
    main(["bronze", *lake_args, *landing])
    assert ("ratings", 6, 1, 1, 4) in answer("silver", *lake_args)
    main(["gold", *lake_args])

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        make_arrow_table(SCHEMAS["title_changes"], [change(1, id="tm4", deleted=True)]),
        inbox / "1.parquet",
    )
    main(["follow", "movies-per-year", "--inbox", str(inbox), *lake_args])
    main(["apply-changes", str(inbox), *lake_args])
    assert answer("sql", "SELECT * FROM movies_per_year_live", *lake_args) == [
        (2010, 2)
    ]
    assert_same_rows(spark.table(f"{lake_args[-1]}.movies"), EXPECTED_GOLD_ROWS[:2])
    main(["compact", *lake_args])
    assert_same_rows(spark.table(f"{lake_args[-1]}.movies"), EXPECTED_GOLD_ROWS[:2])
    assert answer("gold", "--differences", *lake_args) == []


def test_reloading_a_year_updates_gold(landing, tmp_path, answer):
    lake_args = make_lake_cli_args(tmp_path / "lake")
    main(["refresh", *lake_args, *landing])
    correction = {
        "ratings/Data/2025/merged_movies_data_2025.csv": RATINGS_HEADER
        + "Old,/title/tt4/,2009,,,8.5,1K\n"
    }
    year_stats = answer(
        "reload-years",
        *lake_args,
        "--landing",
        write_files(tmp_path / "redelivery", correction),
    )
    assert year_stats == [("2010", 3, 3, 360_987), ("2025", 1, 1, 1000)]
    scores = answer("sql", "SELECT title, imdbScore FROM movies", *lake_args)
    assert_same_rows(scores, [("Dawn", 7.4), ("Ebb", 5.5), ("Old", 8.5)])
    assert_same_rows(
        answer("sql", f"SELECT * FROM {lake_args[-1]}.top_directors", *lake_args),
        [("Ann", 1), ("Outranked", 1)],
    )

    header_only_dir = write_files(
        tmp_path / "emptied", dict.fromkeys(correction, RATINGS_HEADER)
    )
    assert (
        answer("reload-years", *lake_args, "--landing", header_only_dir)
        == year_stats[:1]
    )
    assert ("Old", 4.0) in answer(
        "sql", "SELECT title, imdbScore FROM movies", *lake_args
    )


def test_synced_tables_support_lineage_and_as_of_queries(landing, tmp_path, answer):
    lake_args = make_lake_cli_args(tmp_path / "lake")
    main(["sync", *lake_args, *landing, "--format", "json"])
    assert (
        "Old",
        None,
        "tm4",
        "catalog/titles.csv",
        4,
        None,
        None,
        None,
        None,
    ) in answer("lineage", *lake_args)
    changes_dir = write_exports(
        tmp_path / "changes", title_changes=[change(1, id="tm4", deleted=True)]
    )
    main(["periods", f"{changes_dir}/title_changes.parquet", *lake_args])
    assert_same_rows(
        answer("as-of", "2026-01-01T00:59", *lake_args), EXPECTED_GOLD_ROWS
    )
    assert answer(
        "as-of", "2026-01-01T01:00", "--report", "movies_per_year", *lake_args
    ) == [(2010, 2)]


def test_restored_files_stream_through_bronze_into_silver(spark, tmp_path, answer):
    archive = [
        {"path": path, "content": content} for path, content in LANDED_FILES.items()
    ]
    lake_args = make_lake_cli_args(tmp_path / "lake")
    landing_args = ["--landing", f"{tmp_path}/landing"]
    main(
        [
            "restore",
            "--exports",
            write_exports(tmp_path / "exports", landing_files=archive),
            *landing_args,
        ]
    )
    main(["init", *lake_args])
    main(["follow-landing", "merged", *lake_args, *landing_args])
    main(["follow-bronze", *lake_args])
    assert answer("sql", "SELECT count(*) FROM ratings_live", *lake_args) == [(4,)]


def test_queries_are_listed_and_run_on_exports(awkward, answer, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert answer("query", "film_director", "--exports", awkward)


def test_rejects_invalid_year_range(capsys):
    with pytest.raises(SystemExit):
        main(["silver", "--root", "unused", "--years", "2025-2010"])
    assert "not a range of years" in capsys.readouterr().err
