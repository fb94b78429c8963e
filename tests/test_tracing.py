"""Tests for record-level lineage of gold values and schema evolution of source columns."""

import csv
import io

from reelstrata.plain_sql import load_plain_sql
from reelstrata.plans.queries import gold_lineage
from reelstrata.quality.queries import schema_evolution
from tests.helpers import assert_same_rows, fetch_sql_rows, write_exports
from tests.sample import LANDED_FILES, RATINGS_HEADER


def write_landing_archive(folder, contents: dict[str, str]) -> str:
    return write_exports(
        folder,
        landing_files=[
            {"path": path, "content": text} for path, text in contents.items()
        ],
    )


def test_lineage_breaks_ties_by_lowest_path_and_record_number(spark, tmp_path):
    duplicate_path = "ratings/Data/2024/merged_movies_data_2024.csv"
    duplicate_files = {
        # This rating has the score that the 2010 rating falls back to from the title, so both yield the same gold row.
        "a/Data/2011/merged_movies_data_1.csv": RATINGS_HEADER
        + "Ebb,/title/tt2/,,,,5.5,10000\n",
        duplicate_path: RATINGS_HEADER
        + '\n"Two\nlines"\n\n'
        + "Dawn,/title/tt1/?b,,,,7.5,2010K\n" * 2,
        "catalog/a/credits.csv": "person_id\n7,tm2,Ann ,Other,DIRECTOR\n5,tm4,,,DIRECTOR\n",
    }
    titles_path = "catalog/titles.csv"
    credits_path = "catalog/a/credits.csv"
    expected = [
        (
            "Dawn",
            2010,
            "tm1",
            titles_path,
            1,
            duplicate_path,
            2,
            "catalog/credits.csv",
            2,
        ),
        (
            "Ebb",
            2010,
            "tm2",
            titles_path,
            2,
            "a/Data/2011/merged_movies_data_1.csv",
            1,
            credits_path,
            1,
        ),
        ("Old", None, "tm4", titles_path, 4, None, None, credits_path, 2),
    ]
    assert_same_rows(
        gold_lineage(
            spark, write_landing_archive(tmp_path, LANDED_FILES | duplicate_files)
        ),
        expected,
    )


def test_lineage_source_records_match_gold_values(spark, awkward):
    contents = fetch_sql_rows(awkward, "SELECT path, content FROM landing_files")
    records = {
        path: list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for path, text in contents
    }
    gold_rows = {
        (row[0], row[2]): row
        for row in fetch_sql_rows(awkward, load_plain_sql("files_to_gold"))
    }
    lineage_rows = gold_lineage(spark, awkward).collect()
    assert_same_rows([row[:2] for row in lineage_rows], gold_rows)
    for row in lineage_rows:
        assert records[row.titlePath][row.titleRecord][1].strip(" ") == row.title
        assert (
            row.ratingPath and records[row.ratingPath][row.ratingRecord][1].strip(" ")
        ) == gold_rows[row[:2]][7]
        assert (
            not row.creditPath
            or records[row.creditPath][row.creditRecord][1].strip(" ") == row.id
        )


def test_schema_evolution_reports_every_header_column_in_both_layers(spark, tmp_path):
    ratings = "Dawn,7,1\n Dawn,7.0, 1\nDawn,7,2\nEbb,N/A, \n"
    contents = {
        "r/Data/2020/merged_movies_data_1.csv": f"Title,Rating,Oscars Won\n{ratings}",
        "r/Data/2009/merged_movies_data_2.csv": "oscars_won,TITLE,title\n3,Old,Twice\n",
        "r/Data/2020/imdb_movies_1.csv": "Title,***,Stars\n",
        "c/titles.csv": "imdb_score,id\nhigh,tm1\n7.5\n",
        "c/credits.csv": 'person_id,deleted\n1,"a,b"\n1.5,\n',
    }
    expected = [
        ("merged", "title", 2, 5, 3),
        ("merged", "rating", 1, 4, 2),
        ("merged", "oscarswon", 2, 5, 3),
        ("movies", "title", 1, 0, None),
        ("movies", "stars", 1, 0, None),
        ("titles", "imdbscore", 1, 2, 1),
        ("titles", "id", 1, 1, 1),
        ("credits", "personid", 1, 2, 1),
        ("credits", "deleted", 1, 1, 1),
    ]
    assert_same_rows(
        schema_evolution(spark, write_landing_archive(tmp_path, contents)), expected
    )


def test_lineage_and_schema_evolution_are_empty_without_files(spark, empty):
    assert (
        gold_lineage(spark, empty).collect()
        == schema_evolution(spark, empty).collect()
        == []
    )
