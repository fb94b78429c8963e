"""Tests for reading files from a landing folder on disk. The malformed files are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import octet_length, spark_partition_id

from reelstrata.plans import bronze, silver
from reelstrata.plans.queries import bronze_merged_by_name
from reelstrata.quality.landing import build_csv_inventory
from reelstrata.sources.archive import read_archived_headers, restore_files
from reelstrata.sources.datasets import ADVANCED, CREDITS, DATASETS, MERGED, TITLES
from reelstrata.sources.deliveries import deliveries
from reelstrata.sources.exports import read_export
from reelstrata.sources.headers import read_by_name
from reelstrata.sources.landing import LandedFiles
from reelstrata.sources.listing import list_files
from reelstrata.streaming import jobs
from tests.helpers import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_rows,
    write_files,
)

PARAMETRIZE_SPLIT_THRESHOLD = pytest.mark.parametrize("split_above", [0, 7, 10**12])

EDGE_CASE_FILES = {
    "r/Data/_old/merged_movies_data_1.csv": 'Title,Link\r\n"ends\r"\r\n\r\n\rleads,x\nlone\rreturn,"y\r"\n  \n',
    "_r/.s/Data/2020/merged_movies_data_10:30.csv": 'Title\nA 5" Reel,"a\nb"\nA 7" Reel',
    "catalog/.b3/titles.csv": 'id\n#1,"",\n"tm2\n',
    "catalog/_b2/10:30/credits.csv": 'person_id,id\n1,a\rb\r\n   \n\r\n2,"open\n3,c',
}
# The first two fields of each record in EDGE_CASE_FILES.
EXPECTED_EDGE_CASE_ROWS = {
    MERGED: [
        ("ends\r", None),
        ("\rleads", "x"),
        ("lone\rreturn", "y\r"),
        ("  ", None),
        ('A 5" Reel', "a\nb"),
        ('A 7" Reel', None),
    ],
    TITLES: [("#1", None), ("tm2\n", None)],
    CREDITS: [("1", "a\rb"), ("   ", None), ("2", "open"), ("3", "c")],
}


@pytest.fixture(scope="module", params=["awkward", "exports"])
def archive(request, spark):
    return read_export(spark, request.getfixturevalue(request.param), "landing_files")


@pytest.fixture(scope="module")
def landing(archive, tmp_path_factory) -> str:
    """Restore the archived files under a root path that resembles a year folder and requires escaping."""
    root = str(tmp_path_factory.mktemp("landing") / "Data" / "1999" / "ü +%20")
    restore_files(archive, root)
    return root


def test_restored_files_are_listed_with_their_sizes(spark, archive, landing):
    listing = list_files(spark, landing).select("path", "sizeBytes")
    assert_same_rows(listing, archive.select("path", octet_length("content")))


def test_landed_headers_match_archived_headers(spark, archive, landing):
    assert_same_rows(
        LandedFiles.find(spark, landing).headers(), read_archived_headers(archive)
    )


def test_split_reads_match_whole_file_reads(spark, landing):
    whole_files = LandedFiles.find(spark, landing)
    split_files = LandedFiles.find(spark, landing, split_above=300)
    assert_same_rows(split_files.records(), whole_files.records())
    for dataset in (MERGED, TITLES, CREDITS):
        assert split_files.read(dataset).dtypes == whole_files.read(dataset).dtypes
        assert_same_rows(split_files.read(dataset), whole_files.read(dataset))


@PARAMETRIZE_SPLIT_THRESHOLD
def test_batch_and_streaming_reads_are_lossless(spark, lake, tmp_path, split_above):
    root = write_files(tmp_path, EDGE_CASE_FILES)
    files = LandedFiles.find(spark, root, split_above)
    for dataset, expected in EXPECTED_EDGE_CASE_ROWS.items():
        assert_same_rows(files.read(dataset).select(dataset.columns[:2]), expected)
        jobs.follow_landing(
            lake, root, dataset, split_above=split_above
        ).awaitTermination()
        assert_same_rows(
            jobs.get_landed_table(lake, dataset).read().select(dataset.columns[:2]),
            expected,
        )


def test_csv_inventory_matches_loaded_files(spark, tmp_path):
    root = write_files(tmp_path, EDGE_CASE_FILES)
    files = LandedFiles.find(spark, root)
    loaded_files = {
        (row.path, dataset.name)
        for dataset in DATASETS
        for row in files.read(dataset).collect()
    }
    assert_same_rows(
        build_csv_inventory(list_files(spark, root)).select("path", "dataset"),
        loaded_files,
    )


@PARAMETRIZE_SPLIT_THRESHOLD
def test_random_values_round_trip_through_csv(spark, tmp_path, split_above):
    rng, buffer = random.Random(1), io.StringIO()
    chars = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        ".",
        "a",
        "ü",
        "🎬",
        "\x00",
        " ",
    ]
    records = [
        ["".join(rng.choices(chars, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(300)
    ]
    csv.writer(buffer).writerows([["i\nd", "title"], *records])
    root = write_files(
        tmp_path, {"c/titles.csv": "\N{BYTE ORDER MARK}" + buffer.getvalue()}
    )
    files = LandedFiles.find(spark, root, split_above)
    expected = [
        (number, *(field or None for field in record))
        for number, record in enumerate(records, 1)
    ]
    assert_same_rows(
        files.read(TITLES).select("recordNumber", *TITLES.columns[:3]), expected
    )
    assert_same_rows(
        files.records().select("recordNumber", "expectedFields"),
        [(number, 2) for number in range(301)],
    )


@pytest.mark.parametrize("split_above", [0, 12, 10**12])
def test_byte_order_mark_does_not_drop_records(spark, tmp_path, split_above):
    root = write_files(
        tmp_path, {"c/titles.csv": "\N{BYTE ORDER MARK}id\na\nb\nc\nd\n"}
    )
    records = LandedFiles.find(spark, root, split_above).records()
    assert_same_rows(
        records.select("recordNumber", "record"), enumerate(["id", *"abcd"])
    )


def test_large_file_is_split_across_partitions_despite_stray_quotes_and_invalid_bytes(
    spark, tmp_path
):
    (tmp_path / "c").mkdir()
    (tmp_path / "c/titles.csv").write_bytes(
        b"id,title,type\n" + b'tm1,A 5" Reel,"\xff\n\xff\xff\xff"\n' * 2000
    )
    titles = LandedFiles.find(spark, str(tmp_path), split_above=501).read(TITLES)
    assert collect_rows(titles.groupBy("title", "type").count()) == [
        ('A 5" Reel', "�\n���", 2000)
    ]
    assert (
        max(
            size
            for _, size in collect_rows(titles.groupBy(spark_partition_id()).count())
        )
        < 2000 / 3
    )


def test_long_header_is_not_truncated(spark, tmp_path):
    column_name = "x\n" * 20_000
    root = write_files(
        tmp_path,
        {"c/titles.csv": "\n" * 20_000 + f'"{column_name}",b\n' + "1,2\n" * 100_000},
    )
    assert LandedFiles.find(spark, root).headers().first().header == [column_name, "b"]


def test_read_splits_and_parses_each_file_once(spark, landing):
    plan = get_executed_plan(LandedFiles.find(spark, landing).read(TITLES))
    assert (plan.count("regexp_extract_all("), plan.count("from_csv(")) == (1, 1)


def test_credits_escape_quotes_with_a_backslash(spark, tmp_path):
    lines = [
        "person_id,id,name",
        r'1,tm1,"Ab \"Cd\", Ef"',
        '2,tm1,"Ab ""Cd"" Ef"',
        "",
        '3,,"",a,b,extra',
    ]
    credits = LandedFiles.find(
        spark, write_files(tmp_path, {"c/credits.csv": "\r\n".join(lines)})
    ).read(CREDITS)
    expected = [
        ("1", 'Ab "Cd", Ef', None),
        ("2", '"Ab ""Cd"" Ef"', None),
        ("3", None, "b"),
    ]
    assert_same_rows(credits.select("personId", "name", "role"), expected)


def test_read_by_name_uses_per_file_headers_and_keeps_all_named_columns(
    spark, tmp_path
):
    contents = {
        "2010": "Oscars Won,BUDGET,movie_link\n2,$1,a\n",
        "2011": "oscarswon,BUDGET,movie_link,***\r\n0,$2,b,nameless\r\n",
        "2012": "Movie Link,Path,movielink\nc,only here,again\n",
        "2013": "",
    }
    files = {
        f"r/Data/{year}/advanced_movies_details_1.csv": text
        for year, text in contents.items()
    }
    df = read_by_name(LandedFiles.find(spark, write_files(tmp_path, files)), ADVANCED)
    assert df.columns == [
        *ADVANCED.columns,
        "oscarsWon",
        "path_",
        "fileYear",
        "path",
        "recordNumber",
    ]
    assert_same_rows(
        df.select("movieLink", "budget", "oscarsWon", "path_", "fileYear"),
        [
            ("a", "$1", "2", None, "2010"),
            ("b", "$2", "0", None, "2011"),
            ("c", None, None, "only here", "2012"),
        ],
    )


def test_declared_columns_are_resolved_by_name(spark, data_dir):
    df = bronze_merged_by_name(spark, data_dir).select(*MERGED.columns, "fileYear")
    assert_matches_reference_sql(df, data_dir, "declared_columns_by_name")


def test_columns_present_in_only_one_file_propagate_to_silver(lake, tmp_path):
    contents = {
        "2020": "Title\nDawn\n",
        "2021": "Title\nEbb\n",
        "2022": "Title,Writers,Runtime\nFlow, Ann ,long\n",
    }
    root = write_files(
        tmp_path,
        {
            f"r/Data/{year}/merged_movies_data_1.csv": text
            for year, text in contents.items()
        },
    )
    bronze.run_bronze(lake, bronze.LandingConfig(root, by_name=True))
    silver.run_silver(lake)
    expected = [("Dawn", None, None), ("Ebb", None, None), ("Flow", "Ann", "long")]
    assert_same_rows(
        lake.ratings.read().select("title", "writers", "runtime_"), expected
    )


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="outside the landing folder"):
        restore_files(
            make_df(spark, "path string, content string", [("../escaped.csv", "x")]),
            f"{tmp_path}/landing",
        )
    assert not (tmp_path / "escaped.csv").exists()


def test_deliveries_contain_each_row_once_in_arrival_order(spark):
    times = [datetime(2026, 1, day) for day in range(1, 10)]
    batches = deliveries(
        make_df(spark, "at timestamp_ntz", [(ts,) for ts in reversed(times)]), "at"
    )
    assert [sorted(ts for (ts,) in collect_rows(batch)) for batch in batches] == [
        times[:3],
        times[3:6],
        times[6:],
    ]
