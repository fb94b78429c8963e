"""Tests that every query with a reference SQL statement returns the same results as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from reelstrata.plain_sql import has_plain_sql, load_plain_sql
from reelstrata.registry import all_queries
from tests.helpers import (
    assert_matches_reference_sql,
    collect_rows,
    settings,
    fetch_sql_rows,
)

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_plain_sql(name)]

# Spark config overrides for each export folder. Query results must not depend on any of these settings.
SETTINGS = {
    "awkward": {"spark.sql.session.timeZone": "America/New_York"},
    "exports": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single query on data this small leaves most cores idle."""
    folders = {folder: request.getfixturevalue(folder) for folder in SETTINGS}

    def compare(folder: str, name: str) -> None:
        session = spark.newSession()
        with settings(session, SETTINGS[folder]):
            assert_matches_reference_sql(
                QUERIES[name](session, folders[folder]), folders[folder], name
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["folder"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", SETTINGS)
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()


@pytest.mark.parametrize(
    "name", ["movies_per_year", "top_directors", "top_age_certifications"]
)
def test_report_row_order_matches_reference_sql(spark, awkward, name):
    assert collect_rows(QUERIES[name](spark, awkward)) == fetch_sql_rows(
        awkward, load_plain_sql(name)
    )
