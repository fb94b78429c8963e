"""Tests that sketch estimates match exact results within their error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from reelstrata.analytics import queries
from reelstrata.plain_sql import load_plain_sql
from tests.helpers import collect_rows, fetch_sql_rows, write_exports

PEOPLE_BY_YEAR_SQL = f"""
    SELECT releaseYear, list(DISTINCT personId)
    FROM ({load_plain_sql("catalog_movies")}) JOIN ({load_plain_sql("silver_credits")}) USING (id)
    WHERE releaseYear IS NOT NULL AND personId IS NOT NULL GROUP BY ALL ORDER BY releaseYear
"""
VOTES_BY_YEAR_SQL = f"""
    SELECT fileYear, list(allVotes ORDER BY allVotes) FROM ({load_plain_sql("cleaned_ratings")})
    WHERE fileYear BETWEEN '2010' AND '2025' AND allVotes IS NOT NULL GROUP BY ALL
"""
DIRECTOR_CREDITS_SQL = """
    SELECT trim(name, ' '), count(*) FROM catalog_credits
    WHERE lower(trim(role, ' ')) = 'director' AND name IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write high-cardinality exports that exceed the capacity of every sketch."""
    rng = random.Random(9)

    def generate_name(index: int) -> str:
        return f"name {int(rng.paretovariate(0.4)) if index % 2 else -index}"

    return write_exports(
        tmp_path_factory.mktemp("crowded"),
        catalog_titles=[
            {"id": f"tm{n % 3}", "type": "MOVIE", "release_year": str(2000 + n)}
            for n in range(4)
        ],
        catalog_credits=[
            (rng.randrange(90_000), f"tm{n % 3}", generate_name(n), None, "DIRECTOR")
            for n in range(150_000)
        ],
        ratings_merged=[
            {
                "votes": f"{rng.paretovariate(0.5):.3f}K",
                "file_path": "r/Data/2020/x.csv",
            }
            for _ in range(80_000)
        ],
    )


@pytest.fixture(params=["awkward", "exports", "empty", "crowded"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_people_per_year(spark, data_dir):
    actual = sorted(collect_rows(queries.approx_people_per_year(spark, data_dir)))
    cumulative_people = set()
    for (year, *estimates), (expected_year, people) in zip(
        actual, fetch_sql_rows(data_dir, PEOPLE_BY_YEAR_SQL), strict=True
    ):
        cumulative_people.update(people)
        assert year == expected_year
        assert estimates == pytest.approx(
            [len(people), len(cumulative_people)], rel=0.05, abs=2
        )


def test_vote_quantiles(spark, data_dir):
    actual = collect_rows(queries.approx_vote_quantiles(spark, data_dir))
    exact = dict(fetch_sql_rows(data_dir, VOTES_BY_YEAR_SQL))
    assert sorted(row[:3] for row in actual) == sorted(
        (year, len(votes), votes[-1]) for year, votes in exact.items()
    )
    for year, count, _, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(exact[year], value)
            upper_rank = bisect_right(exact[year], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count - 0.005 <= probability <= upper_rank / count + 0.005
            )


def test_frequent_directors(spark, data_dir):
    estimates = dict(collect_rows(queries.approx_frequent_directors(spark, data_dir)))
    exact = dict(fetch_sql_rows(data_dir, DIRECTOR_CREDITS_SQL))
    max_error = sum(exact.values()) / 1000
    assert all(
        name in estimates for name, count in exact.items() if count >= 2 * max_error
    )
    assert all(
        exact[name] >= max_error and abs(count - exact[name]) <= max_error
        for name, count in estimates.items()
    )
