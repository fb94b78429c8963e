"""Test queries on a small synthetic film dataset against manually calculated results."""

import pytest

from reelstrata.analytics import queries as analytics
from reelstrata.matching.queries import gold_gap_fill
from tests.helpers import assert_same_rows, collect_rows, write_exports

TITLE_FIELDS = "title release_year imdb_score imdb_votes production_countries age_certification runtime".split()
TITLES = {
    1: ("Cult", "2020", 10.0, 1000.0, "['US', 'FR', 'US']", "", "90"),
    2: ("Hit", "2020", 8.0, 15000.0, "['US']", "R", None),
    3: ("Flop", "2020", 3.0, 5000.0, "[]", None, None),
    4: ("Unseen", "2020", None, None, "['FR']", "G", "80"),
    5: ("Undated", None, 6.0, 10.0, "['DE']", None, None),
}
# Person 1 has two name variants, and person 2 is a different person with the same name.
DIRECTORS = [
    (1, 1, "Ann Lee"),
    (2, 1, "A. Lee"),
    (3, 1, "Ann Lee"),
    (3, 9, "Second"),
    (4, 2, "Ann Lee"),
]
RATING_FIELDS = "year", "mpa", "duration", "budget", "grossworldwwide"
RATINGS = [
    (1, 2021, ("2020", "PG", "2h", "$100", "$50")),
    (1, 2022, ("2020", "NC-17", None, "$100 (estimated)", "$500")),
    (1, 2023, ("2020", "", None, "€100", "$900")),
    (2, 2021, ("2020", "G", "1h 45m", "$300", "$300")),
    (3, 2009, ("2020", "R", "1h", "$1", "$1")),
    (4, 2021, ("2019", "R", "1h", "$1,000", "$250")),
    (5, 2021, ("2019", None, "long", "$0", "$7")),
]


@pytest.fixture(scope="module")
def films(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("films"),
        catalog_titles=[
            {
                "id": f"tm{n}",
                "imdb_id": f"tt{n}",
                "type": "MOVIE",
                **dict(zip(TITLE_FIELDS, values, strict=True)),
            }
            for n, values in TITLES.items()
        ],
        catalog_credits=[
            (person_id, f"tm{n}", name, None, "DIRECTOR")
            for n, person_id, name in DIRECTORS
        ],
        ratings_merged=[
            dict(
                zip(RATING_FIELDS, values, strict=True),
                movie_link=f"/title/tt{n}/",
                file_path=f"r/Data/{year}/x.csv",
            )
            for n, year, values in RATINGS
        ],
    )


def test_gap_fill_uses_latest_non_empty_value(spark, films):
    assert_same_rows(
        gold_gap_fill(spark, films),
        [("Cult", 2020, "NC-17", None), ("Hit", 2020, None, 105)],
    )


def test_top_directors_groups_by_person_id_not_name(spark, films):
    assert collect_rows(analytics.top_directors_by_person(spark, films)) == [
        (1, "Ann Lee", 2, 3),
        (2, "Ann Lee", 1, 1),
    ]


def test_weighted_score_shrinks_towards_mean_for_low_vote_counts(spark, films):
    expected = [
        (1, "Hit", 8.0, 15000, 7.75),
        (2, "Cult", 10.0, 1000, 7.5),
        (3, "Flop", 3.0, 5000, 5.0),
    ]
    assert_same_rows(
        analytics.weighted_top_movies(spark, films), [(2020, *row) for row in expected]
    )


def test_country_year_summary_counts_each_film_once_per_country(spark, films):
    expected = [
        ("US", 2020, 2, 0.5, 9.0, 16000),
        ("FR", 2020, 2, 0.5, 10.0, 1000),
        ("DE", None, 1, 1.0, 6.0, 10),
    ]
    assert_same_rows(analytics.country_year_summary(spark, films), expected)


def test_budget_return_uses_latest_usd_budget_and_gross(spark, films):
    assert_same_rows(
        analytics.budget_return_by_year(spark, films),
        [(2020, 2, 1, 2.0), (2019, 1, 0, 0.25)],
    )
