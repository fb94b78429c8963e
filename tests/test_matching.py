"""Tests for fuzzy title matching against a brute-force comparison of movies and ratings."""

from reelstrata.matching.queries import fuzzy_title_match
from reelstrata.plain_sql import load_plain_sql
from tests.brute_force import edit_distance
from tests.helpers import assert_same_rows, fetch_sql_rows, write_exports

NEARBY_YEAR_PAIRS_SQL = f"""
    SELECT DISTINCT m.id, r.imdbId, lower(m.title), lower(r.title)
    FROM ({load_plain_sql("catalog_movies")}) m JOIN ({load_plain_sql("identified_ratings")}) r
      ON abs(m.releaseYear::BIGINT - r.releaseYear) <= 1 AND abs(length(m.title) - length(r.title)) <= 2
    WHERE m.id IS NOT NULL AND m.ratingsKey IS NULL AND m.title <> '' AND r.title <> ''
"""


def test_fuzzy_title_match(spark, data_dir):
    distances = {}
    for movie_id, imdb_id, title, rated_title in fetch_sql_rows(
        data_dir, NEARBY_YEAR_PAIRS_SQL
    ):
        distances[movie_id, imdb_id] = min(
            distances.get((movie_id, imdb_id), 3), edit_distance(title, rated_title)
        )
    expected = [
        (*pair, distance) for pair, distance in distances.items() if distance <= 2
    ]
    assert_same_rows(fuzzy_title_match(spark, data_dir), expected)


def test_matched_release_years_differ_by_at_most_one(spark, tmp_path):
    titles = [
        {"id": f"tm{year}", "type": "movie", "title": "Dawn", "release_year": str(year)}
        for year in (2014, 2015)
    ]
    ratings = [
        {
            "title": "DOWN",
            "year": str(year),
            "movie_link": f"/title/tt{year}/",
            "file_path": "r/Data/2020/x.csv",
        }
        for year in range(2011, 2019)
    ]
    actual = fuzzy_title_match(
        spark, write_exports(tmp_path, catalog_titles=titles, ratings_merged=ratings)
    )
    assert_same_rows(
        actual,
        [
            (f"tm{year}", f"tt{year + offset}", 1)
            for year in (2014, 2015)
            for offset in (-1, 0, 1)
        ],
    )
