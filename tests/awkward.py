"""Small synthetic exports covering the edge cases that providers may send.

Values are sampled from small pools to produce many nulls, ties, duplicate rows and many-to-many join keys.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from reelstrata.sources.datasets import (
    ADVANCED,
    CREDITS,
    MERGED,
    MOVIES,
    TITLES,
    Dataset,
)
from tests.helpers import write_exports

IDS = [*(f"tm{n}" for n in range(40)), "tm1", "tm1", " tm2 ", "tm3\t", "TM4", "", None]
NAMES = [
    "Dawn",
    "Dawn",
    " Dawn ",
    "dawn",
    "Dawns",
    'Ünter, "Zwei"',
    "Заря",
    "🎬 Take",
    "Ａ",
    "two\nlines",
    "",
    " ",
    None,
]
YEARS = [
    "2014",
    "2014",
    "2014.0",
    " 2015 ",
    "2016.9",
    "+2013",
    "2.017e3",
    "-1",
    "3e9",
    "TBD",
    "2014\t",
    "1d",
    "",
    None,
]
SCORES = [6.0, 6.0, 7.5, 9.9, 0.0, -0.0, -2.5, 1e12, math.nan, math.inf, None, None]
MONEY_VALUES = [
    *(f"${7**n:,}" for n in range(4, 20, 2)),
    *(
        "$5 (estimated)",
        "CA$1,200 (estimated)",
        "€3,,0",
        "$,1",
        "$ 5",
        "12",
        "$99,999,999,999,999,999,999",
        "",
        None,
    ),
]

TITLE_POOLS = {
    "id": IDS,
    "title": NAMES,
    "type": ["MOVIE", "MOVIE", "MOVIE", "movie", " Movie ", "MOVIE\t", "SHOW", None],
    "description": [
        "a quiet storm",
        'said "go",\r\nthen left',
        "back\\slash",
        "",
        None,
    ],
    "release_year": YEARS,
    "age_certification": ["R", "PG-13", "pg-13", " R", "", None],
    "runtime": ["90", "90.5", "95 min", "2147483648", None],
    "genres": [
        "['drama', 'crime']",
        "[' crime ', '', 'drama', 'crime']",
        "['Drama','it's']",
        "[]",
        "drama",
        None,
    ],
    "production_countries": ["['US']", "['FR', 'US']", "[' ']", None],
    "seasons": [None, None, None, "1.0", "limited"],
    "imdb_id": [
        *(f"tt{n}" for n in range(10)),
        "TT1",
        " tt2 ",
        "tt77",
        "",
        " ",
        None,
        None,
    ],
    "imdb_score": SCORES,
    "imdb_votes": [
        10.0,
        10.9,
        5000.0,
        -3.0,
        2147483647.5,
        2147483648.0,
        math.nan,
        None,
    ],
    "tmdb_popularity": [1.5, 2.5, -math.inf, None],
    "tmdb_score": [7.9, 7.1, math.nan, None],
}
CREDIT_POOLS = {
    "person_id": [*range(1, 16), 2**40, -1, None],
    "id": [*IDS, "tm900"],
    "name": ["Ann", "Ann", " Ann ", "ann", "Bo, Jr.", 'Cy "Ace" Do', "", None],
    "character": ["Self", " Self", "", None],
    "role": ["ACTOR", "ACTOR", "Actor ", "DIRECTOR", " director", "CO-DIRECTOR", None],
}
FILM_LIST_POOLS = {
    "title": NAMES,
    "movie_link": [
        *(
            f"https://films.example/title/tt{n}/{suffix}"
            for n in range(3, 15)
            for suffix in ("", "?a")
        ),
        *(
            " /title/tt1/ ",
            "/title/tt1/title/tt2/",
            "/title/tt2",
            "/title/TT2/",
            "",
            " ",
            None,
        ),
    ],
    "year": YEARS,
    "duration": [
        "1h 45m",
        "1h45m",
        "2h",
        "45m",
        "1h  5m",
        "5m 1h",
        "h",
        "99999999h",
        "",
        None,
    ],
    "rating": [
        "6.0",
        "6",
        "7.5",
        "9.95",
        "-0",
        "N/A",
        "7,4",
        "NaN",
        "1e999",
        None,
        None,
    ],
    "votes": [
        "10",
        "5K",
        "2.01M",
        "1.2345K",
        " 5K ",
        "-2K",
        "3000M",
        "1,234",
        "12k",
        "K",
        "5K\n",
        None,
        None,
    ],
}
FINANCIAL_POOLS = dict.fromkeys(
    ["budget", "grossworldwwide", "gross_us_canada", "opening_weekend_usd"],
    MONEY_VALUES,
)
FOLDERS = ["2009", "2010", "2012", "2012", "2024", "2025", "2026", "extras", "2019_old"]


def write_edge_case_exports(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_rows(pools: dict[str, list], count: int) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        near_duplicates = [
            {**row, name: rng.choice(pools[name])}
            for row in rows[::4]
            for name in [rng.choice([*pools])]
        ]
        return [*rows, *near_duplicates, *rows[::9], dict.fromkeys(pools)]

    def add_paths(rows: list[dict]) -> list[dict]:
        return [
            {**row, "file_path": f"ratings/Data/{rng.choice(FOLDERS)}/x.csv"}
            for row in rows
        ]

    merged = add_paths(
        generate_rows(FILM_LIST_POOLS | FINANCIAL_POOLS, 220)
        + [dict.fromkeys(FILM_LIST_POOLS | FINANCIAL_POOLS)] * 6
    )
    merged += add_paths(
        [
            {**dict.fromkeys(FINANCIAL_POOLS), **row}
            for row in generate_rows(FILM_LIST_POOLS, 30)
        ]
    )

    def sample_merged(columns: list[str]) -> list[dict]:
        return [
            {name: row[name] for name in (*columns, "file_path")}
            for row in merged
            if rng.random() < 0.8
        ]

    return write_exports(
        folder,
        catalog_titles=generate_rows(TITLE_POOLS, 130),
        catalog_credits=generate_rows(CREDIT_POOLS, 350),
        ratings_merged=merged,
        ratings_movies=sample_merged([*FILM_LIST_POOLS]),
        ratings_advanced=sample_merged(["movie_link", *FINANCIAL_POOLS]),
        title_changes=_generate_changes(rng, generate_rows(TITLE_POOLS, 70)),
        landing_files=[
            {
                "path": path,
                "modified_at": datetime(2026, 1, 1) + timedelta(days=rng.randrange(90)),
                "content": text,
            }
            for path, text in _generate_landed_files(rng, generate_rows).items()
        ],
    )


def _generate_changes(rng: random.Random, records: list[dict]) -> list[dict]:
    # The timestamps span the hour skipped by the North American daylight saving transition.
    start = datetime(2026, 3, 8, 1, 30)
    changes = []
    for change_id, record in enumerate(rng.sample(records, len(records))):
        changed_at = start + timedelta(
            minutes=rng.choice([0, 1, 45, 60, 100, 105, 1500, 3000, 40000])
        )
        delay = timedelta(seconds=rng.choice([60, 86400, 86401, 2_000_000]))
        changes.append(
            {
                **record,
                "id": rng.choice([*IDS[:20], " tm2 ", "", "tm100", "tm101"]),
                "change_id": change_id,
                "changed_at": changed_at,
                "received_at": changed_at + delay,
                "deleted": rng.random() < 0.25,
            }
        )
    return changes + changes[::7]


def _generate_landed_files(rng: random.Random, generate_rows) -> dict[str, str]:
    def make_csv(
        dataset: Dataset,
        pools: dict[str, list],
        count: int,
        header: tuple[str, ...] | None = None,
    ) -> str:
        records = [
            [*row.values(), "extra"][: rng.choice([len(row)] * 8 + [2, 99])]
            for row in generate_rows(pools, count)
        ]
        buffer = io.StringIO()
        for record in [header or dataset.header, *records]:
            buffer.write(rng.choice(["", "", "", "\n", "\r\n"]))
            csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(
                record
            )
        return (
            buffer.getvalue().rstrip("\r\n")
            if rng.random() < 0.5
            else buffer.getvalue()
        )

    merged_pools = FILM_LIST_POOLS | FINANCIAL_POOLS
    base_header = MERGED.header
    extended_header = (*base_header, "movie_link", "***", "")
    headers = [
        None,
        None,
        None,
        tuple(map(str.upper, base_header)),
        base_header[::-1],
        base_header[:4],
        extended_header,
    ]
    advanced_pools = {"movie_link": FILM_LIST_POOLS["movie_link"], **FINANCIAL_POOLS}
    return {
        **{
            f"ratings/Data/{year}/merged_movies_data_{index}.csv": make_csv(
                MERGED, merged_pools, 15, header
            )
            for index, (year, header) in enumerate(
                zip(FOLDERS[1:], headers, strict=False)
            )
        },
        "a b+c%41/é/Data/2019_old/merged_movies_data_.csv": make_csv(
            MERGED, merged_pools, 5
        ),
        "ratings/Data/2012/merged_movies_data_empty.csv": "",
        "ratings/Data/2012/merged_movies_data_blank.csv": "\r\n\n",
        "ratings/Data/2012/merged_movies_data_header.csv": ",".join(base_header),
        "ratings/Data/2012/merged_movies_data_upper.CSV": make_csv(
            MERGED, merged_pools, 2
        ),
        "ratings/Data/2012/merged_movies_data_9.csv.bak": make_csv(
            MERGED, merged_pools, 2
        ),
        "ratings/Data/2012/old/older/merged_movies_data_9.csv": make_csv(
            MERGED, merged_pools, 2
        ),
        "ratings/Data/2012/imdb_movies_1.csv": make_csv(MOVIES, FILM_LIST_POOLS, 15),
        "ratings/Data/2013/imdb_movies_2.csv": make_csv(
            MOVIES, FILM_LIST_POOLS, 5, ('a "b",c', "Détail--2nd", "x", "x")
        ),
        "ratings/Data/extras/advanced_movies_details_1.csv": make_csv(
            ADVANCED, advanced_pools, 15
        ),
        "catalog/one/titles.csv": make_csv(TITLES, TITLE_POOLS, 50),
        "catalog/batch=2/titles.csv": make_csv(TITLES, TITLE_POOLS, 30),
        "catalog/one/subtitles.csv": make_csv(TITLES, TITLE_POOLS, 2),
        "catalog/credits.csv": make_csv(CREDITS, CREDIT_POOLS, 150),
    }
