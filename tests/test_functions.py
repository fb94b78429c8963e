"""Tests for column functions on hand-picked strings. The malformed values are synthetic."""

import csv
import io
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform

from reelstrata.functions import csv_text, measures, names, numbers, text
from tests.helpers import make_df, collect_rows, settings

HEADER_NAMES = {
    "Movie Link": "movieLink",
    "gross_US_Canada": "grossUsCanada",
    " Opening Weekend (USD) ": "openingWeekendUsd",
    "2nd_unit": "2ndUnit",
    "movieLink": "movielink",
    "méta_élan": "métaÉlan",
    "***": "***",
}
CASES = {
    numbers.decimal_number: {
        **{"7.4": 7.4, "-.5": -0.5, "+2e3": 2000.0},
        **dict.fromkeys(
            [
                "7,4",
                "N/A",
                "NaN",
                "Infinity",
                "1e999",
                "7d",
                "0x1p3",
                "7\n",
                "\t7",
                ".",
                "",
                None,
            ]
        ),
    },
    numbers.integer: {
        "+12": 12,
        "5000000000": 5_000_000_000,
        **dict.fromkeys(["1.0", "9" * 20, " 1", "", None]),
    },
    numbers.whole_part: {
        **{
            "2014.0": 2014,
            "7.9": 7,
            "-7.9": -7,
            "2.017e3": 2017,
            "2147483647.99999999999": 2**31 - 1,
        },
        **dict.fromkeys(["2147483648", "3e9", "TBD", "95 min", "(I) 2014", "", None]),
    },
    numbers.scaled_count: {
        **{
            "987": 987,
            "350K": 350_000,
            "1.2M": 1_200_000,
            "2.01M": 2_010_000,
            "1.2345K": 1234,
            "-2K": -2000,
        },
        **{".5K": 500, "1e2K": 100_000, "1e-999M": 0, "0.99999999999999999999K": 999},
        **dict.fromkeys(
            [
                "1,234",
                "12k",
                "2.5B",
                "3000M",
                "1e999999999999K",
                "K",
                "5K\n",
                "5KM",
                "",
                None,
            ]
        ),
    },
    measures.minutes: {
        **{"1h 45m": 105, "1h45m": 105, "2h": 120, "45m": 45},
        **dict.fromkeys(
            ["1h  5m", "5m 1h", " 5m", "1h ", "45", "h", "99999999h", "", None]
        ),
    },
    measures.currency: {
        "CA$1,200 (estimated)": "CA$",
        "€3": "€",
        "$,1": "$,",
        **dict.fromkeys(["12", "$ 5", None]),
    },
    measures.amount: {
        "CA$1,200 (estimated)": 1200,
        "€3,,0": 30,
        **dict.fromkeys(["$1.5", f"${'9' * 20}", None]),
    },
    measures.dollars: {
        "$1,234": 1234,
        "$5 (estimated)": 5,
        **dict.fromkeys(["CA$1,234", "$,1", f"${'9' * 20}"]),
    },
    names.camel_cased: HEADER_NAMES,
    text.link_id: {
        "x/title/tt1/?a": "tt1",
        "x/title/tt1": "",
        "/title/TT1/": "",
        "/name/nm1/": "",
        None: None,
    },
    text.file_year: {
        "r/Data/2019/a.csv": "2019",
        "r/Data/2019_old/a.csv": "",
        "r/data/2019/a.csv": "",
    },
    text.list_items: {
        "['a', ' b c ', '', 'a']": ["a", "b c", "a"],
        "['it's']": ["it"],
        "[]": [],
        None: None,
    },
    text.words: {"Über-all, 2 «заря»_x": ["über", "all", "2", "заря", "x"]},
    csv_text.first_record: {
        '\r\n\na,"b ""c"",\nd",\r\n1,2': 'a,"b ""c"",\nd",',
        "\n\r\n": "",
        "": "",
    },
}


def apply_column_function(spark, function, values) -> dict:
    return dict(
        collect_rows(
            make_df(spark, "x string", [(value,) for value in values]).select(
                "x", function(col("x"))
            )
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES)
def test_column_functions_return_expected_values(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply_column_function(spark, function, CASES[function]) == CASES[function]
        )


def test_to_camel_case_matches_spark_implementation():
    assert {name: names.to_camel_case(name) for name in HEADER_NAMES} == HEADER_NAMES


def test_scaled_counts_are_exact(spark):
    rng = random.Random(1)
    multipliers = {"": 1, "K": 10**3, "M": 10**6}
    expected = {}
    for _ in range(5000):
        integer_part, fraction = (
            rng.randrange(10 ** rng.randint(1, 9)) for _ in range(2)
        )
        suffix = rng.choice([*multipliers])
        expected[f"{integer_part}.{fraction}{suffix}"] = int(
            Decimal(f"{integer_part}.{fraction}") * multipliers[suffix]
        )
    assert (
        apply_column_function(
            spark, lambda x: numbers.scaled_count(x, "bigint"), expected
        )
        == expected
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    cases = [
        (["1", "-2147483648", None], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", " 2 "], "double"),
        (["9" * 20, "1e3"], "double"),
        (["1", "1,5"], "string"),
        (["1", "NaN"], "string"),
        ([None], "string"),
    ]
    df = make_df(
        spark,
        "n int, x string",
        [(n, value) for n, (values, _) in enumerate(cases) for value in values],
    )
    inferred_df = (
        df.groupBy("n").agg(numbers.infer_narrowest_type(col("x"))).orderBy("n")
    )
    assert [dtype for _, dtype in collect_rows(inferred_df)] == [
        dtype for _, dtype in cases
    ]


def test_csv_text_round_trip(spark):
    rng = random.Random(2)
    rows = [
        ["".join(rng.choices('a é,"\r\n\\', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    rows.append(['"' * 100_000, "x" * 100_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)

    def parse_csv(content):
        return transform(
            csv_text.records(content),
            lambda row: transform(csv_text.fields(row), csv_text.unquoted),
        )

    assert apply_column_function(spark, parse_csv, [buffer.getvalue()]) == {
        buffer.getvalue(): rows
    }
