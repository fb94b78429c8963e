"""The three predefined SQL reports on the gold table."""

from functools import partial

from pyspark.sql import DataFrame

from reelstrata.plans.steps import Step, run_steps
from reelstrata.storage.lakehouse import Lakehouse


def _build_top_ten_sql(column: str) -> str:
    return f"""
        SELECT {column}, count(*) AS Movies FROM {{movies}} WHERE {column} IS NOT NULL
        GROUP BY ALL ORDER BY Movies DESC, {column} LIMIT 10
    """


# `{movies}` is a placeholder for the gold table.
REPORTS = {
    "movies_per_year": """
        SELECT releaseYear, count(*) AS Movies FROM {movies} GROUP BY ALL ORDER BY releaseYear DESC NULLS LAST
    """,
    "top_directors": _build_top_ten_sql("director"),
    "top_age_certifications": _build_top_ten_sql("ageCertification"),
}


def report(lake: Lakehouse, name: str) -> DataFrame:
    """Run one of the `REPORTS` on the stored gold table."""
    return run_report(lake.movies.read(), name)


def run_report(movies: DataFrame, name: str) -> DataFrame:
    """Run one of the `REPORTS` on the given gold DataFrame."""
    return movies.sparkSession.sql(REPORTS[name], movies=movies)


def build_report_steps(lake: Lakehouse) -> list[Step]:
    """Build the steps that write each report to a gold table of the same name."""
    return [
        Step(lake.table("gold", name), partial(report, lake, name)) for name in REPORTS
    ]


def update_reports(lake: Lakehouse) -> None:
    """Overwrite any existing report tables after the gold table has changed."""
    run_steps(
        lake.spark, [step for step in build_report_steps(lake) if step.table.exists()]
    )
