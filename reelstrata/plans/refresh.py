"""Resumable full refresh of the bronze, silver and gold layers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from reelstrata.plans.bronze import LandingConfig, bronze_steps, bronze_table
from reelstrata.plans.gold import build_gold_step
from reelstrata.plans.reports import build_report_steps, update_reports
from reelstrata.plans.silver import (
    RATING_YEARS,
    YearRange,
    build_silver_specs,
    build_silver_steps,
)
from reelstrata.plans.steps import Step, run_steps
from reelstrata.sources.landing import LandedFiles
from reelstrata.storage.lakehouse import Lakehouse


def refresh_layers(
    lake: Lakehouse,
    ingest_steps: Sequence[Step],
    years: YearRange = RATING_YEARS,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Run the given bronze steps, then silver, gold and any existing reports; each reads only the previous layer.

    Every write is a full overwrite, so runs are idempotent. Rerunning with the same `run_id` skips the tables that run
    already completed. If `stop_after` is set, the refresh stops after the table with that name.
    """
    layers = [ingest_steps, build_silver_steps(lake, years), [build_gold_step(lake)]]
    if stop_after and not any(
        step.table.name == stop_after for steps in layers for step in steps
    ):
        raise ValueError(f"the refresh writes no table {stop_after}")
    for steps in layers:
        table_names = [step.table.name for step in steps]
        if stop_after in table_names:
            run_steps(lake.spark, steps[: table_names.index(stop_after) + 1], run_id)
            return
        run_steps(lake.spark, steps, run_id)
    update_reports(lake)


def refresh_from_landing(
    lake: Lakehouse,
    landing_config: LandingConfig,
    years: YearRange = RATING_YEARS,
    run_id: str | None = None,
    files: LandedFiles | None = None,
) -> None:
    """Refresh all layers and the three report tables from landing CSV files (by default, all currently present)."""
    refresh_layers(lake, bronze_steps(lake, landing_config, files=files), years, run_id)
    run_steps(
        lake.spark,
        [step for step in build_report_steps(lake) if not step.table.exists()],
    )


def count_table_rows(lake: Lakehouse) -> DataFrame:
    """Return row counts for the gold table and its upstream bronze and silver tables."""
    tables = {("gold", "movies"): lake.movies}
    for name, spec in build_silver_specs(lake).items():
        tables |= {
            ("bronze", name): bronze_table(lake, spec.source),
            ("silver", name): spec.table,
        }
    counts = (
        table.read().select(
            lit(layer).alias("layer"),
            lit(name).alias("dataset"),
            count("*").alias("rowCount"),
        )
        for (layer, name), table in tables.items()
    )
    return reduce(DataFrame.union, counts)
