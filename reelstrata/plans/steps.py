"""Pipeline steps. Each step overwrites one table of a layer with data from the upstream layer."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelstrata.session import run_concurrently
from reelstrata.storage.keyed import KeyedTable
from reelstrata.storage.tables import Table

_log = logging.getLogger(__name__)


class Step(NamedTuple):
    """A target table and a function that computes its rows once the upstream tables are written."""

    table: Table | KeyedTable
    rows: Callable[[], DataFrame]

    def run(self, run_id: str | None = None) -> None:
        """Overwrite the table, skipping the write if it was already written with this `run_id`."""
        if run_id is not None and self.table.written_by() == run_id:
            _log.info(
                "kept %s, which run %s has written already", self.table.name, run_id
            )
            return
        start = time.monotonic()
        self.table.overwrite(self.rows(), run_id)
        _log.info("wrote %s in %.1f s", self.table.name, time.monotonic() - start)


def run_steps(
    spark: SparkSession, steps: Sequence[Step], run_id: str | None = None
) -> None:
    """Run the steps concurrently. They must not depend on each other."""
    run_concurrently(spark, [partial(step.run, run_id) for step in steps])
