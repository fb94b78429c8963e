"""Entry point for every query: reads a directory of Parquet exports and transforms them to the required layer."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelstrata.plans.bronze import bronze_table, from_export
from reelstrata.plans.changes import clean_changes
from reelstrata.plans.gold import conform_movies, winning_rows
from reelstrata.plans.silver import (
    SilverSpec,
    clean_credits,
    clean_ratings,
    clean_titles,
    build_silver_specs,
)
from reelstrata.plans.steps import Step, run_steps
from reelstrata.sources.archive import restore_files
from reelstrata.sources.datasets import CREDITS, MERGED, TITLES, Dataset
from reelstrata.sources.deliveries import deliveries
from reelstrata.sources.exports import read_export
from reelstrata.sources.landing import LandedFiles
from reelstrata.storage.lakehouse import Lakehouse
from reelstrata.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class Snapshot:
    """The exports in `data_dir`. Each `stored_*` method writes to its own scratch lakehouse; the others are lazy."""

    spark: SparkSession
    data_dir: str

    def export(self, name: str) -> DataFrame:
        """Read an export without transforming it."""
        return read_export(self.spark, self.data_dir, name)

    def bronze(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's export as bronze rows."""
        return from_export(self.export(dataset.table))

    def titles(self) -> DataFrame:
        """Return the cleaned titles, including duplicates."""
        return clean_titles(self.bronze(TITLES))

    def credits(self) -> DataFrame:
        """Return the cleaned credits, including duplicates."""
        return clean_credits(self.bronze(CREDITS))

    def ratings(self) -> DataFrame:
        """Return the cleaned ratings within the default year range, including duplicates."""
        return clean_ratings(self.bronze(MERGED))

    def winners(self) -> DataFrame:
        """Return the gold films without their director, which avoids reading the credits."""
        return winning_rows(self.titles(), self.ratings())

    def movies(self) -> DataFrame:
        """Return the gold films."""
        return conform_movies(self.titles(), self.ratings(), self.credits())

    def change_deliveries(self) -> list[DataFrame]:
        """Return the cleaned catalogue changes, batched by arrival time."""
        return [
            clean_changes(batch_df)
            for batch_df in deliveries(
                self.export("title_changes"), arrival="received_at"
            )
        ]

    def landing_folder(self) -> str:
        """Restore the archived landing files to a new directory and return its path."""
        landing_dir = new_scratch_path(self.spark, "landing")
        restore_files(self.export("landing_files"), landing_dir)
        return landing_dir

    def landed_files(self) -> LandedFiles:
        """Create a new `landing_folder` and list its dataset files."""
        return LandedFiles.find(self.spark, self.landing_folder())

    def bronze_steps(self, lake: Lakehouse) -> dict[str, Step]:
        """Return the steps that write the exports to bronze, keyed by downstream silver table name."""
        return {
            name: Step(
                bronze_table(lake, spec.source), partial(self.bronze, spec.source)
            )
            for name, spec in build_silver_specs(lake).items()
        }

    def stored_silver(self, *names: str) -> Lakehouse:
        """Write the named silver tables (all three by default) to a scratch lakehouse and return it."""
        lake = Lakehouse.scratch(self.spark)
        specs = build_silver_specs(lake)

        def build_step(spec: SilverSpec) -> Step:
            return Step(spec.table, lambda: spec.rows(self.bronze(spec.source)))

        run_steps(self.spark, [build_step(specs[name]) for name in names or specs])
        return lake

    def stored_gold(self) -> Lakehouse:
        """Write the gold table to a scratch lakehouse and return that lakehouse."""
        lake = Lakehouse.scratch(self.spark)
        lake.movies.overwrite(self.movies())
        return lake
