"""Helpers for creating and configuring the Spark session and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Incremental loads, batches and iterations rerun the same plans, so keep the generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording each column's call site and formatting each plan in full make planning noticeably slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}
_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("reelstrata").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set on the session. A lock serializes concurrent callers."""
    with _SETTINGS_LOCK:
        missing_settings = {
            name: value
            for name, value in settings.items()
            if spark.conf.get(name, None) is None
        }
        for name, value in missing_settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in missing_settings:
                spark.conf.unset(name)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for work that adaptive query execution does not size.

    Uses the shuffle partition count if it is explicitly set. Otherwise uses one task per core, with Spark's default
    shuffle partition count as the minimum on a cluster, since the cluster may still scale up.
    """
    if configured := spark.conf.get(SHUFFLE_PARTITIONS_KEY, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def is_running(spark: SparkSession) -> bool:
    """Return True if the session has not been stopped."""
    return spark.sparkContext._jsc is not None


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
