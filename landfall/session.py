"""Helpers for Spark session setup, scoped configuration, caching and parallelism."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming and caching clone the session. Without per-session class loaders, the clones share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 4


def build_session(
    app_name: str = "landfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the UTC time zone. Master, memory and shuffle partitions are left to the launcher.

    Results do not depend on these settings, so the library also works with your own session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def set_default_conf(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a runtime config for the rest of the session, unless it is already explicitly set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. An already cached DataFrame is left unchanged."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    # Let AQE coalesce the cache. Otherwise even a small result keeps every shuffle partition and writes many files.
    with scoped_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than the cluster has cores, to parallelize expensive downstream work.

    Larger scans already use every core and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to ``items`` concurrently, so one table's straggler tasks do not leave the cluster idle.

    A failure does not cancel the other items. The first exception is raised after all items have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
