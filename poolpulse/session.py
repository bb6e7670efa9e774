"""Spark session setup, temporary config overrides and concurrent job submission."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance only, never results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_OVERRIDE_LOCK = threading.Lock()
_OVERRIDDEN: dict[tuple[SparkSession, str], list[str | None]] = {}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `SETTINGS`; the master comes from `spark-submit` unless given."""
    builder = SparkSession.builder.appName("poolpulse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them when the context exits.

    Threads may override the same setting concurrently; the last to exit restores the original value.
    """
    with _OVERRIDE_LOCK:
        for key, value in settings.items():
            previous_values = _OVERRIDDEN.setdefault((spark, key), [])
            previous_values.append(spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OVERRIDE_LOCK:
            for key in settings:
                value = _OVERRIDDEN[spark, key].pop()
                if not _OVERRIDDEN[spark, key]:
                    del _OVERRIDDEN[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one Spark job per item concurrently, so that the cluster is not idle between stages.

    The jobs inherit the caller's job group and tags. Results are returned in input order.
    """
    with ThreadPoolExecutor(max_workers) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            thread_pool.shutdown(cancel_futures=True)
