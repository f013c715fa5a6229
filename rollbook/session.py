"""Spark session configuration and concurrent execution of independent Spark actions."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loading the ICU case tables takes seconds in every JVM, and plain case folding does not need them.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Keep one writer open per output partition so that tasks do not have to sort their rows before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}
# Maximum bytes per task for file scans and shuffle reads. Attendance records compress to a few bytes each, so
# Spark's defaults would give a task more rows than it can sort in memory.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
# Performance-only settings that must be set before the application starts.
STARTUP_SETTINGS = {
    # Replays and streams generate several hundred classes, so the default cache size of 100 causes recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Per-session class loaders would prevent cloned sessions from sharing generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression takes several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_ACTIONS = 8


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI or tests. Master and resources are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        **STARTUP_SETTINGS,
        **SESSION_SETTINGS,
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **TASK_BYTES, **(settings or {})})
        .getOrCreate()
    )


def get_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return ``spark`` if it already has ``settings``, otherwise a configured clone. ``spark`` is never modified."""
    if all(spark.conf.get(name, None) == value for name, value in settings.items()):
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``128m`` or ``64MB``, to bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Return a session with the settings that the business rules require. Used when opening a database."""
    size_overrides = {
        name: str(limit)
        for name, limit in TASK_BYTES.items()
        if _parse_byte_size(spark.conf.get(name)) > limit
    }
    return get_session_with_settings(spark, {**SESSION_SETTINGS, **size_overrides})


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent actions concurrently so that small jobs can use cores left idle by a large one."""
    if len(actions) == 1:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
