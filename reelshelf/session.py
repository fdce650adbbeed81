"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Push each search term down to Parquet, rather than only their min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": "512",
    # Loops and micro-batches reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of the shuffle cleanup values saved by active ``freeing_shuffles`` blocks, oldest first.
_SAVED_SETTINGS: dict[SparkSession, list[str | None]] = {}
_SETTINGS_LOCK = Lock()


def get_session(
    app_name: str = "reelshelf", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent actions concurrently, so small jobs can use the cores that large jobs leave idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return tuple(future.result() for future in futures)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query in the block ends, instead of waiting for driver garbage collection.

    Useful for pipelines in which every step writes a table: only one step's shuffle files are on disk at a time.
    Blocks may overlap across threads; the last to exit restores the session's original setting.
    """
    with _SETTINGS_LOCK:
        _SAVED_SETTINGS.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            previous_value = _SAVED_SETTINGS[spark].pop()
            if not _SAVED_SETTINGS[spark]:
                del _SAVED_SETTINGS[spark]
            if previous_value is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of ``spark``, overridden by ``settings`` without affecting other threads."""
    session = spark.newSession()
    inherited_settings = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited_settings, **settings}.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
