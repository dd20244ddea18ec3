"""Spark session creation and configuration, and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Joins can be skewed by one trip, stop or route, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON allows duplicate keys, and realtime feeds do contain them.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``.

    Job results do not depend on this configuration, so any other session also works.
    """
    builder = SparkSession.builder.appName("stopclock").config(
        map={**_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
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


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply a function that submits Spark jobs to each item in a thread pool, and return the results in order.

    The jobs inherit the caller's scratch scope, as well as its job group and tags, which can be used to cancel them.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
