"""Scratch space management that keeps a multi-step job's peak disk usage close to that of its largest step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from stopclock.storage.tables import materialize, scratch_scope

_SCRATCH_CONF = {
    # Every step materializes a table to shared storage, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Limit the Arrow batch size: the executor and its Python worker hold several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scope that deletes shuffle files after each step and materialized tables on exit.

    Yields a variant of ``materialize`` for results that must outlive the scope. Any session settings
    it overrides are restored on exit.
    """
    outer_context = copy_context()
    original_conf = {key: spark.conf.get(key) for key in _SCRATCH_CONF}
    try:
        for key, value in _SCRATCH_CONF.items():
            spark.conf.set(key, value)
        with scratch_scope():
            yield lambda df, label: outer_context.run(materialize, df, label)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
