"""Write Parquet output tables and materialize intermediate results in the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from stopclock.session import changed_settings, run_concurrently
from stopclock.storage.files import ScratchFolder

# For wide tables with one row per ping, where storage size matters more than compression time.
DENSE_CODEC = "zstd"

_PART_COLUMN = "stored_part"
_ROW_GROUP_BYTES = 128 << 20

_scope_tables: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scope_tables", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def save_table(
    frame: DataFrame, path: str, *partition_columns: str, codec: str | None = None
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_columns).parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def overwrite_partitions(
    frame: DataFrame, path: str, *partition_columns: str, codec: str | None = None
) -> None:
    """Write a Parquet table with dynamic partition overwrite, replacing only the partitions present in ``frame``."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path, compression=codec)


def materialize(
    frame: DataFrame, label: str, *partition_columns: str, codec: str | None = None
) -> DataFrame:
    """Write a DataFrame to a temporary table in the checkpoint directory and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives Spark an
    accurate size for choosing between broadcast and shuffle joins. It is deleted when the enclosing
    ``scratch_scope`` exits, or at application exit if there is no scope.
    """
    scratch_dir = ScratchFolder(
        frame.sparkSession, _get_checkpoint_dir(frame.sparkSession), label
    )
    materialized_df = save_table(
        frame, scratch_dir.path, *partition_columns, codec=codec
    )
    scope = _scope_tables.get()
    if scope is None:
        scratch_dir.remove_at_exit()
    else:
        scope.append(scratch_dir)
    return materialized_df


def materialize_all(frames: Sequence[DataFrame], label: str) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, lambda frame: materialize(frame, label), frames
    )


def materialize_parts(
    frame: DataFrame,
    label: str,
    conditions: Mapping[str, Column],
    codec: str | None = None,
) -> dict[str, DataFrame]:
    """Materialize a DataFrame as a few named partitions that can be read independently.

    Every row should satisfy exactly one condition. Each task keeps one file open per partition to avoid
    sorting its rows, and these files share the buffer size of a single default row group.
    """
    partition_name = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    settings = {
        # Spark falls back to sorting as soon as this many files are open.
        "spark.sql.maxConcurrentOutputFileWriters": len(conditions) + 1,
        "parquet.block.size": _ROW_GROUP_BYTES // len(conditions),
    }
    with changed_settings(frame.sparkSession, settings):
        materialized_df = materialize(
            frame.withColumn(_PART_COLUMN, partition_name),
            label,
            _PART_COLUMN,
            codec=codec,
        )
    return {
        name: materialized_df.filter(col(_PART_COLUMN) == name).drop(_PART_COLUMN)
        for name in conditions
    }


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized within the block on exit, so long-running jobs do not accumulate them."""
    scratch_dirs: list[ScratchFolder] = []
    token = _scope_tables.set(scratch_dirs)
    try:
        yield
    finally:
        _scope_tables.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique temporary path in the checkpoint directory and delete it on exit."""
    scratch_dir = ScratchFolder(spark, _get_checkpoint_dir(spark), label)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopclock-"))
    return sc.getCheckpointDir()
