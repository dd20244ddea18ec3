"""Idempotent streaming sinks that are safe to replay.

Jobs return an unstarted writer so the caller can choose the trigger. A job's checkpoint and tables share
one ``output_dir``, because batch numbers are only meaningful relative to their checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    floor,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from stopclock.frames import keys_fit_broadcast
from stopclock.functions.clock import utc_date
from stopclock.storage.merged_table import UpsertTable
from stopclock.storage.tables import DENSE_CODEC, materialize, save_table, scratch_scope
from stopclock.storage.versions import BatchLog

_LEDGER_BUCKET_SECONDS = 900


def append_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Materialize, transform and write each batch to its own ``batch_no`` partition, which is overwritten on replay."""

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        materialized_df = materialize(batch_df, "batch", codec=DENSE_CODEC)
        save_table(
            transform(materialized_df),
            f"{output_dir}/{table_name}/batch_no={batch_no}",
            codec=DENSE_CODEC,
        )

    return for_each_batch(stream_df, output_dir, write_batch)


def for_each_batch(
    stream_df: DataFrame, output_dir: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call an idempotent function with each batch and its number, then delete the batch's intermediate tables.

    Spark computes every column of ``stream_df`` before passing it to ``batch_fn``, so select only the required ones.
    """

    def process_and_clean_up(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, batch_no)

    return _create_checkpointed_writer(stream_df, output_dir).foreachBatch(
        process_and_clean_up
    )


def upsert_into(
    aggregates: DataFrame, output_dir: str, table: UpsertTable
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation into the table after each batch."""

    def upsert_batch(updates_df: DataFrame, batch_no: int) -> None:
        # Spark commits its state while computing the batch, so materialize it even if it was already applied.
        table.merge(batch_no, materialize(updates_df, "changed"))

    return for_each_batch(aggregates, output_dir, upsert_batch).outputMode("update")


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop. A later call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_across_batches(
    pings: DataFrame, batch_no: int, output_dir: str
) -> DataFrame:
    """Return the distinct pings whose id was not seen in an earlier batch, with their UTC ``report_date``.

    Duplicates can arrive arbitrarily late, so a watermark cannot expire ids and Spark's state store would grow
    without bound. Ids are stored in the ``seen_ids`` log instead. Duplicates share a timestamp, so a batch
    reads only the 15-minute buckets that it has pings for. Duplicates are detected on the id column alone,
    which avoids shuffling pings that occur only once.
    """
    timestamp = col("timestamp")
    time_columns = {
        "report_date": utc_date(timestamp),
        "ledger_slot": floor(timestamp / _LEDGER_BUCKET_SECONDS),
    }
    pings = materialize(pings.withColumns(time_columns), "batch", codec=DENSE_CODEC)
    seen_ids_log = BatchLog(f"{output_dir}/seen_ids", _sort_by_time, ["report_date"])
    seen_ids_log.append(batch_no, pings.select("id", "ledger_slot", "report_date"))
    seen_ids = pings.limit(0)
    if batch_no:
        dates, buckets = pings.agg(
            collect_set("report_date"), collect_set("ledger_slot")
        ).first()
        seen_ids = seen_ids_log.read(pings.sparkSession, batch_no)
        seen_ids = seen_ids.filter(
            col("report_date").isin(dates) & col("ledger_slot").isin(buckets)
        )
    return _drop_duplicate_pings(pings.drop("ledger_slot"), seen_ids.select("id"))


def _drop_duplicate_pings(pings: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Drop exact duplicates within the batch and any ping whose id is in ``seen_ids``."""
    all_ids = pings.select("id", lit(True).alias("is_new")).union(
        seen_ids.withColumn("is_new", lit(False))
    )
    is_duplicate = (count("*") > 1) & bool_or("is_new")
    flagged_ids = all_ids.groupBy(col("id").alias("repeated_id")).agg(
        is_duplicate.alias("is_repeat")
    )
    duplicate_ids = materialize(
        flagged_ids.filter("is_repeat").select("repeated_id"), "repeats"
    )
    if keys_fit_broadcast(duplicate_ids, "repeated_id"):
        duplicate_ids = broadcast(duplicate_ids)
    join_condition = col("id").eqNullSafe(col("repeated_id"))
    duplicate_pings, seen_duplicate_ids = (
        df.join(duplicate_ids, join_condition, "left_semi") for df in (pings, seen_ids)
    )
    return pings.join(duplicate_ids, join_condition, "left_anti").unionByName(
        duplicate_pings.distinct().join(seen_duplicate_ids, "id", "left_anti")
    )


def _sort_by_time(entries: DataFrame) -> DataFrame:
    """Rebalance by date partition and sort by time bucket, so Parquet can skip other buckets within a file."""
    return entries.hint("rebalance", "report_date").sortWithinPartitions(
        "report_date", "ledger_slot"
    )


def _create_checkpointed_writer(
    stream_df: DataFrame, output_dir: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
