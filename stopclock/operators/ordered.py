"""Running totals and maxima over groups too large for one task.

A plain window sends each group to a single task. Here rows are range-partitioned into *blocks* of
similar size, which splits a skewed group across tasks. One window runs within each block, and a second
runs over the per-block aggregates to account for the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from stopclock.storage.tables import materialize


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add a ``block`` ID that is non-decreasing in ``order_col`` within each key. Keys and order must not be null.

    The result is materialized because Spark resamples the range boundaries each time it executes the plan.
    """
    return materialize(
        df.repartitionByRange(*keys, order_col).withColumn(
            "block", spark_partition_id()
        ),
        "blocks",
    )


def preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    """Return a window over all rows in the group that precede the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_row_index(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index per group. ``order_col`` must be unique within a group."""
    df = _add_preceding_aggregate(df, keys, order_col, lit(1), F.sum)
    row_index = coalesce("in_earlier_blocks", lit(0)) + coalesce(
        "earlier_in_block", lit(0)
    )
    return df.withColumn(output_col, row_index).drop(
        "in_earlier_blocks", "earlier_in_block"
    )


def add_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum of ``value`` over the group's preceding rows. ``order_col`` must be unique within a group."""
    df = _add_preceding_aggregate(df, keys, order_col, value, F.max)
    preceding_max = greatest("in_earlier_blocks", "earlier_in_block")
    return df.withColumn(output_col, preceding_max).drop(
        "in_earlier_blocks", "earlier_in_block"
    )


def _add_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    blocks_df = assign_range_blocks(df, keys, order_col)
    block_keys = [*keys, "block"]
    block_aggs_df = (
        blocks_df.groupBy(*block_keys)
        .agg(agg_fn(value).alias("whole_block"))
        .withColumn(
            "in_earlier_blocks",
            agg_fn(col("whole_block")).over(preceding_rows_window(keys, "block")),
        )
    )
    return (
        blocks_df.withColumn(
            "earlier_in_block",
            agg_fn(value).over(preceding_rows_window(block_keys, order_col)),
        )
        .join(block_aggs_df, block_keys)
        .drop("block", "whole_block")
    )
