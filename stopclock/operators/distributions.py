"""Exact summary statistics and histograms for columns of any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from stopclock.operators.ordered import preceding_rows_window, assign_range_blocks
from stopclock.storage.tables import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
HISTOGRAM_BINS = 50


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of ``describe_value_counts`` statistics per column. An all-null column has a count of 0."""
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    values_df = numeric_df.unpivot([], list(columns), "feature", "value").filter(
        col("value").isNotNull()
    )
    stats_df = describe_value_counts(
        values_df.groupBy("feature", "value").count(), ["feature"]
    )
    feature_names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("feature")
    )
    return feature_names_df.join(stats_df, "feature", "left").fillna({"value_count": 0})


def describe_value_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute count, mean, sample and population standard deviation, min, max and exact quantiles per key.

    The input has a ``count`` for each ``value``. Spark's exact percentile collects all of a group's distinct values
    in one task. This ranks them in range-partitioned blocks instead, so only the two values adjacent to each
    quantile's position reach the final aggregation.
    """
    value = col("value")
    count = col("count")
    total_count = col("value_count")
    blocks = assign_range_blocks(counts, keys, "value")
    block_keys = [*keys, "block"]
    group_window = Window.partitionBy(*keys)
    block_stats = (
        blocks.groupBy(*block_keys)
        .agg(F.sum(count).alias("block_count"), F.sum(value * count).alias("block_sum"))
        .select(
            *block_keys,
            F.sum("block_count")
            .over(preceding_rows_window(keys, "block"))
            .alias("in_earlier_blocks"),
            F.sum("block_count").over(group_window).alias("value_count"),
            (
                F.sum("block_sum").over(group_window)
                / F.sum("block_count").over(group_window)
            ).alias("centre"),
        )
    )
    ranked_df = (
        blocks.withColumn(
            "earlier_in_block",
            F.sum(count).over(preceding_rows_window(block_keys, "value")),
        )
        .join(block_stats, block_keys)
        .withColumn(
            "first_rank",
            zeroifnull("in_earlier_blocks") + zeroifnull("earlier_in_block"),
        )
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (total_count - 1) * probability
        lower, upper = (
            F.max(when(col("first_rank") <= func(position), value))
            for func in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    min_value, max_value = F.min(value), F.max(value)
    sum_of_squares = when(min_value == max_value, 0.0).otherwise(
        F.sum(count * (value - col("centre")) ** 2)
    )
    return ranked_df.groupBy(*keys, total_count).agg(
        least(greatest(F.max("centre"), min_value), max_value).alias("mean"),
        sqrt(try_divide(sum_of_squares, total_count - 1)).alias("std_sample"),
        sqrt(sum_of_squares / total_count).alias("std_population"),
        min_value.alias("min_value"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
        max_value.alias("max_value"),
    )


def build_minutes_histogram(
    df: DataFrame,
    column: str,
    units_per_minute: int = 1,
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Build an equal-width histogram from a column's minimum to its maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are equal, the range is
    widened by half a minute on each side. Pass whole seconds with ``units_per_minute=60`` to avoid rounding errors.
    """
    value = col(column)
    counts = materialize(
        df.filter(value.isNotNull()).groupBy(value).count(), "histogram"
    )
    low, high, total_rows = counts.agg(
        F.min(value), F.max(value), F.sum("count")
    ).first()
    if low is None:
        schema = "bin_no int, lower_minutes double, upper_minutes double, row_count bigint, total_rows bigint"
        return df.sparkSession.createDataFrame([], schema)
    if low == high:
        low, high = low - units_per_minute / 2, high + units_per_minute / 2

    edges = lit(
        [low + i * (high - low) / num_bins for i in range(num_bins)] + [float(high)]
    )
    assigned_bin = least(
        size(F.filter(edges, lambda edge: edge <= value)), lit(num_bins)
    )
    all_bins_df = df.sparkSession.range(1, num_bins + 1, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    bin_no = col("bin_no")
    return (
        counts.select(assigned_bin.alias("bin_no"), "count")
        .union(all_bins_df)
        .groupBy(bin_no)
        .agg(
            (element_at(edges, bin_no) / units_per_minute).alias("lower_minutes"),
            (element_at(edges, bin_no + 1) / units_per_minute).alias("upper_minutes"),
            F.sum("count").alias("row_count"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
    )
