"""Approximate distinct counts and quantiles from bounded-size sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_LOG_REGISTERS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000

_COUNTED_IDS = {
    "pings": "id",
    "trips": "trip_id",
    "vehicles": "vehicle_id",
    "stops": "stop_id",
    "routes": "route_id",
}


def build_daily_sketches(pings: DataFrame) -> DataFrame:
    """Return the ping count and a mergeable HyperLogLog sketch of each id column per local date."""
    # Hash the ids first because sketches ignore empty strings, which are valid ids here.
    sketches = (
        hll_sketch_agg(
            when(col(id_column).isNotNull(), xxhash64(id_column)), _LOG_REGISTERS
        ).alias(entity)
        for entity, id_column in _COUNTED_IDS.items()
    )
    by_date = pings.filter(col("datetime").isNotNull()).groupBy(
        col("datetime").cast("date").alias("local_date")
    )
    return by_date.agg(count("*").alias("row_count"), *sketches)


def estimate_distinct(day_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per date, plus an ``all`` row across dates. Filter the sketches for other ranges."""
    estimates = (
        hll_sketch_estimate(hll_union_agg(entity)).alias(f"approx_{entity}")
        for entity in _COUNTED_IDS
    )
    periods = explode(array(col("local_date").cast("string"), lit("all")))
    by_period = day_sketches.withColumn("local_date", periods).groupBy("local_date")
    return by_period.agg(F.sum("row_count").alias("row_count"), *estimates)


def estimate_quantiles(
    df: DataFrame, key: str, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact count, min and max, and approximate quantiles, per key and column (named in ``feature``).

    A column is omitted for keys where it is entirely null. Every estimate is an actual value from the column.
    """

    def summarize_column(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            lit(name).alias("feature"),
            count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            percentile_approx(
                value, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
            F.max(value).alias("max_value"),
        )

    estimates = (
        col("estimates")[position].alias(label)
        for position, label in enumerate(quantiles)
    )
    return (
        df.groupBy(key)
        .agg(array(*map(summarize_column, columns)).alias("summaries"))
        .select(key, inline("summaries"))
        .filter(col("value_count") > 0)
        .select(key, "feature", "value_count", "min_value", *estimates, "max_value")
    )
