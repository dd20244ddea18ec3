"""Data quality checks for the position feed: invalid pings, match rates and vehicle health."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from stopclock.frames import add_membership_flag
from stopclock.functions.clock import is_plausible_epoch
from stopclock.functions.measures import true_condition_names, percentage, total
from stopclock.functions.parsing import is_infinity_text, is_nan_text
from stopclock.operators.cleaning import NUMBER_PARSERS
from stopclock.operators.ordered import add_preceding_max
from stopclock.schemas import MEASUREMENT_COLUMNS


def add_failed_checks(raw_pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Add ``faults``, the names of the checks each raw ping fails. Duplicate and late pings are not flagged."""
    parse_failures = (
        col(name).isNotNull() & parse(col(name).cast("string")).isNull()
        for name, parse in NUMBER_PARSERS.items()
    )
    checks = {
        "bad_time": col("timestamp").isNull() | ~is_plausible_epoch(col("timestamp")),
        "bad_number": reduce(or_, parse_failures),
    }
    pings = raw_pings
    for entity in ("trip", "stop"):
        key = f"{entity}_id"
        pings = add_membership_flag(pings, timetable, key, f"is_known_{entity}")
        checks[f"no_{entity}"] = col(key).isNull()
        checks[f"unknown_{entity}"] = col(key).isNotNull() & ~col(f"is_known_{entity}")
    return pings.select(
        *raw_pings.columns, true_condition_names(checks).alias("faults")
    )


def compute_match_rates(
    pings: DataFrame, matched_df: DataFrame, timetable: DataFrame
) -> DataFrame:
    """Count each route's rows by match method, including unmatched rows that have an unknown trip or are recoverable."""
    method = col("match_method")
    row_count = col("count")
    outcome_counts_df = matched_df.groupBy(
        "route_id",
        method,
        when(method == "none", col("trip_id")).alias("trip_id"),
        col("arrival_time_seq").isNotNull().alias("is_recoverable"),
    ).count()
    metric_filters = {
        "trip_stop_rows": method == "trip_stop",
        "nearest_time_rows": method == "nearest_time",
        "unmatched_rows": method == "none",
        "unknown_trip_rows": (method == "none") & ~col("is_known_trip"),
        "recoverable_rows": col("is_recoverable"),
    }
    rates_df = (
        add_membership_flag(outcome_counts_df, timetable, "trip_id", "is_known_trip")
        .groupBy("route_id")
        .agg(
            total(row_count).alias("merged_rows"),
            *(
                total(when(condition, row_count)).alias(name)
                for name, condition in metric_filters.items()
            ),
            percentage(
                total(when(method != "none", row_count)), total(row_count)
            ).alias("match_percentage"),
        )
    )
    return (
        pings.groupBy("route_id")
        .agg(count("*").alias("ping_count"))
        .join(rates_df, "route_id")
    )


def summarize_vehicle_health(pings: DataFrame) -> DataFrame:
    """Summarize duplicate, untimed, stale and late pings per vehicle, using ``id`` as the arrival order.

    A ping is stale if an earlier one had the same timestamp, and otherwise late if an earlier one had a
    greater timestamp. Only the first ping for each timestamp can be late, so only those need to be sorted.
    """
    timestamp = col("timestamp")
    timestamp_counts_df = (
        pings.filter(col("vehicle_id").isNotNull())
        .groupBy(
            "vehicle_id",
            when(is_plausible_epoch(timestamp), timestamp).alias("timestamp"),
        )
        .agg(
            count("*").alias("rows"),
            count_distinct("id").alias("pings"),
            F.min("id").alias("first_id"),
        )
    )
    lateness = col("latest_so_far") - timestamp
    return (
        add_preceding_max(
            timestamp_counts_df, ["vehicle_id"], "first_id", timestamp, "latest_so_far"
        )
        .groupBy("vehicle_id")
        .agg(
            total("rows").alias("row_count"),
            total("pings").alias("ping_count"),
            total(when(timestamp.isNull(), col("pings"))).alias("untimed_pings"),
            total(when(timestamp.isNotNull(), col("pings") - 1)).alias("stale_pings"),
            count_if(lateness > 0).alias("late_pings"),
            greatest(F.max(lateness), lit(0)).alias("max_lateness_seconds"),
        )
    )


def classify_raw_numbers(raw_pings: DataFrame) -> DataFrame:
    """Add ``<name>_reading`` for each numeric ping column, recording why a value is invalid before cleaning and imputation.

    The label is ``nan``, ``infinite``, ``missing`` for any other unusable value, or null for a valid one.
    """
    label_cols = {}
    for name, parse in NUMBER_PARSERS.items():
        text = col(name).cast("string")
        reason = (
            when(is_nan_text(text), "nan")
            .when(is_infinity_text(text), "infinite")
            .otherwise("missing")
        )
        label_cols[f"{name}_reading"] = when(parse(text).isNull(), reason)
    return raw_pings.withColumns(label_cols)


def audit_missing_values(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing values in each given column, and how many of them were logged as NaN or infinite.

    The features must be derived from pings processed by ``classify_raw_numbers``.
    """
    column_stats = []
    for name in columns:
        label_sql = f"`{name}_reading`" if name in NUMBER_PARSERS else "NULL"
        is_missing = (
            f"{label_sql} IS NOT NULL"
            if name in MEASUREMENT_COLUMNS
            else f"`{name}` IS NULL"
        )
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                expr("count(*) AS row_count"),
                expr(f"count_if({is_missing}) AS missing_count"),
                expr(f"count_if({label_sql} = 'nan') AS nan_count"),
                expr(f"count_if({label_sql} = 'infinite') AS infinite_count"),
            )
        )
    return features.agg(array(*column_stats).alias("audits")).select(inline("audits"))
