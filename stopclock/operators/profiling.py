"""Network-wide profiles of pings, timetable, matches and delays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hour,
    length,
    lit,
    row_number,
    struct,
    when,
)

from stopclock.functions.counted import SecondsHistogram
from stopclock.functions.measures import is_on_time, percentage, total
from stopclock.operators.ordered import add_row_index

PREVIEW_ROWS = 5
TOP_ROUTES = 10


def profile_pings(pings: DataFrame) -> DataFrame:
    """Return one row with the ping count, distinct route, trip, vehicle and stop counts, and time range."""
    return pings.agg(
        count("*").alias("total_pings"),
        *_distinct_id_counts("unique", ("route", "trip", "vehicle", "stop")),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def profile_timetable(timetable: DataFrame) -> DataFrame:
    """Return one row with the visit count and the distinct trip and stop counts."""
    return timetable.agg(
        count("*").alias("timetable_rows"),
        *_distinct_id_counts("timetable", ("trip", "stop")),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, non-empty and distinct non-empty counts per table and column, plus total length for strings."""

    def unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        # Add a zero-weight row of nulls so that an empty table's columns still appear in the report.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("row_weight")
        )
        string_df = df.select(
            *(col(name).cast("string") for name in df.columns),
            lit(1).alias("row_weight"),
        )
        return (
            string_df.unionByName(placeholder_df, allowMissingColumns=True)
            .unpivot("row_weight", df.columns, "column_name", "cell")
            .withColumns(
                {
                    "feed_table": lit(table_name),
                    "is_text": col("column_name").isin(string_cols),
                }
            )
        )

    is_non_empty = col("cell") != ""
    row_count = col("rows")
    return (
        reduce(
            DataFrame.union, (unpivot_table(name, df) for name, df in tables.items())
        )
        .groupBy("feed_table", "column_name", "is_text", "cell")
        .agg(F.sum("row_weight").alias("rows"))
        .groupBy("feed_table", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(when(is_non_empty, row_count)).alias("filled_count"),
            count_if(is_non_empty).alias("distinct_count"),
            when(bool_and("is_text"), total(length("cell") * row_count)).alias(
                "total_length"
            ),
        )
    )


def match_rate_aggregates() -> list[Column]:
    """Return aggregates for the row count after matching and the percentage with a scheduled arrival."""
    row_count = count("*")
    return [
        row_count.alias("merged_rows"),
        percentage(count("arrival_time"), row_count).alias("match_percentage"),
    ]


def profile_delays(delays: DataFrame) -> DataFrame:
    """Return one row of statistics for non-null arrival delays. The on-time percentage also excludes nulls."""
    histogram = SecondsHistogram("arrival_delay_seconds")
    return (
        delays.groupBy(histogram.seconds)
        .count()
        .agg(
            histogram.count().alias("known_delays"),
            *histogram.delay_statistics(),
            histogram.percentage(is_on_time(col(histogram.seconds))).alias(
                "on_time_percentage"
            ),
        )
    )


def preview_table(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> dict:
    """Return the column names and first ``num_rows`` rows as plain Python values."""
    return {
        "columns": df.columns,
        "rows": [row.asDict(recursive=True) for row in df.take(num_rows)],
    }


def rank_busiest_routes(pings: DataFrame, top_n: int = TOP_ROUTES) -> DataFrame:
    """Return the ``top_n`` routes by ping count, ranked in ``route_rank``."""
    sort_cols = [desc("ping_count"), "route_id"]
    return (
        pings.filter(col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(count("*").alias("ping_count"))
        .orderBy(*sort_cols)
        .limit(top_n)
        .select(
            "route_id",
            row_number().over(Window.orderBy(*sort_cols)).alias("route_rank"),
            "ping_count",
        )
    )


def count_statuses(df: DataFrame) -> DataFrame:
    """Count rows per raw vehicle status, ranked by descending frequency in ``status_rank``."""
    counts_df = (
        df.dropna(subset="current_status")
        .groupBy("current_status")
        .agg(count("*").alias("row_count"))
    )
    sortable_df = counts_df.withColumn(
        "order", struct(-col("row_count"), "current_status")
    )
    ranked_df = add_row_index(sortable_df, [], "order", "position")
    return ranked_df.select(
        "current_status",
        (col("position") + 1).cast("int").alias("status_rank"),
        "row_count",
    )


def summarize_delay_by_hour(delays: DataFrame) -> DataFrame:
    """Return the row count, non-null delay count and mean delay per local hour of day, across all dates."""
    return (
        delays.filter(col("datetime").isNotNull())
        .groupBy(hour("datetime").alias("hour"))
        .agg(
            count("*").alias("observations"),
            count("arrival_delay_seconds").alias("known_delays"),
            (avg("arrival_delay_seconds") / 60).alias("avg_delay_minutes"),
        )
    )


def summarize_delay_by_conditions(features: DataFrame) -> DataFrame:
    """Aggregate non-null delays by day type, rush period and speed category. Rolled-up dimensions are set to ``all``."""
    period = when(col("is_morning_rush"), "morning_rush").when(
        col("is_evening_rush"), "evening_rush"
    )
    dimensions = {
        "day_type": when(col("is_weekend"), "weekend").otherwise("weekday"),
        "day_period": period.otherwise("off_peak"),
        "speed_category": col("speed_category"),
    }
    delay_statuses = ("on_time", "delayed", "early")
    # Pre-aggregate to the finest grain first, because the cube expands each input row eight times.
    preaggregated_df = (
        features.filter(col("arrival_delay_seconds").isNotNull())
        .groupBy(*(value.alias(name) for name, value in dimensions.items()))
        .agg(
            count("*").alias("rows"),
            F.sum("arrival_delay_seconds").alias("delay_sum"),
            *(count_if(f"is_{status}").alias(status) for status in delay_statuses),
        )
    )
    row_count = F.sum("rows")
    cube_df = preaggregated_df.cube(*dimensions).agg(
        row_count.alias("observations"),
        (F.sum("delay_sum") / row_count / 60).alias("avg_delay_minutes"),
        *(
            percentage(F.sum(status), row_count).alias(f"{status}_percentage")
            for status in delay_statuses
        ),
    )
    return cube_df.fillna("all", list(dimensions))


def _distinct_id_counts(prefix: str, entities: Sequence[str]) -> list[Column]:
    return [
        count_distinct(f"{entity}_id").alias(f"{prefix}_{entity}s")
        for entity in entities
    ]
