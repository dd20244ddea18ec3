"""Route-level delay summaries and rankings computed from predictions.

There are few routes and the data may be heavily skewed towards one, so pings are never grouped by route alone.
They are pre-aggregated by route and a *facet* (trip, stop, status, hour or delay), and only aggregates are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    grouping,
    row_number,
    struct,
    try_divide,
    when,
)

from stopclock.frames import top_n_per_group
from stopclock.functions.counted import SecondsHistogram
from stopclock.functions.measures import (
    ratio_sort_key,
    is_on_time,
    collect_by_rank,
    percentage,
    total,
)
from stopclock.operators.distributions import describe_value_counts
from stopclock.storage.tables import materialize

PEAK_HOURS = 3
LISTED_STOPS = 5

_DELAY_COLUMN = "predicted_delay_seconds"
_FACETS = ("trip_id", "stop_id", "current_status", "hour", "delay")


def aggregate_by_facet(predictions: DataFrame, facet: str) -> DataFrame:
    """Return the row count and the count, sum and mean of non-null delays per route and non-null ``facet`` value."""
    return (
        predictions.filter(col(facet).isNotNull())
        .groupBy("route_id", facet)
        .agg(*_facet_aggregates())
    )


def aggregate_facets(predictions: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Aggregate by route and each facet in one pass, and materialize the result.

    The ``facet`` column identifies each row's grouping set. ``facets`` may include ``delay``.
    """
    facet_name = coalesce(*(when(grouping(name) == 0, name) for name in facets))
    return materialize(
        predictions.withColumn("delay", col(_DELAY_COLUMN))
        .groupingSets([["route_id", name] for name in facets], "route_id", *facets)
        .agg(facet_name.alias("facet"), *_facet_aggregates()),
        "route-tallies",
    )


def rank_hours(hour_aggregates: DataFrame, count: int = PEAK_HOURS) -> DataFrame:
    """Return each route's hours of day with the highest mean delay, ranked by ``hour_rank``."""
    top_hours = top_n_per_group(
        hour_aggregates,
        ["route_id"],
        [_order_by_delay_desc(hour_aggregates), "hour"],
        count,
    )
    return top_hours.withColumnRenamed("rank", "hour_rank")


def rank_stops(
    stop_aggregates: DataFrame, count: int = LISTED_STOPS, min_known_delays: int = 0
) -> DataFrame:
    """Rank each route's stops by descending mean delay, and flag the worst and best ``count``.

    Stops with no known delay sort last and so count among the best; ``min_known_delays=1`` excludes them.
    """
    route_window = Window.partitionBy("route_id")
    rank = col("stop_rank")
    return (
        stop_aggregates.filter(col("known_delays") >= min_known_delays)
        .withColumn(
            "stop_rank",
            row_number().over(
                route_window.orderBy(_order_by_delay_desc(stop_aggregates), "stop_id")
            ),
        )
        .withColumns(
            {
                "is_worst": rank <= count,
                "is_best": rank > F.count("*").over(route_window) - count,
            }
        )
    )


def summarize_routes(
    predictions: DataFrame,
    peak_hours: int = PEAK_HOURS,
    listed_stops: int = LISTED_STOPS,
    min_known_delays: int = 0,
    with_figures: bool = False,
) -> DataFrame:
    """Return one row per route with counts, delay statistics, statuses, peak hours, and worst and best stops.

    ``on_time_percentage`` is computed over all of a route's rows, so a null delay counts as not on time.
    ``with_figures`` includes the mean delay with each listed hour and stop. ``predictions`` is scanned once.
    """
    aggregates = aggregate_facets(predictions, _FACETS)

    def filter_facet(name: str) -> DataFrame:
        return aggregates.filter(col(name).isNotNull())

    observations = col("observations")
    total_observations, on_time_percentage = _route_total_aggregates()
    counts = aggregates.groupBy("route_id").agg(
        total_observations,
        F.count("trip_id").alias("unique_trips"),
        F.count("stop_id").alias("unique_stops"),
        on_time_percentage,
    )
    hour = struct("hour", "avg_delay_minutes") if with_figures else "hour"
    stop = (
        struct("stop_id", "avg_delay_minutes", "known_delays")
        if with_figures
        else "stop_id"
    )
    statistics = _compute_delay_statistics(filter_facet("delay"))
    status = struct(col("current_status").alias("status"), observations.alias("count"))
    statuses = (
        filter_facet("current_status")
        .withColumn("rank", -observations)
        .groupBy("route_id")
    )
    hours = rank_hours(filter_facet("hour"), peak_hours).groupBy("route_id")
    stops = rank_stops(filter_facet("stop_id"), listed_stops, min_known_delays).groupBy(
        "route_id"
    )
    ranking_dfs = (
        statuses.agg(collect_by_rank(status).alias("status_breakdown")),
        hours.agg(collect_by_rank(hour, "hour_rank").alias("peak_delay_hours")),
        stops.agg(
            collect_by_rank(stop, "stop_rank", col("is_worst")).alias("worst_stops"),
            collect_by_rank(stop, "stop_rank", col("is_best")).alias("best_stops"),
        ),
    )

    summary = counts
    for df in (statistics, *ranking_dfs):
        summary = summary.join(df, "route_id", "left")
    return summary.select(
        *counts.columns[:-1],
        *statistics.columns[1:],
        "on_time_percentage",
        *(
            coalesce(name, array()).alias(name)
            for df in ranking_dfs
            for name in df.columns[1:]
        ),
    )


def summarize_route_overview(aggregates: DataFrame, listed_stops: int) -> DataFrame:
    """Compute the subset of ``summarize_routes`` that needs only the ``stop_id`` and ``delay`` facets."""
    stops = rank_stops(
        aggregates.filter(col("stop_id").isNotNull()), listed_stops
    ).groupBy("route_id")
    worst_stops = stops.agg(
        collect_by_rank("stop_id", "stop_rank", col("is_worst")).alias("worst_stops")
    )
    return (
        aggregates.groupBy("route_id")
        .agg(*_route_total_aggregates())
        .join(
            _compute_delay_statistics(aggregates.filter(col("delay").isNotNull())),
            "route_id",
            "left",
        )
        .join(worst_stops, "route_id", "left")
        .withColumn("worst_stops", coalesce("worst_stops", array()))
    )


def _route_total_aggregates() -> list[Column]:
    observations = col("observations")
    total_observations = total(when(col("facet") == "delay", observations))
    on_time_percentage = percentage(
        total(when(is_on_time(col("delay")), observations)), total_observations
    )
    return [
        total_observations.alias("total_observations"),
        on_time_percentage.alias("on_time_percentage"),
    ]


def _facet_aggregates() -> list[Column]:
    return [
        F.count("*").alias("observations"),
        F.count(_DELAY_COLUMN).alias("known_delays"),
        F.sum(_DELAY_COLUMN).alias("delay_sum"),
        (try_divide(F.sum(_DELAY_COLUMN), F.count(_DELAY_COLUMN)) / 60).alias(
            "avg_delay_minutes"
        ),
    ]


def _has_integer_delays(aggregates: DataFrame) -> bool:
    """Return whether delays are integers. Observed delays are whole seconds; model predictions are continuous."""
    return dict(aggregates.dtypes)["delay_sum"] == "bigint"


def _order_by_delay_desc(aggregates: DataFrame) -> Column:
    if _has_integer_delays(aggregates):
        return ratio_sort_key(col("delay_sum"), col("known_delays")).desc_nulls_last()
    return desc_nulls_last("avg_delay_minutes")


def _compute_delay_statistics(delay_aggregates: DataFrame) -> DataFrame:
    if _has_integer_delays(delay_aggregates):
        return delay_aggregates.groupBy("route_id").agg(
            *SecondsHistogram("delay", "observations").delay_statistics()
        )
    counts = delay_aggregates.select(
        "route_id", col("delay") / 60, "observations"
    ).toDF("route_id", "value", "count")
    prefixes = {
        "mean": "avg",
        "median": "median",
        "std_sample": "std",
        "min_value": "min",
        "max_value": "max",
    }
    return describe_value_counts(counts, ["route_id"], {"median": 0.5}).select(
        "route_id",
        *(
            col(statistic).alias(f"{prefix}_delay_minutes")
            for statistic, prefix in prefixes.items()
        ),
    )
