"""Stop-level arrival reports computed from predictions, as of a fixed time or each request's timestamp."""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from stopclock.frames import top_n_per_group, join_lookup, clear_partitioning
from stopclock.functions.clock import wall_clock_seconds, timestamp_ntz_literal
from stopclock.functions.measures import all_not_null, collect_by_rank, minutes_text
from stopclock.operators.lookahead import top_k_after
from stopclock.operators.route_reports import (
    summarize_route_overview,
    aggregate_by_facet,
    aggregate_facets,
)
from stopclock.storage.tables import materialize

NEXT_ARRIVALS = 3
LISTED_TIMES = 5
STOPS_PER_ANSWER = 3

ArrivalOrder = Literal["latest_observed", "soonest"]

_STOP_KEYS = ["route_id", "stop_id"]
_REQUEST_KEYS = [*_STOP_KEYS, "asked_at"]
_PREDICTION_COLUMNS = ("datetime", "predicted_delay_seconds", "expected_arrival")


def summarize_stops(
    predictions: DataFrame,
    as_of: datetime,
    order: ArrivalOrder = "latest_observed",
    next_arrivals: int = NEXT_ARRIVALS,
    listed_times: int = LISTED_TIMES,
) -> DataFrame:
    """Return the mean delay, arrivals expected after ``as_of``, and earliest scheduled times per route and stop.

    Arrivals come from the most recently observed pings by default; ``order="soonest"`` selects the earliest instead.
    ``as_of`` filters only the arrivals; all pings contribute to the mean.
    """
    stop_predictions = predictions.filter(col("stop_id").isNotNull()).select(
        *_STOP_KEYS, *_PREDICTION_COLUMNS, "arrival_time"
    )
    stop_predictions = materialize(stop_predictions, "stop-predictions")
    order_by = {
        "latest_observed": [desc("datetime"), "expected_arrival"],
        "soonest": ["expected_arrival"],
    }[order]
    upcoming = (
        top_n_per_group(
            stop_predictions.filter(
                col("expected_arrival") > timestamp_ntz_literal(as_of)
            ),
            _STOP_KEYS,
            order_by,
            next_arrivals,
        )
        .groupBy(*_STOP_KEYS)
        .agg(
            collect_by_rank(_format_timestamp(col("expected_arrival"))).alias(
                "upcoming"
            )
        )
    )
    scheduled = (
        top_n_per_group(
            stop_predictions.select(*_STOP_KEYS, "arrival_time").dropna().distinct(),
            _STOP_KEYS,
            ["arrival_time"],
            listed_times,
        )
        .groupBy(*_STOP_KEYS)
        .agg(collect_by_rank("arrival_time").alias("scheduled"))
    )
    return (
        aggregate_by_facet(stop_predictions, "stop_id")
        .join(upcoming, _STOP_KEYS, "left")
        .join(scheduled, _STOP_KEYS, "left")
        .select(
            *_STOP_KEYS,
            timestamp_ntz_literal(as_of).alias("as_of"),
            "observations",
            "avg_delay_minutes",
            minutes_text(col("avg_delay_minutes")).alias("avg_delay_formatted"),
            coalesce("upcoming", array()).alias("next_expected_arrivals"),
            coalesce("scheduled", array()).alias("scheduled_arrival_times"),
        )
    )


def answer_requests(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one response per request, as of its ``asked_at`` timestamp.

    ``outcome`` is ``route`` or ``stop`` for a valid request. An invalid request gets ``usage`` (no route given),
    ``unknown_route`` or ``unknown_stop`` with null metrics, and does not affect other requests.
    ``predictions`` is scanned several times, so it should be cheap to recompute from a materialized table.
    """
    aggregates = aggregate_facets(predictions, ["stop_id", "delay"])
    route_only_columns = ("median_delay_minutes", "on_time_percentage", "worst_stops")
    route_metrics = struct(
        "total_observations", "avg_delay_minutes", *route_only_columns
    )
    routes = summarize_route_overview(aggregates, STOPS_PER_ANSWER).select(
        "route_id", route_metrics.alias("route")
    )
    stop_metrics = struct("observations", "avg_delay_minutes")
    stops = aggregates.filter(col("stop_id").isNotNull()).select(
        *_STOP_KEYS, stop_metrics.alias("stop")
    )
    latest_first = struct(
        (-wall_clock_seconds(col("datetime"))).alias("age"), "expected_arrival"
    )
    upcoming = _find_arrivals_after(requests, predictions, latest_first, NEXT_ARRIVALS)

    outcome = (
        when(col("route_id").isNull(), "usage")
        .when(col("route").isNull(), "unknown_route")
        .when(col("stop_id").isNull(), "route")
        .when(col("stop").isNull(), "unknown_stop")
        .otherwise("stop")
    )
    route = when(col("stop_id").isNull(), col("route"))
    stop = col("stop")
    return join_lookup(
        join_lookup(join_lookup(requests, routes, ["route_id"]), stops, _STOP_KEYS),
        upcoming,
        _REQUEST_KEYS,
    ).select(
        "request_id",
        outcome.alias("outcome"),
        coalesce(route["total_observations"], stop["observations"]).alias(
            "observations"
        ),
        coalesce(route["avg_delay_minutes"], stop["avg_delay_minutes"]).alias(
            "avg_delay_minutes"
        ),
        *(route[name].alias(name) for name in route_only_columns),
        when(
            stop.isNotNull(), transform("best.expected_arrival", _format_timestamp)
        ).alias("next_expected_arrivals"),
    )


def find_next_arrivals(
    requests: DataFrame, predictions: DataFrame, count: int = NEXT_ARRIVALS
) -> DataFrame:
    """Return the next ``count`` expected arrivals after each stop request's ``asked_at``, one per row.

    Pings for the same trip and scheduled arrival are deduplicated, keeping the latest ping's expected arrival.
    """
    arrivals = materialize(
        clear_partitioning(
            predictions.filter(all_not_null(["stop_id", "expected_arrival"]))
        )
        .groupBy(*_STOP_KEYS, "trip_id", "scheduled_arrival")
        .agg(max_by("expected_arrival", "datetime").alias("expected_arrival")),
        "arrivals",
    )
    upcoming = _find_arrivals_after(
        requests,
        arrivals,
        struct("expected_arrival", "trip_id", "scheduled_arrival"),
        count,
    )
    wait_time = col("arrival.expected_arrival") - col("asked_at")
    return (
        join_lookup(requests, upcoming, _REQUEST_KEYS, "inner")
        .select(
            "request_id", "asked_at", posexplode("best").alias("position", "arrival")
        )
        .select(
            "request_id",
            (col("position") + 1).alias("arrival_rank"),
            "arrival.trip_id",
            "arrival.scheduled_arrival",
            "arrival.expected_arrival",
            (wait_time.cast("decimal(20,6)").cast("double") / 60).alias("wait_minutes"),
        )
    )


def _find_arrivals_after(
    requests: DataFrame, arrivals: DataFrame, entry: Column, count: int
) -> DataFrame:
    request_times = requests.select(*_STOP_KEYS, col("asked_at").alias("at"))
    events = arrivals.select(
        *_STOP_KEYS, col("expected_arrival").alias("at"), entry.alias("entry")
    )
    return top_k_after(request_times, events, _STOP_KEYS, count).withColumnRenamed(
        "at", "asked_at"
    )


def _format_timestamp(moment: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. ``date_format`` would shift times in the session time zone's DST gap."""
    return moment.cast("string").substr(1, 19)
