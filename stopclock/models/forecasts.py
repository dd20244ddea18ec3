"""Delay and travel time forecasts for later service days, trained on earlier ones.

Both forecasts use the same approach. A small forest learns network-wide patterns, such as delay growing
along a trip and during rush hour. The mean residual of each route or segment is then added as an offset,
shrunk towards zero so that rare or unseen groups fall back to the forest's prediction.
Labels are winsorized first, because a few vehicles run hours off the schedule of the trip they report.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    weekday,
    zeroifnull,
)

from stopclock.frames import join_lookup
from stopclock.functions.counted import SecondsHistogram
from stopclock.models.forest import Forest, ForestSettings
from stopclock.operators.service_days import RUN_KEYS
from stopclock.storage.tables import materialize

FORECAST_FOREST = ForestSettings(
    trees=20, max_depth=6, min_rows_per_leaf=50, features_per_split="0.6"
)

_WINSOR_QUANTILES = (0.1, 0.9)
# Row counts at which a group's mean residual gets half weight. Errors within a run are correlated, so routes need more.
_ROUTE_PRIOR_PINGS = 2000
_SEGMENT_PRIOR_HOPS = 10


def forecast_delays(
    delays: DataFrame, timetable: DataFrame, start_date: date
) -> DataFrame:
    """Predict the service-day delay of every ping from ``start_date`` on, using only its stop visit and date."""
    arrival = col("arrival_time_seconds")
    trips = timetable.groupBy("trip_id").agg(
        F.min(arrival).alias("trip_start_seconds"),
        F.min("route_code").alias("route_code"),
    )
    df = join_lookup(delays, trips, ["trip_id"]).select(
        "id",
        *RUN_KEYS,
        "line_no",
        "delay_seconds",
        "route_code",
        floor(arrival / 3600).alias("hour"),
        (arrival - col("trip_start_seconds")).alias("scheduled_elapsed_seconds"),
        (weekday("service_date") >= 5).alias("is_weekend"),
    )
    features = ("hour", "scheduled_elapsed_seconds", "is_weekend")
    return _forecast(
        df, start_date, "delay_seconds", features, ["route_code"], _ROUTE_PRIOR_PINGS
    ).select(
        "id",
        *RUN_KEYS,
        "line_no",
        (col("delay_seconds") / 60).alias("delay_minutes"),
        (col("forecast") / 60).alias("predicted_delay_minutes"),
    )


def forecast_travel_times(hops: DataFrame, start_date: date) -> DataFrame:
    """Predict the travel time of every hop from ``start_date`` on, using only features known when the hop begins."""
    segment_keys = ["from_stop_id", "to_stop_id"]
    df = hops.withColumns(
        {
            "lost_seconds": col("travel_seconds") - col("scheduled_seconds"),
            "hour": floor(col("arrived_seconds") / 3600),
            "is_weekend": weekday("service_date") >= 5,
        }
    )
    features = (
        "scheduled_seconds",
        "dwell_seconds",
        "delay_seconds",
        "hour",
        "is_weekend",
    )
    return _forecast(
        df, start_date, "lost_seconds", features, segment_keys, _SEGMENT_PRIOR_HOPS
    ).select(
        *RUN_KEYS,
        "from_sequence",
        *segment_keys,
        "scheduled_seconds",
        "travel_seconds",
        greatest(col("scheduled_seconds") + col("forecast"), lit(0.0)).alias(
            "predicted_seconds"
        ),
    )


def _forecast(
    df: DataFrame,
    start_date: date,
    label: str,
    features: Sequence[str],
    group_keys: Sequence[str],
    prior_count: int,
) -> DataFrame:
    """Return the rows from ``start_date`` on with a ``forecast`` of the label in seconds, or 0 if there is no history."""
    df = materialize(df, "forecast-rows")
    is_history = col("service_date") < start_date
    history = df.filter(is_history)
    future = df.filter(~is_history)
    lower, upper = (
        history.groupBy(label)
        .count()
        .agg(*map(SecondsHistogram(label).quantile, _WINSOR_QUANTILES))
        .first()
    )
    if lower is None:
        return future.withColumn("forecast", lit(0.0))

    history = history.withColumn(
        "target", least(greatest(label, lit(lower)), lit(upper))
    )
    forest = Forest.fit(history, features, "target", FORECAST_FOREST)
    shrunk_residual = F.sum(col("target") - col("general")) / (count("*") + prior_count)
    offsets = (
        forest.score(history, "general")
        .groupBy(*group_keys)
        .agg(shrunk_residual.alias("offset"))
    )
    scored = join_lookup(forest.score(future, "general"), offsets, group_keys)
    return scored.withColumn("forecast", col("general") + zeroifnull("offset"))
