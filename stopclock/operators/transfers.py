"""Measure how often delays cause riders to miss planned transfers between routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stopclock.frames import join_lookup
from stopclock.functions.measures import total
from stopclock.operators.events import add_direction_id
from stopclock.storage.tables import materialize

_STOP_DAY_KEYS = ["stop_id", "service_date"]
_SERVICE_KEYS = [*_STOP_DAY_KEYS, "to_route_id", "to_direction_id"]


def summarize_transfers(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Aggregate transfer counts, failures and mean waits by stop, feeder route, and connecting route and direction.

    The planned connection is the first vehicle scheduled at or after the feeder, and is missed if it departs before
    the feeder arrives. The actual connection is the first departure at or after that arrival; if there is none,
    the rider is stranded. Feeders are joined to one row per service at their stop, rather than one per vehicle,
    and binary search its departures. The joined rows are aggregated map-side and never shuffled or materialized.
    """
    departure_seconds = (col("arrived_seconds") + col("dwell_seconds")).alias("leaves")
    events = add_direction_id(events, trips).select(
        *_STOP_DAY_KEYS,
        "route_id",
        "direction_id",
        "arrival_time_seconds",
        "arrived_seconds",
        departure_seconds,
    )
    events = materialize(events, "stop-events")
    vehicles = events.withColumnsRenamed(
        {"route_id": "to_route_id", "direction_id": "to_direction_id"}
    )
    feeders = events.groupBy(
        *_STOP_DAY_KEYS, "route_id", "arrival_time_seconds", "arrived_seconds"
    ).count()
    planned = _collect_departures(vehicles, "arrival_time_seconds", "planned")
    actual = _collect_departures(vehicles, "leaves", "taken")
    services = materialize(
        planned.join(actual.drop("taken_leaves"), _SERVICE_KEYS), "services"
    )
    (max_array_size,) = services.agg(
        F.max(greatest(size("planned_times"), size("taken_times")))
    ).first()

    scheduled_arrival = col("arrival_time_seconds")
    actual_arrival = col("arrived_seconds")
    has_connection = (col("route_id") != col("to_route_id")) & (
        scheduled_arrival <= element_at("planned_times", -1)
    )
    transfers = join_lookup(feeders, services, _STOP_DAY_KEYS, "inner").filter(
        has_connection
    )
    transfers = _add_lower_bound_index(
        transfers, "planned_times", scheduled_arrival, max_array_size or 0, "planned"
    )
    transfers = _add_lower_bound_index(
        transfers, "taken_times", actual_arrival, max_array_size or 0, "taken"
    )

    count = col("count")
    planned_wait = get("planned_times", "planned") - scheduled_arrival
    actual_wait = get("taken_times", "taken") - actual_arrival
    served_count = F.sum(when(actual_wait.isNotNull(), count))
    return transfers.groupBy(
        "stop_id",
        col("route_id").alias("from_route_id"),
        "to_route_id",
        "to_direction_id",
    ).agg(
        F.sum(count).alias("transfer_count"),
        total(when(get("planned_leaves", "planned") < actual_arrival, count)).alias(
            "missed_count"
        ),
        total(when(actual_wait.isNull(), count)).alias("stranded_count"),
        (F.sum(planned_wait * count) / F.sum(count)).alias("avg_planned_wait_seconds"),
        (F.sum(actual_wait * count) / served_count).alias("avg_actual_wait_seconds"),
    )


def _collect_departures(vehicles: DataFrame, time_col: str, prefix: str) -> DataFrame:
    """Collect parallel arrays per service: the sorted ``time_col`` values and the latest departure for each.

    Times are deduplicated to the second, so the array size is bounded by the number of seconds in a service day.
    """
    latest_departures = vehicles.groupBy(*_SERVICE_KEYS, col(time_col).alias("at")).agg(
        F.max("leaves").alias("leaves")
    )
    collected = latest_departures.groupBy(*_SERVICE_KEYS).agg(
        sort_array(collect_list(struct("at", "leaves"))).alias("calls")
    )
    departures = col("calls")
    return collected.select(
        *_SERVICE_KEYS,
        departures["at"].alias(f"{prefix}_times"),
        departures["leaves"].alias(f"{prefix}_leaves"),
    )


def _add_lower_bound_index(
    df: DataFrame, array_col: str, target: Column, max_array_size: int, output_col: str
) -> DataFrame:
    """Binary search a sorted array and add the index of the first element >= ``target``, or the array size if none."""
    df = df.withColumn(output_col, lit(0))
    index = col(output_col)
    for bit in reversed(range(max_array_size.bit_length())):
        next_index = index + 2**bit
        df = df.withColumn(
            output_col,
            when(get(array_col, next_index - 1) < target, next_index).otherwise(index),
        )
    return df
