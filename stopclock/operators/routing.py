"""Earliest-arrival routing over the timetable, with unlimited transfers.

The search adds one ride per round, as in RAPTOR (Delling, Pajor and Werneck, 2012): after round *k*, every
stop has its earliest arrival using at most *k* rides. Each round is a pair of joins whose result is
materialized, so the lineage stays short and losing an executor costs at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lead, least, lit, when

from stopclock.frames import join_lookup
from stopclock.functions.measures import all_not_null
from stopclock.operators.ordered import preceding_rows_window
from stopclock.storage.tables import materialize

MORNING_START_SECONDS = 8 * 3600


def find_earliest_arrivals(
    timetable: DataFrame,
    origin: str | None = None,
    start_seconds: int = MORNING_START_SECONDS,
) -> DataFrame:
    """Return the earliest arrival at each stop reachable from ``origin``, and the fewest rides that achieve it.

    ``origin`` defaults to the busiest stop. Assumes that all trips run, transfers take no time and there is no walking.
    """
    visit_keys = ["trip_id", "stop_id", "stop_sequence"]
    visits = timetable.select(
        *visit_keys, "arrival_time_seconds", "departure_time_seconds"
    )
    visits = materialize(visits, "visits").filter(all_not_null(visit_keys))
    origins = visits if origin is None else visits.filter(col("stop_id") == origin)
    reached = (
        origins.groupBy("stop_id")
        .count()
        .orderBy(desc("count"), "stop_id")
        .limit(1)
        .select(
            "stop_id",
            lit(start_seconds).cast("bigint").alias("arrival_seconds"),
            lit(0).alias("rides"),
            lit(None).cast("bigint").alias("former_seconds"),
        )
    )
    for rides in count(1):
        reached = materialize(reached, "reached-stops")
        frontier = reached.filter(col("rides") == rides - 1)
        if frontier.isEmpty():
            break
        reached = _merge_earliest_arrivals(
            reached, _expand_frontier(visits, frontier), rides
        )

    travel_minutes = (col("arrival_seconds") - start_seconds) / 60
    return reached.select(
        "stop_id", "arrival_seconds", travel_minutes.alias("travel_minutes"), "rides"
    )


def _expand_frontier(visits: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the earliest arrival at each stop that is one ride from the stops improved in the last round.

    Departures at or after a stop's previous arrival time were already explored with fewer rides, so each
    timetable row is boarded at most once over the whole search.
    """
    departure = col("departure_time_seconds")
    arrival = col("arrival_time_seconds")
    is_new = (departure >= col("arrival_seconds")) & (
        departure < coalesce("former_seconds", departure + 1)
    )
    boardings = (
        join_lookup(visits, frontier, ["stop_id"], "inner")
        .filter(is_new)
        .groupBy("trip_id", departure.alias("departed"))
        .agg(F.min("stop_sequence").alias("boarded_at"))
    )
    # A later boarding matters only if it has a lower stop sequence, which happens when times are out of order. Each
    # visit therefore matches a single boarding, and each window partition has at most one row per second.
    legs = (
        boardings.withColumn(
            "best_before",
            F.min("boarded_at").over(preceding_rows_window(["trip_id"], "departed")),
        )
        .filter(col("best_before").isNull() | (col("boarded_at") < col("best_before")))
        .withColumn(
            "until",
            lead("departed").over(Window.partitionBy("trip_id").orderBy("departed")),
        )
    )
    during_leg = (arrival >= col("departed")) & (
        arrival < coalesce("until", arrival + 1)
    )
    return (
        join_lookup(visits, legs, ["trip_id"], "inner")
        .filter(during_leg & (col("stop_sequence") > col("boarded_at")))
        .groupBy("stop_id")
        .agg(F.min(arrival).alias("offered_seconds"))
    )


def _merge_earliest_arrivals(
    reached: DataFrame, candidates: DataFrame, rides: int
) -> DataFrame:
    current_arrival = col("arrival_seconds")
    candidate_arrival = col("offered_seconds")
    return reached.join(candidates, "stop_id", "full").select(
        "stop_id",
        least(current_arrival, candidate_arrival).alias("arrival_seconds"),
        when(current_arrival.isNull() | (candidate_arrival < current_arrival), rides)
        .otherwise(col("rides"))
        .alias("rides"),
        current_arrival.alias("former_seconds"),
    )
