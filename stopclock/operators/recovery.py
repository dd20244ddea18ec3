"""Recover the trip a vehicle actually ran when its reported trip is unknown or off by hours.

A ping's *cost* against a trip is the time difference in seconds to that trip's nearest visit at the ping's stop,
capped at ``COST_CAP_SECONDS``. The best trip for a run is the one with the lowest total cost.

Comparing each ping with every trip at its stop would be quadratic in the traffic, so this module uses an exact
branch-and-bound search:

1. The nearest visit on any trip gives each ping a lower bound on its cost (``floor``).
2. The trips that are nearest most often are fully scored. Their lowest cost is the run's upper bound (``to_beat``).
3. Each ping searches only within its search radius (``reach``). The radii sum to more than the upper bound, so a
   trip outside every radius cannot be the best. Pings at hub stops, which most trips serve, are searched only if
   the other pings' radii cannot make up that sum.
4. For each trip found, using the radius as the cost of any visit outside it gives a lower bound. Only trips whose
   lower bound does not exceed the upper bound are fully scored.

The (run, trip) pairs in the last step grow faster than the feed, so they are never shuffled or materialized. Runs on
the same line at similar times are grouped into an ``area``, which loads nearby visits once and searches them per run.

Trips with identical stops and arrival times, such as those of different services or seasons, are deduplicated first.
The work per ping therefore depends on the number of distinct nearby departures, not on the number of trip ids.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    ceil,
    col,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stopclock.frames import (
    top_n_per_group,
    join_lookup,
    add_membership_flag,
    clear_partitioning,
)
from stopclock.functions.measures import all_not_null
from stopclock.operators.nearest import (
    SLOT_SECONDS,
    TripSpanIndex,
    add_nearest_visit,
    build_stop_slots,
)
from stopclock.operators.service_days import RUN_KEYS, add_service_time
from stopclock.storage.tables import materialize

MISMATCH_THRESHOLD_SECONDS = 3600
COST_CAP_SECONDS = 7200

# Performance tuning: these affect the amount of work and how it is partitioned, never the result.
_INITIAL_CANDIDATES = 3
_HUB_TRAFFIC_FACTOR = 8
_AREA_SECONDS = 6 * 3600
_VISITS_PER_SHARD = 10_000_000
_PAIRS_AT_ONCE = 1_000_000


def recover_trips(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return the best trip for each mismatched run, meaning one with no ping within an hour of its reported trip.

    ``best_trip_id`` and ``total_cost_seconds`` are null if no trip is within the cost cap of any ping.
    """
    timetable = timetable.filter(col("trip_id").isNotNull())
    all_visits = TripSpanIndex.of(timetable, "stop_id").stored()
    visits = _deduplicate_trips(all_visits).stored()

    mismatched = _count_mismatched_pings(
        add_service_time(pings).filter(
            all_not_null(["trip_id", "stop_id", "observed_seconds"])
        ),
        all_visits,
    )
    mismatched = add_nearest_visit(
        mismatched,
        build_stop_slots(timetable, ["trip_id"], COST_CAP_SECONDS),
        col("observed_seconds"),
    )
    mismatched = mismatched.withColumns(
        {"floor": _capped_cost(), "nearest_trip_id": col("visit.trip_id")}
    ).drop("visit")
    mismatched = materialize(
        add_membership_flag(mismatched, _find_hub_stops(visits), "stop_id", "at_hub"),
        "lost-pings",
    )

    runs = materialize(
        _add_search_area(_compute_search_bounds(mismatched, visits), visits),
        "lost-runs",
    )
    scored = _find_best_candidates(
        materialize(_add_search_radius(mismatched, runs), "reaching"), visits
    )
    best_matches = scored.groupBy(*RUN_KEYS).agg(
        F.min(struct("cost", "candidate")).alias("best")
    )
    return runs.join(best_matches, list(RUN_KEYS), "left").select(
        *RUN_KEYS,
        "ping_count",
        col("best.candidate").alias("best_trip_id"),
        col("best.cost").alias("total_cost_seconds"),
    )


def _capped_cost() -> Column:
    time_diff = F.abs(col("observed_seconds") - col("visit.arrival_time_seconds"))
    return least(time_diff, lit(COST_CAP_SECONDS))


def _weighted_sum(value: Column) -> Column:
    return F.sum(value * col("pings"))


def _add_trip_visit(rows: DataFrame, trip: str, visits: TripSpanIndex) -> DataFrame:
    return visits.add_visit(rows, col(trip), col("stop_id"), col("observed_seconds"))


def _deduplicate_trips(visits: TripSpanIndex) -> TripSpanIndex:
    """Deduplicate trips by a 128-bit digest of their visits, keeping the lowest id, which would win any tie-break."""
    digest_parts = (
        bit_xor(xxhash64(lit(salt), "span_key", "visit.arrival_time_seconds"))
        for salt in range(2)
    )
    trip_digests = (
        visits.each_once()
        .groupBy("span_trip_id")
        .agg(array(*digest_parts).alias("digest"))
    )
    unique_trips = trip_digests.groupBy("digest").agg(
        F.min("span_trip_id").alias("span_trip_id")
    )
    return replace(
        visits,
        spans=join_lookup(visits.spans, unique_trips, ["span_trip_id"], "left_semi"),
    )


def _count_mismatched_pings(pings: DataFrame, visits: TripSpanIndex) -> DataFrame:
    """Count distinct pings per mismatched run, stop and second."""
    runs = (
        _add_trip_visit(pings, "trip_id", visits)
        .groupBy(*RUN_KEYS)
        .agg(F.min(_capped_cost()).alias("least_cost"))
    )
    mismatched_runs = materialize(
        runs.filter(col("least_cost") > MISMATCH_THRESHOLD_SECONDS), "lost-runs"
    )
    mismatched = clear_partitioning(
        join_lookup(pings, mismatched_runs, RUN_KEYS, "left_semi")
    )
    return mismatched.groupBy(*RUN_KEYS, "stop_id", "observed_seconds").agg(
        count_distinct("id").alias("pings")
    )


def _score_candidates(
    candidates: DataFrame, mismatched: DataFrame, visits: TripSpanIndex
) -> DataFrame:
    pairs = join_lookup(
        mismatched, candidates.select(*RUN_KEYS, "candidate"), RUN_KEYS, "inner"
    )
    with_visits = _add_trip_visit(pairs, "candidate", visits)
    return with_visits.groupBy(*RUN_KEYS, "candidate").agg(
        _weighted_sum(_capped_cost()).alias("cost")
    )


def _find_hub_stops(visits: TripSpanIndex) -> DataFrame:
    traffic = visits.each_once().groupBy(col("span_key").alias("stop_id")).count()
    (mean_traffic,) = traffic.agg(avg("count")).first()
    return traffic.filter(col("count") > _HUB_TRAFFIC_FACTOR * (mean_traffic or 0))


def _compute_search_bounds(mismatched: DataFrame, visits: TripSpanIndex) -> DataFrame:
    """Compute each run's upper bound (``to_beat``) and the fraction of the floor-to-cap range its pings must search.

    The fraction is ``breadth`` at non-hub stops and ``hub_breadth`` at hubs, which is null if non-hub stops suffice.
    """
    votes = (
        mismatched.filter(col("nearest_trip_id").isNotNull())
        .groupBy(*RUN_KEYS, col("nearest_trip_id").alias("candidate"))
        .agg(
            F.sum("pings").alias("votes"),
            F.sum(when(~col("at_hub"), col("pings"))).alias("telling_votes"),
        )
    )
    candidates = top_n_per_group(
        votes,
        RUN_KEYS,
        [desc("telling_votes"), desc("votes"), "candidate"],
        _INITIAL_CANDIDATES,
    )
    best_candidate_aggs = F.min("cost").alias("to_beat"), min_by(
        "candidate", "cost"
    ).alias("guess")
    upper_bounds = (
        _score_candidates(candidates, mismatched, visits)
        .groupBy(*RUN_KEYS)
        .agg(*best_candidate_aggs)
    )
    headroom = COST_CAP_SECONDS - col("floor")
    runs = mismatched.groupBy(*RUN_KEYS).agg(
        F.sum("pings").alias("ping_count"),
        F.min("observed_seconds").alias("first_seen"),
        _weighted_sum(col("floor")).alias("floors"),
        _weighted_sum(when(col("at_hub"), 0).otherwise(headroom)).alias("room"),
        _weighted_sum(when(col("at_hub"), headroom).otherwise(0)).alias("hub_room"),
    )
    # Searching twice as far as necessary lets the lower bound prune trips that only cross the run's path.
    search_budget = (col("to_beat") - col("floors")) * 2
    hub_budget = search_budget - col("room")
    return runs.join(upper_bounds, list(RUN_KEYS), "left").withColumns(
        {
            "breadth": least(try_divide(search_budget, "room"), lit(1.0)),
            "hub_breadth": when(
                hub_budget >= 0, least(try_divide(hub_budget, "hub_room"), lit(1.0))
            ),
        }
    )


def _add_search_area(runs: DataFrame, visits: TripSpanIndex) -> DataFrame:
    """Add the ``area`` grouping key, using the lowest stop id of a run's best initial candidate as a proxy for its line."""
    lines = visits.spans.groupBy(col("span_trip_id").alias("guess")).agg(
        F.min("span_key").alias("line")
    )
    area = xxhash64("line", F.floor(col("first_seen") / _AREA_SECONDS))
    return join_lookup(runs, lines, ["guess"]).withColumn("area", area)


def _add_search_radius(mismatched: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each ping's search radius (``reach``), keeping only runs that have a candidate trip."""
    floor = col("floor")
    search_fraction = when(col("at_hub"), col("hub_breadth")).otherwise(col("breadth"))
    margin = zeroifnull(ceil(search_fraction * (COST_CAP_SECONDS - floor)) + 1)
    radius = least(floor + margin, lit(COST_CAP_SECONDS)).alias("reach")
    searchable_pings = join_lookup(
        mismatched, runs.filter(col("to_beat").isNotNull()), RUN_KEYS, "inner"
    )
    return searchable_pings.select(
        "area", *RUN_KEYS, "to_beat", "stop_id", "observed_seconds", "pings", radius
    )


def _visits_around(reaching: DataFrame, visits: TripSpanIndex) -> DataFrame:
    """Return each area's visits, without duplicates: those at its pings' stops in time slots within the cost cap."""
    observed = col("observed_seconds")
    arrival = col("visit.arrival_time_seconds")
    slots = sequence(
        *(
            F.floor((observed + sign * COST_CAP_SECONDS) / SLOT_SECONDS)
            for sign in (-1, 1)
        )
    )
    area_slots = (
        reaching.select("area", "stop_id", explode(slots))
        .toDF("visit_area", "span_key", "slot")
        .distinct()
    )
    slotted_visits = visits.each_once().withColumn(
        "slot", F.floor(arrival / SLOT_SECONDS)
    )
    nearby_visits = join_lookup(
        slotted_visits, area_slots, ["span_key", "slot"], "inner"
    )
    return nearby_visits.select(
        "visit_area", "span_trip_id", "span_key", arrival.alias("arrival")
    )


def _find_best_candidates(reaching: DataFrame, visits: TripSpanIndex) -> DataFrame:
    """Return each run's best ``candidate`` and its ``cost`` per trip shard. Sharding limits the visits per task."""
    cap = COST_CAP_SECONDS
    max_pairs = _PAIRS_AT_ONCE
    run_keys = list(RUN_KEYS)

    def search_area(pings: pa.Table, area_visits: pa.Table) -> pa.Table:
        trip_ids = pc.unique(area_visits["span_trip_id"]).sort()
        stop_ids = pc.unique(pings["stop_id"])
        trip_idx = (
            pc.index_in(area_visits["span_trip_id"], trip_ids)
            .to_numpy()
            .astype(np.int64)
        )
        stop_idx, ping_stop_idx = (
            pc.index_in(ids, stop_ids).to_numpy().astype(np.int64)
            for ids in (area_visits["span_key"], pings["stop_id"])
        )
        arrival = area_visits["arrival"].to_numpy()
        weight, radius, upper_bound = (
            pings[name].to_numpy() for name in ("pings", "reach", "to_beat")
        )

        # Encode (stop, time) and (stop, trip, time) as integer sort keys, with groups spaced further apart than the cap.
        min_time = arrival.min(initial=0) - cap
        max_time = arrival.max(initial=0) + cap
        observed = pings["observed_seconds"].to_numpy().clip(min_time, max_time)
        stride = max_time - min_time + cap
        order = np.argsort(stop_idx * stride + arrival)
        stop_keys = (stop_idx * stride + arrival)[order]
        sorted_trip_idx = trip_idx[order]
        ping_keys = ping_stop_idx * stride + observed
        trip_keys = np.sort((stop_idx * len(trip_ids) + trip_idx) * stride + arrival)
        range_start = np.searchsorted(stop_keys, ping_keys - radius, "right")
        match_counts = np.maximum(
            np.searchsorted(stop_keys, ping_keys + radius) - range_start, 0
        )

        def split_into_chunks(rows: np.ndarray, pairs_per_row: int) -> list[np.ndarray]:
            chunk_size = max(max_pairs // max(pairs_per_row, 1), 1)
            return [
                rows[start : start + chunk_size]
                for start in range(0, len(rows), chunk_size)
            ]

        def compute_savings(rows: np.ndarray) -> np.ndarray:
            counts = match_counts[rows]
            ping_idx = np.repeat(rows, counts)
            visit_idx = np.arange(len(ping_idx)) + np.repeat(
                range_start[rows] - np.cumsum(counts) + counts, counts
            )
            return np.bincount(
                sorted_trip_idx[visit_idx],
                weight[ping_idx]
                * (radius[ping_idx] - abs(stop_keys[visit_idx] - ping_keys[ping_idx])),
                len(trip_ids),
            )

        def compute_costs(rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            search_keys = (
                ping_stop_idx[rows, None] * len(trip_ids) + candidates
            ) * stride + observed[rows, None]
            next_idx = np.searchsorted(trip_keys, search_keys)
            time_diffs = (
                abs(trip_keys.take(idx, mode="clip") - search_keys)
                for idx in (next_idx - 1, next_idx)
            )
            return weight[rows] @ np.minimum(np.minimum(*time_diffs), cap)

        indexed_pings = pings.select(run_keys).append_column(
            "row", pa.array(np.arange(len(pings)))
        )
        results = []
        for run in indexed_pings.group_by(run_keys, use_threads=False).aggregate(
            [("row", "list")]
        )["row_list"]:
            rows = run.values.to_numpy()
            savings = sum(
                map(compute_savings, split_into_chunks(rows, match_counts[rows].max()))
            )
            candidates = np.flatnonzero(
                savings >= max(weight[rows] @ radius[rows] - upper_bound[rows[0]], 1)
            )
            if len(candidates):
                cost = sum(
                    compute_costs(chunk, candidates)
                    for chunk in split_into_chunks(rows, len(candidates))
                )
                results.append((rows[0], candidates[cost.argmin()], cost.min()))
        rows, best_trip_idx, cost = np.array(results, np.int64).reshape(-1, 3).T
        runs = pings.select(run_keys).take(rows)
        return runs.append_column(
            "candidate", trip_ids.take(best_trip_idx)
        ).append_column("cost", pa.array(cost))

    num_shards = visits.spans.count() // _VISITS_PER_SHARD + 1
    shard = pmod(F.hash("span_trip_id"), lit(num_shards))
    grouped_pings = reaching.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    ).groupBy("area", "shard")
    grouped_visits = (
        _visits_around(reaching, visits)
        .withColumn("visit_shard", shard)
        .groupBy("visit_area", "visit_shard")
    )
    schema = "trip_id string, service_date date, candidate string, cost bigint"
    return grouped_pings.cogroup(grouped_visits).applyInArrow(search_area, schema)
