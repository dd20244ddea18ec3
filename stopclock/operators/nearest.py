"""Nearest-time joins implemented as equi-joins with a range condition.

Each scheduled visit is assigned a *span*: the range of seconds for which it is the nearest visit. Spans for
the same key do not overlap, so a ping matches at most one visit. This avoids a ping-by-visit cross product,
never sorts or groups the pings, and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    min_by,
    sequence,
    struct,
    when,
)

from stopclock.frames import join_lookup
from stopclock.functions.measures import all_not_null, nulls_last_key
from stopclock.storage.tables import materialize

SLOT_SECONDS = 1800
MAX_SPANS_PER_PING = 64


def build_nearest_spans(
    timetable: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    tiebreaker: Column | str = "line_no",
) -> DataFrame:
    """Return one row per key and arrival second, with the keys, ``span_start``, ``span_end`` and a ``visit`` struct.

    ``visit`` holds ``arrival_time_seconds`` and the given columns from the first row ordered by ``tiebreaker``.
    A time halfway between two arrivals is assigned to the earlier one. A key's first span has a null start and
    its last a null end. The window runs over distinct arrival seconds only, however many rows the key has.
    """
    arrival = col("arrival_time_seconds")
    arrival_window = Window.partitionBy(*keys).orderBy(arrival)
    # Use one aggregate per column so that Spark can prune those a job never reads.
    visit_fields = (
        col(name) if name in keys else min_by(name, tiebreaker).alias(name)
        for name in columns
    )
    return (
        timetable.filter(all_not_null(keys))
        .groupBy(*keys, arrival)
        .agg(struct(arrival, *visit_fields).alias("visit"))
        .select(
            *keys,
            (floor((lag(arrival).over(arrival_window) + arrival) / 2) + 1).alias(
                "span_start"
            ),
            floor((arrival + lead(arrival).over(arrival_window)) / 2).alias("span_end"),
            "visit",
        )
        # Drop null arrivals last: an earlier filter would be pushed down to the scan and parse each time value twice.
        .filter(col("visit.arrival_time_seconds").isNotNull())
    )


def span_covers(seconds: Column) -> Column:
    """Return whether ``seconds`` is within the joined row's span, treating null bounds as unbounded."""
    return (seconds >= coalesce("span_start", seconds)) & (
        seconds <= coalesce("span_end", seconds)
    )


@dataclass(frozen=True)
class TripSpanIndex:
    """Spans indexed by trip and stop (or stop sequence), limiting how many each ping is compared with.

    A trip normally visits a stop once or twice, but a placeholder ID can do so thousands of times. Such skewed
    keys are listed in ``crowded``. Their spans are bucketed into slots of ``MAX_SPANS_PER_PING`` seconds, and
    the ping's slot becomes part of the join key.
    """

    spans: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(
        cls, timetable: DataFrame, key: str, columns: Sequence[str] = ()
    ) -> TripSpanIndex:
        """Index a prepared timetable by ``trip_id`` and ``key``. Eagerly counts rows per key to detect skew."""
        keys = ["trip_id", key]
        renames = {"trip_id": "span_trip_id", key: "span_key"}
        spans_df = build_nearest_spans(timetable, keys, columns)
        grouped = timetable.filter(all_not_null(keys)).groupBy(*keys)
        is_skewed = col("count") > MAX_SPANS_PER_PING
        if grouped.count().filter(is_skewed).isEmpty():
            return cls(spans_df.withColumnsRenamed(renames), None)
        bounds = F.min("arrival_time_seconds").alias("first_call"), F.max(
            "arrival_time_seconds"
        ).alias("last_call")
        key_stats_df = grouped.agg(count("*").alias("count"), *bounds)
        skewed_keys_df = materialize(
            key_stats_df.filter(is_skewed).drop("count"), "crowded-keys"
        )
        slots = sequence(
            _clamped_slot(col("span_start")),
            _clamped_slot(coalesce("span_end", "last_call")),
        )
        spans_df = join_lookup(spans_df, skewed_keys_df, keys).select(
            *spans_df.columns, explode(slots).alias("span_slot")
        )
        return cls(
            spans_df.withColumnsRenamed(renames),
            skewed_keys_df.withColumnsRenamed(renames),
        )

    def stored(self) -> TripSpanIndex:
        """Materialize the spans for reuse across lookups."""
        return replace(self, spans=materialize(self.spans, "spans"))

    def each_once(self) -> DataFrame:
        """Return the deduplicated spans, with ``span_trip_id``, ``span_key``, the span bounds and ``visit``."""
        if self.crowded is None:
            return self.spans
        return self.spans.drop("span_slot").distinct()

    def add_visit(
        self, rows: DataFrame, trip: Column, key: Column, seconds: Column
    ) -> DataFrame:
        """Add ``visit``: the visit nearest to ``seconds`` for the given trip and key, or null if there is none."""
        input_cols = rows.columns
        join_condition = (trip == col("span_trip_id")) & (key == col("span_key"))
        if self.crowded is not None:
            rows = join_lookup(rows, self.crowded, join_condition).select(
                *input_cols, _clamped_slot(seconds).alias("own_slot")
            )
            join_condition &= col("own_slot") == col("span_slot")
        return join_lookup(
            rows, self.spans, join_condition & span_covers(seconds)
        ).select(*input_cols, "visit")


def _clamped_slot(seconds: Column) -> Column:
    """Return the slot for a time, clamped between a skewed key's first and last arrival. Other keys use slot 0."""
    clamped_seconds = least(greatest(seconds, "first_call"), "last_call")
    return when(
        col("first_call").isNotNull(), floor(clamped_seconds / MAX_SPANS_PER_PING)
    ).otherwise(0)


def build_stop_slots(
    timetable: DataFrame, columns: Sequence[str], within_seconds: int
) -> DataFrame:
    """Build each stop's spans across all trips, clipped to gaps under ``within_seconds`` and bucketed by half hour.

    Joining on the slot as well as the stop spreads a busy stop across many tasks, and compares each ping
    only with visits close to its own time.
    """
    spans_df = build_nearest_spans(
        timetable,
        ["stop_id"],
        columns,
        nulls_last_key("trip_id", "stop_sequence", "line_no"),
    )
    arrival = col("visit.arrival_time_seconds")
    start = greatest("span_start", arrival - (within_seconds - 1))
    end = least("span_end", arrival + (within_seconds - 1))
    return spans_df.select(
        col("stop_id").alias("slot_stop_id"),
        explode(sequence(floor(start / SLOT_SECONDS), floor(end / SLOT_SECONDS))).alias(
            "slot"
        ),
        start.alias("span_start"),
        end.alias("span_end"),
        "visit",
    )


def add_nearest_visit(
    pings: DataFrame,
    slots_df: DataFrame,
    seconds: Column,
    condition: Column | None = None,
) -> DataFrame:
    """Add ``visit``: the visit nearest in time at each ping's stop, or null if there is none.

    ``slots_df`` is the output of ``build_stop_slots``. Rows that fail ``condition`` pass through without a lookup.
    """
    stop_id = col("stop_id")
    slot = floor(seconds / SLOT_SECONDS)
    if condition is not None:
        # A null stop never matches. Salt these rows with their seconds instead of a slot to avoid shuffle skew.
        stop_id = when(condition, stop_id)
        slot = when(condition, slot).otherwise(seconds)
    keys_match = (stop_id == col("slot_stop_id")) & (slot == col("slot"))
    return join_lookup(pings, slots_df, keys_match & span_covers(seconds)).drop(
        "slot_stop_id", "slot", "span_start", "span_end"
    )
