"""Delays measured relative to the service day, so they remain correct across midnight and on loop trips.

A *run* is one trip on one service date. Observed and scheduled times are both measured from that date's
midnight, and each ping is matched to exactly one scheduled visit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from stopclock.frames import keys_fit_broadcast, join_lookup, filter_by_keys
from stopclock.functions.clock import start_of_day, seconds_between
from stopclock.functions.parsing import service_date
from stopclock.operators.nearest import TripSpanIndex
from stopclock.session import run_concurrently
from stopclock.storage.tables import DENSE_CODEC, materialize

RUN_KEYS = ("trip_id", "service_date")

_PASSTHROUGH_COLUMNS = (
    "trip_id",
    "route_id",
    "vehicle_id",
    "current_status",
    "timestamp",
    "service_date",
    "observed_seconds",
)
_MAX_RUN_PINGS = 10_000


def add_service_time(pings: DataFrame) -> DataFrame:
    """Add ``service_date`` and ``observed_seconds``. The latter is null without a time or a valid ``start_date``."""
    with_date = pings.withColumn("service_date", service_date(col("start_date")))
    return with_date.withColumn(
        "observed_seconds",
        seconds_between(start_of_day(col("service_date")), col("datetime")),
    )


@dataclass(frozen=True)
class TripVisitIndex:
    """Each trip's timed visits, indexed by stop and by stop sequence."""

    by_stop: TripSpanIndex
    by_sequence: TripSpanIndex

    @classmethod
    def of(cls, timetable: DataFrame) -> TripVisitIndex:
        """Build the index from a prepared timetable."""

        def build_index(key: str) -> TripSpanIndex:
            return TripSpanIndex.of(
                timetable, key, ["line_no", "stop_id", "stop_sequence"]
            )

        return cls(
            *run_concurrently(
                timetable.sparkSession, build_index, ["stop_id", "stop_sequence"]
            )
        )

    def stored(self) -> TripVisitIndex:
        """Materialize both indexes for reuse across batches."""
        spark = self.by_stop.spans.sparkSession
        return TripVisitIndex(
            *run_concurrently(
                spark, TripSpanIndex.stored, [self.by_stop, self.by_sequence]
            )
        )

    def around(self, pings: DataFrame) -> TripVisitIndex:
        """Filter the index to the trips in a materialized batch, to avoid shuffling the others during matching.

        Returns the full index if the batch's trip ids are too large to broadcast.
        """
        if not keys_fit_broadcast(pings, "trip_id"):
            return self
        indexes = (self.by_stop, self.by_sequence)
        trip_id = col("trip_id")
        return TripVisitIndex(
            *(
                replace(
                    index,
                    spans=filter_by_keys(index.spans, pings, span_trip_id=trip_id),
                )
                for index in indexes
            )
        )

    def match(self, pings: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
        """Join batch or streaming pings to their scheduled visits and add ``delay_seconds``.

        Each ping matches its trip's nearest visit in time at the same stop, falling back to the same stop sequence.
        Unmatched pings are dropped and duplicates are kept. ``keys`` are the columns that identify a ping.
        """
        return _compute_delays(
            self._add_sequence_visit(self._add_stop_visit(pings)), keys
        )

    def match_and_store(self, pings: DataFrame) -> DataFrame:
        """Materialize the result of ``match`` for a batch. Only pings with no match by stop are joined twice."""
        joined = self._add_stop_visit(pings).select(
            "id", *_PASSTHROUGH_COLUMNS, "current_stop_sequence", "at_stop"
        )
        joined = materialize(joined, "stop-visits", codec=DENSE_CODEC)
        at_stop = col("at_stop")
        by_stop = _compute_delays(joined.withColumn("visit", at_stop), ["id"])
        by_sequence = _compute_delays(
            self._add_sequence_visit(joined.filter(at_stop.isNull())), ["id"]
        )
        return by_stop.unionByName(materialize(by_sequence, "sequence-visits"))

    def _add_stop_visit(self, pings: DataFrame) -> DataFrame:
        lookup_columns = col("trip_id"), col("stop_id"), col("observed_seconds")
        return self.by_stop.add_visit(
            add_service_time(pings), *lookup_columns
        ).withColumnRenamed("visit", "at_stop")

    def _add_sequence_visit(self, df: DataFrame) -> DataFrame:
        sequence = when(col("at_stop").isNull(), col("current_stop_sequence"))
        return self.by_sequence.add_visit(
            df, col("trip_id"), sequence, col("observed_seconds")
        )


def match_service_days(
    pings: DataFrame, timetable: DataFrame, *columns: str
) -> DataFrame:
    """Match cleaned pings to visits in a prepared timetable and deduplicate them; see ``TripVisitIndex.match``.

    Deduplication requires a shuffle, so pass the ``columns`` needed besides ``id`` if only some are required.
    """
    delays = TripVisitIndex.of(timetable).match(pings)
    return (delays.select("id", *columns) if columns else delays).distinct()


def add_run_relative_delay(delays: DataFrame) -> DataFrame:
    """Add ``relative_delay_seconds``: the delay gained since the run was first seen."""
    delays = materialize(delays, "service-day-delays")
    return _join_run_baseline(delays, _aggregate_runs(delays))


def compute_relative_service_day_delays(
    pings: DataFrame, timetable: DataFrame
) -> DataFrame:
    """Return the rows of ``match_service_days`` with the column added by ``add_run_relative_delay``.

    Duplicates do not affect a run's baseline, so deduplication happens last and reuses the shuffle that joins pings to
    their run. That keeps each run in one task, so a feed with a very long run takes an extra shuffle to avoid skew.
    """
    delays = TripVisitIndex.of(timetable).match_and_store(pings)
    runs = _aggregate_runs(delays)
    relative_delays = _join_run_baseline(delays, runs)
    return (
        relative_delays
        if runs.filter(col("run_pings") > _MAX_RUN_PINGS).isEmpty()
        else unpartitioned(relative_delays)
    ).distinct()


def _compute_delays(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    visit = coalesce("at_stop", "visit")
    return df.filter(visit.isNotNull()).select(
        *keys,
        *_PASSTHROUGH_COLUMNS,
        *(
            visit[name].alias(name)
            for name in ("line_no", "stop_id", "stop_sequence", "arrival_time_seconds")
        ),
        when(col("at_stop").isNull(), "sequence")
        .otherwise("trip_stop")
        .alias("match_method"),
        (col("observed_seconds") - visit["arrival_time_seconds"]).alias(
            "delay_seconds"
        ),
    )


def _aggregate_runs(delays: DataFrame) -> DataFrame:
    initial_delay = F.min("observed_seconds") - F.min("arrival_time_seconds")
    runs = delays.groupBy(*RUN_KEYS).agg(
        initial_delay.alias("initial_delay"), count("*").alias("run_pings")
    )
    return materialize(runs, "runs")


def _join_run_baseline(delays: DataFrame, runs: DataFrame) -> DataFrame:
    relative_delay = col("delay_seconds") - col("initial_delay")
    return join_lookup(delays, runs, RUN_KEYS).select(
        *delays.columns, relative_delay.alias("relative_delay_seconds")
    )
