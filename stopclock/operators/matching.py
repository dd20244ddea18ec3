"""Match pings to the timetable: by trip and stop, then by stop sequence, then by nearest time.

Every stage is a left join to a table derived only from the timetable, so pings are read once, none are
dropped, and each ping is matched independently of the others.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    min_by,
    when,
)

from stopclock.frames import (
    keys_fit_broadcast,
    prefilter_by_keys,
    join_lookup,
    filter_by_keys,
)
from stopclock.functions.measures import all_not_null, null_as_false
from stopclock.operators.nearest import (
    SLOT_SECONDS,
    TripSpanIndex,
    add_nearest_visit,
    build_stop_slots,
)
from stopclock.storage.tables import (
    DENSE_CODEC,
    materialize,
    materialize_all,
    materialize_parts,
)

VISIT_KEYS = ("trip_id", "stop_id")
SCHEDULED_TIME_COLUMNS = (
    "arrival_time",
    "departure_time",
    "arrival_time_seconds",
    "departure_time_seconds",
)

_REMATCH_INPUTS = (
    *VISIT_KEYS,
    *SCHEDULED_TIME_COLUMNS,
    "stop_sequence",
    "actual_time_seconds",
    "current_stop_sequence",
    "match_method",
)
_NEAREST_TIME_INPUTS = ("stop_id", "arrival_time_seconds", "actual_time_seconds")
_SEQUENCE_INPUTS = ("trip_id", "current_stop_sequence", "match_method")


@dataclass(frozen=True)
class MatchRules:
    """Configuration for matching pings to the timetable.

    Attributes:
        suspect_after_seconds: A ping further than this from its scheduled arrival is considered suspect.
        search_within_seconds: A suspect ping can be rematched to any visit to its stop that is nearer than this.
        by_sequence: How to use the visit found by an unmatched ping's stop sequence: ``report`` it in
            the ``_seq`` columns, also ``fill`` the missing times from it, or ``ignore`` it.
        one_match_per_ping: If a trip visits a stop twice, match only the nearer visit instead of both.
    """

    suspect_after_seconds: int = 3600
    search_within_seconds: int = 7200
    by_sequence: Literal["report", "fill", "ignore"] = "report"
    one_match_per_ping: bool = False


DEFAULT_RULES = MatchRules()
# Produces the same times as the default rules, for jobs that do not need the ``_seq`` columns.
TIME_ONLY_RULES = MatchRules(by_sequence="ignore")


@dataclass(frozen=True)
class Schedule:
    """Lookup tables for the three matching stages. A subset from ``around`` keeps the full schedule in ``whole``."""

    rules: MatchRules
    visits: DataFrame
    by_time: DataFrame
    by_sequence: DataFrame | None = None
    whole: Schedule | None = None

    @classmethod
    def of(cls, timetable: DataFrame, rules: MatchRules = DEFAULT_RULES) -> Schedule:
        """Build the lookup tables lazily from a prepared timetable."""
        visit_cols = [
            "line_no",
            "trip_id",
            "stop_sequence",
            "arrival_time",
            "departure_time",
            "departure_time_seconds",
        ]
        by_time = build_stop_slots(timetable, visit_cols, rules.search_within_seconds)
        by_sequence = (
            None
            if rules.by_sequence == "ignore"
            else deduplicate_by_sequence(timetable)
        )
        return cls(rules, timetable, by_time, by_sequence)

    def stored(self) -> Schedule:
        """Materialize the full schedule for reuse across batches, reading and parsing the source only once."""
        parsed = Schedule.of(
            materialize((self.whole or self).visits, "schedule"), self.rules
        )
        lookup_dfs = [
            df for df in (parsed.by_time, parsed.by_sequence) if df is not None
        ]
        return Schedule(
            self.rules, parsed.visits, *materialize_all(lookup_dfs, "schedule")
        )

    def around(self, pings: DataFrame) -> Schedule:
        """Filter the schedule to the rows a materialized batch can match, so that only those are shuffled.

        The schedule is returned unchanged if the batch's keys are too large to broadcast.
        """
        return self._part_for(pings) if keys_fit_broadcast(pings, *VISIT_KEYS) else self

    def match(self, pings: DataFrame) -> DataFrame:
        """Return every ping with its timetable columns, the ``_seq`` fallback columns and ``match_method``.

        ``match_method`` is ``trip_stop``, ``nearest_time`` if the times were taken from a nearer
        visit, or ``none`` if there is no ``arrival_time``. Supports both batch and streaming DataFrames.
        """
        return self._rematch(self._pair(pings), pings.columns)

    def match_and_store(
        self,
        pings: DataFrame,
        *columns: str,
        lean: bool = False,
        read_once: bool = False,
    ) -> DataFrame:
        """Materialize the result of ``match`` for a batch, keeping only ``columns`` if any are given.

        Only suspect rows are rematched by time, and only unmatched rows use the sequence fallback. The two sets
        are disjoint, so each needs one extra join, and all other rows are shuffled at most once. With ``lean``, a
        column that was not requested is shuffled and written only if one of these joins needs it.

        Full-width rows are expensive to read, so they are stored by category and each join scans only its own.
        With ``read_once``, for callers that only save the result, the output of these joins is not materialized.
        """

        def prune_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
            return (
                df.drop(*set(df.columns) - {*columns, *extra_cols}) if columns else df
            )

        required_cols = _NEAREST_TIME_INPUTS + (
            () if self.by_sequence is None else _SEQUENCE_INPUTS
        )
        keep_cols = required_cols if lean else _REMATCH_INPUTS
        paired_df, filters, metrics = (
            prune_columns(self._pair(pings), *keep_cols),
            self._kinds(pings.columns),
            Observation(),
        )
        if "lost" in filters:
            paired_df = paired_df.observe(
                metrics, count_if(filters["lost"]).alias("lost")
            )
        if columns:
            paired_df = materialize(paired_df, "paired", codec=DENSE_CODEC)
            splits = {
                category: paired_df.filter(condition)
                for category, condition in filters.items()
            }
        else:
            splits = materialize_parts(paired_df, "paired", filters, codec=DENSE_CODEC)

        def get_schedule(category: str) -> Schedule:
            """Narrow the schedule to a separately stored category, which avoids rescanning the whole batch."""
            return (
                self._part_for(splits[category]) if self.whole and not columns else self
            )

        unchanged_df = splits["settled"]
        rematched_dfs = []
        if "suspect" in splits:
            rematched_dfs.append(
                get_schedule("suspect")._borrow_nearer_times(splits["suspect"])
            )
        if "lost" in splits:
            join_keys = {
                "trip_id": col("trip_id"),
                "stop_sequence": col("current_stop_sequence"),
            }
            lookup_df = prefilter_by_keys(
                get_schedule("lost").by_sequence,
                splits["lost"],
                metrics.get["lost"],
                **join_keys,
            )
            rematched_dfs.append(
                replace(self, by_sequence=lookup_df)._add_sequence_fallback(
                    splits["lost"]
                )
            )
        if not rematched_dfs:
            return prune_columns(unchanged_df)
        rematched_df = prune_columns(reduce(_union_by_name, rematched_dfs))
        if not read_once:
            rematched_df = materialize(rematched_df, "rematched", codec=DENSE_CODEC)
        return _union_by_name(prune_columns(unchanged_df), rematched_df)

    def review_suspects(self, pings: DataFrame) -> DataFrame:
        """Return each suspect ping-visit pair with its candidate visit and whether it would be rematched."""
        suspect_df = pair_with_visits(pings, self.visits).filter(self._is_suspect())
        return add_nearest_visit(
            suspect_df, self.by_time, col("actual_time_seconds")
        ).select(
            "id",
            "line_no",
            *VISIT_KEYS,
            "actual_time_seconds",
            _abs_time_diff("arrival_time_seconds").alias("gap_seconds"),
            col("visit.line_no").alias("candidate_line_no"),
            col("visit.trip_id").alias("candidate_trip_id"),
            col("visit.arrival_time_seconds").alias("candidate_arrival_seconds"),
            _abs_time_diff("visit.arrival_time_seconds").alias("candidate_gap_seconds"),
            _candidate_is_nearer().alias("rematched"),
        )

    def _part_for(self, pings: DataFrame) -> Schedule:
        """Filter the full schedule to the rows the pings can match. Their keys must be small enough to broadcast."""
        full_schedule = self.whole or self
        trip_id = col("trip_id")
        slot = floor(col("actual_time_seconds") / SLOT_SECONDS)
        return Schedule(
            self.rules,
            filter_by_keys(full_schedule.visits, pings, trip_id=trip_id),
            filter_by_keys(
                full_schedule.by_time, pings, slot_stop_id=col("stop_id"), slot=slot
            ),
            (
                None
                if full_schedule.by_sequence is None
                else filter_by_keys(full_schedule.by_sequence, pings, trip_id=trip_id)
            ),
            full_schedule,
        )

    def _pair(self, pings: DataFrame) -> DataFrame:
        join_fn = (
            _join_nearest_visit if self.rules.one_match_per_ping else pair_with_visits
        )
        match_method = when(col("arrival_time").isNull(), "none").otherwise("trip_stop")
        return join_fn(pings, self.visits).withColumn("match_method", match_method)

    def _kinds(self, ping_columns: Sequence[str]) -> dict[str, Column]:
        """Return a filter per category: ``suspect`` (time rematch), ``lost`` (sequence fallback), ``settled`` (neither)."""
        filters = {}
        if "actual_time_seconds" in ping_columns:
            filters["suspect"] = null_as_false(self._is_suspect())
        if self.by_sequence is not None and "current_stop_sequence" in ping_columns:
            filters["lost"] = (col("match_method") == "none") & all_not_null(
                ["trip_id", "current_stop_sequence"]
            )
        return filters | {
            "settled": reduce(
                lambda acc, condition: acc & ~condition, filters.values(), lit(True)
            )
        }

    def _rematch(self, matched_df: DataFrame, ping_columns: Sequence[str]) -> DataFrame:
        if "actual_time_seconds" in ping_columns:
            matched_df = self._borrow_nearer_times(matched_df)
        if self.by_sequence is not None and "current_stop_sequence" in ping_columns:
            matched_df = self._add_sequence_fallback(matched_df)
        return matched_df

    def _is_suspect(self) -> Column:
        return _abs_time_diff("arrival_time_seconds") > self.rules.suspect_after_seconds

    def _borrow_nearer_times(self, matched_df: DataFrame) -> DataFrame:
        replacements = {
            name: col("visit")[name]
            for name in (*SCHEDULED_TIME_COLUMNS, "stop_sequence")
        }
        replacements["match_method"] = lit("nearest_time")
        candidates_df = add_nearest_visit(
            matched_df, self.by_time, col("actual_time_seconds"), self._is_suspect()
        )
        return _replace_where(candidates_df, _candidate_is_nearer(), replacements).drop(
            "visit"
        )

    def _add_sequence_fallback(self, matched_df: DataFrame) -> DataFrame:
        fallback_cols = ("trip_id", "stop_sequence", "stop_id", *SCHEDULED_TIME_COLUMNS)
        fallback_df = self.by_sequence.select(
            *(col(name).alias(f"{name}_seq") for name in fallback_cols)
        )
        sequence_key = when(col("match_method") == "none", col("current_stop_sequence"))
        join_condition = (col("trip_id") == col("trip_id_seq")) & (
            sequence_key == col("stop_sequence_seq")
        )
        matched_df = join_lookup(matched_df, fallback_df, join_condition)
        if self.rules.by_sequence == "fill":
            replacements = {
                name: col(f"{name}_seq")
                for name in (*SCHEDULED_TIME_COLUMNS, "stop_sequence")
            }
            replacements["match_method"] = lit("sequence")
            matched_df = _replace_where(
                matched_df, col("arrival_time_seq").isNotNull(), replacements
            )
        return matched_df.drop("trip_id_seq", "stop_sequence_seq")


def match_schedule(
    pings: DataFrame, timetable: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Match clean pings to a prepared timetable; see ``Schedule.match``."""
    return Schedule.of(timetable, rules).match(pings)


def pair_with_visits(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Left join pings to the timetable on trip and stop, returning one row per ping and matching visit.

    Unmatched pings get null timetable columns. Conflicting timetable column names get the suffix ``_scheduled``.
    """
    return pings.join(
        _rename_conflicting_columns(timetable, pings), list(VISIT_KEYS), "left"
    )


def deduplicate_by_sequence(timetable: DataFrame) -> DataFrame:
    """Return one row per trip and stop sequence, taking each column's first non-null value in file order."""
    keys = ["trip_id", "stop_sequence"]
    first_non_null_aggs = [
        min_by(name, when(col(name).isNotNull(), col("line_no"))).alias(name)
        for name in timetable.columns
        if name not in (*keys, "line_no")
    ]
    return (
        timetable.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(count("*").alias("line_count"), *first_non_null_aggs)
    )


def summarize_key_overlap(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Return one row counting the distinct trips and stops in each input and in both, with a ``warning`` flag."""

    def unpivot_keys(df: DataFrame, is_ping: bool) -> DataFrame:
        return df.unpivot([], list(VISIT_KEYS), "kind", "value").withColumn(
            "is_ping", lit(is_ping)
        )

    key_presence_df = (
        unpivot_keys(pings, True)
        .union(unpivot_keys(timetable, False))
        .filter(col("value").isNotNull())
        .groupBy("kind", "value")
        .agg(
            bool_or("is_ping").alias("in_pings"),
            bool_or(~col("is_ping")).alias("in_timetable"),
        )
    )
    count_aggs = []
    for entity in ("trip", "stop"):
        is_entity_key = col("kind") == f"{entity}_id"
        count_aggs += [
            count_if(is_entity_key & col("in_pings")).alias(f"ping_{entity}s"),
            count_if(is_entity_key & col("in_timetable")).alias(f"timetable_{entity}s"),
            count_if(is_entity_key & col("in_pings") & col("in_timetable")).alias(
                f"{entity}_overlap"
            ),
        ]
    return key_presence_df.agg(*count_aggs).withColumn(
        "warning", least("trip_overlap", "stop_overlap") == 0
    )


def warn_if_unrelated(pings: DataFrame, timetable: DataFrame) -> None:
    """Warn if the pings and timetable share no trips or no stops, in which case nothing can match."""
    overlap = summarize_key_overlap(pings, timetable).first()
    if overlap.warning:
        warnings.warn(
            f"The timetable knows {overlap.trip_overlap} of the pings' {overlap.ping_trips} trips and "
            f"{overlap.stop_overlap} of their {overlap.ping_stops} stops. Is it from another network or season?",
            stacklevel=2,
        )


def _join_nearest_visit(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    timetable = _rename_conflicting_columns(timetable, pings)
    visit_cols = [
        name
        for name in timetable.columns
        if name not in (*VISIT_KEYS, "arrival_time_seconds")
    ]
    # Pings with a null time match the earliest visit.
    seconds = coalesce("actual_time_seconds", lit(0))
    paired_df = TripSpanIndex.of(timetable, "stop_id", visit_cols).add_visit(
        pings, col("trip_id"), col("stop_id"), seconds
    )
    return paired_df.select(*pings.columns, "visit.*")


def _rename_conflicting_columns(timetable: DataFrame, pings: DataFrame) -> DataFrame:
    conflicting_cols = set(timetable.columns) & set(pings.columns) - set(VISIT_KEYS)
    return timetable.withColumnsRenamed(
        {name: f"{name}_scheduled" for name in conflicting_cols}
    )


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)


def _abs_time_diff(scheduled_seconds_col: str) -> Column:
    return F.abs(col("actual_time_seconds") - col(scheduled_seconds_col))


def _candidate_is_nearer() -> Column:
    return null_as_false(
        _abs_time_diff("visit.arrival_time_seconds")
        < _abs_time_diff("arrival_time_seconds")
    )


def _replace_where(
    df: DataFrame, condition: Column, replacements: dict[str, Column]
) -> DataFrame:
    existing_cols = [name for name in replacements if name in df.columns]
    return df.withColumns(
        {
            name: when(condition, replacements[name]).otherwise(col(name))
            for name in existing_cols
        }
    )
