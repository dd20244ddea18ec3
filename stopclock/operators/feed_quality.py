"""Data quality rules for a static GTFS feed: primary keys, foreign keys and stop times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, to_json

from stopclock.frames import join_lookup, add_membership_flag
from stopclock.functions.measures import all_not_null, true_condition_names
from stopclock.operators.cleaning import has_unreadable_time, prepare_timetable
from stopclock.operators.ordered import add_preceding_max

_VISIT_KEY = ("trip_id", "stop_sequence")
_PRIMARY_KEYS = {
    "stops": ("stop_id",),
    "routes": ("route_id",),
    "trips": ("trip_id",),
    "calendar": ("service_id",),
    "stop_times": _VISIT_KEY,
}
# For each table, the parent table referenced by each of its "<entity>_id" columns.
_FOREIGN_KEYS = {
    "stop_times": {"trip": "trips", "stop": "stops"},
    "trips": {"route": "routes", "service": "calendar"},
}
_TIME_RULES = {"stop_times": ("time", "order")}


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per feed row and violated rule, with ``rule_name`` and the offending ``row`` as JSON.

    Rules are named ``<table>_<check>``. ``key``: the primary key is null or duplicated. ``trip``, ``stop``,
    ``route``, ``service``: the foreign key is null or missing from its parent table. ``time``: a time cannot be
    parsed. ``order``: the arrival precedes an arrival at an earlier stop of the trip.
    """
    return reduce(
        DataFrame.union,
        (_find_table_violations(name, tables) for name in _PRIMARY_KEYS),
    )


def count_violations(
    tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Count the checked rows and violations for every rule, including rules with no violations."""
    checked_counts = (
        tables[name]
        .agg(count("*").alias("checked_rows"))
        .select(explode(lit(_rule_names(name))).alias("rule_name"), "checked_rows")
        for name in _PRIMARY_KEYS
    )
    violation_counts = violations.groupBy("rule_name").agg(
        count("*").alias("violations")
    )
    return (
        reduce(DataFrame.union, checked_counts)
        .join(violation_counts, "rule_name", "left")
        .fillna({"violations": 0})
    )


def _rule_names(table_name: str) -> list[str]:
    return [
        f"{table_name}_{check}"
        for check in (
            "key",
            *_FOREIGN_KEYS.get(table_name, ()),
            *_TIME_RULES.get(table_name, ()),
        )
    ]


def _find_table_violations(
    table_name: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    table = tables[table_name].withColumn("as_written", struct("*"))
    if table_name in _TIME_RULES:
        table = prepare_timetable(table)
    flagged = join_lookup(
        table,
        _find_duplicate_keys(table, _PRIMARY_KEYS[table_name]),
        _PRIMARY_KEYS[table_name],
    )
    checks = {"key": ~all_not_null(_PRIMARY_KEYS[table_name]) | col("is_repeated")}
    for entity, parent_table in _FOREIGN_KEYS.get(table_name, {}).items():
        flagged = add_membership_flag(
            flagged, tables[parent_table], f"{entity}_id", f"has_{entity}"
        )
        checks[entity] = ~col(f"has_{entity}")
    if table_name in _TIME_RULES:
        flagged = join_lookup(flagged, _find_out_of_order_visits(table), _VISIT_KEY)
        checks["time"] = has_unreadable_time()
        checks["order"] = col("arrival_time_seconds") < col("latest_before")
    violated_rules = true_condition_names(
        {f"{table_name}_{check}": condition for check, condition in checks.items()}
    )
    return flagged.select(
        explode(violated_rules).alias("rule_name"), to_json("as_written").alias("row")
    )


def _find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*key_columns)
        .agg((count("*") > 1).alias("is_repeated"))
        .filter("is_repeated")
    )


def _find_out_of_order_visits(timetable: DataFrame) -> DataFrame:
    """Return the visits with an arrival before ``latest_before``, the latest arrival at any earlier stop."""
    visits = (
        timetable.groupBy(*_VISIT_KEY)
        .agg(
            F.min("arrival_time_seconds").alias("earliest"),
            F.max("arrival_time_seconds").alias("latest"),
        )
        .filter(all_not_null([*_VISIT_KEY, "latest"]))
    )
    with_preceding_max = add_preceding_max(
        visits, ["trip_id"], "stop_sequence", col("latest"), "latest_before"
    )
    return with_preceding_max.filter(col("earliest") < col("latest_before")).select(
        *_VISIT_KEY, "latest_before"
    )
