"""Stateless streaming jobs that match and score each ping independently, so late pings are never dropped.

Each batch is joined only to the subset of the timetable that its pings can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stopclock.models.forest import PREDICTION_COL, Forest, get_current_version_path
from stopclock.operators.arrivals import project_arrivals
from stopclock.operators.encoding import ROW_KEYS
from stopclock.operators.features import GroupStats, add_all_features
from stopclock.operators.matching import (
    DEFAULT_RULES,
    TIME_ONLY_RULES,
    MatchRules,
    Schedule,
)
from stopclock.plans.inputs import MODEL_INPUTS
from stopclock.streaming.sinks import append_each_batch


def match_pings(
    pings: DataFrame,
    timetable: DataFrame,
    output_dir: str,
    rules: MatchRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Match a stream of clean pings to a static timetable and append the results to ``matched``."""
    schedule = Schedule.of(timetable, rules).stored()

    def match_batch(batch_df: DataFrame) -> DataFrame:
        return schedule.around(batch_df).match_and_store(batch_df, read_once=True)

    return append_each_batch(pings, output_dir, "matched", match_batch)


def score_pings(
    pings: DataFrame, timetable: DataFrame, output_dir: str, model_dir: str
) -> DataStreamWriter:
    """Score a stream of clean pings with a saved model and append their expected arrivals to ``scored``.

    Frequencies and trip start times are loaded with the model, so predictions do not depend on batch boundaries.
    """
    spark = pings.sparkSession
    version_path = get_current_version_path(spark, model_dir)
    forest = Forest.read(spark, version_path)
    group_stats = GroupStats.load(spark, version_path)
    schedule = Schedule.of(timetable, TIME_ONLY_RULES).stored()

    def score_batch(batch_df: DataFrame) -> DataFrame:
        matched_df = schedule.around(batch_df).match_and_store(
            batch_df, "stop_id", *MODEL_INPUTS, *forest.features
        )
        features_df = add_all_features(matched_df, group_stats)
        return project_arrivals(forest.score(features_df)).select(
            *ROW_KEYS,
            "trip_id",
            "route_id",
            "stop_id",
            "datetime",
            PREDICTION_COL,
            "scheduled_arrival",
            "expected_arrival",
        )

    return append_each_batch(pings, output_dir, "scored", score_batch)
