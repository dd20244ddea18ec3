"""Jobs that predict route delays and stop arrival times.

Each job runs on the whole network or on one ``route_id``, with the same per-route results, because routes are
processed independently. Delays are predicted by the model in ``model_dir`` if one exists, and otherwise fall
back to observed delays. The ``*_model`` jobs train a model if ``model_dir`` is omitted, and raise
``FileNotFoundError`` if it contains no model. Their ``features`` argument substitutes for a saved model's feature list.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopclock.frames import join_lookup
from stopclock.models.forest import PREDICTION_COL, Forest, get_current_version_path
from stopclock.operators import route_reports, stop_reports
from stopclock.operators.arrivals import project_arrivals
from stopclock.operators.clipping import clip_route_delays
from stopclock.operators.delays import DELAY_INPUT_COLUMNS, add_relative_delays
from stopclock.operators.encoding import LABEL, ROW_KEYS
from stopclock.operators.features import GroupStats, add_all_features
from stopclock.operators.matching import TIME_ONLY_RULES, Schedule
from stopclock.operators.sketches import estimate_quantiles
from stopclock.plans.inputs import (
    MODEL_INPUTS,
    DEFAULT_AS_OF,
    load_model_inputs,
    load_pings_and_timetable,
)
from stopclock.plans.training import fit_delay_forest
from stopclock.sources.feed import Feed, FeedLike
from stopclock.storage.tables import new_scratch_path

TAIL_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_ARRIVAL_COLUMNS = (PREDICTION_COL, "scheduled_arrival", "expected_arrival")
_DETAIL_COLUMNS = (*ROW_KEYS, "stop_id", "current_status", "arrival_time")
_ROUTE_DETAIL_COLUMNS = ("stop_id", "current_status")
_STOP_DETAIL_COLUMNS = ("stop_id", "arrival_time")

_log = logging.getLogger(__name__)


def predict(matched: DataFrame, forest: Forest | None = None) -> DataFrame:
    """Predict the delay and arrival time of each matched ping with a route. Materialize ``matched`` first for speed."""
    pings_with_route = matched.filter(col("route_id").isNotNull())
    if forest is None:
        _log.info("No trained model; using observed delays.")
        return project_arrivals(
            add_relative_delays(pings_with_route, ["route_id", "trip_id"])
        )
    _log.info("Using the trained model's delays.")
    return project_arrivals(
        forest.score(
            add_all_features(
                pings_with_route, GroupStats.of(pings_with_route, within=["route_id"])
            )
        )
    )


def route_predictions(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each ping's delay and expected arrival. Raises ``ValueError`` if the route has no pings."""
    return _load_predictions(spark, feed, _DETAIL_COLUMNS, route_id, model_dir).select(
        *ROW_KEYS,
        "route_id",
        "trip_id",
        "stop_id",
        "current_status",
        "datetime",
        "hour",
        "arrival_time",
        *_ARRIVAL_COLUMNS,
    )


def route_summary(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Summarize each route: counts, delay statistics, statuses, peak hours, and worst and best stops."""
    return route_reports.summarize_routes(
        _load_predictions(spark, feed, _ROUTE_DETAIL_COLUMNS, route_id, model_dir)
    )


def route_report(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return ``route_summary`` with metrics for the peak hours and worst and best stops, in one matching pass."""
    predictions = _load_predictions(
        spark, feed, _ROUTE_DETAIL_COLUMNS, route_id, model_dir
    )
    return route_reports.summarize_routes(predictions, with_figures=True)


def stop_arrivals(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    stop_id: str | None = None,
    as_of: datetime | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the mean delay, next expected arrivals and scheduled times for each route and stop.

    ``as_of`` is a local wall-clock time and defaults to the current time in the feed's time zone. Raises
    ``ValueError`` if the route or stop has no pings.
    """
    return _build_stop_report(
        _load_predictions(spark, feed, _STOP_DETAIL_COLUMNS, route_id, model_dir),
        feed,
        stop_id,
        as_of,
    )


def study_stop_arrivals(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Run ``stop_arrivals`` for the whole network at ``DEFAULT_AS_OF``, so that the result is reproducible."""
    return stop_arrivals(spark, feed, as_of=DEFAULT_AS_OF)


def route_predictions_model(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    model_dir: str | None = None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Return each ping's observed delay, predicted delay and predicted arrival time."""
    predictions = _predict_with_model(
        spark, feed, [*ROW_KEYS, "stop_id"], route_id, model_dir, features
    )
    return predictions.select(
        *ROW_KEYS,
        "route_id",
        "trip_id",
        "stop_id",
        "datetime",
        LABEL,
        *_ARRIVAL_COLUMNS,
    )


def route_summary_model(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    model_dir: str | None = None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``route_summary`` from predicted delays, which are available for every ping."""
    predictions = _predict_with_model(
        spark, feed, _ROUTE_DETAIL_COLUMNS, route_id, model_dir, features
    )
    return route_reports.summarize_routes(predictions)


def stop_arrivals_model(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    stop_id: str | None = None,
    as_of: datetime | None = DEFAULT_AS_OF,
    model_dir: str | None = None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``stop_arrivals`` from predicted delays."""
    predictions = _predict_with_model(
        spark, feed, _STOP_DETAIL_COLUMNS, route_id, model_dir, features
    )
    return _build_stop_report(predictions, feed, stop_id, as_of)


def request_answers(
    spark: SparkSession, feed: FeedLike, model_dir: str | None = None
) -> DataFrame:
    """Answer a batch of route and stop requests, each with its own as-of time and outcome.

    The ``delay_source`` metadata on the ``outcome`` column records whether ``model`` or ``observed`` delays were used.
    Falling back to observed delays also logs a warning.
    """
    forest = Forest.find(spark, model_dir)
    if forest is None:
        _log.warning("Answering from observed delays, not from a model.")
    predictions = _match_and_predict(spark, feed, ["stop_id"], forest)
    answers = stop_reports.answer_requests(Feed.of(feed).requests(spark), predictions)
    return answers.withMetadata(
        "outcome", {"delay_source": "model" if forest else "observed"}
    )


def soonest_arrivals(
    spark: SparkSession, feed: FeedLike, model_dir: str | None = None
) -> DataFrame:
    """Return the next three expected vehicles for each stop request, with their wait times."""
    predictions = _load_predictions(spark, feed, ["stop_id"], model_dir=model_dir)
    return stop_reports.find_next_arrivals(Feed.of(feed).requests(spark), predictions)


def route_peak_hours(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each route's top three hours of day by mean delay."""
    hourly_stats = route_reports.aggregate_by_facet(
        _load_predictions(spark, feed, [], route_id, model_dir), "hour"
    )
    return route_reports.rank_hours(hourly_stats).select(
        "route_id", "hour_rank", "hour", "known_delays", "avg_delay_minutes"
    )


def route_stop_ranking(
    spark: SparkSession,
    feed: FeedLike,
    route_id: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank each route's stops by mean delay, and flag the five worst and five best."""
    stop_stats = route_reports.aggregate_by_facet(
        _load_predictions(spark, feed, ["stop_id"], route_id, model_dir), "stop_id"
    )
    return route_reports.rank_stops(stop_stats).select(
        "route_id",
        "stop_id",
        "stop_rank",
        "known_delays",
        "avg_delay_minutes",
        "is_worst",
        "is_best",
    )


def clipped_route_delay(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute each route's typical delay, excluding outliers such as day-long delays on trips that cross midnight."""
    return clip_route_delays(_load_predictions(spark, feed, []))


def approx_route_quantiles(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute each route's approximate median and tail delay quantiles using bounded-size sketches."""
    delays = _load_predictions(spark, feed, [])
    quantiles = estimate_quantiles(
        delays, "route_id", [PREDICTION_COL], TAIL_QUANTILES
    ).drop("feature")
    return quantiles.toDF(
        "route_id",
        "known_delays",
        "min_delay_minutes",
        *TAIL_QUANTILES,
        "max_delay_minutes",
    )


def _load_predictions(
    spark: SparkSession,
    feed: FeedLike,
    details: Sequence[str],
    route_id: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    return _match_and_predict(
        spark, feed, details, Forest.find(spark, model_dir), route_id
    )


def _match_and_predict(
    spark: SparkSession,
    feed: FeedLike,
    details: Sequence[str],
    forest: Forest | None,
    route_id: str | None = None,
) -> DataFrame:
    pings, timetable = load_pings_and_timetable(spark, feed)
    if route_id is not None:
        pings = _filter_by_key(pings, "route_id", route_id)
        # Pings only get scheduled times from visits to their own stop, so other stops can be pruned.
        timetable = join_lookup(
            timetable, pings.select("stop_id").distinct(), ["stop_id"], "left_semi"
        )
    required_columns = {"route_id", "datetime", *DELAY_INPUT_COLUMNS, *details}
    if forest:
        required_columns |= {*MODEL_INPUTS, *forest.features}
    return predict(
        Schedule.of(timetable, TIME_ONLY_RULES).match_and_store(
            pings, *required_columns
        ),
        forest,
    )


def _predict_with_model(
    spark: SparkSession,
    feed: FeedLike,
    details: Sequence[str],
    route_id: str | None,
    model_dir: str | None,
    features: Sequence[str] | None,
) -> DataFrame:
    """Predict with the saved model, or train a new one, reusing the same matched pings for training and scoring."""
    if model_dir:
        get_current_version_path(spark, model_dir)
        return _match_and_predict(
            spark, feed, details, Forest.find(spark, model_dir, features), route_id
        )
    matched = load_model_inputs(spark, feed, *details)
    model_dir = new_scratch_path(spark, "model")
    scoring_df = (
        matched if route_id is None else _filter_by_key(matched, "route_id", route_id)
    )
    fit_delay_forest(add_all_features(matched)).save(spark, model_dir)
    return predict(scoring_df, Forest.load(spark, model_dir))


def _build_stop_report(
    predictions: DataFrame, feed: FeedLike, stop_id: str | None, as_of: datetime | None
) -> DataFrame:
    if stop_id is not None:
        # Delays depend on a trip's pings at other stops, so this filter must run after they are computed.
        predictions = _filter_by_key(predictions, "stop_id", str(stop_id))
    as_of = as_of or datetime.now(ZoneInfo(Feed.of(feed).timezone)).replace(tzinfo=None)
    return stop_reports.summarize_stops(predictions, as_of)


def _filter_by_key(rows: DataFrame, key: str, value: str) -> DataFrame:
    filtered_df = rows.filter(col(key) == value)
    if filtered_df.isEmpty():
        raise ValueError(f"No pings with {key} {value!r}")
    return filtered_df
