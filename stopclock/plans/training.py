"""Jobs that build the training table, and train and evaluate the delay model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, hour, lit

from stopclock.frames import fill_cores
from stopclock.models import evaluation
from stopclock.models.forest import (
    DEFAULT_FOREST,
    PREDICTION_COL,
    TrainingSet,
    Forest,
    ForestSettings,
    get_current_version_path,
)
from stopclock.operators import encoding, ping_quality
from stopclock.operators.cleaning import NUMBER_PARSERS, clean_pings
from stopclock.operators.distributions import build_minutes_histogram
from stopclock.operators.encoding import (
    LABEL,
    LEAK_FREE_FEATURES,
    MODEL_FEATURES,
    ROW_KEYS,
    TEST_FRACTION,
    assign_split,
)
from stopclock.operators.features import GroupStats, add_all_features
from stopclock.operators.matching import TIME_ONLY_RULES, Schedule
from stopclock.operators.profiling import match_rate_aggregates
from stopclock.plans.features import feature_table_build
from stopclock.plans.inputs import (
    MODEL_INPUTS,
    DEFAULT_CUTOFF_DATE,
    load_model_features,
    load_model_inputs,
    load_prepared_timetable,
    load_relative_delays,
)
from stopclock.sources.feed import Feed, FeedLike
from stopclock.sources.training_tables import (
    FEATURE_LIST_FILE,
    TRAINING_FILE,
    TrainingTable,
)
from stopclock.storage.files import read_json, write_json
from stopclock.storage.tables import materialize, new_scratch_path, scratch_scope
from stopclock.storage.versions import new_version

_METRICS_SCHEMA = """train_rows bigint, test_rows bigint, feature_count int, mae double, mse double, rmse double,
    baseline_mae double, baseline_rmse double"""
_PROMOTION_SCHEMA = """role string, train_rows bigint, test_rows bigint, baseline_mae double, mae double,
    is_serving boolean, served_mae double"""

_log = logging.getLogger(__name__)


def save_training_table(features: DataFrame, folder: str) -> tuple[TrainingTable, dict]:
    """Encode a stored feature table and save it as CSV with its feature list and a ``training_report.json``.

    The report, which is also returned, has the row count, the match rate and the NaN and infinite cells.
    Its figures are gathered while the CSV is written, so the features are read once.
    """
    feature_cols = encoding.select_features(features)
    match_obs = Observation()
    non_finite_obs = Observation()
    rows = encoding.build_training_rows(
        features.observe(match_obs, *match_rate_aggregates()), feature_cols
    )
    TrainingTable(
        rows.observe(non_finite_obs, *encoding.non_finite_aggregates(feature_cols)),
        feature_cols,
    ).save(folder)
    report = non_finite_obs.get | match_obs.get
    write_json(features.sparkSession, f"{folder}/training_report.json", report)
    _log.info("Training table saved in %s: %s", folder, report)
    return (
        TrainingTable(
            encoding.build_training_rows(features, feature_cols), feature_cols
        ),
        report,
    )


def train_from_saved_table(
    spark: SparkSession,
    training_dir: str,
    model_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
    test_share: float = TEST_FRACTION,
) -> dict:
    """Fit a forest on a saved training table, evaluate it on the test set, save it, and return its metrics.

    The CSV is parsed once for both splits. Without training rows, the error metrics are ``None`` and nothing is saved.
    """
    table = TrainingTable.load(spark, training_dir)
    rows = table.rows.dropna(subset=table.label)
    is_test = assign_split(table.split_key, test_share) == "test"
    with scratch_scope():
        training_set, test_df = TrainingSet.holding_out(
            rows, is_test, table.features, table.label
        )
        forest = Forest.grow(training_set, settings) if training_set.size else None
        metrics = {
            "train_rows": training_set.size,
            "feature_count": len(table.features),
        }
        metrics |= evaluation.evaluate_forest(forest, test_df, table.label)
    if forest:
        forest.save(spark, model_dir, metrics)
    return metrics


def score_saved_table(
    spark: SparkSession, table_dir: str, model_dir: str, file_name: str = TRAINING_FILE
) -> DataFrame:
    """Add ``predicted_travel_time``, a delay in minutes, to an encoded CSV table with or without a feature list."""
    table = TrainingTable.load(spark, table_dir, file_name)
    saved_features = read_json(
        spark, f"{get_current_version_path(spark, model_dir)}/{FEATURE_LIST_FILE}"
    )
    return Forest.load(spark, model_dir, saved_features or table.features).score(
        table.rows, "predicted_travel_time"
    )


def fit_delay_forest(rows: DataFrame) -> Forest:
    """Fit the same forest as ``delay_model_train`` directly from feature or training rows."""
    return Forest.fit(rows.filter(~_is_test_ping()), MODEL_FEATURES)


def training_table_build(
    spark: SparkSession, feed: FeedLike, output_dir: str | None = None
) -> DataFrame:
    """Build the encoded, labelled training table.

    Saves ``training_data.csv``, ``feature_columns.json``, ``training_report.json`` and ``all_features``.
    """
    output_dir = output_dir or new_scratch_path(spark, "training")
    table, _ = save_training_table(
        feature_table_build(spark, feed, output_dir), output_dir
    )
    return table.rows


def delay_model_train(
    spark: SparkSession,
    feed: FeedLike,
    training_dir: str | None = None,
    model_dir: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Train the delay forest, save it with its feature list and metrics, and return its test set metrics.

    The training table is read from ``training_dir`` if given, and otherwise built from the feed first.
    """
    if training_dir is None:
        training_dir = new_scratch_path(spark, "training")
        TrainingTable(
            encoding.build_training_rows(load_model_features(spark, feed)),
            MODEL_FEATURES,
        ).save(training_dir)
    metrics = train_from_saved_table(
        spark,
        training_dir,
        model_dir or new_scratch_path(spark, "model"),
        settings,
        test_share,
    )
    return spark.createDataFrame([metrics], _METRICS_SCHEMA)


def delay_model_publish(
    spark: SparkSession, feed: FeedLike, model_dir: str | None = None
) -> DataFrame:
    """Fit the delay forest and save it with the frequencies and trip start times needed to score a stream.

    Returns the forest's feature importances.
    """
    matched = load_model_inputs(spark, feed)
    model_dir = model_dir or new_scratch_path(spark, "model")
    group_stats = GroupStats.of(matched)
    forest = fit_delay_forest(add_all_features(matched, group_stats))
    with new_version(spark, model_dir) as version_path:
        forest.write(spark, version_path)
        group_stats.save(version_path)
    return evaluation.rank_features(spark, forest.importances())


def training_audit(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Report, per column, the missing, NaN and infinite inputs masked by zero imputation in the training table."""
    feed = Feed.of(feed)
    pings = clean_pings(
        ping_quality.classify_raw_numbers(fill_cores(feed.raw_pings(spark))),
        feed.timezone,
    )
    reading_cols = (f"{name}_reading" for name in NUMBER_PARSERS)
    matched = Schedule.of(
        load_prepared_timetable(spark, feed), TIME_ONLY_RULES
    ).match_and_store(pings, *MODEL_INPUTS, *reading_cols)
    return ping_quality.audit_missing_values(
        encoding.filter_labelled(add_all_features(matched)), [*MODEL_FEATURES, LABEL]
    )


def train_test_split(
    spark: SparkSession, feed: FeedLike, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Deterministically assign each labelled row to the train or test set, once by ping and once by trip."""
    return encoding.filter_labelled(
        load_relative_delays(spark, feed, *ROW_KEYS)
    ).select(
        *ROW_KEYS,
        "trip_id",
        LABEL,
        assign_split(col("id"), test_share).alias("split"),
        assign_split(col("trip_id"), test_share).alias("trip_split"),
    )


def saved_model_scoring(
    spark: SparkSession,
    feed: FeedLike,
    training_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit, save and reload the delay forest, and score the training table with both models to show that they agree.

    The encoded table is read from ``training_dir`` if given, and otherwise built from the feed.
    """
    if training_dir:
        table = TrainingTable.load(spark, training_dir)
    else:
        table = TrainingTable(_load_training_rows(spark, feed), MODEL_FEATURES)
    model_dir = model_dir or new_scratch_path(spark, "model")
    forest = Forest.fit(
        table.rows.filter(assign_split(table.split_key) == "train"),
        table.features,
        table.label,
    )
    forest.save(spark, model_dir)
    scored = Forest.load(spark, model_dir).score(table.rows, "predicted_travel_time")
    scored = forest.score(scored, "prediction_before_save")
    key_cols = (name for name in ROW_KEYS if name in scored.columns)
    return scored.select(
        *key_cols, table.label, "predicted_travel_time", "prediction_before_save"
    )


def feature_importance(
    spark: SparkSession, feed: FeedLike, model_dir: str | None = None
) -> DataFrame:
    """Rank the delay forest's features by importance. Without ``model_dir``, the forest is fitted first."""
    forest = (
        Forest.load(spark, model_dir)
        if model_dir
        else _fit_if_possible(load_model_features(spark, feed))
    )
    return evaluation.rank_features(
        spark, forest.importances() if forest else dict.fromkeys(MODEL_FEATURES, 0.0)
    )


def holdout_residuals(
    spark: SparkSession, feed: FeedLike, model_dir: str | None = None
) -> DataFrame:
    """Compare actual and predicted delay for each test row. Without ``model_dir``, the forest is fitted first."""
    return evaluation.add_residual_summary(
        _compute_test_residuals(spark, feed, model_dir)
    )


def residual_histogram(
    spark: SparkSession, feed: FeedLike, model_dir: str | None = None
) -> DataFrame:
    """Build a histogram of the test set residuals. Without ``model_dir``, the forest is fitted first."""
    histogram = build_minutes_histogram(
        _compute_test_residuals(spark, feed, model_dir), "residual_minutes"
    )
    return histogram.withColumnRenamed("total_rows", "test_rows")


def historical_baseline(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Compute the test set error of a historical-mean delay baseline, which a trained model should beat."""
    rows = encoding.filter_labelled(
        load_relative_delays(spark, feed, "id", "route_id", "stop_id", "datetime")
    )
    return evaluation.historical_mean_errors(
        rows.withColumn("hour", hour("datetime")), _is_test_ping()
    )


def delay_model_trip_holdout(
    spark: SparkSession, feed: FeedLike, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Evaluate the delay forest without data leakage: exclude label-derived features and hold out whole trips."""
    rows = _load_training_rows(spark, feed)
    is_test = assign_split(col("trip_id")) == "test"
    forest = evaluation.fit_if_possible(
        rows.filter(~is_test), LEAK_FREE_FEATURES, LABEL, settings
    )
    scored = evaluation.score_with_baseline(
        forest, rows.filter(is_test & lit(forest is not None))
    )
    return scored.select(
        *ROW_KEYS, "trip_id", LABEL, "baseline_minutes", PREDICTION_COL
    )


def delay_model_promotion(
    spark: SparkSession,
    feed: FeedLike,
    model_dir: str | None = None,
    first_day: date = DEFAULT_CUTOFF_DATE,
    settings: ForestSettings = DEFAULT_FOREST,
    test_share: float = TEST_FRACTION,
    features: Sequence[str] = LEAK_FREE_FEATURES,
) -> DataFrame:
    """Serve a forest fitted on the days before ``first_day``, then promote one fitted on all days if its MAE is lower.

    Both models are evaluated on the same held-out trips. The result is empty if either has no training rows or
    no test rows.
    """
    model_dir = model_dir or new_scratch_path(spark, "model")
    is_test = assign_split(col("trip_id"), test_share) == "test"
    rows = materialize(
        encoding.build_training_rows(
            load_model_features(spark, feed), features, ("trip_id", "datetime")
        ),
        "rows",
    )
    train_df = rows.filter(~is_test)
    test_df = rows.filter(is_test)
    history_df = train_df.filter(col("datetime").cast("date") < first_day)
    if history_df.isEmpty() or test_df.isEmpty():
        return spark.createDataFrame([], _PROMOTION_SCHEMA)

    def compute_metrics(forest: Forest) -> dict:
        return {
            "train_rows": forest.labels.count,
            **evaluation.evaluate_forest(forest, test_df),
        }

    current = Forest.fit(history_df, features, LABEL, settings)
    current.save(spark, model_dir, compute_metrics(current))
    candidate = Forest.fit(train_df, features, LABEL, settings)
    metrics_by_role = {
        "current": compute_metrics(Forest.load(spark, model_dir)),
        "candidate": compute_metrics(candidate),
    }
    best_role = (
        "candidate"
        if metrics_by_role["candidate"]["mae"] < metrics_by_role["current"]["mae"]
        else "current"
    )
    if best_role == "candidate":
        candidate.save(spark, model_dir, metrics_by_role[best_role])
    served_metrics = {
        "served_mae": compute_metrics(Forest.load(spark, model_dir))["mae"]
    }
    results = [
        {"role": role, "is_serving": role == best_role, **metrics, **served_metrics}
        for role, metrics in metrics_by_role.items()
    ]
    return spark.createDataFrame(results, _PROMOTION_SCHEMA)


def delay_model_tuning(spark: SparkSession, feed: FeedLike) -> DataFrame:
    """Tune the delay forest's depth with cross-validation grouped by trip."""
    return evaluation.cross_validate_depth(
        materialize(_load_training_rows(spark, feed), "training"), LEAK_FREE_FEATURES
    )


def _is_test_ping() -> Column:
    return assign_split(col("id")) == "test"


def _fit_if_possible(rows: DataFrame) -> Forest | None:
    return evaluation.fit_if_possible(rows.filter(~_is_test_ping()), MODEL_FEATURES)


def _load_training_rows(spark: SparkSession, feed: FeedLike) -> DataFrame:
    return encoding.build_training_rows(
        load_model_features(spark, feed), keys=(*ROW_KEYS, "trip_id")
    )


def _compute_test_residuals(
    spark: SparkSession, feed: FeedLike, model_dir: str | None
) -> DataFrame:
    rows = encoding.filter_labelled(load_model_features(spark, feed))
    forest = Forest.load(spark, model_dir) if model_dir else _fit_if_possible(rows)
    return evaluation.compute_residuals(forest, rows.filter(_is_test_ping()))
