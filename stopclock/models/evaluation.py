"""Model evaluation: test-set metrics, residuals, cross-validation and baselines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import zip_longest
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from stopclock.frames import join_lookup
from stopclock.functions.draws import uniform_hash
from stopclock.models.forest import (
    DEFAULT_FOREST,
    PREDICTION_COL,
    TrainingSet,
    Forest,
    ForestSettings,
    NoTrainingRowsError,
)
from stopclock.operators.encoding import LABEL, ROW_KEYS
from stopclock.session import run_concurrently
from stopclock.storage.tables import materialize, scratch_scope

TUNED_DEPTHS = (4, 8, 12)
FOLDS = 3
TUNING_FOREST = ForestSettings(trees=10)

_TRIALS_SCHEMA = """max_depth int, fold int, train_rows bigint, test_rows bigint, baseline_mae double, mae double,
    rmse double"""
_BASELINE_LEVELS = {
    "route_stop_hour": ("route_id", "hour", "stop_id"),
    "route_hour": ("route_id", "hour"),
    "route": ("route_id",),
}


def error_metric_columns(residual: Column, prefix: str = "") -> list[Column]:
    """Return aggregate expressions for MAE, MSE and RMSE."""
    mse = avg(residual * residual)
    return [
        avg(F.abs(residual)).alias(f"{prefix}mae"),
        mse.alias(f"{prefix}mse"),
        sqrt(mse).alias(f"{prefix}rmse"),
    ]


def fit_if_possible(
    df: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    settings: ForestSettings = DEFAULT_FOREST,
) -> Forest | None:
    """Fit a forest, or return ``None`` if there are no training rows."""
    try:
        return Forest.fit(df, features, label, settings)
    except NoTrainingRowsError:
        return None


def score_with_baseline(forest: Forest | None, df: DataFrame) -> DataFrame:
    """Add ``baseline_minutes`` (the mean training label) and the prediction. Both are null if ``forest`` is ``None``."""
    if forest is None:
        return df.withColumns(
            dict.fromkeys(
                ("baseline_minutes", PREDICTION_COL), lit(None).cast("double")
            )
        )
    return forest.score(df.withColumn("baseline_minutes", lit(forest.labels.mean)))


def evaluate_forest(
    forest: Forest | None, test_df: DataFrame, label: str = LABEL
) -> dict:
    """Return the test row count and the forest and baseline metrics, which are ``None`` without a forest or test rows."""
    metrics = score_with_baseline(forest, test_df).agg(
        count("*").alias("test_rows"),
        *error_metric_columns(col(label) - col(PREDICTION_COL)),
        *error_metric_columns(col(label) - col("baseline_minutes"), "baseline_"),
    )
    return metrics.first().asDict()


def rank_features(spark: SparkSession, importances: Mapping[str, float]) -> DataFrame:
    """Return one row per feature with its position in the feature list, its importance and its rank."""
    positions = {name: position for position, name in enumerate(importances, 1)}
    ranking = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, positions[name], importances[name], rank)
        for rank, name in enumerate(ranking, 1)
    ]
    return spark.createDataFrame(
        rows, "feature string, feature_no int, importance double, importance_rank int"
    )


def compute_residuals(forest: Forest | None, df: DataFrame) -> DataFrame:
    """Return each labelled row's actual delay, predicted delay and residual, or no rows if ``forest`` is ``None``."""
    return score_with_baseline(forest, df if forest else df.limit(0)).select(
        *ROW_KEYS,
        col(LABEL).alias("actual_minutes"),
        col(PREDICTION_COL).alias("predicted_minutes"),
        (col(LABEL) - col(PREDICTION_COL)).alias("residual_minutes"),
    )


def add_residual_summary(residuals: DataFrame) -> DataFrame:
    """Add the residual mean and population standard deviation, and the label range, as constant columns."""
    residuals = materialize(residuals, "residuals")
    summary = residuals.agg(
        avg("residual_minutes").alias("residual_mean"),
        stddev_pop("residual_minutes").alias("residual_std"),
        F.min("actual_minutes").alias("label_min"),
        F.max("actual_minutes").alias("label_max"),
    ).first()
    return residuals.withColumns(
        {name: lit(value).cast("double") for name, value in summary.asDict().items()}
    )


def cross_validate_depth(
    df: DataFrame,
    features: Sequence[str],
    depths: Sequence[int] = TUNED_DEPTHS,
    num_folds: int = FOLDS,
    settings: ForestSettings = TUNING_FOREST,
) -> DataFrame:
    """Cross-validate tree depth with folds grouped by trip, returning one row per depth and fold.

    ``is_best`` marks the depth with the lowest mean RMSE. ``df`` is scanned many times, so materialize it first.
    Folds are fitted concurrently, because a single small forest leaves cores idle between tree levels.
    """
    spark = df.sparkSession
    fold_col = floor(uniform_hash(col("trip_id")) * num_folds) + 1

    def evaluate_fold(fold: int) -> list[dict]:
        train_df = df.filter(fold_col != fold)
        test_df = df.filter(fold_col == fold)
        with scratch_scope():
            training_set = TrainingSet.of(train_df, features)
            forests = (
                Forest.grow_depths(training_set, settings, depths)
                if training_set.size
                else []
            )
        fold_info = {"fold": fold, "train_rows": train_df.count()}
        return [
            {"max_depth": depth, **fold_info, **evaluate_forest(forest, test_df)}
            for depth, forest in zip_longest(depths, forests)
        ]

    trials = [
        trial
        for fold_trials in run_concurrently(
            spark, evaluate_fold, range(1, num_folds + 1)
        )
        for trial in fold_trials
    ]
    rmse_by_depth: dict[int, list[float]] = {}
    for result in trials:
        if result["rmse"] is not None:
            rmse_by_depth.setdefault(result["max_depth"], []).append(result["rmse"])
    best_depth = min(
        rmse_by_depth,
        key=lambda depth: (fmean(rmse_by_depth[depth]), depth),
        default=None,
    )
    return spark.createDataFrame(trials, _TRIALS_SCHEMA).withColumn(
        "is_best", col("max_depth").eqNullSafe(best_depth)
    )


def historical_mean_errors(df: DataFrame, is_test: Column) -> DataFrame:
    """Return the test metrics of a historical mean baseline, per fallback level and overall (``all``).

    Each prediction is the training mean at the finest grain available: route, stop and hour; route and hour;
    route; then the whole ``network``. ``df`` must have those columns and the label, and is scanned twice.
    """
    finest_keys = _BASELINE_LEVELS["route_stop_hour"]
    cells = (
        df.filter(~is_test)
        .groupBy(*finest_keys)
        .agg(F.sum(LABEL).alias("label_sum"), count("*").alias("labels"))
    )
    cells = materialize(cells, "historical-cells")
    mean = F.sum("label_sum") / F.sum("labels")
    network_mean = lit(cells.agg(mean).first()[0])

    test_df = df.filter(is_test & network_mean.isNotNull())
    for level, keys in _BASELINE_LEVELS.items():
        test_df = join_lookup(
            test_df, cells.groupBy(*keys).agg(mean.alias(level)), keys
        )
    level_used = coalesce(
        *(when(col(level).isNotNull(), level) for level in _BASELINE_LEVELS),
        lit("network"),
    )
    residual = col(LABEL) - coalesce(*_BASELINE_LEVELS, network_mean)
    residuals = test_df.select(
        explode(array(level_used, lit("all"))).alias("level"), residual.alias("miss")
    )
    return residuals.groupBy("level").agg(
        count("*").alias("test_rows"), *error_metric_columns(col("miss"))
    )
