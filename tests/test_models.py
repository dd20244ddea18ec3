import json
import shutil
from datetime import date, timedelta
from pathlib import Path
from statistics import fmean, median, pstdev

import pytest
from pyspark.sql.functions import col

from stopclock.cli import main
from stopclock.models import attribution, evaluation
from stopclock.models import forest as forest_module
from stopclock.models.forest import Forest, ForestSettings, get_current_version_path
from stopclock.operators.encoding import LABEL, LEAK_FREE_FEATURES, MODEL_FEATURES
from stopclock.plans import operations, predictions, training
from stopclock.sources.training_tables import TrainingTable
from tests import feeds
from tests.compare import assert_matches_records, assert_rows_equal, fetch_sql_records

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, max_depth=4)


def mean_absolute_error(rows, label_col, prediction):
    return fmean(
        abs(
            row[label_col]
            - (row[prediction] if isinstance(prediction, str) else prediction)
        )
        for row in rows
    )


def split(feed, split_name, split_col="split"):
    return [
        row
        for row in fetch_sql_records("train_test_split", feed)
        if row[split_col] == split_name
    ]


@pytest.fixture(scope="module")
def folder(spark, small_feed, tmp_path_factory):
    """Return a directory containing a training table and, under ``model``, the default forest trained on it."""
    path = tmp_path_factory.mktemp("training")
    training.training_table_build(spark, small_feed, str(path))
    training.delay_model_train(spark, small_feed, str(path), f"{path}/model").collect()
    return path


@pytest.fixture(scope="module")
def scored(spark, small_feed, folder):
    return predictions.route_predictions_model(
        spark, small_feed, model_dir=f"{folder}/model"
    ).collect()


def test_training_table_and_feature_list_round_trip(spark, small_feed, folder):
    table = TrainingTable.load(spark, str(folder))
    expected = fetch_sql_records("training_table_build", small_feed)
    assert (
        table.features
        == json.loads((folder / "feature_columns.json").read_text())
        == list(MODEL_FEATURES)
    )
    assert table.rows.columns[-1] == table.label == LABEL
    assert_matches_records(table.rows, expected)
    report = json.loads((folder / "training_report.json").read_text())
    assert (
        report["row_count"],
        report["nan_in_features"],
        report["infinite_in_label"],
    ) == (len(expected), 0, 0)
    assert 0 < report["match_percentage"] < 100


@pytest.mark.filterwarnings("ignore:The timetable knows")
def test_training_report_has_zero_counts_for_empty_feed(spark, empty_feed, tmp_path):
    assert training.training_table_build(spark, empty_feed, str(tmp_path)).isEmpty()
    report = json.loads((tmp_path / "training_report.json").read_text())
    assert (report["row_count"], report["merged_rows"], report["nan_in_features"]) == (
        0,
        0,
        0,
    )


def test_training_report_counts_unlabelled_rows_only_in_match_rate(spark, tmp_path):
    rows = [
        (1, 1, "08:00:00", float("inf"), 1.0),
        (2, 2, "08:05:00", 3.0, 2.0),
        (3, None, None, float("inf"), None),
    ]
    schema = (
        f"id bigint, line_no bigint, arrival_time string, speed double, {LABEL} double"
    )
    _, report = training.save_training_table(
        spark.createDataFrame(rows, schema), str(tmp_path)
    )
    assert (
        report["row_count"],
        report["infinite_in_features"],
        report["merged_rows"],
    ) == (2, 1, 3)
    assert report["match_percentage"] == pytest.approx(200 / 3)


def test_forest_halves_mean_baseline_error_on_holdout(spark, small_feed, folder):
    metrics = json.loads(
        Path(
            get_current_version_path(spark, f"{folder}/model"), "model_metrics.json"
        ).read_text()
    )
    train = split(small_feed, "train")
    test = split(small_feed, "test")
    assert (metrics["train_rows"], metrics["test_rows"], metrics["feature_count"]) == (
        len(train),
        len(test),
        37,
    )
    assert metrics["baseline_mae"] == pytest.approx(
        mean_absolute_error(test, LABEL, fmean(row[LABEL] for row in train))
    )
    assert metrics["mae"] <= metrics["baseline_mae"] / 2
    assert metrics["mse"] ** 0.5 == pytest.approx(metrics["rmse"])
    assert metrics["rmse"] <= metrics["baseline_rmse"] / 2


def test_training_is_deterministic_and_save_load_preserves_predictions(
    spark, small_feed, folder
):
    rows = training.saved_model_scoring(spark, small_feed).collect()
    assert all(row.predicted_travel_time == row.prediction_before_save for row in rows)
    csv_scored_df = training.score_saved_table(spark, str(folder), f"{folder}/model")
    assert_rows_equal(
        csv_scored_df.select("id", "line_no", LABEL, "predicted_travel_time"),
        [row[:4] for row in rows],
    )


def test_feature_importances_are_ranked_and_sum_to_one(spark, small_feed, folder):
    rows = (
        training.feature_importance(spark, small_feed, f"{folder}/model")
        .orderBy("importance_rank")
        .collect()
    )
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert {row.feature_no: row.feature for row in rows} == dict(
        enumerate(MODEL_FEATURES, 1)
    )
    assert [row.importance for row in rows if row.feature == "sequence_diff"] == [0]


def test_holdout_residuals_and_histogram(spark, small_feed, folder):
    rows = training.holdout_residuals(spark, small_feed, f"{folder}/model").collect()
    holdout_rows = [
        (row["id"], row["line_no"], row[LABEL]) for row in split(small_feed, "test")
    ]
    assert_rows_equal([row[:3] for row in rows], holdout_rows)
    labels = [row.actual_minutes for row in rows]
    residuals = [row.actual_minutes - row.predicted_minutes for row in rows]
    assert [row.residual_minutes for row in rows] == residuals
    (summary,) = {row[5:] for row in rows}
    assert summary == pytest.approx(
        (fmean(residuals), pstdev(residuals), min(labels), max(labels))
    )

    bins = (
        training.residual_histogram(spark, small_feed, f"{folder}/model")
        .orderBy("bin_no")
        .collect()
    )
    assert (len(bins), bins[0].lower_minutes, bins[-1].upper_minutes) == (
        50,
        min(residuals),
        max(residuals),
    )
    for bin_no, lower, upper, row_count, test_rows in bins:
        assert row_count == sum(
            lower <= residual and (residual < upper or bin_no == 50)
            for residual in residuals
        )
        assert test_rows == len(rows)


def test_every_ping_on_a_route_is_scored(small_feed, scored):
    observed = fetch_sql_records("route_predictions", small_feed)
    assert_rows_equal(
        [(row.id, row.line_no, row[LABEL], row.scheduled_arrival) for row in scored],
        [
            (
                row["id"],
                row["line_no"],
                row["predicted_delay_minutes"],
                row["scheduled_arrival"],
            )
            for row in observed
        ],
    )
    labels = [row[LABEL] for row in split(small_feed, "train")]
    for row in scored:
        assert min(labels) <= row.predicted_delay_minutes <= max(labels)
        if row.scheduled_arrival:
            delay = timedelta(minutes=row.predicted_delay_minutes)
            assert abs(
                row.expected_arrival - row.scheduled_arrival - delay
            ) < timedelta(milliseconds=1)
    labelled_rows = [row for row in scored if row[LABEL] is not None]
    assert (
        mean_absolute_error(labelled_rows, LABEL, "predicted_delay_minutes")
        <= mean_absolute_error(labelled_rows, LABEL, fmean(labels)) / 2
    )


def test_reports_use_predicted_delays(spark, small_feed, folder, scored):
    for route in predictions.route_summary_model(
        spark, small_feed, model_dir=f"{folder}/model"
    ).collect():
        delays = [
            row.predicted_delay_minutes
            for row in scored
            if row.route_id == route.route_id
        ]
        actual = (
            route.total_observations,
            route.avg_delay_minutes,
            route.median_delay_minutes,
            route.max_delay_minutes,
        )
        assert actual == pytest.approx(
            (len(delays), fmean(delays), median(delays), max(delays))
        )
    for stop in predictions.stop_arrivals_model(spark, small_feed).collect():
        pings = [row for row in scored if (row.route_id, row.stop_id) == stop[:2]]
        assert stop.avg_delay_minutes == pytest.approx(
            fmean(row.predicted_delay_minutes for row in pings)
        )
        upcoming = [
            row
            for row in pings
            if row.expected_arrival and row.expected_arrival > stop.as_of
        ]
        upcoming.sort(key=lambda row: (stop.as_of - row.datetime, row.expected_arrival))
        assert stop.next_expected_arrivals == [
            f"{row.expected_arrival:%Y-%m-%d %H:%M:%S}" for row in upcoming[:3]
        ]


@pytest.mark.parametrize(
    "job, delay",
    [
        (predictions.route_predictions_model, "max(predicted_delay_minutes)"),
        (predictions.route_summary_model, "max_delay_minutes"),
        (predictions.stop_arrivals_model, "max(avg_delay_minutes)"),
    ],
)
def test_missing_model_raises_and_missing_feature_list_warns(
    spark, worked_feed, folder, tmp_path, job, delay
):
    with pytest.raises(FileNotFoundError, match="Saved model"):
        job(spark, worked_feed, model_dir=f"{tmp_path}/model")
    shutil.copytree(
        folder / "model",
        tmp_path / "model",
        ignore=shutil.ignore_patterns("*feature_columns*"),
    )
    with pytest.warns(UserWarning, match="no feature list"):
        fallback_df = job(spark, worked_feed, model_dir=f"{tmp_path}/model")
    assert fallback_df.selectExpr(delay).first()[0] == 1420
    explicit_features_df = job(
        spark, worked_feed, model_dir=f"{tmp_path}/model", features=MODEL_FEATURES
    )
    assert (
        explicit_features_df.columns == fallback_df.columns
        and explicit_features_df.selectExpr(delay).first()[0] != 1420
    )


def test_trains_on_csv_without_metadata_and_scores_by_column_name(spark, tmp_path):
    (tmp_path / "training_data.csv").write_text(
        "a,b,y\n" + "".join(f"{n},{n % 2},{n % 2 * 10}\n" for n in range(200))
    )
    (tmp_path / "swapped.csv").write_text("b,a,y\n1,0,0\n0,1,0\n")
    settings = ForestSettings(trees=3, features_per_split="all")
    metrics = training.train_from_saved_table(
        spark, str(tmp_path), f"{tmp_path}/model", settings
    )
    assert (
        metrics["feature_count"],
        metrics["train_rows"] + metrics["test_rows"],
        metrics["mae"],
    ) == (2, 200, 0)
    scored_df = training.score_saved_table(
        spark, str(tmp_path), f"{tmp_path}/model", "swapped.csv"
    )
    assert dict(scored_df.select("b", "predicted_travel_time").collect()) == {
        1: 10,
        0: 0,
    }
    with pytest.raises(ValueError, match="lacks these features: b"):
        Forest.load(spark, f"{tmp_path}/model").score(scored_df.drop("b"))
    rescored_df = training.saved_model_scoring(
        spark, tmp_path, training_dir=str(tmp_path)
    )
    assert (rescored_df.columns[0], rescored_df.count()) == ("y", 200)


def test_large_input_trains_single_forest_with_each_tree_bootstrapping_all_rows(spark):
    df = spark.range(90_000).selectExpr(
        "id AS noise", "id % 2 AS signal", "id % 2 * 10 AS y"
    )
    forest = Forest.fit(
        df,
        ["noise", "signal"],
        "y",
        ForestSettings(max_depth=1, features_per_split="all"),
    )
    assert (forest.model.getNumTrees, forest.model.getSeed(), forest.labels.count) == (
        100,
        42,
        90_000,
    )
    assert (
        min(
            tree._java_obj.rootNode().impurityStats().rawCount()
            for tree in forest.model.trees
        )
        > 85_000
    )
    assert forest.importances() == {"noise": 0, "signal": 1}


def test_large_training_set_keeps_all_rows_and_clusters_similar_examples(
    spark, monkeypatch
):
    monkeypatch.setattr(forest_module, "_MIN_ROWS_TO_GROUP", 1000)
    monkeypatch.setattr(forest_module, "_PILOT_ROWS", 500)
    df = spark.range(3000).selectExpr("id AS x", "id div 1500 * 10 AS y")
    order, repartitioned_order = (
        [
            row.x
            for row in forest_module.TrainingSet.of(input_df, ["x"], "y")
            .vectors()
            .collect()
        ]
        for input_df in (df, df.repartition(5))
    )
    assert order == repartitioned_order and sorted(order) == list(range(3000))
    assert (
        sum((left < 1500) != (right < 1500) for left, right in zip(order, order[1:]))
        < 150
    )


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    df = spark.range(50).selectExpr("id AS a", "-id AS b", "id AS y")
    old_forest, new_forest = (
        Forest.fit(df, feature_cols, "y", SMALL_FOREST_SETTINGS)
        for feature_cols in (["a"], ["a", "b"])
    )
    old_forest.save(spark, str(tmp_path))

    def raise_os_error(*_):
        raise OSError("A made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(forest_module, "write_json", raise_os_error)
        new_forest.save(spark, str(tmp_path))
    # Simulate a commit marker truncated by a crash.
    (tmp_path / "done" / "1.json").write_text('{"name": "vers')
    assert Forest.load(spark, str(tmp_path)).features == ["a"]
    new_forest.save(spark, str(tmp_path))
    assert Forest.load(spark, str(tmp_path)).features == ["a", "b"]


def test_cli_options_set_forest_settings_and_test_fraction(
    spark, small_feed, folder, tmp_path
):
    options = [
        "--training-dir",
        str(folder),
        "--model-dir",
        str(tmp_path),
        "--trees",
        "2",
        "--test-share",
        "0.5",
    ]
    assert main(["delay_model_train", small_feed, *options]) == 0
    metrics = json.loads(
        Path(
            get_current_version_path(spark, str(tmp_path)), "model_metrics.json"
        ).read_text()
    )
    assert metrics["test_rows"] == pytest.approx(metrics["train_rows"], rel=0.2)
    assert Forest.load(spark, str(tmp_path)).model.getNumTrees == 2


@pytest.mark.parametrize(
    "first_day, has_new_days", [(date(2025, 11, 4), True), (date(2100, 1, 1), False)]
)
def test_candidate_is_promoted_only_if_strictly_better(
    spark, small_feed, tmp_path, first_day, has_new_days
):
    promotion_df = training.delay_model_promotion(
        spark, small_feed, str(tmp_path), first_day, SMALL_FOREST_SETTINGS
    )
    candidate, current = sorted(promotion_df.collect())
    assert candidate.train_rows == len(split(small_feed, "train", "trip_split"))
    assert (current.train_rows < candidate.train_rows) == has_new_days
    assert candidate.is_serving == (candidate.mae < current.mae) != current.is_serving
    assert (
        candidate.served_mae
        == current.served_mae
        == pytest.approx(min(candidate.mae, current.mae))
    )
    assert len(list(tmp_path.glob("version-*"))) == 1 + candidate.is_serving


def test_tuning_evaluates_every_depth_on_every_fold(spark, small_feed):
    trials = training.delay_model_tuning(spark, small_feed).collect()
    assert sorted(row[:2] for row in trials) == [
        (depth, fold) for depth in (4, 8, 12) for fold in (1, 2, 3)
    ]
    best_depth = min(
        (4, 8, 12),
        key=lambda depth: fmean(row.rmse for row in trials if row.max_depth == depth),
    )
    assert all(row.is_best == (row.max_depth == best_depth) for row in trials)


def test_high_cardinality_effects_converge_despite_solver_iteration_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(attribution, "_MAX_SOLVER_ITERATIONS", 1)
    delays_df = spark.range(16_800).selectExpr(
        "string(id div 4200 % 2) AS route_id",
        "string(id % 4200) AS stop_id",
        "id div 8400 * 3600 AS arrival_time_seconds",
        "id % 7 * 120 + id div 4200 * 60 AS relative_delay_seconds",
    )
    effects = {
        row[:2]: row.effect_minutes
        for row in attribution.attribute_delays(delays_df).collect()
    }
    # The design is balanced, so each effect equals its level's mean deviation times the shrinkage factor n / (n + 10).
    assert len(effects) == 4204
    actual = [effects["stop", "6"], effects["route", "1"], effects["hour", "0"]]
    assert actual == pytest.approx([6 * 4 / 14, 0.5 * 840 / 841, -840 / 841], abs=0.01)


def test_training_raises_on_missing_table_and_handles_empty_input(
    spark, empty_feed, tmp_path
):
    with pytest.raises(FileNotFoundError, match="Training table"):
        training.delay_model_train(spark, empty_feed, str(tmp_path))
    assert training.delay_model_train(spark, empty_feed).collect() == [
        (0, 0, 37, None, None, None, None, None)
    ]


def test_forest_beats_mean_baseline_on_unseen_trips_without_label_leakage(
    spark, medium_feed
):
    assert len(LEAK_FREE_FEATURES) == 34
    rows = training.delay_model_trip_holdout(spark, medium_feed).collect()
    assert len(rows) == len(split(medium_feed, "test", "trip_split"))
    assert mean_absolute_error(
        rows, LABEL, "predicted_delay_minutes"
    ) < mean_absolute_error(rows, LABEL, "baseline_minutes")


def test_cross_validation_selects_deeper_trees_when_shallow_trees_underfit(spark):
    x = col("id") % 16
    df = (
        spark.range(900)
        .select((col("id") % 31).cast("string"), x, x * x)
        .toDF("trip_id", "x", LABEL)
    )
    trials = sorted(
        evaluation.cross_validate_depth(
            df, ["x"], depths=(1, 5), settings=SMALL_FOREST_SETTINGS
        ).collect()
    )
    assert [(row.max_depth, row.fold, row.is_best) for row in trials] == [
        (depth, fold, depth == 5) for depth in (1, 5) for fold in (1, 2, 3)
    ]
    assert sum(row.test_rows for row in trials[:3]) == 900
    assert all(
        row.train_rows + row.test_rows == 900 and row.mae <= row.rmse < row.baseline_mae
        for row in trials
    )


def test_delay_forecast_beats_zero_delay_baseline(spark, medium_feed):
    rows = operations.delay_model_next_day(spark, medium_feed).collect()
    holdout_rows = [
        row
        for row in fetch_sql_records("service_day_delay", medium_feed)
        if row["service_date"] >= date(2025, 11, 4)
    ]
    labels = [(row["id"], row["delay_seconds"] / 60) for row in holdout_rows]
    assert_rows_equal([(row.id, row.delay_minutes) for row in rows], labels)
    assert mean_absolute_error(
        rows, "delay_minutes", "predicted_delay_minutes"
    ) < 0.9 * mean_absolute_error(rows, "delay_minutes", 0)


def test_delay_forecast_has_no_leakage_from_future_pings(spark, small_feed, tmp_path):
    pings = feeds.read_rows(small_feed, "vehicle_positions")
    for row in pings:
        if row["timestamp"] and (row["start_date"] or "") >= "20251104":
            row |= {"timestamp": row["timestamp"] + 45, "route_id": "renamed"}
    modified_feed = feeds.write_feed(
        tmp_path,
        vehicle_positions=pings,
        stop_times=feeds.read_rows(small_feed, "stop_times"),
    )
    before, after = (
        {
            (row.line_no, row.service_date): row[-1]
            for row in operations.delay_model_next_day(spark, feed).collect()
        }
        for feed in (small_feed, modified_feed)
    )
    # When a stop time is duplicated, shifting the timestamp can match a ping to the other timetable row.
    common_keys = before.keys() & after.keys()
    assert len(common_keys) > 0.98 * len(before)
    assert [after[key] for key in common_keys] == pytest.approx(
        [before[key] for key in common_keys], rel=1e-9
    )


def test_travel_time_forecast_beats_timetable_baseline(spark, medium_feed):
    rows = operations.segment_time_model(spark, medium_feed).collect()
    segments = fetch_sql_records("stop_hops", medium_feed)
    holdout_rows = [
        list(segment.values())
        for segment in segments
        if segment["service_date"] >= date(2025, 11, 4)
    ]
    assert_rows_equal([row[:-1] for row in rows], holdout_rows)
    assert min(row.predicted_seconds for row in rows) >= 0
    model_mae = mean_absolute_error(rows, "travel_seconds", "predicted_seconds")
    assert model_mae < 0.9 * mean_absolute_error(
        rows, "travel_seconds", "scheduled_seconds"
    )
    assert (
        model_mae
        < mean_absolute_error(
            rows,
            "travel_seconds",
            fmean(segment["travel_seconds"] for segment in segments),
        )
        / 2
    )


def test_delay_forecast_defaults_to_zero_without_history(spark, worked_feed):
    forecasts = operations.delay_model_next_day(spark, worked_feed).collect()
    assert [row.predicted_delay_minutes for row in forecasts] == [0] * 7
