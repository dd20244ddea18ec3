from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from stopclock.models import evaluation, histograms
from stopclock.models import forest as forest_module
from stopclock.models.forest import TrainingSet, Forest, ForestSettings
from stopclock.operators.encoding import LABEL
from tests.costs import count_shuffled_rows

FEATURES = ["wide", "narrow", "flag", "constant", "extreme"]
SMALL_FOREST_SETTINGS = ForestSettings(trees=4, max_depth=4, features_per_split="0.6")


@pytest.fixture(autouse=True)
def every_input_is_large(monkeypatch):
    monkeypatch.setattr(forest_module, "_MIN_ROWS_FOR_HISTOGRAMS", 1)


def make_training_data(spark, num_rows=3000):
    return (
        spark.range(num_rows)
        .selectExpr(
            "id",
            "sin(id) AS wide",
            "id % 7 - 3 AS narrow",
            "id % 11 = 0 AS flag",
            "5 AS constant",
            "if(id % 13 = 0, -1e300, id % 3) AS extreme",
        )
        .selectExpr(
            "*",
            "40 * wide * narrow + if(flag, 90, 0) + greatest(extreme, -9) * 6 + cos(id * id) AS y",
        )
    )


def predictions(forest, df):
    return [
        row.estimate
        for row in sorted(
            forest.score(df, "estimate").select("id", "estimate").collect()
        )
    ]


@pytest.mark.parametrize("min_rows_per_leaf, max_bins", [(1, 32), (60, 1500)])
def test_tree_matches_mllib_without_random_sampling(
    spark, monkeypatch, min_rows_per_leaf, max_bins
):
    monkeypatch.setattr(histograms, "_DRAWS", np.ones_like(histograms._DRAWS))
    df = make_training_data(spark)
    settings = ForestSettings(1, 5, max_bins, min_rows_per_leaf, "all")
    training_set = TrainingSet.of(df, FEATURES, "y")
    actual = Forest.grow(training_set, settings)
    mllib_model = (
        forest_module._build_regressor(settings, "y")
        .setBootstrap(False)
        .fit(training_set.vectors())
    )
    expected = Forest(mllib_model, FEATURES, training_set.labels)
    assert actual.model.totalNumNodes == mllib_model.totalNumNodes > 20
    assert predictions(actual, df) == pytest.approx(predictions(expected, df), abs=1e-6)
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-8)


def test_forest_is_invariant_to_partitioning_block_size_and_save_load(
    spark, monkeypatch, tmp_path
):
    df = make_training_data(spark)
    baseline = Forest.fit(df, FEATURES, "y", SMALL_FOREST_SETTINGS)
    monkeypatch.setattr(histograms, "_ROWS_AT_A_TIME", 101)
    monkeypatch.setattr(histograms, "_ROWS_PER_BLOCK", 350)
    monkeypatch.setattr(histograms, "_MAX_ROWS_PER_TASK", 800)
    Forest.fit(df.repartition(5), FEATURES, "y", SMALL_FOREST_SETTINGS).save(
        spark, str(tmp_path)
    )
    assert predictions(Forest.load(spark, str(tmp_path)), df) == predictions(
        baseline, df
    )
    reseeded = Forest.fit(df, FEATURES, "y", replace(SMALL_FOREST_SETTINGS, seed=7))
    assert predictions(reseeded, df) != predictions(baseline, df)


def test_each_tree_bootstraps_all_rows_and_samples_a_third_of_features(spark):
    df = spark.range(90_000).selectExpr(
        "id AS a", "id % 5 AS b", "id % 2 AS c", "id % 2 * 10 + id % 5 AS y"
    )
    forest = Forest.fit(df, ["a", "b", "c"], "y", ForestSettings(max_depth=1))
    roots = [tree._java_obj.rootNode() for tree in forest.model.trees]
    sample_sizes = [root.impurityStats().rawCount() for root in roots]
    assert (forest.model.getNumTrees, forest.model.getSeed(), forest.labels.count) == (
        100,
        42,
        90_000,
    )
    assert (np.mean(sample_sizes), np.std(sample_sizes)) == pytest.approx(
        (90_000, 300), abs=100
    )
    assert (
        min(np.bincount([root.split().featureIndex() for root in roots], minlength=3))
        > 15
    )


def test_fit_shuffles_a_small_fraction_of_training_rows(spark):
    df = make_training_data(spark, 200_000)
    assert (
        count_shuffled_rows(
            spark,
            lambda: Forest.fit(df, FEATURES, "y", SMALL_FOREST_SETTINGS).score(df),
        )
        < 30_000
    )


@pytest.mark.parametrize("feature, count", [("id", 500), ("1", 50_000), ("id", 1)])
def test_constant_label_produces_no_splits(spark, feature, count):
    df = spark.range(count).select("id", expr(feature).alias("x"), lit(0.1).alias("y"))
    forest = Forest.fit(df, ["x"], "y", SMALL_FOREST_SETTINGS)
    assert (forest.importances(), set(predictions(forest, df))) == ({"x": 0}, {0.1})


def test_fit_succeeds_when_depth_exceeds_histogram_limit(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS x", "id % 2 * 10 AS y")
    forest = Forest.fit(
        df,
        ["id", "x"],
        "y",
        ForestSettings(trees=2, max_depth=25, features_per_split="all"),
    )
    assert predictions(forest, df) == [0, 10] * 100


@pytest.mark.parametrize("min_rows_for_histograms", [1, 10**6])
def test_loaded_forest_batch_scoring_matches_mllib(
    spark, monkeypatch, tmp_path, min_rows_for_histograms
):
    monkeypatch.setattr(
        forest_module, "_MIN_ROWS_FOR_HISTOGRAMS", min_rows_for_histograms
    )
    settings = ForestSettings(trees=7, max_depth=6, min_rows_per_leaf=40)
    Forest.fit(make_training_data(spark), FEATURES, "y", settings).save(
        spark, str(tmp_path)
    )
    forest = Forest.load(spark, str(tmp_path))
    boundary_or_null_values = expr("if(id % 9 = 0, null, narrow + id % 2 / 2)")
    df = make_training_data(spark, 25_000).withColumn("narrow", boundary_or_null_values)
    assert (
        "ArrowEvalPython"
        in forest.score(df)._jdf.queryExecution().executedPlan().toString()
    )
    assert predictions(forest, df) == predictions(replace(forest, flat_trees=None), df)


def test_truncated_forest_matches_forest_trained_to_same_depth(spark):
    df = make_training_data(spark)
    training_set = TrainingSet.of(df, FEATURES, "y")
    truncated, full_depth = Forest.grow_depths(
        training_set, SMALL_FOREST_SETTINGS, [2, 4]
    )
    expected = Forest.grow(training_set, replace(SMALL_FOREST_SETTINGS, max_depth=2))
    assert (
        predictions(truncated, df)
        == predictions(expected, df)
        != predictions(full_depth, df)
    )
    assert (truncated.importances(), truncated.model.getMaxDepth()) == (
        expected.importances(),
        2,
    )


def test_cross_validation_scans_each_fold_once_per_tree_level(spark, monkeypatch):
    calls = []
    original_histograms = histograms.BinnedExamples.histograms

    def histograms_spy(self, requests):
        calls.append(requests)
        return original_histograms(self, requests)

    monkeypatch.setattr(histograms.BinnedExamples, "histograms", histograms_spy)
    df = make_training_data(spark).selectExpr(
        "*", "string(id % 31) AS trip_id", f"y AS {LABEL}"
    )
    trials = evaluation.cross_validate_depth(
        df, FEATURES, (1, 2, 4), 2, SMALL_FOREST_SETTINGS
    ).collect()
    assert (len(calls), len(trials)) == (2 * 4, 6)
    assert {row.max_depth for row in trials if row.is_best} == {4}
