from dataclasses import replace

import pytest

from stopclock.models.forest import Forest, ForestSettings


@pytest.mark.parametrize("depth", [0, 8, 11])
def test_flat_trees_deduplicate_splits_and_match_mllib_predictions(
    spark, tmp_path, depth
):
    df = spark.range(2501).selectExpr(
        "id", "sin(id) AS a", "id % 29 AS b", "sin(id) * (id % 29) + cos(id * id) AS y"
    )
    settings = ForestSettings(trees=5, max_depth=depth)
    Forest.fit(df, ["a", "b"], "y", settings).save(spark, str(tmp_path))
    forest = Forest.load(spark, str(tmp_path))
    assert max(tree.depth for tree in forest.model.trees) == depth
    assert len(forest.flat_trees.splits) <= 2 * settings.max_bins
    assert sorted(forest.score(df).collect()) == sorted(
        replace(forest, flat_trees=None).score(df).collect()
    )
