"""Random forest training for large datasets, with one Spark pass per tree level.

Follows MLlib's algorithm: quantile binning, a Poisson bootstrap of all examples per tree, a random feature subset
per node, and the split that most reduces the squared error. Unlike MLlib, it aggregates only the smaller child of each
split and derives the sibling by histogram subtraction from the parent. The result is a standard MLlib model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, xxhash64

from stopclock.models.histograms import Bins, HistogramRequest, binned, max_label_bits
from stopclock.storage.tables import scratch_folder

_THRESHOLD_SAMPLE_ROWS = 20_000
_MAX_NODES_PER_LEVEL = 2048
_MAX_BINS_PER_LEVEL = 1 << 25
_NODES_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def levels_fit_memory(estimator: RandomForestRegressor, feature_count: int) -> bool:
    """Return whether the histograms for one full level of all trees fit in a single task's memory."""
    max_nodes = 2 ** (estimator.getMaxDepth() - 1)
    total_bins = (
        estimator.getNumTrees() * max_nodes * feature_count * estimator.getMaxBins()
    )
    return max_nodes <= _MAX_NODES_PER_LEVEL and total_bins <= _MAX_BINS_PER_LEVEL


def grow_forest(
    df: DataFrame,
    features: Sequence[str],
    estimator: RandomForestRegressor,
    depths: Sequence[int],
) -> list[DataFrame]:
    """Fit the forest configured by ``estimator``. ``df`` must be encoded and materialized, with finite labels.

    Returns one DataFrame of nodes per entry in ``depths``, identical to a forest trained with that maximum depth.
    """
    label = col(estimator.getLabelCol())
    row_count, min_label, max_label = df.agg(
        F.count("*"), F.min(label), F.max(label)
    ).first()
    scale = 2.0 ** (math.frexp(max_label - min_label)[1] - max_label_bits(row_count))
    bins = _find_bins(df, row_count, features, estimator.getMaxBins())
    trees = [
        _Tree(tree_id, estimator, bins) for tree_id in range(estimator.getNumTrees())
    ]
    with binned(
        df, row_count, features, rint((label - min_label) / scale), bins
    ) as examples:
        while requests := {
            tree_id: tree.request()
            for tree_id, tree in enumerate(trees)
            if tree.to_count
        }:
            for tree_id, histograms in examples.histograms(requests).items():
                trees[tree_id].add_level(histograms)

    def build_nodes_df(depth: int) -> DataFrame:
        nodes = [
            (i, node)
            for i, tree in enumerate(trees)
            for node in tree.saved_nodes(depth, min_label, scale)
        ]
        return df.sparkSession.createDataFrame(nodes, _NODES_SCHEMA, verifySchema=False)

    return [build_nodes_df(depth) for depth in depths]


def to_mllib_model(
    nodes: DataFrame, estimator: RandomForestRegressor, feature_count: int
) -> RandomForestRegressionModel:
    """Write the nodes in MLlib's format and load them as a model, since MLlib only accepts trained trees from storage."""
    spark = nodes.sparkSession
    param_map = {
        param.name: value
        for param, value in estimator.extractParamMap().items()
        if estimator.isSet(param)
    }

    def build_metadata(cls: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{cls}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    sizes = {"numFeatures": feature_count, "numTrees": estimator.getNumTrees()}
    metadata = build_metadata(
        "RandomForestRegressionModel",
        param_map | {"impurity": estimator.getImpurity()},
        **sizes,
    )
    trees = [
        (i, build_metadata("DecisionTreeRegressionModel", {}), 1.0)
        for i in range(estimator.getNumTrees())
    ]
    with scratch_folder(spark, "forest") as model_dir:
        spark.range(1, numPartitions=1).select(lit(metadata)).write.text(
            f"{model_dir}/metadata"
        )
        trees_metadata_df = spark.createDataFrame(
            trees, "treeID int, metadata string, weights double"
        )
        trees_metadata_df.write.parquet(f"{model_dir}/treesMetadata")
        nodes.write.parquet(f"{model_dir}/data")
        return RandomForestRegressionModel.load(model_dir)


@dataclass
class _Node:
    depth: int
    draws: int
    label_sum: int
    left: int | None = None
    last_bin: int | None = None
    gain: float = 0


class _Tree:
    """A tree being trained. ``to_count`` maps each node to aggregate next to its sibling and parent histogram."""

    def __init__(self, tree_id: int, estimator: RandomForestRegressor, bins: Bins):
        self.bins = bins
        self.max_depth = estimator.getMaxDepth()
        self.min_draws = estimator.getMinInstancesPerNode()
        self.features_per_split = _features_per_split(estimator, len(bins.sizes))
        self.random = np.random.default_rng([estimator.getSeed() % 2**64, tree_id])
        self.bootstrap = int(self.random.integers(2**32)) | 1
        self.nodes: list[_Node] = []
        self.splits: list[tuple[int, int]] = []
        self.to_count: dict[int, tuple[int, np.ndarray] | None] = {0: None}

    def request(self) -> HistogramRequest:
        return HistogramRequest(self.bootstrap, list(self.splits), list(self.to_count))

    def add_level(self, histograms: np.ndarray) -> None:
        requested_nodes, self.to_count = self.to_count, {}
        if not self.nodes:
            self.nodes.append(
                _Node(0, *histograms[0, :, : self.bins.sizes[0]].sum(axis=1).tolist())
            )
        for (node_id, sibling_info), histogram in zip(
            requested_nodes.items(), histograms
        ):
            self._split(node_id, histogram)
            if sibling_info:
                sibling_id, parent_histogram = sibling_info
                self._split(sibling_id, parent_histogram - histogram)

    def saved_nodes(
        self, depth: int, min_label: float, scale: float
    ) -> Iterator[tuple]:
        """Yield nodes in MLlib's storage format. Variances are NaN, as predictions and importances do not use them."""
        for node_id, node in enumerate(self.nodes):
            if node.depth > depth:
                return
            mean = min_label + scale * node.label_sum / max(node.draws, 1)
            stats = (
                node_id,
                mean,
                math.nan,
                [float(node.draws), mean * node.draws, math.nan],
                node.draws,
            )
            if node.left is None or node.depth == depth:
                yield *stats, -1.0, -1, -1, (-1, [], -1)
            else:
                feature = int(self.bins.feature_of[node.last_bin])
                threshold = float(
                    self.bins.thresholds[feature][
                        node.last_bin - self.bins.starts[feature]
                    ]
                )
                yield *stats, node.gain * scale * scale, node.left, node.left + 1, (
                    feature,
                    [threshold],
                    -1,
                )

    def _split(self, node_id: int, histogram: np.ndarray) -> None:
        node, bins = self.nodes[node_id], self.bins
        node_totals = np.array([[node.draws], [node.label_sum]])
        # Each feature's bins sum to the node totals, so subtracting those resets the cumulative sum between features.
        increments = histogram.copy()
        increments[:, bins.starts[1:]] -= node_totals
        left = increments.cumsum(axis=1)
        right = node_totals - left
        feature_mask = (
            self.random.permutation(len(bins.sizes)) < self.features_per_split
        )
        candidates = np.flatnonzero(
            feature_mask[bins.feature_of]
            & (np.minimum(left[0], right[0]) >= self.min_draws)
        )
        left, right = left[:, candidates], right[:, candidates]
        gains = (
            (left[0] / node.draws)
            * (right[0] / node.draws)
            * (left[1] / left[0] - right[1] / right[0]) ** 2
        )
        if node.depth == self.max_depth or not gains.any():
            return
        best = gains.argmax()
        node.left, node.last_bin, node.gain = (
            len(self.nodes),
            int(candidates[best]),
            float(gains[best]),
        )
        self.splits.append((node_id, node.last_bin))
        self.nodes += [
            _Node(node.depth + 1, *side[:, best].tolist()) for side in (left, right)
        ]
        if node.depth + 1 < self.max_depth:
            smaller, larger = sorted(
                (node.left, node.left + 1), key=lambda child: self.nodes[child].draws
            )
            self.to_count[smaller] = (larger, histogram)


def _find_bins(
    df: DataFrame, row_count: int, features: Sequence[str], max_bins: int
) -> Bins:
    """Compute bin edges from a bounded sample, as MLlib does. Duplicate rows collapse into one weighted row."""
    target_size = max(_THRESHOLD_SAMPLE_ROWS, max_bins**2)
    stride = max(row_count // target_size, 1)
    row_hash = xxhash64(*df.columns)
    while True:
        sample = (
            df.filter(row_hash % stride == 0)
            .groupBy(*features, row_hash)
            .count()
            .toArrow()
        )
        if stride == 1 or 2 * len(sample) >= target_size:
            break
        stride = max(stride * (len(sample) + 1) // target_size, 1)
    *feature_values, _, weights = (column.to_numpy() for column in sample.columns)
    return Bins(
        [_find_thresholds(values, weights, max_bins) for values in feature_values]
    )


def _find_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints between adjacent distinct values; above ``max_bins`` values, only those nearest the quantiles."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > max_bins:
        counts = np.bincount(inverse, weights)
        selected = []
        for index, scaled_rank in enumerate(
            (counts.cumsum()[:-1] + counts[1:] / 2) * max_bins / counts.sum()
        ):
            if scaled_rank > len(selected) + 1:
                selected.append(index)
        midpoints = midpoints[selected]
    return midpoints[~np.isnan(midpoints)]


def _features_per_split(estimator: RandomForestRegressor, count: int) -> int:
    subset_sizes = {
        "all": count,
        "onethird": count / 3,
        "sqrt": math.sqrt(count),
        "log2": max(math.log2(count), 1),
    }
    subset_sizes["auto"] = subset_sizes[
        "all" if estimator.getNumTrees() == 1 else "onethird"
    ]
    strategy = estimator.getFeatureSubsetStrategy().lower()
    return (
        int(strategy)
        if strategy.isdigit()
        else math.ceil(subset_sizes.get(strategy) or float(strategy) * count)
    )
