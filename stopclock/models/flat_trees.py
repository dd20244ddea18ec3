"""Vectorized random forest inference on flat arrays, scoring a batch of rows one tree at a time.

MLlib passes each row through every tree in turn, which causes frequent cache misses. Here a tree stays in the CPU
cache for a whole batch. In its upper levels the rows at each node are stored as a bitmap, so one operation routes 64
rows through a split. Trees are summed in the same order as in MLlib, so the predictions are identical.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_AT_A_TIME = 10_000
# A row's path through these levels, at one bit per level, fits in one byte.
_BITMAP_LEVELS = 8


class FlatTrees:
    """The nodes of all trees in one global index. A leaf is its own child, so rows that reach one stay there."""

    def __init__(self, nodes: DataFrame):
        """Build the arrays from ``nodes``, a DataFrame in MLlib's saved tree format."""
        node_fields = nodes.select("treeID", "nodeData.*").selectExpr(
            "treeID",
            "id",
            "if(leftChild < 0, id, leftChild) AS left",
            "if(rightChild < 0, id, rightChild) AS right",
            "bigint(greatest(split.featureIndex, 0)) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "prediction",
        )
        sorted_nodes = node_fields.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        _, ids, left, right, self.features, self.thresholds, self.predictions = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        self.children = (
            np.stack([left, right], axis=1) + (np.arange(len(ids)) - ids)[:, None]
        )
        roots = np.flatnonzero(ids == 0)
        self.depths = [self._depth(root) for root in roots]

        # Index each tree's nodes by their left/right path from the root. Level ``n`` starts at index ``2**n``.
        levels = [roots[:, None], roots[:, None]]
        for _ in range(_BITMAP_LEVELS):
            levels.append(
                np.hstack([self.children[levels[-1], side] for side in (0, 1)])
            )
        self.by_turns = np.hstack(levels)
        upper_nodes = np.hstack(levels[:-1])
        splits = np.rec.fromarrays(
            [self.features[upper_nodes], self.thresholds[upper_nodes]]
        )
        unique_splits, self.split_numbers = np.unique(splits, return_inverse=True)
        self.splits = unique_splits.tolist()

    def estimate(self, feature_cols: Sequence[Column]) -> Column:
        """Return the mean prediction across trees, given the encoded feature columns in model order."""

        def predict_batch(*columns):
            values = np.stack([column.to_numpy() for column in columns])
            chunks = np.split(
                values, range(_ROWS_AT_A_TIME, values.shape[1], _ROWS_AT_A_TIME), axis=1
            )
            return pa.array(np.concatenate([self._mean(chunk) for chunk in chunks]))

        return arrow_udf(predict_batch, "double")(*feature_cols)

    def _mean(self, values: np.ndarray) -> np.ndarray:
        """Average the tree predictions for ``values``, shaped (features, rows). Shared splits are evaluated once."""
        num_rows = values.shape[1]
        values = np.pad(values, ((0, 0), (0, -num_rows % 64)))
        split_bitmaps = np.stack(
            [
                np.packbits(values[feature] > threshold)
                for feature, threshold in self.splits
            ]
        )
        row_ids = np.arange(values.shape[1])
        total = np.zeros(values.shape[1])
        for tree, depth in enumerate(self.depths):
            node = self._descend(
                tree, min(depth, _BITMAP_LEVELS), split_bitmaps.view(np.uint64)
            )
            for _ in range(_BITMAP_LEVELS, depth):
                goes_right = values.take(
                    self.features.take(node) * len(row_ids) + row_ids
                ) > self.thresholds.take(node)
                node = self.children.take(2 * node + goes_right)
            total += self.predictions.take(node)
        return total[:num_rows] / len(self.depths)

    def _descend(self, tree: int, depth: int, split_bitmaps: np.ndarray) -> np.ndarray:
        """Return the node each row reaches at ``depth``, given bitmaps of the rows above each split's threshold."""
        node_bitmaps, path_bitmaps = (
            np.empty((size, split_bitmaps.shape[1]), np.uint64)
            for size in (1 << depth, depth)
        )
        node_bitmaps[0] = ~np.uint64(0)
        for level in range(depth):
            level_slice = slice(1 << level, 2 << level)
            left = node_bitmaps[: 1 << level]
            right = node_bitmaps[level_slice]
            np.bitwise_and(
                left,
                split_bitmaps.take(self.split_numbers[tree, level_slice], axis=0),
                out=right,
            )
            left ^= right
            np.bitwise_or.reduce(right, out=path_bitmaps[level])
        bits = np.unpackbits(path_bitmaps.view(np.uint8), axis=1)
        bits <<= np.arange(depth, dtype=np.uint8)[:, None]
        return self.by_turns[tree, 1 << depth :].take(np.bitwise_or.reduce(bits))

    def _depth(self, node: int) -> int:
        left, right = self.children[node]
        return 0 if left == node else 1 + max(self._depth(left), self._depth(right))
