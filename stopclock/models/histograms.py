"""Distributed aggregation of label histograms for tree nodes.

Examples are binned once and cached in blocks. Bootstrap weights are derived from a hash of each example's values,
and labels are summed as integers, so the histograms are independent of row order and partitioning.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, xxhash64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BLOCK = 1 << 19
_MAX_ROWS_PER_TASK = 4_000_000
_ROWS_AT_A_TIME = 1 << 14
_CELLS_PER_BUNDLE = 1024
# Inverse CDF of Poisson(1) at 65,536 evenly spaced points, giving an example's bootstrap weight (0 to 8) in a tree.
_DRAWS = np.searchsorted(
    np.cumsum([65_536 / math.e / math.factorial(k) for k in range(9)]),
    np.arange(65_536) + 0.5,
)
_DRAWS = _DRAWS.astype(np.uint8)


@dataclass(frozen=True)
class HistogramRequest:
    """A request for the histograms of selected nodes of one tree.

    Attributes:
        bootstrap: An odd number below 2**32 that seeds the tree's bootstrap sample.
        splits: The node ID and last left-side bin of each split. Split ``n`` creates nodes ``2n + 1`` and ``2n + 2``.
    """

    bootstrap: int
    splits: Sequence[tuple[int, int]]
    nodes: Sequence[int]


class Bins:
    """The bins of all features, indexed consecutively across features.

    Features are bundled so that one cell index encodes the bins of several, and a single addition updates them all.
    """

    def __init__(self, thresholds: Sequence[np.ndarray]):
        self.thresholds = thresholds
        self.sizes = np.array([len(edges) + 1 for edges in thresholds])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.feature_of = np.repeat(np.arange(len(thresholds)), self.sizes)
        self.bundles: list[list[int]] = []
        for feature in np.argsort(-self.sizes, kind="stable"):
            max_cells = _CELLS_PER_BUNDLE // self.sizes[feature]
            candidates = (
                bundle
                for bundle in self.bundles
                if self.sizes[bundle].prod() <= max_cells
            )
            if bundle := next(candidates, None):
                bundle.append(feature)
            else:
                self.bundles.append([feature])
        self.cell_count = max(_CELLS_PER_BUNDLE, self.sizes.max())
        cells_field = (
            "cells",
            np.min_scalar_type(self.cell_count),
            (len(self.bundles),),
        )
        self.record = np.dtype(
            [cells_field, ("label", np.uint32), ("digest", np.uint32)]
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode (feature array, label, digest) rows as chunks of packed binary records."""
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_A_TIME):
                feature_arrays, labels, digests = batch.slice(
                    start, _ROWS_AT_A_TIME
                ).columns
                values = feature_arrays.flatten().to_numpy().reshape(len(labels), -1).T
                records = np.empty(len(labels), self.record)
                records["label"], records["digest"] = (
                    labels.to_numpy(),
                    digests.to_numpy(),
                )
                for bundle_index, bundle in enumerate(self.bundles):
                    cells = 0
                    for feature in bundle:
                        cells = cells * self.sizes[feature] + self.thresholds[
                            feature
                        ].searchsorted(values[feature])
                    records["cells"][:, bundle_index] = cells
                yield pa.record_batch({"records": [records.tobytes()]})

    def blocks(self, chunks: Iterable[Row]) -> Iterator[bytes]:
        """Concatenate chunks of records into blocks of bounded size."""
        block = bytearray()
        for (chunk,) in chunks:
            if len(block) + len(chunk) > _ROWS_PER_BLOCK * self.record.itemsize:
                yield bytes(block)
                block.clear()
            block += chunk
        if block:
            yield bytes(block)

    def of_cells(
        self, bundle: Sequence[int], cells: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Decode cell indices, yielding each feature in the bundle with its feature-local bin indices."""
        for feature in reversed(bundle):
            quotient = cells // int(self.sizes[feature])
            yield feature, cells - quotient * int(self.sizes[feature])
            cells = quotient

    def by_bin(self, cell_totals: np.ndarray) -> np.ndarray:
        """Convert (bundle, node, cell) totals to (node, bin) totals by marginalizing one feature at a time."""
        bin_totals = np.empty(
            (cell_totals.shape[1], len(self.feature_of)), cell_totals.dtype
        )
        for bundle, totals in zip(self.bundles, cell_totals):
            totals = totals[:, : self.sizes[bundle].prod()]
            for start, size in zip(self.starts[bundle], self.sizes[bundle]):
                totals = totals.reshape(len(totals), size, -1)
                bin_totals[:, start : start + size], totals = totals.sum(
                    axis=2
                ), totals.sum(axis=1)
        return bin_totals


@dataclass(frozen=True)
class BinnedExamples:
    """Cached blocks of binned examples."""

    blocks: RDD
    bins: Bins

    def histograms(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, np.ndarray]:
        """Compute each tree's weighted counts and label sums in one pass, as arrays of shape (nodes, 2, bins)."""
        bins = self.bins

        def aggregate_partition(
            blocks: Iterable[bytes],
        ) -> Iterable[tuple[int, np.ndarray]]:
            totals = {}
            for records in blocks:
                block = _Block(records, bins)
                for tree_id, request in requests.items():
                    totals[tree_id] = totals.get(tree_id, 0) + block.histograms(request)
            return totals.items()

        num_partitions = min(len(requests), self.blocks.context.defaultParallelism)
        return (
            self.blocks.mapPartitions(aggregate_partition)
            .reduceByKey(np.add, num_partitions)
            .collectAsMap()
        )


def max_label_bits(size: int) -> int:
    """Return the maximum label bit width that keeps sums exact, as doubles per block and as bigints overall."""
    return min(31, 60 - size.bit_length())


@contextmanager
def binned(
    rows: DataFrame, size: int, features: Sequence[str], label: Column, bins: Bins
) -> Iterator[BinnedExamples]:
    """Bin all ``size`` rows and cache them until the context exits. ``label`` ranges from 0 to 2**``max_label_bits``."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(size / (parallelism * _MAX_ROWS_PER_TASK))
    input_df = rows.select(array(*features), label, xxhash64(*features, label)).toDF(
        "features", "label", "digest"
    )
    chunks_df = input_df.mapInArrow(bins.encode, "records binary").repartition(
        num_partitions
    )
    blocks = chunks_df.rdd.mapPartitions(bins.blocks).persist(StorageLevel.DISK_ONLY)
    try:
        yield BinnedExamples(blocks, bins)
    finally:
        blocks.unpersist()


class _Block:
    """A block of examples within a task. Subsets are bitmaps, so applying a split is a bitwise operation."""

    def __init__(self, records: bytes, bins: Bins):
        self.records = np.frombuffer(records, bins.record)
        self.bins = bins
        self.up_to = {}
        self.digests = np.ascontiguousarray(self.records["digest"])
        for bundle, cells in zip(bins.bundles, self.records["cells"].T):
            for feature, bin_indices in bins.of_cells(
                bundle, np.ascontiguousarray(cells)
            ):
                start = int(bins.starts[feature])
                self.up_to |= {
                    start + i: np.packbits(bin_indices <= i)
                    for i in range(bins.sizes[feature] - 1)
                }

    def histograms(self, request: HistogramRequest) -> np.ndarray:
        seed = np.uint32(request.bootstrap)
        bitmaps = {
            0: np.packbits(
                self.digests * seed >= int(_DRAWS.searchsorted(np.uint8(1))) << 16
            )
        }
        for split_index, (node_id, last_bin) in enumerate(request.splits):
            left = bitmaps[node_id] & self.up_to[last_bin]
            bitmaps[node_id] ^= left
            bitmaps[2 * split_index + 1], bitmaps[2 * split_index + 2] = (
                left,
                bitmaps.pop(node_id),
            )

        # Pack the weight (real) and weighted label (imaginary) into a complex number so one scatter-add updates both.
        cell_totals = np.zeros(
            (len(self.bins.bundles), len(request.nodes), self.bins.cell_count), complex
        )
        for node_index, node_id in enumerate(request.nodes):
            positions = _set_bit_positions(bitmaps[node_id])
            for start in range(0, len(positions), _ROWS_AT_A_TIME):
                # A node's examples are scattered in memory, so gather each one once as a whole record.
                batch = self.records.take(positions[start : start + _ROWS_AT_A_TIME])
                increments = _DRAWS.take(batch["digest"] * seed >> 16).astype(complex)
                np.multiply(increments.real, batch["label"], out=increments.imag)
                for totals, cells in zip(cell_totals[:, node_index], batch["cells"].T):
                    np.add.at(totals, cells.astype(np.intp), increments)

        bin_totals = self.bins.by_bin(cell_totals)
        return np.stack([bin_totals.real, bin_totals.imag], axis=1).astype(np.int64)


def _set_bit_positions(bitmap: np.ndarray) -> np.ndarray:
    byte_indices = np.flatnonzero(bitmap != 0)
    if 2 * len(byte_indices) > len(bitmap):
        return np.flatnonzero(np.unpackbits(bitmap).view(bool))
    bit_indices = np.flatnonzero(np.unpackbits(bitmap.take(byte_indices)).view(bool))
    return byte_indices.take(bit_indices >> 3) << 3 | bit_indices & 7
