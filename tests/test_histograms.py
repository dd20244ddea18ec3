import numpy as np
import pyarrow as pa
import pytest

from stopclock.models import histograms
from stopclock.models.histograms import Bins, HistogramRequest


def make_bins(*sizes):
    return Bins([np.arange(size - 1) + 0.5 for size in sizes])


def test_constant_features_add_no_bundles():
    assert len(make_bins(32, 32, 1, 1).bundles) == 1


@pytest.mark.parametrize("sizes", [(32, 32, 5, 2, 2, 9, 1), (1500, 3, *[1] * 70)])
def test_block_histograms_match_naive_bincount(sizes):
    bins = make_bins(*sizes)
    rng = np.random.default_rng(1)
    num_rows = 40_001
    values = rng.integers(sizes, size=(num_rows, len(sizes)))
    labels = rng.integers(2**31, size=num_rows)
    digests = rng.integers(2**32, size=num_rows)
    batch = pa.record_batch(
        {"features": list(values.astype(float)), "label": labels, "digest": digests}
    )
    (block,) = bins.blocks(
        encoded_batch["records"].to_pylist() for encoded_batch in bins.encode([batch])
    )
    request = HistogramRequest(12_345, [(0, 20), (1, sizes[0])], [2, 3, 4])

    bootstrap_weights = histograms._DRAWS[
        digests * request.bootstrap % 2**32 >> 16
    ].astype(np.int64)
    node_ids = np.select([values[:, 0] > 20, values[:, 1] > 0], [2, 4], 3)
    for node_id, node_histograms in zip(
        request.nodes, histograms._Block(block, bins).histograms(request), strict=True
    ):
        bin_indices = (values + bins.starts)[node_ids == node_id].ravel()
        for totals, weights in zip(
            node_histograms,
            (bootstrap_weights, bootstrap_weights * labels),
            strict=True,
        ):
            expected = np.bincount(
                bin_indices, weights[node_ids == node_id].repeat(len(sizes)), sum(sizes)
            )
            assert totals.tolist() == expected.tolist()
