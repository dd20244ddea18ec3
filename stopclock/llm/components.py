"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from stopclock.frames import join_lookup
from stopclock.storage.tables import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    The input is an edge list with two long columns. Root nodes have no output row. Large-star and small-star steps
    alternate until every component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    The number of iterations is roughly logarithmic in the longest path. Each step is a partial aggregation and a
    join, so no task has to collect all the edges of a node.
    """
    edges = materialize(
        input_edges.toDF("left", "right").mapInArrow(
            _contract_batch_edges, "node long, root long"
        ),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each of nodes 0 to ``num_nodes - 1``, given in-memory edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_batch_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve components locally within each batch, which avoids most of the distributed iterations."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([batch["left"], batch["right"]]), return_inverse=True
        )
        roots = nodes[find_local_components(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an outgoing edge has degree 1. Edges point from larger to smaller nodes."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return not degrees.filter((col("points") == 1) & (col("edges") > 1)).count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return join_lookup(edges, min_neighbours, ["root"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its targets to the smallest of those targets."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, min_neighbours, ["node"])
        .select(source, "smallest")
        .toDF("node", "root")
        .distinct()
    )
