"""Near-duplicate vector detection by collision counting (based on Huang et al., "Query-Aware LSH", 2015).

Two unit vectors *collide* on a random one-dimensional projection if one falls in a window centred on the other.
Similar vectors collide on most projections and unrelated ones on few, so only pairs with enough collisions are verified.

A window covers a fixed fraction of all vectors, so counting over the full dataset would be quadratic. Collisions are
therefore counted within LSH buckets (*cells*), using enough random hyperplanes to keep buckets small and enough
independent hash tables that a similar pair shares at least one bucket. The number of tables and the collision
threshold are both derived from the target recall. Skewed buckets are split into blocks, and each pair of blocks
(a *tile*) is compared in a separate task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from stopclock.frames import join_lookup
from stopclock.llm.arrays import to_list_array, to_matrix
from stopclock.llm.columns import is_usable_vector
from stopclock.llm.components import find_connected_components, find_local_components
from stopclock.llm.scratch import workspace
from stopclock.storage.tables import materialize

# Half-width of the collision window, as a multiple of the distance between two vectors at the threshold.
_COLLISION_WINDOW = 1.5
_MAX_BUCKET_BITS = 40
_TABLES_PER_SHUFFLE = 4


@dataclass(frozen=True)
class LshSettings:
    """Similarity threshold and LSH tuning parameters for near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity for a match, inclusive. Pairs below it never match.
        recall: Probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
        projections: Number of random projections used for collision counting.
        cell_rows: Maximum average number of vectors per bucket. Buckets over twice this size are split into blocks.
    """

    min_cosine: float = 0.95
    recall: float = 0.999
    projections: int = 32
    cell_rows: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")

    @property
    def half_window(self) -> float:
        """Maximum distance between two projected values that counts as a collision."""
        return _COLLISION_WINDOW * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """Highest collision count that a pair at ``min_cosine`` misses with probability <= ``(1 - recall) / 2``."""
        p_hit = math.erf(_COLLISION_WINDOW / math.sqrt(2))
        trials = self.projections
        pmf = (
            math.comb(trials, hits) * p_hit**hits * (1 - p_hit) ** (trials - hits)
            for hits in range(trials)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def cell_layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hyperplanes per table and the number of hash tables for ``num_vectors`` vectors.

        Bucketing uses half of the false-negative budget (``1 - recall``); ``min_collisions`` uses the other half.
        """
        num_bits = min(
            math.ceil(math.log2(max(num_vectors / self.cell_rows, 1))), _MAX_BUCKET_BITS
        )
        p_same_bucket = (1 - math.acos(self.min_cosine) / math.pi) ** num_bits
        return num_bits, (
            math.ceil(math.log((1 - self.recall) / 2, 1 - p_same_bucket))
            if num_bits
            else 1
        )


def find_duplicate_vectors(
    embeddings: DataFrame, settings: LshSettings = LshSettings()
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` is the number of other rows that match directly, ``component_id`` is the smallest id in the connected
    component, and ``kept`` marks the row with that id. Cosine similarity is computed in double precision. Identical
    vectors are deduplicated before the search, and tasks emit counts and spanning edges rather than all matching pairs.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. Vectors of different
    dimensions never match. Each input row produces one output row, so duplicate rows match each other. A null id is
    kept only if its component has no non-null id. Other columns are ignored, and empty input gives an empty result.
    """
    vector = col("embedding")
    key = when(
        is_usable_vector(vector),
        concat_ws(" ", xxhash64(vector), xxhash64(size(vector), vector)),
    )
    rows = embeddings.select("vec_id", "embedding", key.alias("key"))
    valid_rows = rows.filter(col("key").isNotNull())
    with workspace(embeddings.sparkSession) as save_result:
        num_bits, num_tables = settings.cell_layout(valid_rows.count())
        nodes = valid_rows.groupBy("key").agg(
            first(vector).alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        nodes = nodes.withColumn(
            "cells", _lsh_buckets(vector, num_bits, num_tables, settings.seed)
        )
        nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id()), "vectors"
        )
        pass_results = (
            _search_tables(nodes, first_table, settings)
            for first_table in range(0, num_tables, _TABLES_PER_SHUFFLE)
        )
        matches = reduce(DataFrame.union, pass_results)

        match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = nodes.select("key", "node", "copies", "first_id").join(
            match_counts, "node", "left"
        )
        nodes = nodes.join(
            find_connected_components(matches.select("node", "root")), "node", "left"
        )
        nodes = nodes.withColumn("root", coalesce("root", "node"))
        nodes = join_lookup(
            nodes,
            nodes.groupBy("root").agg(F.min("first_id").alias("smallest_id")),
            ["root"],
        )
        component_id = coalesce("smallest_id", "vec_id")
        result = join_lookup(rows.drop("embedding"), nodes, ["key"]).select(
            "vec_id",
            (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return save_result(result, "duplicate-vectors")


def _lsh_buckets(vector: Column, num_bits: int, num_tables: int, seed: int) -> Column:
    """Return a vector's bucket id in each hash table: its dimension followed by one sign bit per hyperplane."""

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        bucket_ids = np.empty((len(vectors), num_tables), np.int64)
        for dim in np.unique(dims).tolist():
            unit_vectors = _normalise_rows(vectors.filter(dims == dim))
            rng = np.random.default_rng([seed, dim, 0])
            for table in range(num_tables):
                sign_bits = unit_vectors @ rng.standard_normal((dim, num_bits)) > 0
                bucket_ids[dims == dim, table] = dim << _MAX_BUCKET_BITS | sign_bits @ (
                    1 << np.arange(num_bits)
                )
        return to_list_array(
            bucket_ids.ravel(), num_tables * np.arange(len(vectors) + 1)
        )

    return compute_buckets(vector)


def _search_tables(
    nodes: DataFrame, first_table: int, settings: LshSettings
) -> DataFrame:
    """Search one batch of hash tables. Batching limits how many copies of each vector are shuffled at once."""
    bucketed = nodes.select(
        "node",
        "copies",
        "embedding",
        "cells",
        posexplode("cells").alias("table", "cell"),
    )
    bucketed = bucketed.filter(
        col("table").between(first_table, first_table + _TABLES_PER_SHUFFLE - 1)
    )
    block_counts = bucketed.groupBy("table", "cell").agg(
        ceil(count("*") / (2 * settings.cell_rows)).alias("blocks")
    )
    skewed_buckets = materialize(
        block_counts.filter(col("blocks") > 1), "crowded-cells"
    )
    num_blocks = coalesce("blocks", lit(1))
    tiles = (
        join_lookup(bucketed, skewed_buckets, ["table", "cell"])
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("table", "cell", "low", "high")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, settings)

    return materialize(
        tiles.applyInArrow(search_tile, "node long, links long, root long"), "links"
    )


def _search_tile(tile: pa.Table, settings: LshSettings) -> pa.Table:
    """Compare a block with itself or another, returning each matched node's matching row count and local root."""
    unit_vectors = _normalise_rows(tile["embedding"])
    block_ids = tile["block"].to_numpy()
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    rng = np.random.default_rng([settings.seed, unit_vectors.shape[1], 1])
    projected = (
        rng.standard_normal((settings.projections, unit_vectors.shape[1]))
        @ unit_vectors.T
    )
    is_candidate = (
        _count_collisions(projected[:, left], projected[:, right], settings.half_window)
        >= settings.min_collisions
    )
    if low == high:
        is_candidate = np.triu(is_candidate, 1)

    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left, right = left[left_mask], right[right_mask]
    is_match = is_candidate[np.ix_(left_mask, right_mask)] & (
        unit_vectors[left] @ unit_vectors[right].T >= settings.min_cosine
    )
    # Count a pair only in the first table where it shares a bucket, to avoid double counting.
    for earlier_buckets in to_matrix(tile["cells"], np.int64).T[:table]:
        is_match &= earlier_buckets[left, None] != earlier_buckets[right]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(unit_vectors), np.int64)
    match_counts[left] += is_match @ copies[right]
    match_counts[right] += copies[left] @ is_match
    rows, columns = np.nonzero(is_match)
    roots = find_local_components(len(nodes), left[rows], right[columns])
    return pa.table(
        {"node": nodes, "links": match_counts, "root": nodes[roots]}
    ).filter(match_counts > 0)


def _count_collisions(
    queries: np.ndarray, candidates: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections on which each query-candidate pair collides. Inputs have one row per projection."""
    counts = np.zeros(
        (queries.shape[1], candidates.shape[1]), np.min_scalar_type(len(queries))
    )
    ranks = np.empty(candidates.shape[1], np.min_scalar_type(2 * candidates.shape[1]))
    for centres, values in zip(queries, candidates):
        order = np.argsort(values)
        ranks[order] = np.arange(len(order))
        start = np.searchsorted(values[order], centres - half_window).astype(
            ranks.dtype
        )
        end = np.searchsorted(values[order], centres + half_window, "right").astype(
            ranks.dtype
        )
        # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
        counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _normalise_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = to_matrix(vectors)
    # Scale first to avoid overflow or underflow when squaring very large or very small values.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
