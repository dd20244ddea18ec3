"""Approximate Euclidean nearest neighbour search over balanced posting lists (based on Chen et al., "SPANN", 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to the next
nearest lists. A query traverses a centroid graph and scans the lists whose centroid distance is within a pruning ratio
of the nearest. The ratio is calibrated against exact search, so unclustered data increases scan cost rather than
reducing recall.

Vectors are skipped if they are null, empty or all zeros, contain a null or non-finite component, have a null id, or do
not have the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector. Other
columns are ignored.
"""

from __future__ import annotations

import math
import sys
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from stopclock.frames import top_n_per_group, join_lookup
from stopclock.llm.arrays import to_list_array, to_matrix, sizes_to_offsets
from stopclock.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_rows,
    squared_distances,
)
from stopclock.llm.columns import is_usable_vector
from stopclock.llm.scratch import workspace
from stopclock.storage.files import read_json, write_json
from stopclock.storage.tables import materialize, save_table
from stopclock.storage.versions import find_latest_version, new_version

_MIN_SAMPLE_ROWS_PER_LIST = 8
_QUERIES_PER_BLOCK = 1024
_ROUNDING_TOLERANCE = 1e-12
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a vector index.

    Attributes:
        neighbours: Number of neighbours returned per query.
        recall: Target recall used to calibrate the pruning ratio.
        list_rows: Target vectors per centroid, before replication. The sample size limits the number of centroids.
        max_replicas: Maximum number of posting lists a vector is assigned to.
        replica_ratio: A vector is replicated to centroids within this multiple of its nearest centroid's distance.
        sample_rows: Maximum number of vectors used to fit the centroids, with at least eight per centroid. Fitting
            runs on the driver. All vectors are indexed, whether sampled or not.
        calibration_rows: Maximum number of vectors used as queries to calibrate the pruning ratio.
        piece_rows: Longer posting lists are split into equal shards. Every shard is scanned, each in its own task.
    """

    neighbours: int = 10
    recall: float = 0.98
    list_rows: int = 256
    max_replicas: int = 3
    replica_ratio: float = 1.1
    sample_rows: int = 32_768
    calibration_rows: int = 256
    piece_rows: int = 2048


@dataclass(frozen=True)
class VectorIndex:
    """An index of materialized ``vectors`` with their posting ``lists``, the centroid graph and the pruning ratio."""

    vectors: DataFrame
    graph: CentroidGraph
    ratio: float
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Index all valid vectors. If there are none, every search returns an empty result."""
        with workspace(embeddings.sparkSession) as persist:
            vectors = materialize(_prepare_vectors(embeddings), "vectors")
            dimension_counts = vectors.groupBy(
                size("embedding").alias("length")
            ).count()
            dimension, num_vectors = dimension_counts.orderBy(
                desc("count"), "length"
            ).first() or (0, 0)
            vectors = vectors.filter(size("embedding") == dimension)
            centroids = (
                _fit_centroids(vectors, num_vectors, settings)
                if num_vectors
                else np.zeros((1, 0))
            )
            assigned = persist(
                vectors.withColumn("lists", _assign_posting_lists(centroids, settings)),
                "vector-index",
            )
            index = cls(assigned, CentroidGraph(centroids), 1.0, settings)
            return (
                replace(index, ratio=index._calibrated_ratio())
                if num_vectors
                else index
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Load the latest index version from ``folder``. Raises ``FileNotFoundError`` if there is none."""
        if (version := find_latest_version(spark, folder)) is None:
            raise FileNotFoundError(f"Vector index not found: {folder}")
        metadata = read_json(spark, f"{version}/index.json")
        centroids = spark.read.parquet(f"{version}/centroids").toArrow().sort_by("list")
        graph = CentroidGraph(to_matrix(centroids["centroid"]))
        return cls(
            spark.read.parquet(f"{version}/vectors"),
            graph,
            metadata["ratio"],
            IndexSettings(**metadata["settings"]),
        )

    def save(self, folder: str) -> None:
        """Save a new index version for later jobs to search. An interrupted save leaves the previous one intact."""
        spark = self.vectors.sparkSession
        centroids = self.graph.centroids
        centroid_array = to_list_array(
            centroids.ravel(), centroids.shape[1] * np.arange(len(centroids) + 1)
        )
        centroids_df = spark.createDataFrame(
            pa.table({"list": np.arange(len(centroids)), "centroid": centroid_array})
        )
        with new_version(spark, folder) as version:
            save_table(self.vectors, f"{version}/vectors")
            save_table(centroids_df, f"{version}/centroids")
            write_json(
                spark,
                f"{version}/index.json",
                {"ratio": self.ratio, "settings": asdict(self.settings)},
            )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate nearest neighbours of each query, excluding its own id.

        The columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (the distance in double precision).
        Ties are broken by the smaller id. A query returns fewer rows only if the index has too few vectors.
        """
        graph = self.graph
        ratio = self.ratio
        min_lists = self.settings.neighbours + 1

        @arrow_udf("array<int>")
        def select_lists(vectors: pa.Array) -> pa.Array:
            # Every list is the primary list of some vector, so neighbours + 1 lists always hold enough candidates.
            return pa.array(
                [graph.select(query, ratio, min_lists) for query in to_matrix(vectors)],
                pa.list_(pa.int32()),
            )

        probes = materialize(
            self._fitting(queries).withColumn("lists", select_lists("embedding")),
            "probes",
        )
        return _scan(probes, self.vectors, self.settings)

    def exact_search(self, queries: DataFrame) -> DataFrame:
        """Run a brute-force version of ``search``, comparing each block of queries with every shard of vectors."""
        single_list = array(lit(0))
        probes = materialize(
            self._fitting(queries).withColumn("lists", single_list), "probes"
        )
        return _scan(
            probes, self.vectors.withColumn("lists", single_list), self.settings
        )

    def measure_recall(self, queries: DataFrame) -> float | None:
        """Return the recall of ``search`` against exact search, or ``None`` if the queries have no neighbours."""
        with workspace(queries.sparkSession):
            retrieved = self.search(queries).select(
                "query_id", "vec_id", lit(1).alias("found")
            )
            comparison = self.exact_search(queries).join(
                retrieved, ["query_id", "vec_id"], "left"
            )
            return comparison.agg(avg(coalesce("found", lit(0)))).first()[0]

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _prepare_vectors(queries).filter(
            size("embedding") == self.graph.centroids.shape[1]
        )

    def _calibrated_ratio(self) -> float:
        """Return the smallest pruning ratio that reaches the target recall on a sample of queries."""
        sample_queries = _sample_vectors(
            self.vectors, self.settings.calibration_rows, "trial"
        )
        ground_truth = self.exact_search(sample_queries).join(
            self.vectors.select("vec_id", "lists"), "vec_id"
        )
        distances_by_query = {
            row.vec_id: np.linalg.norm(self.graph.centroids - row.embedding, axis=1)
            for row in sample_queries.collect()
        }
        ratios = []
        for query_id, list_ids in ground_truth.select("query_id", "lists").collect():
            distances = distances_by_query[query_id]
            required_distance = float(distances[list_ids].min())
            is_always_scanned = (
                np.count_nonzero(distances < required_distance)
                <= self.settings.neighbours
            )
            ratios.append(
                1.0
                if is_always_scanned
                else required_distance / max(float(distances.min()), sys.float_info.min)
            )
        return float(
            np.quantile(ratios or [1.0], self.settings.recall, method="higher")
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_usable_vector(col("embedding"))
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_vectors(vectors: DataFrame, num_rows: int, salt: str) -> DataFrame:
    return (
        vectors.select("vec_id", "embedding")
        .orderBy(xxhash64(lit(salt), "vec_id"))
        .limit(num_rows)
    )


def _fit_centroids(
    vectors: DataFrame, num_vectors: int, settings: IndexSettings
) -> np.ndarray:
    # Downsample first so that each task does not send a full sample's worth of rows.
    downsampled = vectors.filter(
        pmod(xxhash64("vec_id"), lit(num_vectors)) < 2 * settings.sample_rows
    )
    sample = to_matrix(
        _sample_vectors(downsampled, settings.sample_rows, "fit").toArrow()["embedding"]
    )
    num_centroids = min(
        math.ceil(num_vectors / settings.list_rows),
        math.ceil(len(sample) / _MIN_SAMPLE_ROWS_PER_LIST),
    )
    centroids = np.unique(fit_balanced_centroids(sample, num_centroids), axis=0)
    return centroids[np.unique(find_nearest_rows(sample, centroids, 1)[0])]


def _assign_posting_lists(centroids: np.ndarray, settings: IndexSettings) -> Column:
    @arrow_udf("array<int>")
    def assign_lists(vectors: pa.Array) -> pa.Array:
        nearest, distances = find_nearest_rows(
            to_matrix(vectors), centroids, settings.max_replicas
        )
        is_close = distances <= settings.replica_ratio * distances[:, :1]
        is_close[:, 0] = True
        return to_list_array(
            nearest[is_close].astype(np.int32), sizes_to_offsets(is_close.sum(axis=1))
        )

    return assign_lists("embedding")


def _scan(probes: DataFrame, vectors: DataFrame, settings: IndexSettings) -> DataFrame:
    """Cogroup each query block with each shard of the same posting list, and rank the nearest candidates per query."""
    probes, postings = (
        df.select("vec_id", "embedding", explode("lists").alias("list"))
        for df in (probes, vectors)
    )
    block_counts = probes.groupBy("list").agg(
        ceil(count("*") / _QUERIES_PER_BLOCK).alias("blocks")
    )
    shard_counts = postings.groupBy("list").agg(
        ceil(count("*") / settings.piece_rows).alias("pieces")
    )
    grid_shapes = materialize(block_counts.join(shard_counts, "list"), "list-shapes")

    def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str):
        tiles = join_lookup(df, grid_shapes, ["list"], "inner").withColumn(
            salt_col, pmod(xxhash64("vec_id"), col(salt_col))
        )
        tiles = tiles.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )
        return tiles.toDF(*tiles.columns).groupBy("list", "blocks", "pieces")

    def scan_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _nearest_in_tile(queries, candidates, settings.neighbours)

    tiles = group_by_tile(probes, "blocks", "pieces").cogroup(
        group_by_tile(postings, "pieces", "blocks")
    )
    matches = tiles.applyInArrow(
        scan_tile, "query_id long, vec_id long, score double"
    ).distinct()
    ranked = top_n_per_group(
        matches, ["query_id"], ["score", "vec_id"], settings.neighbours
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _nearest_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Shortlist candidates with a matrix product, allowing for rounding error, then rerank by exact distance."""
    if not (queries.num_rows and candidates.num_rows):
        return _RESULT_SCHEMA.empty_table()
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors = to_matrix(queries["embedding"])
    candidate_vectors = to_matrix(candidates["embedding"])
    approx_sq_distances = squared_distances(query_vectors, candidate_vectors)
    kth = min(k, len(candidate_ids) - 1)
    tolerance = _ROUNDING_TOLERANCE * (
        np.square(query_vectors).sum(axis=1)
        + np.square(candidate_vectors).sum(axis=1).max()
    )
    is_pruned = (
        approx_sq_distances
        > (np.partition(approx_sq_distances, kth, axis=1)[:, kth] + tolerance)[:, None]
    )
    neighbour_ids, scores = [], []
    for query_vector, is_shortlisted in zip(
        query_vectors, ~is_pruned & (query_ids[:, None] != candidate_ids)
    ):
        exact_distances = np.sqrt(
            np.square(candidate_vectors[is_shortlisted] - query_vector).sum(axis=1)
        )
        top_k = np.lexsort((candidate_ids[is_shortlisted], exact_distances))[:k]
        neighbour_ids.append(candidate_ids[is_shortlisted][top_k])
        scores.append(exact_distances[top_k])
    repeated_query_ids = np.repeat(query_ids, list(map(len, scores)))
    return pa.table(
        [repeated_query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )
