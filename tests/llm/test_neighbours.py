import math

import numpy as np
import pytest
from pyspark.sql.functions import lit, size

from stopclock.llm.centroids import CentroidGraph, fit_balanced_centroids
from stopclock.llm.neighbours import IndexSettings, VectorIndex
from stopclock.llm.queries import nearest_neighbours
from tests.compare import assert_rows_equal
from tests.llm.corpora import VECTOR_SCHEMA, make_dataframe, read_table_rows


def brute_force_neighbours(vectors, query_ids):
    vectors, rows = np.array(vectors, np.float64), []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1).tolist()
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:10]
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_clusters_are_balanced_on_skewed_data():
    points = np.array([0, 1, 2, 3, 4, 1000.0])[:, None]
    assert sorted(fit_balanced_centroids(points, 3).ravel()) == [0.5, 2.5, 502]


def test_graph_selects_centroids_within_distance_ratio():
    rng = np.random.default_rng(1)
    graph = CentroidGraph(fit_balanced_centroids(rng.normal(size=(8000, 6)), 1000))
    for query in rng.normal(size=(50, 6)):
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        assert set(graph.select(query, 1.4, 1)) == set(
            np.flatnonzero(distances <= 1.4 * distances.min())
        )


def test_high_recall_with_few_probes_on_clustered_vectors_with_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = 5 * rng.normal(size=(40, 12))[rng.integers(40, size=3000)] + rng.normal(
        size=(3000, 12)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    embeddings = make_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    ).withColumns({"lists": lit(1), "rank": lit("x")})
    index = VectorIndex.build(
        embeddings, IndexSettings(list_rows=20, sample_rows=1500, piece_rows=100)
    )
    queries = embeddings.filter("vec_id % 50 = 0")
    expected = brute_force_neighbours(vectors, range(0, 3000, 50))
    assert_rows_equal(index.exact_search(queries), expected)
    assert (
        index.measure_recall(queries)
        == recall(index.search(queries).collect(), expected)
        >= 0.95
    )
    assert (
        index.vectors.count() == 3000
        and not index.vectors.filter(size("lists") > 1).isEmpty()
    )
    assert (
        len(index.graph.select(vectors[1], index.ratio, 11))
        < len(index.graph.centroids) / 4
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [1.0, 2.0]),
        (11, [3.0, 0.0]),
    ]
    embeddings = make_dataframe(spark, rows, VECTOR_SCHEMA)
    assert_rows_equal(
        VectorIndex.build(embeddings).search(embeddings.filter("vec_id <= 10")),
        [(10, 1, 11, 2.0), (10, 2, 12, 2.0)],
    )
    assert (
        VectorIndex.build(make_dataframe(spark, [], VECTOR_SCHEMA))
        .search(embeddings)
        .isEmpty()
    )


def test_high_recall_on_full_unclustered_table(spark, small_feed):
    vectors = [
        vector
        for _, vector in sorted(
            read_table_rows(small_feed, "embeddings", "vec_id", "embedding")
        )
    ]
    actual = nearest_neighbours(spark, small_feed).collect()
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 100))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9

    embeddings = make_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA)
    assert (
        VectorIndex.build(embeddings, IndexSettings(list_rows=8)).measure_recall(
            embeddings
        )
        >= 0.95
    )


@pytest.mark.parametrize("count", [0, 300])
def test_reloaded_index_returns_same_neighbours(spark, tmp_path, count):
    with pytest.raises(FileNotFoundError):
        VectorIndex.load(spark, str(tmp_path))
    embeddings = make_dataframe(
        spark,
        enumerate(np.random.default_rng(3).normal(size=(count, 4)).tolist()),
        VECTOR_SCHEMA,
    )
    index = VectorIndex.build(embeddings, IndexSettings(neighbours=3, list_rows=10))
    queries = embeddings.filter("vec_id < 9")
    index.save(str(tmp_path))
    loaded = VectorIndex.load(spark, str(tmp_path))
    assert (loaded.ratio, loaded.settings) == (index.ratio, index.settings)
    assert np.array_equal(loaded.graph.centroids, index.graph.centroids)
    actual = sorted(loaded.search(queries).collect())
    assert actual == sorted(index.search(queries).collect()) and len(actual) == 3 * min(
        count, 9
    )
