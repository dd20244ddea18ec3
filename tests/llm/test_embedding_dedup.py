import math

import numpy as np
from pyspark.sql.functions import lit

from stopclock.llm.embedding_dedup import LshSettings, find_duplicate_vectors
from stopclock.llm.queries import embedding_duplicates
from tests.compare import assert_rows_equal
from tests.llm.corpora import VECTOR_SCHEMA, components, make_dataframe, read_table_rows


def brute_force_deduplicate(vectors):
    unit_vectors = np.array(vectors, np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    node_components = components(len(unit_vectors), zip(*np.nonzero(adjacency)))
    return [
        (node, int(adjacency[node].sum()) - 1, min(component), node == min(component))
        for node, component in enumerate(node_components)
    ]


def test_matches_brute_force_with_skewed_cells_duplicates_and_transitive_chain(spark):
    rng = np.random.default_rng(1)
    dense_cluster = rng.normal(size=16) + 0.1 * rng.normal(size=(120, 16))
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0] * 14] for step in range(12)]
    vectors = np.vstack(
        [
            rng.normal(size=(150, 16)),
            dense_cluster,
            [dense_cluster[0]] * 40,
            7 * dense_cluster[:5],
            chain,
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).tolist()
    embeddings = make_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA).withColumns(
        {"key": lit(1), "kept": lit("x")}
    )
    assert_rows_equal(
        find_duplicate_vectors(embeddings, LshSettings(recall=0.99999, cell_rows=40)),
        brute_force_deduplicate(vectors),
    )


def test_recall_is_calibrated_at_threshold_with_no_false_positives(spark):
    rng, vectors = np.random.default_rng(2), []
    for cosine in [0.9501] * 500 + [0.9499] * 100:
        base, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        vectors += [
            base.tolist(),
            (cosine * base + math.sqrt(1 - cosine**2) * orthogonal).tolist(),
        ]
    result = find_duplicate_vectors(
        make_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA),
        LshSettings(recall=0.99, cell_rows=100),
    )
    matched_ids = [row.vec_id for row in result.filter("n_links > 0").collect()]
    assert len(matched_ids) >= 0.98 * 1000 and max(matched_ids) < 1000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 1.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    expected = (
        [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 21]]
        + [(20, 2, 20, True)] * 2
        + [(None, 2, 20, False)]
    )
    assert_rows_equal(
        find_duplicate_vectors(make_dataframe(spark, rows, VECTOR_SCHEMA)), expected
    )
    assert find_duplicate_vectors(make_dataframe(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_full_table_matches_brute_force(spark, small_feed):
    vectors = [
        vector
        for _, vector in sorted(
            read_table_rows(small_feed, "embeddings", "vec_id", "embedding")
        )
    ]
    assert_rows_equal(
        embedding_duplicates(spark, small_feed), brute_force_deduplicate(vectors)
    )
