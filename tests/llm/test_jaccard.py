import itertools
import random

import pytest
from pyspark.sql.functions import lit

from stopclock.llm.components import find_connected_components
from stopclock.llm.divide_skip import InvertedIndex
from stopclock.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from stopclock.llm.queries import near_duplicate_classes
from stopclock.llm.statements import NEAR_DUPLICATE_CLASSES
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    make_edge_case_rows,
    components,
    make_dataframe,
    generate_random_words,
    split_words,
)

SMALL_SHARD_SETTINGS = SimilaritySettings(shard_shingles=300)


def shingles_of(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def linked_pairs(shingle_sets, threshold_percent=75):
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


@pytest.fixture(scope="module")
def tangled_rows():
    """Near-duplicates around the threshold, a transitive chain, a shared prefix, exact duplicates and edge cases."""
    rng, texts = random.Random(5), []
    for num_copies in (2, 3, 10, 120):
        original = generate_random_words(rng, 80)
        for _ in range(num_copies):
            words = original[: rng.randint(70, 80)]
            for position in rng.sample(range(len(words)), rng.randint(1, 3)):
                words[position] = rng.choice(["the", "of"])
            texts.append(words)
    chain_words = generate_random_words(rng, 400)
    shared_prefix = generate_random_words(rng, 60)
    texts += [chain_words[start : start + 60] for start in range(0, 340, 8)]
    texts += [
        shared_prefix + generate_random_words(rng, rng.randint(5, 40))
        for _ in range(40)
    ]
    texts += [
        ["Short", "one"],
        ["short", "ONE"],
        ["short", "one", "more"],
        list("abcdefgh"),
        list("abcdefg"),
    ]
    texts += [generate_random_words(rng, 30)] * 50
    rng.shuffle(texts)
    return [
        *make_edge_case_rows(),
        *((100 + index, " ".join(words)) for index, words in enumerate(texts)),
    ]


@pytest.mark.parametrize("percent", [30, 75, 100])
def test_divide_skip_matches_brute_force(percent):
    rng = random.Random(percent)
    index = InvertedIndex(percent)
    actual_pairs = []
    shingle_sets = [
        set(rng.sample(range(size + 4), size))
        for size in rng.choices([1, 5, 9, 12, 150, 160], k=250)
    ]
    for node, shingles in enumerate(shingle_sets):
        for match in index.search(node, len(shingles), list(shingles)):
            assert match.overlap == len(shingles & shingle_sets[match.node])
            actual_pairs.append((match.node, node))
        index.add(node, node, len(shingles), list(shingles))
    assert sorted(actual_pairs) == linked_pairs(shingle_sets, percent)


def test_search_returns_one_match_per_group():
    index = InvertedIndex(75)
    for node in range(600):
        index.add(node, node % 3, 20, list(range(20)))
    assert [match.group for match in index.search(1, 20, list(range(20)))] == [0, 2]


def test_path_and_star_components_are_labelled_with_min_node(spark):
    path = random.Random(2).sample(range(150), 150)
    edges = [
        *itertools.pairwise(path),
        *((299, leaf) for leaf in range(200, 299)),
        (400, 400),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(4)
    )
    assert_rows_equal(
        roots,
        [
            *((node, 0) for node in range(1, 150)),
            *((node, 200) for node in range(201, 300)),
        ],
    )


def test_components_match_brute_force_across_many_shards(spark, tangled_rows):
    doc_ids = [doc_id for doc_id, _ in tangled_rows]
    shingle_sets = [shingles_of(text) for _, text in tangled_rows]
    component_ids = [
        min({doc_ids[node] for node in component} - {None}, default=None)
        for component in components(len(doc_ids), linked_pairs(shingle_sets))
    ]
    documents = make_dataframe(spark, tangled_rows, partitions=3).withColumns(
        {"node": lit("x"), "text_digest": lit(1)}
    )
    result = find_near_duplicates(documents, SMALL_SHARD_SETTINGS).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(result, zip(doc_ids, map(len, shingle_sets), component_ids))


def test_pairs_match_brute_force_across_many_shards(spark, tangled_rows):
    rows = [(doc_id, text) for doc_id, text in tangled_rows if doc_id is not None]
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
        if split_words(text)
    }
    doc_ids = list(min_id_by_text.values())
    shingles = list(map(shingles_of, min_id_by_text))
    expected = [
        (
            *sorted((doc_ids[a], doc_ids[b])),
            len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]),
        )
        for a, b in linked_pairs(shingles)
    ]
    pairs, members = find_similar_pairs(
        make_dataframe(spark, rows), SMALL_SHARD_SETTINGS
    )
    assert_rows_equal(pairs, expected)
    assert_rows_equal(
        members, [(doc_id, min_id_by_text.get(text, doc_id)) for doc_id, text in rows]
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = " ".join(generate_random_words(random.Random(1), 50))
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (None, "alone"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, rows).select(
            "doc_id", "text", lit(1).alias("key"), lit(2).alias("row")
        )
    )
    assert_rows_equal(deduplicated_df, [(*row, 1, 2) for row in [(2, text), *rows[4:]]])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_dataframe(spark, [])).isEmpty()


def test_near_duplicate_classes_match_reference_sql(spark, medium_feed):
    assert_matches_sql(
        near_duplicate_classes(spark, medium_feed), NEAR_DUPLICATE_CLASSES, medium_feed
    )
