import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stopclock.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from stopclock.llm.queries import source_mix
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_dataframe, read_table_rows, split_words
from tests.settings import spark_settings

WEIGHT_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


def compute_reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def assert_valid_mixing_plan(plan, documents):
    assert_rows_equal(
        [(row.doc_id, row.size) for row in plan],
        [(doc_id, len(split_words(text))) for doc_id, text, *_ in documents],
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_reference_targets(sizes).items():
        rows, sampling_rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(
            math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate) <= 3
            for row in rows
            if row.size
        )
        assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
            row.size for row in rows
        )


@pytest.fixture(scope="module")
def uneven_rows():
    rng = random.Random(1)
    counts = {
        "A": 3,
        "Z": 900,
        "a": 60,
        "": 40,
        "é": 25,
        "null": 30,
        "\U0001f600": 70,
        "\uffee": 10,
        None: 50,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "x\t" * rng.choice([1, 7, rng.randrange(90)]), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        *[rows[5]] * 20,
        (None, "no id", None, "a"),
        (-1, None, None, "blank"),
        (-2, " ", None, "Z"),
    ]


def test_sampled_sizes_are_within_one_document_of_capped_targets(spark, uneven_rows):
    documents = make_dataframe(spark, uneven_rows)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = assign_cyclic_weights(documents, (5, 2, 1))
    plan = plan_mix(documents, weights).collect()
    assert_valid_mixing_plan(plan, uneven_rows)

    reordered_df = make_dataframe(spark, uneven_rows[::-1], partitions=5).withColumns(
        {"size": lit("x"), "row": lit(1)}
    )
    mixed_df = mix_sources(reordered_df, weights)
    assert mixed_df.columns == reordered_df.columns
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_excludes_unweighted_sources_and_caps_upsampling_at_max_repeats(spark):
    documents = make_dataframe(
        spark,
        [
            (1, "a b", None, "in"),
            (2, "a b c d e f", None, "out"),
            (3, "a", None, "zero"),
        ],
    )
    weights = make_dataframe(
        spark, [("in", 1.0), ("zero", 0.0), ("absent", 9.0)], WEIGHT_SCHEMA
    )
    plan = plan_mix(documents, weights, MixSettings(share=2.0, max_repeats=4))
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(1, 8.0, 4), (2, 0.0, 0), (3, 0.0, 0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    documents = make_dataframe(spark, rows)
    assert not mix_sources(
        documents, assign_cyclic_weights(documents, (5, 2, 1))
    ).collect()


def test_full_corpus_produces_valid_mixing_plan(spark, medium_feed):
    plan = source_mix(spark, medium_feed).collect()
    assert_valid_mixing_plan(
        plan, read_table_rows(medium_feed, "documents", "doc_id", "text")
    )
    assert all(row.taken == row.size * row.copies for row in plan)
