import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stopclock.llm.language_id import (
    drop_unidentified,
    identify_languages,
    smallest_hashes_per_language,
    load_language_model,
    save_language_model,
    train_language_model,
)
from stopclock.llm.queries import document_languages
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_dataframe, read_table_rows

# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "es": "la de mi ro ción",
    "fr": "la de mi ro eaux",
    "pt": "la de mi ro ção",
    "de": "st en ke ha sch",
    "nl": "st en ke ha ijk",
    "xx": "да ни ко",
}


def generate_sentence(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(1)
    rows = [
        (None, generate_sentence(rng, language, 40), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    return [
        *rows,
        *[rows[0]] * 200,
        (1, None, "ja"),
        (2, "123", "ko"),
        (3, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(
        make_dataframe(spark, training_rows).withColumn("draw", lit("x")),
        examples_per_side=30,
    )


def test_distinguishes_languages_within_a_family(model):
    assert model.families == [["de", "nl"], ["es", "fr", "pt"], ["xx"]]
    rng = random.Random(2)
    languages = list(SYLLABLES) * 50
    predicted, scores = model.predict(
        [generate_sentence(rng, language, 20) for language in languages]
    )
    assert (
        np.mean(predicted == languages) > 0.98
        and 0.8 < np.median(scores) <= scores.max() <= 1
    )


def test_training_ignores_row_order_and_duplicates(spark, training_rows, model):
    retrained_model = train_language_model(
        make_dataframe(spark, set(training_rows), partitions=3), examples_per_side=30
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(3)
    long_text = (
        f"{generate_sentence(rng, 'de', 500)} {generate_sentence(rng, 'fr', 40_000)}"
    )
    documents = make_dataframe(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 … €"),
            (4, long_text, "de"),
            (4, long_text, "de"),
        ],
    )
    documents = documents.withColumn("score", lit("mine"))
    predictions = identify_languages(documents, model).select(
        "doc_id", "lang_pred", col("score") > 0
    )
    assert_rows_equal(
        predictions,
        [
            (1, "und", False),
            (2, "und", False),
            (3, "und", False),
            (4, "fr", True),
            (4, "fr", True),
        ],
    )
    assert_rows_equal(
        drop_unidentified(documents, model), [(4, long_text, "de", None, "mine")] * 2
    )


def test_empty_and_single_language_models(spark):
    documents = make_dataframe(spark, [(1, "some words", "en"), (2, "42")])
    empty_model = train_language_model(make_dataframe(spark, []))
    assert_rows_equal(
        identify_languages(documents, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(
        drop_unidentified(documents, empty_model).select("doc_id"), [(1,)]
    )
    single_language_model = train_language_model(documents)
    assert_rows_equal(
        identify_languages(documents, single_language_model).select(
            "lang_pred", "score"
        ),
        [("en", 1.0), ("und", 0.0)],
    )
    assert not identify_languages(
        make_dataframe(spark, []), single_language_model
    ).collect()


def test_accuracy_on_held_out_documents(spark, medium_feed):
    labels = dict(read_table_rows(medium_feed, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, medium_feed).collect()
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels],
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )


def test_sample_contains_smallest_distinct_hashes_per_language(spark):
    rng = random.Random(1)
    hashes = {
        "en": [rng.getrandbits(64) - 2**63 for _ in range(3000)],
        "de": [-(2**63), -1, 0, 2**63 - 1] * 50,
        "fr": list(range(40)),
    }
    rows = [(lang, hash_value) for lang in hashes for hash_value in hashes[lang]]
    expected = [
        (lang, hash_value, rank)
        for lang in hashes
        for rank, hash_value in enumerate(sorted(set(hashes[lang]))[:20], 1)
    ]
    assert sorted(
        smallest_hashes_per_language(
            spark.createDataFrame(rows, "lang string, draw long"), 20
        ).collect()
    ) == sorted(expected)


def test_load_returns_latest_saved_model(spark, model, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_language_model(spark, str(tmp_path))
    for saved in (train_language_model(make_dataframe(spark, [])), model):
        save_language_model(spark, saved, str(tmp_path))
        loaded = load_language_model(spark, str(tmp_path))
        assert loaded.families == saved.families and np.array_equal(
            loaded.weights, saved.weights
        )
