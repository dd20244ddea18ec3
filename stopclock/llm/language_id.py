"""Two-stage language identification: predict the language family, then classify one-vs-one within that family.

Related languages share most of their n-grams, so a classifier that must also separate them from all other languages
learns little about how they differ from each other. A dedicated pairwise classifier does.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    struct,
    xxhash64,
    zeroifnull,
)

from stopclock.frames import top_n_per_group, join_lookup
from stopclock.llm.arrays import to_list_array, chunk_texts
from stopclock.llm.columns import valid_utf8_text
from stopclock.llm.language_model import (
    NUM_FEATURES,
    LanguageModel,
    build_class_splits,
    fit_linear_svm,
    profile,
)
from stopclock.llm.scratch import workspace
from stopclock.operators.ordered import preceding_rows_window
from stopclock.storage.files import read_json, write_json
from stopclock.storage.tables import materialize, save_table
from stopclock.storage.versions import find_latest_version, new_version

UNDETERMINED = "und"
MAX_CLASSIFIERS = 1000

# ISO 639-1 codes grouped by language family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Bantu": ("rw", "sn", "sw", "xh", "zu"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = (16, 64)
_MIN_LONG = -(1 << 63)


def train_language_model(
    documents: DataFrame,
    examples_per_side: int = 500,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on the documents that have a non-null ``lang`` and at least one letter in ``text``.

    Each binary classifier is fitted in its own task on a bounded sample: ``examples_per_side`` distinct texts per
    class, split evenly across that class's languages. The sample depends only on the texts, not on row order or
    duplicates. A language not listed in ``families`` forms its own family.

    If no documents qualify, the model is empty. The model takes 128 KiB per classifier and is sent to every task,
    so ``ValueError`` is raised if the labels would need more than ``MAX_CLASSIFIERS``.
    """
    labelled = documents.filter(col("lang").isNotNull()).select(
        "lang", valid_utf8_text().alias("text")
    )
    labelled = labelled.filter(col("text").rlike(_LETTER)).withColumn(
        "draw", xxhash64("text")
    )
    with workspace(documents.sparkSession):
        sampled_hashes = materialize(
            smallest_hashes_per_language(labelled, examples_per_side), "drawn-texts"
        )
        max_hashes = dict(
            sampled_hashes.groupBy("lang")
            .max("draw")
            .orderBy("lang")
            .take(MAX_CLASSIFIERS + 1)
        )
        family_groups = _group_into_families(list(max_hashes), families)
        num_classifiers = len(family_groups) + sum(
            math.comb(len(family), 2) for family in family_groups
        )
        if num_classifiers > MAX_CLASSIFIERS:
            raise ValueError(
                f"These language labels would need more than {MAX_CLASSIFIERS} machines"
            )
        weights = np.zeros((NUM_FEATURES, num_classifiers), np.float32)
        if family_groups:
            max_hash = map_from_arrays(
                lit(list(max_hashes)), lit(list(max_hashes.values()))
            )[col("lang")]
            sample = labelled.filter(col("draw") <= max_hash).dropDuplicates(
                ["lang", "draw"]
            )
            examples = _assign_to_classifiers(
                join_lookup(sample, sampled_hashes, ["lang", "draw"]),
                family_groups,
                examples_per_side,
            )
            fitted = (
                examples.groupBy("machine")
                .applyInArrow(_fit_classifier, "machine int, weights array<float>")
                .toArrow()
            )
            weights[:, fitted["machine"].to_numpy()] = np.stack(
                fitted["weights"].to_numpy(), axis=1
            )
    return LanguageModel(family_groups, weights)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a new model version for use on unlabelled corpora. An interrupted save leaves the previous one intact."""
    indices = np.arange(model.weights.shape[1] + 1)
    weights = pa.table(
        {
            "machine": indices[:-1],
            "weights": to_list_array(model.weights.T.ravel(), NUM_FEATURES * indices),
        }
    )
    with new_version(spark, folder) as version:
        save_table(spark.createDataFrame(weights), f"{version}/machines")
        write_json(spark, f"{version}/families.json", model.families)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the latest model version from ``folder``. Raises ``FileNotFoundError`` if there is none."""
    if (version := find_latest_version(spark, folder)) is None:
        raise FileNotFoundError(f"Language model not found: {folder}")
    classifiers = spark.read.parquet(f"{version}/machines").toArrow().sort_by("machine")
    weights = (
        classifiers["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(classifiers.num_rows, NUM_FEATURES)
    )
    return LanguageModel(
        read_json(spark, f"{version}/families.json"), np.ascontiguousarray(weights.T)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, both computed only from the full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model is empty.
    Ties are broken alphabetically by language. The row count is preserved and there is no shuffle. Other columns
    pass through, but existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    @arrow_udf("language string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_pattern = regex.compile(_LETTER)
        for batch in batches:
            for chunk in chunk_texts(batch):
                texts = batch[chunk].to_pylist()
                languages = np.full(len(texts), UNDETERMINED, object)
                scores = np.zeros(len(texts))
                if model.families:
                    rows = [
                        row
                        for row, text in enumerate(texts)
                        if letter_pattern.search(text)
                    ]
                    languages[rows], scores[rows] = model.predict(
                        [texts[row] for row in rows]
                    )
                yield pa.StructArray.from_arrays(
                    [pa.array(languages, pa.string()), scores], ["language", "score"]
                )

    predictions = documents.withColumn("lang_pred", predict_language(valid_utf8_text()))
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.language"), "score": col("lang_pred.score")}
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents whose language is identified with at least ``min_score``, preserving the input schema.

    An empty model cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.families:
        return documents.filter(valid_utf8_text().rlike(_LETTER))
    predictions = identify_languages(
        documents.select("text", struct("*").alias("row")), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def smallest_hashes_per_language(df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` smallest distinct hashes (column ``draw``) per ``lang``, with a 1-based ``rank``.

    A plain top-k would shuffle ``count`` rows from every task to a single one. Instead, the hashes are first counted
    in 64 buckets of doubling width and only the required buckets are ranked. That is at most about twice ``count``
    rows, regardless of corpus size.
    """
    bucket = F.length(F.bin(col("draw").bitwiseXOR(lit(_MIN_LONG))))
    hashes = materialize(
        df.select("lang", "draw").distinct().withColumn("band", bucket), "draws"
    )
    preceding_count = zeroifnull(
        F.sum("count").over(preceding_rows_window(["lang"], "band"))
    )
    buckets = (
        hashes.groupBy("lang", "band")
        .count()
        .withColumn("is_needed", preceding_count < count)
    )
    required_buckets = materialize(
        buckets.filter("is_needed").select("lang", "band"), "bands"
    )
    candidates = join_lookup(
        hashes, required_buckets, ["lang", "band"], "left_semi"
    ).drop("band")
    return top_n_per_group(candidates, ["lang"], ["draw"], count)


def _group_into_families(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_language = {
        language: tuple(members)
        for members in families.values()
        for language in members
    }
    grouped = defaultdict(list)
    for language in languages:
        grouped[family_by_language.get(language, (language,))].append(language)
    return list(grouped.values())


def _assign_to_classifiers(
    sample: DataFrame, families: Sequence[Sequence[str]], examples_per_side: int
) -> DataFrame:
    assignments = [
        {
            "lang": language,
            "machine": classifier_id,
            "sign": label,
            "quota": math.ceil(examples_per_side / len(class_languages)),
        }
        for classifier_id, class_split in enumerate(build_class_splits(families))
        for label, class_languages in zip((1, -1), class_split)
        for language in class_languages
    ]
    assigned = sample.join(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments)), "lang"
    )
    return assigned.filter(col("rank") <= col("quota")).select(
        "machine", "sign", "draw", "text"
    )


def _fit_classifier(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit one classifier on full texts, augmented with short excerpts so that it also handles short inputs."""
    examples = []
    for batch in batches:
        for row in batch.to_pylist():
            text, middle = row["text"], len(row["text"]) // 2
            for variant in (
                text,
                *(text[middle : middle + length] for length in _EXCERPT_CHARACTERS),
            ):
                examples.append((row["draw"], row["sign"], profile(variant)))
    _, labels, profiles = zip(*sorted(examples, key=lambda example: example[:2]))
    weights = to_list_array(fit_linear_svm(profiles, labels), [0, NUM_FEATURES])
    yield pa.record_batch(
        {"machine": pa.array([key[0].as_py()], pa.int32()), "weights": weights}
    )
