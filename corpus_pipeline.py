"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a session, the output of the previous stage, and the corpus directory. All but the last preserve
the input columns. See each operator for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from stopclock.frames import fill_cores
from stopclock.llm import bpe
from stopclock.llm.jaccard import drop_near_duplicates
from stopclock.llm.language_id import drop_unidentified, train_language_model
from stopclock.llm.mixing import assign_cyclic_weights, mix_sources
from stopclock.llm.queries import SOURCE_WEIGHTS, read_table, tokenizer_path
from stopclock.llm.sanitise import sanitise
from stopclock.llm.scratch import workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels, then drop texts with no letters or no clear language.

    If no document is labelled there is no training data, so only texts with no letters are dropped.
    """
    return drop_unidentified(fill_cores(docs), train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them. Keeps all rows and recomputes ``n_chars``."""
    sanitised_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised_df
    return sanitised_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text into ``ids``, packed as little-endian uint32, and flag whether they decode back to it."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path("byte_bpe_50k.tiktoken"))
    decoded_df = bpe.encode_and_decode(fill_cores(docs), vocabulary)
    round_trips = col("decoded") == coalesce("text", lit(""))
    return decoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_to_target_weights),
    ("bpe_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory's documents, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with workspace(spark) as save_result:
            docs = save_result(stage(spark, docs, sf_dir), name)
    return docs
