"""Queries that run each operator on a full corpus table and reduce the results to counts and digests.

A corpus directory contains ``documents.parquet``, ``embeddings.parquet`` and ``pages.parquet``. Tokenizer files are
read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from stopclock.frames import fill_cores
from stopclock.llm import bpe
from stopclock.llm.embedding_dedup import find_duplicate_vectors
from stopclock.llm.identifiers import IDENTIFIER_KINDS
from stopclock.llm.jaccard import find_near_duplicates
from stopclock.llm.language_id import identify_languages, train_language_model
from stopclock.llm.mixing import assign_cyclic_weights, plan_mix
from stopclock.llm.neighbours import VectorIndex
from stopclock.llm.sanitise import find_personal_data
from stopclock.llm.token_counts import count_tokens
from stopclock.llm.token_store import read_tokens, write_tokens
from stopclock.llm.tokenizer_files import TokenizerFile
from stopclock.llm.url_filter import RULE_SCHEMA, apply_url_rules
from stopclock.storage.tables import new_scratch_path

CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 0
QUERY_EVERY = 100
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve the path of a tokenizer file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(
    spark: SparkSession,
    corpus_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. Uses a new cache unless ``cache_dir`` is set."""
    tokenizer = TokenizerFile.read(
        tokenizer_path("word_bpe_49k.json", tokenizer_dir), word_by_word=True
    )
    documents = read_table(spark, corpus_dir, "documents")
    counts = count_tokens(
        documents, tokenizer, cache_dir or new_scratch_path(spark, "token-cache")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's duplicate links, connected component and keep flag at a cosine similarity of 0.95."""
    return find_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(
        tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode_and_decode(
        fill_cores(read_table(spark, corpus_dir, "documents")), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, corpus_dir, "pages"),
        spark.createDataFrame(URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of those spans, and all spans (``kind:start:end``)."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(
        fill_cores(read_table(spark, corpus_dir, "documents"))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_token_checksums(
    spark: SparkSession,
    corpus_dir: str,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset, length and checksum."""
    tokenizer = TokenizerFile.read(
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir), word_by_word=True
    )
    store_dir = store_dir or new_scratch_path(spark, "token-store")
    write_tokens(
        fill_cores(read_table(spark, corpus_dir, "documents")),
        tokenizer,
        store_dir,
        END_OF_DOCUMENT,
    )
    stored_tokens = read_tokens(spark, store_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Index all vectors and find the ten nearest neighbours of each one whose id is a multiple of ``QUERY_EVERY``."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    documents = read_table(spark, corpus_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        fill_cores(documents), train_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at a Jaccard similarity of 0.75."""
    components = find_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with ``SOURCE_WEIGHTS`` assigned round-robin by source."""
    documents = read_table(spark, corpus_dir, "documents")
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )
