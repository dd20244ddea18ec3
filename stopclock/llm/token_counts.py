"""Count tokens using a cache keyed by content digest, so that each text is encoded only once per tokenizer.

The cache is an append-only Parquet table of ``content_digest`` and ``n_tokens``, partitioned by ``tokenizer_digest``.
An interrupted run leaves only complete files with correct counts, and duplicate entries are harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
)

from stopclock.frames import join_lookup
from stopclock.llm.arrays import chunk_texts
from stopclock.llm.columns import sha256_digest, valid_utf8_text
from stopclock.llm.scratch import workspace
from stopclock.llm.tokenizer_files import TokenizerFile
from stopclock.storage.files import exists
from stopclock.storage.tables import materialize

_CACHE_KEY = "content_digest"
_CACHE_SCHEMA = f"{_CACHE_KEY} binary, n_tokens long"


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``was_cached`` flag for each document.

    Only distinct texts missing from the cache are encoded, and their counts are appended to it. If there are no
    cache misses, the texts are read once and never shuffled.

    The output has one row per input row, even for null or duplicate ``doc_id`` values, so empty input gives empty
    output. Null text is treated as empty, long texts are not truncated, and other columns are ignored.
    """
    spark = documents.sparkSession
    text = _normalise_text(valid_utf8_text(), tokenizer)
    partition_dir = f"{cache_dir}/tokenizer_digest={tokenizer.version}"
    with workspace(spark) as materialize_result:
        n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
        doc_digests = materialize(
            documents.select(
                "doc_id",
                n_bytes.alias("n_bytes"),
                sha256_digest(text).alias(_CACHE_KEY),
            ),
            "digests",
        )
        cache_lookup = materialize(
            _lookup_cached_counts(
                spark, partition_dir, doc_digests.select(_CACHE_KEY).distinct()
            ),
            "cached-counts",
        )
        counts = cache_lookup.filter(col("n_tokens").isNotNull()).withColumn(
            "was_cached", lit(True)
        )
        cache_misses = materialize(
            cache_lookup.filter(col("n_tokens").isNull()).select(_CACHE_KEY), "misses"
        )
        if not cache_misses.isEmpty():
            texts = documents.select(text.alias("text")).withColumn(
                _CACHE_KEY, sha256_digest(col("text"))
            )
            uncached_texts = texts.dropDuplicates([_CACHE_KEY]).join(
                cache_misses, _CACHE_KEY, "left_semi"
            )
            n_tokens = _token_count(col("text"), tokenizer.encoder_per_worker(spark))
            new_counts = materialize(
                uncached_texts.select(_CACHE_KEY, n_tokens.alias("n_tokens")), "fresh"
            )
            new_counts.write.mode("append").parquet(partition_dir)
            counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
        return materialize_result(
            join_lookup(doc_digests, counts, [_CACHE_KEY]).drop(_CACHE_KEY),
            "token-counts",
        )


def _normalise_text(text: Column, tokenizer: TokenizerFile) -> Column:
    """Collapse whitespace when doing so cannot change the token count, to improve the cache hit rate."""
    return (
        regexp_replace(text, r"[ \t-\r](?:[ \t-\r]++|(?<! ))", " ")
        if tokenizer.collapses_white_space
        else text
    )


def _lookup_cached_counts(
    spark: SparkSession, partition_dir: str, keys: DataFrame
) -> DataFrame:
    if not exists(spark, partition_dir):
        return keys.withColumn("n_tokens", lit(None).cast("long"))
    # Semi-join first so that Spark can serve a small batch without shuffling the entire cache.
    cached_counts = (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(partition_dir)
        .join(keys, _CACHE_KEY, "left_semi")
    )
    return keys.join(
        cached_counts.groupBy(_CACHE_KEY).agg(F.max("n_tokens").alias("n_tokens")),
        _CACHE_KEY,
        "left",
    )


def _token_count(text: Column, encode: Callable[[pa.Array], pa.Array]) -> Column:
    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                yield pc.list_value_length(encode(texts[chunk])).cast(pa.int64())

    return token_count(text)
