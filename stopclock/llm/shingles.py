"""Word shingling, and a cheap prefilter for documents that share too few shingles to have a near-duplicate."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
)
from xxhash import xxh3_64_intdigest

from stopclock.llm.arrays import (
    MAX_TEXTS_PER_CHUNK,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    run_starts,
    chunk_texts,
)
from stopclock.llm.columns import sha256_digest, valid_utf8_text
from stopclock.llm.scratch import workspace
from stopclock.storage.tables import materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BYTES_PER_BUCKET = 2 << 20
# A shingle's fingerprint within its bucket, and the index within the chunk of the text that contains it.
_ENTRY_DTYPE = np.dtype([("fingerprint", "<u4"), ("owner", "<u2")])
_MULTIPLE_OWNERS = MAX_TEXTS_PER_CHUNK
_CHUNK_SCHEMA = """texts array<struct<doc_id: long, text_digest: binary, n_shingles: long, n_unrepeated: long>>,
    blocks array<struct<bucket: long, entries: binary>>"""


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct shingles of ``width`` consecutive words in a non-null text, as 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A text with fewer than ``width`` words has one
    shingle, and a text with no words has none.
    """

    @arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                hashes, offsets = _hash_shingles(texts[chunk], width)
                yield to_list_array(hashes.view(np.int64), offsets)

    return shingles(text)


def count_exclusive_shingles(documents: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``n_shingles`` and ``min_private`` for each row.

    ``min_private`` is a lower bound on the number of shingles that occur in no other row. It counts the provably
    exclusive shingles in the lower half of the hash range. Each shingle in that half is shuffled as six bytes, at most
    once per chunk of texts regardless of its frequency. Fingerprint collisions can only lower the bound.
    """
    (text_bytes,) = documents.agg(F.sum(octet_length("text"))).first()
    n_buckets = max(1, math.ceil((text_bytes or 0) / _TEXT_BYTES_PER_BUCKET))

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                yield _pack_chunk(batch[chunk], width, n_buckets)

    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    packed = texts.withColumn("text_digest", sha256_digest(col("text"))).mapInArrow(
        pack_chunks, _CHUNK_SCHEMA
    )
    with workspace(documents.sparkSession) as materialize_result:
        packed = materialize(
            packed.withColumn("portion", monotonically_increasing_id()), "fingerprints"
        )
        blocks = packed.select("portion", inline("blocks"))
        duplicates = blocks.groupBy("bucket").applyInArrow(
            _find_cross_chunk_duplicates, "portion long, owner int"
        )
        rows = packed.select("portion", posexplode("texts").alias("owner", "row"))
        rows = rows.join(
            duplicates.groupBy("portion", "owner").count(), ["portion", "owner"], "left"
        )
        n_exclusive = col("row.n_unrepeated") - coalesce("count", lit(0))
        rows = rows.select(
            "row.doc_id",
            "row.text_digest",
            "row.n_shingles",
            n_exclusive.alias("min_private"),
        )
        return materialize_result(rows, "shingle-counts")


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = _hash_words(texts)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that a short text still forms one shingle and no shingle crosses into the next text.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width - 1), 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    starts = offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_runs = [
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), shingle_counts.tolist())
    ]
    hashes, offsets = np.concatenate(sorted_runs), sizes_to_offsets(shingle_counts)
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    dict_encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    # Leading or trailing whitespace produces an empty string when a text is split.
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        hashes[dict_encoded.indices.to_numpy()[is_word]],
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def _pack_chunk(rows: pa.RecordBatch, width: int, n_buckets: int) -> pa.RecordBatch:
    hashes, offsets = _hash_shingles(rows["text"], width)
    in_lower_half = hashes < 1 << 63
    owners = np.repeat(np.arange(rows.num_rows, dtype=np.uint16), np.diff(offsets))[
        in_lower_half
    ]
    hashes = hashes[in_lower_half]
    keys = (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF
    order = np.argsort(keys)
    key_starts = run_starts(keys[order])
    is_unique = np.diff(key_starts, append=len(keys)) == 1
    keys = keys[order[key_starts]]
    owners = owners[order[key_starts]]
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    entries["fingerprint"], entries["owner"] = keys, np.where(
        is_unique, owners, _MULTIPLE_OWNERS
    )
    bucket_ids = (keys >> 32).view(np.int64)
    bucket_starts = run_starts(bucket_ids)
    blocks = {
        "bucket": bucket_ids[bucket_starts],
        "entries": to_binary_array(entries, np.append(bucket_starts, len(entries))),
    }
    texts = {
        "doc_id": rows["doc_id"],
        "text_digest": rows["text_digest"],
        "n_shingles": np.diff(offsets),
        "n_unrepeated": np.bincount(owners[is_unique], minlength=rows.num_rows),
    }
    return pa.record_batch(
        {"texts": _to_single_list(texts), "blocks": _to_single_list(blocks)}
    )


def _to_single_list(columns: dict) -> pa.Array:
    structs = pa.record_batch(columns).to_struct_array()
    return to_list_array(structs, [0, len(structs)])


def _find_cross_chunk_duplicates(blocks: pa.Table) -> pa.Table:
    """Return one row for each entry whose fingerprint is unique within its chunk but also occurs in another chunk."""
    data, offsets = flatten_bytes(blocks["entries"].combine_chunks())
    entries = data.view(_ENTRY_DTYPE)
    order = np.argsort(entries["fingerprint"].copy())
    run_lengths = np.diff(run_starts(entries["fingerprint"][order]), append=len(order))
    duplicate_indices = order[np.repeat(run_lengths > 1, run_lengths)]
    duplicate_indices = np.sort(
        duplicate_indices[entries["owner"][duplicate_indices] != _MULTIPLE_OWNERS]
    )
    block_indices = (
        np.searchsorted(offsets // _ENTRY_DTYPE.itemsize, duplicate_indices, "right")
        - 1
    )
    owners = entries["owner"][duplicate_indices].astype(np.int32)
    return pa.table({"portion": blocks["portion"].take(block_indices), "owner": owners})
