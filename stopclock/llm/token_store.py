"""Store a corpus as a single Huffman-coded stream of token ids that supports random access.

A store is a directory with two entries:

``segments``
    Parquet files, one per shard, in ascending ``doc_id`` order. Each row is a segment of consecutive whole documents,
    with its ``shard``, the offset of its ``first`` id within the shard, ``n_tokens``, ``doc_ids``, ``doc_lengths``,
    the encoded ``payload``, and ``checkpoints``, the bit offset of every block of ``block_ids`` ids.
``manifest.json``
    ``code_lengths`` by id, ``block_ids``, ``n_tokens``, and ``shard_starts``, each shard's offset in the stream.
    It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    chunk_by_size,
    chunk_texts,
)
from stopclock.llm.columns import valid_utf8_text
from stopclock.llm.huffman import HuffmanCode, compute_code_lengths
from stopclock.llm.scratch import workspace
from stopclock.llm.tokenizer_files import TokenizerFile
from stopclock.storage.files import exists, read_json, require_path, write_json
from stopclock.storage.tables import materialize

_SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "first": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "payload": pa.binary(),
        "checkpoints": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class StoreLayout:
    """Encoding settings for a token store.

    Attributes:
        max_code_bits: Maximum code length in bits. The decoding table has ``2 ** max_code_bits`` entries.
        block_ids: Number of ids between checkpoints, which sets the granularity of reads.
        segment_ids: Number of ids after which no more documents are added to a segment.
    """

    max_code_bits: int = 20
    block_ids: int = 512
    segment_ids: int = 1 << 20


def write_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    store_dir: str,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
) -> None:
    """Tokenise each text in full, append ``end_id``, and write a new store in ascending ``doc_id`` order.

    The Huffman code is built from corpus-wide token frequencies. A null or empty text produces only ``end_id``. Rows
    with a null ``doc_id`` sort last, and rows with a duplicate ``doc_id`` are all written, ordered by a hash of their
    tokens. Other columns are ignored, and empty input gives an empty store. Raises ``FileExistsError`` rather than
    overwriting an existing store.
    """
    spark = documents.sparkSession
    id_limit = max(tokenizer.id_limit, end_id + 1)
    if exists(spark, f"{store_dir}/segments"):
        raise FileExistsError(f"There is already a token store in {store_dir}")
    id_dtype = np.min_scalar_type(id_limit - 1)
    with workspace(spark):
        tokens = materialize(
            _tokenise_documents(documents, tokenizer, end_id, id_dtype), "tokens"
        )
        code_lengths = compute_code_lengths(
            _count_ids(tokens, id_limit, id_dtype), layout.max_code_bits
        )
        sort_keys = [asc_nulls_last("doc_id"), "content", "copy"]
        shards = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        _encode_segments(shards, code_lengths, id_dtype, layout).write.parquet(
            f"{store_dir}/segments", compression="none"
        )
    shard_sizes = dict(
        _read_segments(spark, store_dir).groupBy("shard").sum("n_tokens").collect()
    )
    *shard_starts, total_tokens = sizes_to_offsets(
        [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)]
    ).tolist()
    manifest = {
        "n_tokens": total_tokens,
        "block_ids": layout.block_ids,
        "shard_starts": shard_starts,
    }
    write_json(
        spark,
        f"{store_dir}/manifest.json",
        manifest | {"code_lengths": code_lengths.tolist()},
    )


def read_tokens(spark: SparkSession, store_dir: str, packed: bool = False) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or a binary column of little-endian unsigned 32-bit integers if ``packed`` is true.
    """
    segments, manifest = _open_store(spark, store_dir)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(manifest["code_lengths"], manifest["block_ids"])
        for segment in _iter_rows(batches):
            ids = codec.decode(
                segment["payload"], segment["checkpoints"], segment["n_tokens"]
            )
            offsets = sizes_to_offsets(segment["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (
                        to_binary_array(ids.astype("<u4"), offsets)
                        if packed
                        else to_list_array(ids.astype(np.int32), offsets)
                    ),
                }
            )

    ids_type = "binary" if packed else "array<int>"
    return segments.mapInArrow(
        decode_documents, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def read_window(
    spark: SparkSession, store_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the ``ids`` at stream offsets ``[start, stop)``, as one row per segment with its own ``start``.

    Only the blocks that overlap the range are decoded.
    """
    segments, manifest = _open_store(spark, store_dir)
    block_size = manifest["block_ids"]

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(manifest["code_lengths"], block_size)
        for segment in _iter_rows(batches):
            local_start = max(start - segment["start"], 0)
            local_stop = min(stop - segment["start"], segment["n_tokens"])
            first_block, n_skipped = divmod(local_start, block_size)
            checkpoints = segment["checkpoints"][
                first_block : (local_stop - 1) // block_size + 1
            ]
            ids = codec.decode(
                segment["payload"], checkpoints, n_skipped + local_stop - local_start
            )[n_skipped:].astype(np.int32)
            yield pa.record_batch(
                {
                    "start": [segment["start"] + local_start],
                    "ids": to_list_array(ids, [0, len(ids)]),
                }
            )

    overlaps_window = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    first_shard, last_shard = (
        np.searchsorted(manifest["shard_starts"], [start, stop], "right") - 1
    ).tolist()
    matching_segments = segments.where(
        col("shard").between(first_shard, last_shard) & overlaps_window
    )
    return matching_segments.mapInArrow(decode_blocks, "start long, ids array<int>")


def _tokenise_documents(
    documents: DataFrame, tokenizer: TokenizerFile, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    encode = tokenizer.encoder_per_worker(documents.sparkSession)

    @arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_texts(texts):
                ids, offsets = flatten_lists(encode(texts[chunk]))
                yield to_binary_array(
                    np.insert(ids.astype(id_dtype), offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )

    tokens = documents.select(
        col("doc_id").cast("long"), token_ids(valid_utf8_text()).alias("ids")
    )
    # A unique tie-breaker lets range partitioning spread duplicate rows across shards, which avoids skew.
    return tokens.withColumns(
        {"content": xxhash64("ids"), "copy": monotonically_increasing_id()}
    )


def _count_ids(tokens: DataFrame, id_limit: int, id_dtype: np.dtype) -> np.ndarray:
    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["ids"]):
                counts += np.bincount(
                    flatten_bytes(batch["ids"][chunk])[0].view(id_dtype),
                    minlength=id_limit,
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition_ids, "id long, count long"
    )
    counts = np.zeros(id_limit, np.int64)
    for token_id, count in partial_counts.groupBy("id").sum("count").collect():
        counts[token_id] = count
    return counts


def _encode_segments(
    shards: DataFrame, code_lengths: np.ndarray, id_dtype: np.dtype, layout: StoreLayout
) -> DataFrame:
    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = HuffmanCode(code_lengths, layout.block_ids)
        shard = TaskContext.get().partitionId()
        segment_start = 0
        for batch in batches:
            data, offsets = flatten_bytes(batch["ids"])
            doc_lengths = np.diff(offsets) // id_dtype.itemsize
            for chunk in chunk_by_size(doc_lengths, layout.segment_ids):
                ids = data[offsets[chunk.start] : offsets[chunk.stop]].view(id_dtype)
                row = [
                    shard,
                    segment_start,
                    len(ids),
                    batch["doc_id"][chunk].to_pylist(),
                    doc_lengths[chunk],
                    *codec.encode(ids),
                ]
                yield pa.record_batch([[value] for value in row], _SEGMENT_SCHEMA)
                segment_start += len(ids)

    return shards.select("doc_id", "ids").mapInArrow(
        encode_shard, from_arrow_schema(_SEGMENT_SCHEMA)
    )


def _read_segments(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{store_dir}/segments"
    )


def _open_store(spark: SparkSession, store_dir: str) -> tuple[DataFrame, dict]:
    manifest = read_json(
        spark, require_path(spark, f"{store_dir}/manifest.json", "Token store")
    )
    shard_starts = from_json(lit(str(manifest["shard_starts"])), "array<long>")
    return (
        _read_segments(spark, store_dir).withColumn(
            "start", shard_starts[col("shard")] + col("first")
        ),
        manifest,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()
