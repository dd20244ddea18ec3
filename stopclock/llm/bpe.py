"""Byte-level BPE encoding and decoding of documents. Both are shuffle-free and support streaming DataFrames."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    size,
)
from pyspark.sql.types import BinaryType

from stopclock.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
    chunk_by_size,
    chunk_texts,
)
from stopclock.llm.columns import valid_utf8_text
from stopclock.llm.tokenizer_files import EncodeTexts, WordEncoder
from stopclock.llm.transducer import Transducer
from stopclock.llm.utf8 import Utf8Stream

# Pre-tokenisation: contractions, then words, numbers and symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PACKED_ID = np.dtype("<u4")
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_TEXT_BYTES_PER_CHUNK = 2 << 20
_IDS_PER_CHUNK = 1 << 18
_IDS_PER_FEED = 4096


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank, which is also the token id, and a pre-tokenisation regex."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not all(bytes([value]) in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenise each text without truncation or special tokens, adding ``ids`` and ``n_tokens`` columns.

    ``ids`` is an array or, with ``packed``, a binary of little-endian uint32 values. Null and empty texts produce no
    tokens. Rows are encoded independently, without deduplication. Other columns pass through, but existing
    ``ids`` and ``n_tokens`` columns are overwritten.
    """

    @arrow_udf("binary" if packed else "array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, vocabulary):
            yield _pack_ids(ids) if packed else ids

    return docs_df.withColumn("ids", bpe_encode(valid_utf8_text())).withColumn(
        "n_tokens", _id_count(packed)
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, either an array or a packed binary, into a ``decoded`` text column.

    A null array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    packed = isinstance(encoded_df.schema["ids"].dataType, BinaryType)

    @arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _make_decoder(vocabulary)
        for batch in batches:
            if packed:
                yield decoder(*_unpack_ids(batch))
            else:
                yield decoder(
                    batch.flatten().fill_null(-1).to_numpy(),
                    sizes_to_offsets(batch.value_lengths().to_numpy()),
                )

    return encoded_df.withColumn(
        "decoded", bpe_decode(coalesce("ids", lit(b"") if packed else array()))
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run a packed ``encode`` and then ``decode`` in a single UDF, using one Python worker per task instead of two."""

    @arrow_udf("ids binary, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _make_decoder(vocabulary)
        for ids in map(_pack_ids, _encode_batches(batches, vocabulary)):
            yield pa.StructArray.from_arrays(
                [ids, decoder(*_unpack_ids(ids))], ["ids", "decoded"]
            )

    round_trip_df = docs_df.withColumn("ids", bpe_round_trip(valid_utf8_text()))
    round_trip_df = round_trip_df.withColumns(
        {"ids": col("ids.ids"), "decoded": col("ids.decoded")}
    )
    return round_trip_df.withColumn("n_tokens", _id_count(packed=True))


def _id_count(packed: bool) -> Column:
    return (octet_length("ids") / _PACKED_ID.itemsize if packed else size("ids")).cast(
        "long"
    )


def _encode_batches(
    batches: Iterator[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    text_encoder = _make_transducer_encoder(vocabulary)
    word_encoder = WordEncoder(text_encoder)
    for texts in batches:
        for chunk in chunk_texts(texts, _TEXT_BYTES_PER_CHUNK):
            # Per-word encoding is only safe with the default pattern; others may match across word boundaries.
            if vocabulary.pattern == SPLIT_PATTERN:
                yield word_encoder(texts[chunk])
            else:
                yield pa.array(
                    text_encoder(texts[chunk].to_pylist()), pa.list_(pa.int32())
                )
            # Arrow's memory pool would otherwise retain the old buffers each time the word cache grows.
            pa.default_memory_pool().release_unused()


def _make_decoder(
    vocabulary: Vocabulary,
) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
    """Return a function that decodes flattened token ids and their per-text offsets into a string array."""
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unknown_id = max(id_to_token) + 1
    token_bytes = pa.array(
        [
            id_to_token.get(rank, _REPLACEMENT_CHAR_BYTES)
            for rank in range(unknown_id + 1)
        ],
        pa.large_binary(),
    )

    def decode_texts(ids: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        for chunk in chunk_by_size(np.diff(offsets), _IDS_PER_CHUNK):
            chunk_offsets = offsets[chunk.start : chunk.stop + 1]
            clamped_ids = np.minimum(
                ids[chunk_offsets[0] : chunk_offsets[-1]].astype(np.uint64), unknown_id
            )
            data, token_offsets = flatten_bytes(token_bytes.take(clamped_ids))
            for start, stop in pairwise(chunk_offsets - chunk_offsets[0]):
                yield _decode_incrementally(data, token_offsets[start : stop + 1])

    return lambda ids, offsets: pa.array(decode_texts(ids, offsets), pa.string())


def _make_transducer_encoder(vocabulary: Vocabulary) -> EncodeTexts:
    transducer = Transducer(vocabulary.ranks)
    pattern = regex.compile(vocabulary.pattern)

    def encode_text(text: str) -> list[int]:
        ids = []
        for match in pattern.finditer(text):
            ids += transducer.encode(match[0].encode())
        return ids

    return lambda texts: list(map(encode_text, texts))


def _pack_ids(ids: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(ids)
    return to_binary_array(values.astype(_PACKED_ID), offsets)


def _unpack_ids(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch)
    return data.view(_PACKED_ID), offsets // _PACKED_ID.itemsize


def _decode_incrementally(data: np.ndarray, token_offsets: np.ndarray) -> str:
    stream = Utf8Stream()
    split_points = [*token_offsets[:-1:_IDS_PER_FEED], token_offsets[-1]]
    return (
        "".join(
            [
                stream.feed(data[start:stop].tobytes())
                for start, stop in pairwise(split_points)
            ]
        )
        + stream.finish()
    )
