"""Load pretrained tokenizers and run them inside Spark tasks."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stopclock.llm.arrays import flatten_bytes, to_list_array

EncodeTexts = Callable[[list[str]], list[list[int]]]

_ID_LIST_TYPE = pa.list_(pa.int32())
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_ASCII_WHITE_SPACE = list(b" \t\n\v\f\r")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_ASCII_LETTERS = list(string.ascii_letters.encode())
_MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 512
_TEXTS_PER_CALL = 32


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` or ``sentencepiece`` file, serialised with the tasks that use it.

    Attributes:
        word_by_word: Encode each distinct word once, which saves most of the work. The caller must ensure that a
            text's ids equal the concatenated ids of its words, where a word includes its leading whitespace and
            excludes a trailing comma or full stop. This holds for BPE with the usual split patterns.
    """

    content: bytes
    library: str
    word_by_word: bool = False

    @classmethod
    def read(cls, path: str | Path, word_by_word: bool = False) -> TokenizerFile:
        """Read a ``.json`` or ``.model`` file from the driver's local filesystem."""
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"A tokenizer file must end in one of {list(_LIBRARIES)}: {path}"
            )
        return cls(path.read_bytes(), _LIBRARIES[path.suffix], word_by_word)

    @property
    def version(self) -> str:
        """A digest of the file contents and of the tokenizer library's name and version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)} ".encode() + self.content
        ).hexdigest()

    @property
    def collapses_white_space(self) -> bool:
        """Whether the tokenizer treats every run of whitespace as a single space."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        normaliser = config["normalizer"] or {}
        steps = [
            step
            for step in normaliser.get("normalizers", [normaliser])
            if step.get("type") != "NFC"
        ]
        added_token_text = "".join(token["content"] for token in config["added_tokens"])
        return steps[:1] == [_COLLAPSE_WHITE_SPACE] and not any(
            map(str.isspace, added_token_text)
        )

    @property
    def id_limit(self) -> int:
        """The exclusive upper bound on token ids."""
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.content).vocab_size()
        return max(Tokenizer.from_buffer(self.content).get_vocab().values()) + 1

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes non-null texts to ids, with no added special tokens, truncation or padding."""
        encode = self._load()
        return (
            WordEncoder(encode)
            if self.word_by_word
            else lambda texts: _encode_in_batches(encode, texts, _TEXTS_PER_CALL)
        )

    def encoder_per_worker(self, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
        """Return an ``encoder`` that each Python worker loads once and reuses across tasks, with its word cache."""
        # Use a broadcast list as a per-worker cache: each worker has its own copy and drops it when it runs other work.
        encoder_cache = spark.sparkContext.broadcast([])

        def encode(texts: pa.Array) -> pa.Array:
            if not encoder_cache.value:
                encoder_cache.value.append(self.encoder())
            return encoder_cache.value[0](texts)

        return encode

    def _load(self) -> EncodeTexts:
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: processor.encode(texts, num_threads=1)
        # Disable tokenizer threading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


class WordEncoder:
    """Encodes texts by encoding each distinct word once, using a bounded word cache that persists between calls."""

    def __init__(self, encode: EncodeTexts):
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Build the hash table from this batch's words and probe it with the cached words, to keep the table small.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = _encode_in_batches(self._encode, new_words, _WORDS_PER_CALL)
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _ID_LIST_TYPE
        )


def _encode_in_batches(
    encode: EncodeTexts, texts: pa.Array, batch_size: int
) -> pa.Array:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    batches = (
        strings[start : start + batch_size]
        for start in range(0, len(texts), batch_size)
    )
    return pa.chunked_array(
        [pa.array(encode(batch), _ID_LIST_TYPE) for batch in batches], _ID_LIST_TYPE
    ).combine_chunks()


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split where ASCII whitespace follows non-whitespace, and where a comma or full stop follows an ASCII letter.

    Returns the words and each text's offset into them.
    """
    data, offsets = flatten_bytes(texts)
    split_candidates = np.flatnonzero(data[2:] <= ord(" ")) + 2
    prev_bytes = data[split_candidates - 1]
    follows_space = np.isin(prev_bytes, _ASCII_WHITE_SPACE) | (
        prev_bytes >= 0x80
    ) & np.isin(data[split_candidates - 2], _MULTIBYTE_WHITE_SPACE_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        split_candidates[
            np.isin(data[split_candidates], _ASCII_WHITE_SPACE) & ~follows_space
        ]
    ] = True
    punctuation_indices = (
        np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    )
    is_boundary[
        punctuation_indices[np.isin(data[punctuation_indices - 1], _ASCII_LETTERS)]
    ] = True
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, offsets)
