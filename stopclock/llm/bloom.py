"""Bloom filter cascades: exact membership tests over a known key universe, using a few bytes per member.

The first level stores the member keys. The second stores the first level's false positives within the universe,
the third the members that match the second, and so on until no false positives remain (Larisch et al.,
"CRLite", 2017). A key is a member if it matches an odd number of levels before its first miss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, arrow_udf, bit_or
from xxhash import xxh3_128_digest

from stopclock.llm.arrays import to_list_array, sizes_to_offsets
from stopclock.llm.scratch import workspace
from stopclock.storage.tables import materialize


@dataclass(frozen=True)
class BloomHasher:
    """Maps keys to bit positions in a Bloom filter made of ``words`` 64-bit words."""

    words: int
    hashes: int
    seed: int

    @classmethod
    def for_keys(cls, num_keys: int, error_rate: float, seed: int) -> BloomHasher:
        """Create a hasher for the smallest filter that holds ``num_keys`` keys at the given false positive rate."""
        num_hashes = math.ceil(-math.log2(error_rate))
        return cls(
            math.ceil(num_keys * num_hashes / math.log(2) / 64), num_hashes, seed
        )

    def bits(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word indices and bit masks of all keys, once per hash function."""
        digests = b"".join(
            [
                xxh3_128_digest(key, self.seed)
                for key in keys.cast(pa.binary()).to_pylist()
            ]
        )
        hash1, hash2 = np.frombuffer(digests, ">u8").reshape(-1, 2).T
        for i in range(self.hashes):
            position = ((hash1 + i * (hash2 | 1)) % (64 * self.words)).astype(np.int64)
            yield position >> 6, 1 << (position & 63)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that forms one level of a cascade."""

    hashing: BloomHasher
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys whose bits are all set."""
        return np.logical_and.reduce(
            [self.words[index] & mask != 0 for index, mask in self.hashing.bits(keys)]
        )


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters. Lookups are exact only for keys in the universe it was built from."""

    levels: Sequence[BloomFilter]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that are members. Keys must be non-null."""
        encoded_keys = keys.dictionary_encode()
        candidate_indices = np.arange(len(encoded_keys.dictionary))
        is_member = np.zeros(len(candidate_indices), bool)
        for level in self.levels:
            candidate_indices = candidate_indices[
                level.passes(encoded_keys.dictionary.take(candidate_indices))
            ]
            is_member[candidate_indices] ^= True
        return is_member[encoded_keys.indices.to_numpy()]


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, error_rate: float = 1 / 16
) -> BloomCascade:
    """Build a cascade that separates ``members_df`` from the rest of ``universe_df``. Both have one column, ``key``.

    The universe is scanned twice and not shuffled. The first level is sized to produce about as many false positives
    as there are members, so the cascade grows linearly with the members and only logarithmically with the universe.
    ``error_rate`` is the false positive rate of the later levels.
    """
    with workspace(members_df.sparkSession):
        level_keys_df = materialize(members_df.distinct(), "listed-keys")
        if not (num_keys := level_keys_df.count()):
            return BloomCascade([])
        (universe_size,) = universe_df.agg(approx_count_distinct("key")).first()
        levels = [
            _build_filter(
                level_keys_df,
                BloomHasher.for_keys(
                    num_keys, min(error_rate, num_keys / max(universe_size, 1)), 0
                ),
            )
        ]
        false_positives_df = materialize(
            _apply_filter(universe_df, levels[0]).distinct().subtract(level_keys_df),
            "false-positives",
        )
        while num_keys := false_positives_df.count():
            levels.append(
                _build_filter(
                    false_positives_df,
                    BloomHasher.for_keys(num_keys, error_rate, len(levels)),
                )
            )
            level_keys_df, false_positives_df = false_positives_df, materialize(
                _apply_filter(level_keys_df, levels[-1]), "false-positives"
            )
        return BloomCascade(levels)


def filter_listed_keys(keys: Column, cascade: BloomCascade) -> Column:
    """Filter an array column to the keys that are members of the cascade."""

    @arrow_udf("array<string>")
    def filter_members_udf(candidates: pa.Array) -> pa.Array:
        flat_keys = candidates.flatten()
        is_member = cascade.contains(flat_keys)
        return to_list_array(
            flat_keys.filter(is_member),
            sizes_to_offsets(is_member)[
                sizes_to_offsets(candidates.value_lengths().to_numpy())
            ],
        )

    return filter_members_udf(keys)


def _build_filter(keys_df: DataFrame, hasher: BloomHasher) -> BloomFilter:
    """Build a partial Bloom filter per partition, then merge them with a bitwise OR aggregation."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(hasher.words, np.int64)
        for batch in batches:
            for index, mask in hasher.bits(batch["key"]):
                np.bitwise_or.at(words, index, mask)
        yield pa.record_batch(
            {"word": np.flatnonzero(words), "bits": words[words != 0]}
        )

    merged_words = (
        keys_df.mapInArrow(set_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(hasher.words, np.int64)
    words[merged_words[0].to_numpy()] = merged_words[1].to_numpy()
    return BloomFilter(hasher, words)


def _apply_filter(keys_df: DataFrame, level: BloomFilter) -> DataFrame:
    cascade = BloomCascade([level])
    return keys_df.mapInArrow(
        lambda batches: (
            batch.filter(cascade.contains(batch["key"])) for batch in batches
        ),
        "key string",
    )
