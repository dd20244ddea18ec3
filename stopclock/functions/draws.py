"""Deterministic hash-based sampling. Results depend on the value and seed, never on row order or partitioning."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5

DEFAULT_SEED = 42


def seeded_md5(value: Column, seed: int = DEFAULT_SEED) -> Column:
    """Return the MD5 hex digest of ``<seed>:<value>``."""
    return md5(concat(lit(f"{seed}:"), value.cast("string")))


def uniform_hash(value: Column, seed: int = DEFAULT_SEED) -> Column:
    """Hash a value to a uniform number in [0, 1), using the first 32 bits of its digest."""
    return conv(seeded_md5(value, seed).substr(1, 8), 16, 10).cast("bigint") / 2**32


def is_sampled(value: Column, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return whether ``uniform_hash`` is below ``fraction``. Compares hex strings, as parsing the digest is slow."""
    hex_threshold = (
        "g" if fraction > 1 - 2**-32 else f"{math.ceil(max(fraction, 0) * 2**32):08x}"
    )
    return seeded_md5(value, seed) < hex_threshold
