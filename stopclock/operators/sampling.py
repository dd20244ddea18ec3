"""Deterministic sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from stopclock.functions.draws import DEFAULT_SEED, seeded_md5, uniform_hash
from stopclock.operators.ordered import add_row_index
from stopclock.storage.tables import materialize

_OVERSAMPLING_FACTOR = 3


def take_sample(
    df: DataFrame, size: int, seed: int = DEFAULT_SEED, key: str = "id"
) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, or all rows if there are fewer, with ``sample_rank``.

    For a given seed, a smaller sample is a prefix of a larger one. A plain top-k would send ``size`` rows
    from every task to a single task. Because hashes are uniform, a threshold first filters the input to a
    small multiple of ``size`` rows; it is raised until enough rows pass, which keeps the result exact. The
    candidates are ranked in blocks, so no task holds the whole sample or all rows for one key.
    """
    if size < 1:
        raise ValueError(f"A sample needs a size of at least 1, not {size}")
    ranked = add_row_index(
        _prefilter_candidates(df, size, seed, key), [], "order", "position"
    )
    sample = ranked.filter(col("position") < size).select(
        (col("position") + 1).alias("sample_rank"), "row.*"
    )
    return materialize(sample, "sample")


def _prefilter_candidates(df: DataFrame, size: int, seed: int, key: str) -> DataFrame:
    """Filter by hash threshold to a superset of the sample, returning each ``row`` with a unique ``order`` sort key."""
    sort_key = struct(
        seeded_md5(col(key), seed), col(key).alias("key"), monotonically_increasing_id()
    )
    threshold = size / max(df.count(), 1)
    while True:
        threshold *= _OVERSAMPLING_FACTOR
        filtered = df.filter(uniform_hash(col(key), seed) < threshold)
        candidates = materialize(
            filtered.select(struct("*").alias("row"), sort_key.alias("order")),
            "candidates",
        )
        if threshold >= 1 or candidates.count() >= size:
            return candidates
