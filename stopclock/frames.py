"""Skew-tolerant DataFrame helpers for joining, ranking and partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

_PARTITION_COUNT_UPPER_BOUND = 1 << 20
_MAX_PIECES_PER_SPLIT = 8
_MAX_BROADCAST_KEY_BYTES = 128 << 20
_KEY_OVERHEAD_BYTES = 48
_FRACTION_BUCKETS = 1024
_MAX_FILTER_WORDS = 1 << 21
_ROWS_PER_FILTER_WORD = 4
_ROWS_PER_SORT = 400_000
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Clear a DataFrame's output partitioning in the query plan, without a shuffle.

    AQE only splits a skewed join partition if no adjacent aggregation reuses the join's partitioning, so call
    this between the two. It is implemented as a ``coalesce`` to more partitions than the DataFrame has.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table, letting Spark choose a broadcast or skew join."""
    return fact_df.join(
        clear_partitioning(lookup_df), on if isinstance(on, Column) else list(on), how
    )


def keys_fit_broadcast(rows: DataFrame, *keys: str) -> bool:
    """Return whether the key columns are small enough to broadcast, even if every key is distinct."""
    return get_broadcast_fraction(rows, *keys) == 1


def get_broadcast_fraction(rows: DataFrame, *keys: str) -> float:
    """Return the fraction of rows, capped at 1, whose key columns fit within the broadcast size limit."""
    (key_bytes,) = rows.agg(
        F.sum(octet_length(concat_ws("", *keys)) + _KEY_OVERHEAD_BYTES)
    ).first()
    return min(_MAX_BROADCAST_KEY_BYTES / key_bytes, 1) if key_bytes else 1


def join_with_partial_broadcast(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], share: float
) -> DataFrame:
    """Like ``join_lookup``, but broadcast a fraction of the lookup table and shuffle only rows with other keys.

    ``fact_df`` is scanned twice unless that fraction, ``share``, is 1.
    """
    if share == 1:
        return join_lookup(fact_df, broadcast(lookup_df), on)
    is_broadcast = pmod(
        xxhash64(concat_ws("", *on)), lit(_FRACTION_BUCKETS)
    ) < math.floor(share * _FRACTION_BUCKETS)
    broadcast_join_df = join_lookup(
        fact_df.filter(is_broadcast), broadcast(lookup_df.filter(is_broadcast)), on
    )
    return broadcast_join_df.union(
        join_lookup(fact_df.filter(~is_broadcast), lookup_df.filter(~is_broadcast), on)
    )


def filter_by_keys(df: DataFrame, rows: DataFrame, **keys: Column) -> DataFrame:
    """Filter ``df`` to the keys present in ``rows`` with a broadcast semi join, without shuffling ``df``.

    The keys are always broadcast, so check ``keys_fit_broadcast`` first.
    """
    keys_df = rows.select(
        *(value.alias(name) for name, value in keys.items())
    ).distinct()
    return df.join(broadcast(keys_df), list(keys), "left_semi").select(*df.columns)


def prefilter_by_keys(
    df: DataFrame, rows: DataFrame, row_count: int | None = None, **keys: Column
) -> DataFrame:
    """Like ``filter_by_keys``, but for materialised ``rows`` of any size, at the cost of false positives.

    Broadcasts a bounded-size bitmap (a single-hash Bloom filter) instead of the keys themselves.
    The bitmap is sized from ``row_count``; if that is omitted, ``rows`` is counted first.
    """
    dtypes = dict(df.dtypes)
    if [dtypes[name] for name in keys] != [
        dtype for _, dtype in rows.select(*keys.values()).dtypes
    ]:
        # Skip the filter, because equal values of different types hash differently.
        return df
    row_count = rows.count() if row_count is None else row_count
    num_words = min(row_count // _ROWS_PER_FILTER_WORD + 1, _MAX_FILTER_WORDS)

    def locate_bit(*key: Column | str) -> tuple[Column, Column]:
        key_hash = xxhash64(*key)
        bit_mask = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(num_words)), bit_mask

    word_index, bit_mask = locate_bit(*keys.values())
    bitmap_df = rows.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bit_mask).alias("filter_bits")
    )
    word_index, bit_mask = locate_bit(*keys)
    is_bit_set = (word_index == col("filter_word")) & (
        bit_mask.bitwiseAND(col("filter_bits")) != 0
    )
    return df.join(broadcast(bitmap_df), is_bit_set, "left_semi")


@contextmanager
def partitions_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count so the materialised ``rows`` sort without spilling.

    AQE coalesces any partitions that turn out small. This is a no-op if the session already uses enough partitions.
    """
    conf = rows.sparkSession.conf
    required_partitions = math.ceil(rows.count() / _ROWS_PER_SORT)
    previous_setting = conf.get(_INITIAL_PARTITIONS_CONF, None)
    if required_partitions <= int(
        previous_setting or conf.get("spark.sql.shuffle.partitions")
    ):
        yield
        return
    conf.set(_INITIAL_PARTITIONS_CONF, required_partitions)
    try:
        yield
    finally:
        if previous_setting:
            conf.set(_INITIAL_PARTITIONS_CONF, previous_setting)
        else:
            conf.unset(_INITIAL_PARTITIONS_CONF)


def add_membership_flag(
    rows: DataFrame, lookup_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column for whether each row's key exists in ``lookup_df``. Null keys never match."""
    keys_df = lookup_df.select(key).distinct().withColumn(name, lit(True))
    return join_lookup(rows, keys_df, [key]).withColumn(name, col(name).isNotNull())


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with distinct column names into one row."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank`` column.

    Spark applies the window group limit in each task before the shuffle, so skewed groups cost no more than others.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


def fill_cores(scan: DataFrame) -> DataFrame:
    """Repartition a scan only if it would leave at least half the cores idle. Use before expensive per-row work."""
    splits = scan.rdd.getNumPartitions()
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(min(cores, splits * _MAX_PIECES_PER_SPLIT))
        if 0 < 2 * splits <= cores
        else scan
    )
