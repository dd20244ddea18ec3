"""Top-k lookup of the events that follow each of many query times.

A join would pair every query for a stop with all of that stop's events. Instead, queries and events are
unioned and scanned in descending time order with a running top-k. The scan runs within each hourly block,
and once more over each block's top-k events, so that a busy stop is spread over many tasks to limit skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    lit,
    when,
)

from stopclock.frames import top_n_per_group, join_lookup
from stopclock.functions.clock import wall_clock_seconds
from stopclock.functions.measures import all_not_null

_BLOCK_SECONDS = 3600


def top_k_after(
    queries: DataFrame, events: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return one row per distinct key and query time, with ``best``: the k smallest entries of strictly later events.

    Args:
        queries: The key columns and the wall-clock time ``at``. Rows with a null in any of these are dropped.
        events: The key columns, the wall-clock time ``at`` and the sortable ``entry``. It is read twice.
        keys: The join keys that match a query to its events.
        k: The maximum number of entries to return. Duplicate entries count separately.
    """
    block = floor(wall_clock_seconds(col("at")) / _BLOCK_SECONDS)
    block_keys = [*keys, "block"]
    has_keys_and_time = all_not_null([*keys, "at"])
    queries = (
        queries.filter(has_keys_and_time)
        .select(*keys, "at")
        .distinct()
        .withColumn("block", block)
    )
    events = (
        events.filter(has_keys_and_time)
        .select(*keys, "at", "entry")
        .withColumn("block", block)
    )

    query_blocks = queries.select(*block_keys).distinct()
    block_top_k = top_n_per_group(events.drop("at"), block_keys, ["entry"], k)
    later_blocks_top_k = _sweep_top_k(query_blocks, block_top_k, keys, "block", k)
    later_block_entries = later_blocks_top_k.select(
        *block_keys, explode("best").alias("entry")
    )
    same_block_events = top_n_per_group(
        join_lookup(events, query_blocks, block_keys, "left_semi"),
        [*keys, "at"],
        ["entry"],
        k,
    )
    candidates = same_block_events.unionByName(
        later_block_entries, allowMissingColumns=True
    )
    return _sweep_top_k(queries, candidates, block_keys, "at", k).drop("block")


def _sweep_top_k(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], time_column: str, k: int
) -> DataFrame:
    """Return the k smallest entries of later events for each probe. An event with a null time counts as latest.

    The smallest entry is a running minimum. Each event's entry is then replaced by the greater of itself and
    the preceding minimum, so the next running minimum gives the second smallest, and so on for k passes.
    """
    later_rows_window = (
        Window.partitionBy(*keys)
        .orderBy(desc_nulls_first(time_column), desc_nulls_last("is_probe"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = probes.withColumn("is_probe", lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    rank_columns = [f"place_{rank}" for rank in range(k)]
    for rank_column in rank_columns:
        df = df.withColumn(rank_column, F.min("entry").over(later_rows_window))
        df = df.withColumn(
            "entry",
            when(all_not_null(["entry", rank_column]), greatest("entry", rank_column)),
        )
    return df.filter("is_probe").select(
        *keys, time_column, array_compact(array(*rank_columns)).alias("best")
    )
