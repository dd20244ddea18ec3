"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within a source, documents are assigned consecutive intervals whose length is their expected number of copies. The
intervals are shifted by one random offset, and a document is sampled once for every integer in its interval, so its
copy count is its expectation rounded up or down. Because documents are ordered by size, the number of words sampled
from a source differs from its target by at most the size of its largest document.

A document's size is its word count. Null text has size zero, and documents of size zero are never sampled. A null
source is treated as a regular source. Rows are not deduplicated or filtered by ``doc_id``. The result depends only on
the rows and the seed, not on row order or partitioning. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stopclock.frames import join_lookup
from stopclock.llm.columns import valid_utf8_text, word_count
from stopclock.llm.scratch import workspace
from stopclock.storage.tables import materialize

# Fixed-point scale for expected copies. Summing integers avoids order-dependent rounding errors.
_COPY_SCALE = 10**12
# Documents with the same source and size are summed in this many hash buckets to avoid skew on large sources.
_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for a mix.

    Attributes:
        share: Output size as a multiple of the total input size.
        max_repeats: Cap on a source's target, as a multiple of its size. The excess is redistributed by weight.
    """

    share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 42


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    order = asc_nulls_last("source")
    partitioned = documents.select("source").distinct().repartitionByRange(order)
    sources = materialize(
        partitioned.withColumn("range", spark_partition_id()), "sources"
    )
    partition_sizes = dict(sources.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    position = (
        lit(offsets)[col("range")]
        + row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = lit([float(weight) for weight in cycle])[
        (position % len(cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, per-source ``target`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns; multiple weights for a source are summed. Sources without a
    positive weight are not sampled.
    """
    with workspace(documents.sparkSession) as persist:
        sized_docs = materialize(
            _measure_documents(documents, struct("doc_id", "source"), settings), "sizes"
        )
        plan = _with_copies(sized_docs, _plan_buckets(sized_docs, weights, settings))
        return persist(
            plan.select("row.*", "size", "source_size", "target", "copies"), "mix-plan"
        )


def mix_sources(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Repeat each document by its ``copies`` count from ``plan_mix``, preserving the input schema."""
    sized_docs = _measure_documents(documents, struct("*"), settings)
    with workspace(documents.sparkSession) as persist:
        buckets = persist(_plan_buckets(sized_docs, weights, settings), "mix-slices")
    exploded_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        _with_copies(sized_docs, buckets).select("row", exploded_copies).select("row.*")
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key, so that joins and windows can share the same partitioning."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("null")).alias(
        "source_key"
    )


def _measure_documents(
    documents: DataFrame, row_struct: Column, settings: MixSettings
) -> DataFrame:
    row_hash = xxhash64(lit(settings.seed), "doc_id", "text")
    size = coalesce(word_count(valid_utf8_text()), lit(0))
    sized_docs = documents.select(
        row_struct.alias("row"),
        _source_key(),
        size.alias("size"),
        row_hash.alias("draw"),
    )
    return sized_docs.withColumn("slice", pmod("draw", lit(_NUM_BUCKETS)))


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, raising the words per unit weight until no more sources reach their cap."""
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    weighted = sources.join(weights, "source_key", "left")
    sources = materialize(
        weighted.withColumn("weight", coalesce("weight", lit(0)).cast("double")),
        "sources",
    )
    cap = col("source_size") * float(settings.max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (settings.share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.select(
                "source_key",
                "source_size",
                least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _plan_buckets(
    sized_docs: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute the ``expected`` copies per document and the start offset (``begins``) per source, size and bucket."""
    buckets = materialize(
        sized_docs.groupBy("source_key", "size", "slice").count(), "slices"
    )
    sources = buckets.groupBy("source_key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0
    )
    buckets = join_lookup(
        buckets, _compute_source_targets(sources, weights, settings), ["source_key"]
    )
    buckets = buckets.withColumn(
        "expected", (sampling_rate * _COPY_SCALE).cast("decimal(20, 0)")
    )
    buckets = buckets.withColumn("length", col("expected") * col("count"))
    size_groups = buckets.groupBy("source_key", "size").agg(
        F.sum("length").alias("length")
    )
    size_groups = size_groups.select(
        "source_key",
        "size",
        _exclusive_running_sum("length", ["source_key"], "size").alias("size_begins"),
    )
    offset = pmod(xxhash64(lit(settings.seed), "source_key"), lit(_COPY_SCALE))
    bucket_start = (
        offset
        + col("size_begins")
        + _exclusive_running_sum("length", ["source_key", "size"], "slice")
    )
    bucket_plan = buckets.join(size_groups, ["source_key", "size"]).withColumn(
        "begins", bucket_start
    )
    return bucket_plan.drop("count", "length", "size_begins")


def _with_copies(sized_docs: DataFrame, buckets: DataFrame) -> DataFrame:
    join_keys = ["source_key", "size", "slice"]
    start = col("begins") + _exclusive_running_sum("expected", join_keys, "draw")
    boundaries_crossed = call_function(
        "div", start % _COPY_SCALE + col("expected"), lit(_COPY_SCALE)
    )
    return sized_docs.join(buckets, join_keys, "left").withColumn(
        "copies", boundaries_crossed
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)
