"""Estimate typical delays by sigma clipping: drop outliers, recompute the mean and standard deviation, and repeat.

Spark aggregates each route into a histogram of ping counts per whole second of delay. Its size is bounded by
the range of possible delays rather than the row count, so all iterations run in one short task per route
instead of one Spark job per iteration.
"""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIP_DEVIATIONS = 3

_CLIPPED_DELAYS_SCHEMA = """route_id string, known_delays bigint, kept_delays bigint, rounds bigint, avg_delay_minutes double,
    std_delay_minutes double, min_delay_minutes double, max_delay_minutes double"""


def clip_route_delays(
    predictions: DataFrame, sigma: int = CLIP_DEVIATIONS
) -> DataFrame:
    """Per route, the observed delays that remain once none lies over ``deviations`` from their mean."""
    delay = col("predicted_delay_seconds")
    rounded_delay = F.round(delay).cast("bigint").alias("seconds")
    histograms = (
        predictions.filter(delay.isNotNull()).groupBy("route_id", rounded_delay).count()
    )

    def clip_route(key: tuple, histogram: pa.Table) -> pa.Table:
        counts = zip(histogram["seconds"].to_pylist(), histogram["count"].to_pylist())
        return pa.Table.from_pylist(
            [{"route_id": key[0].as_py(), **clip_histogram(counts, sigma)}]
        )

    clipped_df = histograms.groupBy("route_id").applyInArrow(
        clip_route, _CLIPPED_DELAYS_SCHEMA
    )
    return clipped_df.withColumn("rounds", col("rounds").cast("int"))


def clip_histogram(
    counts: Iterable[tuple[int, int]], sigma: int = CLIP_DEVIATIONS
) -> dict:
    """Sigma-clip a histogram of (seconds, count) pairs. Comparisons use integer arithmetic to avoid rounding errors."""
    inliers = deque(sorted(counts))
    n, delay_sum, square_sum = (
        sum(count * seconds**power for seconds, count in inliers) for power in range(3)
    )
    initial_count, iterations = n, 0
    while True:
        scaled_variance = n * square_sum - delay_sum**2
        outliers = []
        for index, pop in ((0, inliers.popleft), (-1, inliers.pop)):
            while (n * inliers[index][0] - delay_sum) ** 2 > sigma**2 * scaled_variance:
                outliers.append(pop())
        if not outliers:
            break
        iterations += 1
        for seconds, count in outliers:
            n = n - count
            delay_sum = delay_sum - count * seconds
            square_sum = square_sum - count * seconds**2
    return {
        "known_delays": initial_count,
        "kept_delays": n,
        "rounds": iterations,
        "avg_delay_minutes": delay_sum / n / 60,
        "std_delay_minutes": math.sqrt(scaled_variance) / n / 60,
        "min_delay_minutes": inliers[0][0] / 60,
        "max_delay_minutes": inliers[-1][0] / 60,
    }
