"""Exact statistics over integer seconds that are pre-aggregated into counts per value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, sqrt, try_divide, when

from stopclock.functions.measures import percentage, total


@dataclass(frozen=True)
class SecondsHistogram:
    """Frequency-weighted aggregates over (value, count) rows. Null values are ignored.

    Counting by value first is an ordinary two-phase aggregation. It reduces each group to at most one
    row per distinct second, regardless of its ping count, so even exact quantiles need little memory.

    Attributes:
        seconds: Name of the integer value column.
        copies: Name of the frequency column.
    """

    seconds: str
    copies: str = "count"

    def count(self, condition: Column | None = None) -> Column:
        """Count the non-null values, or the values matching ``condition`` if given."""
        return total(
            when(
                col(self.seconds).isNotNull() if condition is None else condition,
                col(self.copies),
            )
        )

    def percentage(self, condition: Column) -> Column:
        """Return the percentage of values matching ``condition``."""
        return percentage(self.count(condition), self.count())

    def power_sum(self, power: int) -> Column:
        """Return the exact sum of the values raised to ``power``, as a decimal."""
        term = col(self.copies).cast("decimal(14,0)")
        for _ in range(power):
            term = term * col(self.seconds).cast("decimal(11,0)")
        return F.sum(term)

    def mean(self) -> Column:
        """Return the mean, or null if there are no values."""
        return try_divide(self.power_sum(1).cast("double"), self.count())

    def std(self) -> Column:
        """Return the sample standard deviation, or null for fewer than two values."""
        count = self.count()
        sum_x = self.power_sum(1)
        sum_x2 = self.power_sum(2)
        return sqrt(
            try_divide(
                (count * sum_x2 - sum_x * sum_x).cast("double"), count * (count - 1.0)
            )
        )

    def quantile(self, probability: float) -> Column:
        """Return the exact quantile, interpolating linearly between adjacent values."""
        return percentile(self.seconds, probability, col(self.copies))

    def delay_statistics(self) -> list[Column]:
        """Return the mean, median, standard deviation, min and max in minutes, aliased as in all delay reports."""
        statistics = {
            "avg": self.mean(),
            "median": self.quantile(0.5),
            "std": self.std(),
            "min": F.min(self.seconds),
            "max": F.max(self.seconds),
        }
        return [
            (value / 60).alias(f"{name}_delay_minutes")
            for name, value in statistics.items()
        ]
