"""On-time predicates, aggregates and sort keys shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    lit,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
)

ON_TIME_SECONDS = 60


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable boolean to false."""
    return coalesce(condition, lit(False))


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in the order given."""
    return array_remove(
        array(*(when(cond, name).otherwise("") for name, cond in conditions.items())),
        "",
    )


def is_on_time(
    delay_seconds: Column, tolerance_seconds: int = ON_TIME_SECONDS
) -> Column:
    """Return whether a delay is non-null and within the tolerance, early or late, inclusive."""
    return null_as_false(delay_seconds.between(-tolerance_seconds, tolerance_seconds))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as a percentage, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def collect_by_rank(
    value: Column | str, rank_col: str = "rank", condition: Column | None = None
) -> Column:
    """Collect values into an array sorted by rank, empty if there are no rows. Limit the group size first."""
    entry = struct(
        rank_col, (col(value) if isinstance(value, str) else value).alias("value")
    )
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["value"]


def nulls_last_key(*col_names: str) -> Column:
    """Build a ``min_by`` sort key that orders by the given columns, each ascending with nulls last."""
    return struct(
        *(field for name in col_names for field in (col(name).isNull(), col(name)))
    )


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for a ratio of integers, so that rounding never creates or breaks a tie.

    The fractional part keeps 25 decimal places, enough to distinguish any two ratios with denominators below 10^12.
    The key is null if the denominator is not positive.
    """
    remainder = pmod(numerator, denominator)
    quotient = call_function("div", numerator - remainder, denominator)
    fraction = remainder.cast("decimal(25,12)") / denominator.cast("decimal(13,0)")
    return when(denominator > 0, struct(quotient, fraction))


def minutes_text(minutes: Column) -> Column:
    """Format a delay for display, e.g. ``2.4 minutes``. Ties round towards positive infinity and zero is unsigned."""
    return when(
        minutes.isNotNull(),
        format_string("%.1f minutes", floor(minutes * 10 + 0.5) / 10),
    )
