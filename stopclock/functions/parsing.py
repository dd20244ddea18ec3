"""Parse numbers, times and dates from raw feed strings."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    ltrim,
    rint,
    rtrim,
    split,
    substring,
    substring_index,
    when,
)

_CLOCK_TIME = r"\A *+[0-9]{1,4}(?::[0-9]{1,4}){1,2} *+\z"
_DATE_1970_TO_2037 = r"\A(?:19[7-9][0-9]|20[0-2][0-9]|203[0-7])[0-9]{4}\z"
_WHOLE_NUMBER_LIMIT = 1e15


def decimal_number(text: Column) -> Column:
    """Parse a plain decimal string as a finite double, or return null.

    Spark's cast alone is too lenient: it also accepts ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    value = _parse_plain_decimal(text)
    return when(value.between(-sys.float_info.max, sys.float_info.max), value)


def whole_number(text: Column) -> Column:
    """Parse an integer-valued decimal string as a bigint, so ``3.0`` gives 3 and ``2.5`` gives null."""
    value = _parse_plain_decimal(text)
    is_integer = (F.abs(value) < _WHOLE_NUMBER_LIMIT) & (value == rint(value))
    return when(is_integer, value.try_cast("bigint"))


def service_seconds(text: Column) -> Column:
    """Parse ``H:M`` or ``H:M:S`` as seconds since the start of the service day. Hours may exceed 24."""
    with_seconds = concat(text, lit(":0"))
    hours, minutes, seconds = (
        substring_index(substring_index(with_seconds, ":", position), ":", -1).try_cast(
            "bigint"
        )
        for position in (1, 2, 3)
    )
    return when(text.rlike(_CLOCK_TIME), hours * 3600 + minutes * 60 + seconds)


def service_date(text: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` string as a date, or return null if invalid or outside 1970 to 2037."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_DATE_1970_TO_2037), iso_date.try_cast("date"))


def id_part(identifier: Column, index: int) -> Column:
    """Return the segment of a hyphen-delimited id at a zero-based index, or null if out of range."""
    return get(split(identifier, "-"), index)


def is_nan_text(text: Column) -> Column:
    """Return whether a raw string is a NaN literal."""
    return text.rlike(r"(?i)\A *+[+-]?nan *+\z")


def is_infinity_text(text: Column) -> Column:
    """Return whether a raw string is an infinity literal."""
    return text.rlike(r"(?i)\A *+[+-]?inf(?:inity)? *+\z")


def _parse_plain_decimal(text: Column) -> Column:
    """Parse a decimal string, optionally padded with spaces, as a double. The result may overflow to infinity.

    Any other input the cast accepts starts with a control character, ends with one or a letter, or contains ``x``.
    Checking for those is cheaper than a regex match and avoids most of the expensive cast failures.
    """
    has_valid_ends = (ltrim(text) >= "+") & substring(rtrim(text), -1, 1).between(
        ".", "9"
    )
    return when(
        has_valid_ends & ~text.contains("x") & ~text.contains("X"),
        text.try_cast("double"),
    )
