"""Find and replace text spans with built-in Spark functions, in near-linear time regardless of the number of spans.

A span is a struct with a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    try_add,
    when,
    zip_with,
)

SubstringFn = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark otherwise re-evaluates it per element."""
    return transform(array(value), body)[0]


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches as spans with a ``value``.

    ``pattern`` must never match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            try_add,
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def with_substrings(text: Column, body: Callable[[SubstringFn], Column]) -> Column:
    """Call ``body`` with a function that returns the substring of ``text`` between a start and an end offset.

    Spark's ``substring`` scans UTF-8 from the beginning on every call, so the text is encoded once as
    fixed-width UTF-32.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            byte_slice = F.substring(
                utf32_bytes, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        return body(substring)

    return let(encode(text, "UTF-32"), apply_body)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace spans, which must be sorted by start and may overlap. ``text`` and ``spans`` should be plain columns.

    ``replacement`` is called with a span and the length of the part of it that no earlier span covers. Fully
    covered spans are skipped.
    """

    def build_text(substring: SubstringFn, max_ends: Column) -> Column:
        def render_gap_and_span(span: Column, index: Column) -> Column:
            uncovered_length = span["end"] - greatest(span["start"], max_ends[index])
            return when(
                uncovered_length > 0,
                concat(
                    substring(max_ends[index], span["start"]),
                    replacement(span, uncovered_length),
                ),
            )

        suffix = substring(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_gap_and_span), ""), suffix)

    ends = _prefix_scan(concat(array(lit(0)), spans["end"]), greatest)
    return with_substrings(
        text,
        lambda substring: let(ends, lambda max_ends: build_text(substring, max_ends)),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride on each pass (Hillis-Steele scan)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(levels, values, scan_step)

    return let(numbers, scan)
