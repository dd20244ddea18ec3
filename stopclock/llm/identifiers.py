"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    exists,
    forall,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stopclock.llm.spans import let, find_match_spans


class _IdentifierKind(NamedTuple):
    name: str
    # Cheap prefilter regex that occurs in every match of the full pattern.
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    def passes_luhn(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(
            (length(digits) >= 12) & (length(digits) <= 19), checksum % 10 == 0
        ).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return _extract_digits(value).rlike("^.{9,15}$")


# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic backtracking and
# stack overflows on long runs of letters or digits.
_KIND_SPECS = (
    _IdentifierKind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    _IdentifierKind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        lower,
    ),
    _IdentifierKind(
        "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits
    ),
    _IdentifierKind(
        "phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
)

IDENTIFIER_KINDS = tuple(kind.name for kind in _KIND_SPECS)


def has_identifier(text: Column) -> Column:
    """Check whether ``find_identifiers`` would find any identifier in a non-null text."""
    has_match = when(~text.rlike("[0-9@]"), False)
    for kind in _KIND_SPECS:
        matches = regexp_extract_all(text, lit(kind.pattern), 0)
        has_match = has_match.when(
            text.rlike(kind.sign) & exists(matches, kind.is_valid), True
        )
    return has_match.otherwise(False)


def find_identifiers(text: Column) -> Column:
    """Return the identifier spans in a non-null text, sorted by start offset and then by ``IDENTIFIER_KINDS`` order.

    Each span has a ``kind`` and an ``entity``, a normalised value shared by all formats of the same address or number.
    Kinds are matched independently, so spans of different kinds may overlap. A match that fails validation is
    dropped entirely.
    """

    def find_kind_spans(order: int, kind: _IdentifierKind) -> Column:
        def build_span(match: Column) -> Column:
            entity = concat(lit(f"{kind.name}:"), kind.canonical(match["value"]))
            fields = {
                "start": match["start"],
                "order": lit(order),
                "end": match["end"],
                "kind": lit(kind.name),
            }
            return struct(
                *(value.alias(name) for name, value in fields.items()),
                entity.alias("entity"),
            )

        matches = find_match_spans(
            when(text.rlike(kind.sign), text).otherwise(""), kind.pattern
        )
        return transform(
            F.filter(matches, lambda match: kind.is_valid(match["value"])), build_span
        )

    return sort_array(
        concat(
            *(find_kind_spans(order, kind) for order, kind in enumerate(_KIND_SPECS))
        )
    )
