"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exists,
    forall,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def valid_utf8_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def sha256_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a join or grouping key."""
    return unhex(sha2(text, 256))


def word_count(text: Column) -> Column:
    """Count the words in a text, using ASCII whitespace as the delimiter."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def is_usable_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))
