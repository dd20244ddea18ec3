"""URL allowlist and blocklist filtering without joining pages to rules.

Each URL is expanded into the keys of the rules that could match it. The candidate keys of all pages form the universe
of a Bloom filter cascade, which identifies the actual rules with no false positives. Pages are never shuffled, so
skew towards one host adds no cost.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from stopclock.llm.bloom import build_cascade, filter_listed_keys
from stopclock.storage.tables import materialize

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 10_000_000,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or its subdomains whose path
    starts with the rule's path. The longest match takes precedence, ties resolve to ``block``, and unmatched pages
    get ``default``. Host matching is ASCII case-insensitive. A rule with a null path matches every path; a rule
    without a host matches nothing.

    The cascade uses about four bytes per rule and is sent to every task, so lists with more than ``rules_per_pass``
    rules are applied in multiple passes. This does not affect the result.

    A URL that is null or lacks ``://`` gets an empty host and path. Each input row produces one output row. Other
    columns pass through, but existing columns with the added names are overwritten. Raises ``ValueError`` for an
    unknown verdict.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules = rules.filter(
        col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    )
    shape = struct("verdict", size(split("host", r"\.")), length("path"))
    is_valid_verdict = col("verdict").isin(*VERDICTS)
    rule_count, valid_count, shapes = rules.agg(
        count("*"), count_if(is_valid_verdict), collect_set(shape)
    ).first()
    if valid_count < rule_count or default not in VERDICTS:
        raise ValueError(f"A verdict must be one of {VERDICTS}")

    rule_keys = rules.select(
        _rule_key(col("verdict"), concat("host", "path")).alias("key")
    )
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    null_string = lit(None).cast("string")
    result = pages.withColumns(
        {
            "host": _ascii_lower(host),
            "path": path,
            "rule": null_string,
            "verdict": null_string,
        }
    )
    num_passes = math.ceil(rule_count / rules_per_pass)
    for pass_index in range(num_passes):
        bucket_keys = rule_keys.filter(
            pmod(xxhash64("key"), lit(num_passes)) == pass_index
        )
        result = _apply(
            materialize(result, "pages") if pass_index else result,
            bucket_keys,
            _candidate_keys(shapes),
        )
    return result.withColumn("verdict", coalesce("verdict", lit(default)))


def _apply(pages: DataFrame, rule_keys: DataFrame, candidates: Column) -> DataFrame:
    """Select each page's best match from ``rule_keys`` and its match from earlier passes."""
    cascade = build_cascade(rule_keys, pages.select(explode(candidates).alias("key")))
    matches = array_compact(
        array_append(
            filter_listed_keys(candidates, cascade),
            _rule_key(col("verdict"), col("rule")),
        )
    )
    # Both verdicts have five letters, so the longest key is the longest rule. On a tie, "block" sorts after "allow".
    best_match = array_max(
        transform(matches, lambda key: struct(length(key), key.alias("key")))
    )["key"]
    parts = split("rule", " ", 2)
    return pages.withColumn("rule", best_match).withColumns(
        {"verdict": parts[0], "rule": parts[1]}
    )


def _candidate_keys(shapes: Sequence[tuple[str, int, int]]) -> Column:
    """Build a page's candidate rule keys, one for each (verdict, host label count, path length) in the rules."""
    keys = (
        _rule_key(
            lit(verdict),
            concat(
                substring_index("host", ".", -num_labels),
                substring("path", 1, path_length),
            ),
        )
        for verdict, num_labels, path_length in shapes
    )
    return array_distinct(array(*keys))


def _rule_key(verdict: Column, rule: Column) -> Column:
    return concat(verdict, lit(" "), rule)


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
