"""Shrink valid JSON documents that exceed the limits of Spark's parser.

The parser rejects nesting of about 1,000 levels, numbers over 1,000 digits and field names over 50,000 characters.
To avoid losing a whole document to one such field, each is replaced with a small placeholder of the same type.
"""

from __future__ import annotations

import json
import re
import sys
from hashlib import sha256

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NESTING_DEPTH = 100

_MAX_TOKEN_LENGTH = 900
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = re.compile(
    rf"(?P<name>{_STRING}(?=\s*+:))|{_STRING}|(?P<number>[-0-9][-+.eE0-9]*+)"
    r'|(?P<opening>[\[{])|(?P<closing>[\]}])|[^-0-9"\[\]{}]++|(?P<unclosed>")',
    re.DOTALL,
)


def shrink_json_column(texts: Column) -> Column:
    """Apply ``shrink_json`` to a string column. Null inputs return null."""

    @arrow_udf("string")
    def shrink_json_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [shrink_json(text) if text else None for text in batch.to_pylist()],
            pa.string(),
        )

    return shrink_json_udf(texts)


def shrink_json(text: str) -> str | None:
    """Round long numbers, hash long field names, and empty arrays and objects nested beyond ``MAX_NESTING_DEPTH``.

    The output is valid JSON if and only if the input is. ``None`` means nothing changed or the input is malformed.
    """
    tokens, bracket_stack = [], []
    try:
        for match in _TOKEN.finditer(text):
            token_type, token = match.lastgroup, match[0]
            if (
                token_type == "unclosed"
                or token_type == "closing"
                and not bracket_stack
            ):
                return None
            if token_type == "opening":
                bracket_stack.append(len(tokens))
            is_too_long = (
                token_type in ("name", "number") and len(token) > _MAX_TOKEN_LENGTH
            )
            tokens.append(
                _format_rounded_number(_parse_strict_json(token))
                if is_too_long
                else token
            )
            if token_type == "closing":
                start = bracket_stack.pop()
                if len(bracket_stack) >= MAX_NESTING_DEPTH:
                    _parse_strict_json("".join(tokens[start:]))
                    del tokens[start + 1 : -1]
    except ValueError:
        return None
    return None if bracket_stack or (result := "".join(tokens)) == text else result


def _parse_strict_json(text: str) -> object:
    """Parse a fragment that is about to be replaced. Raises ``ValueError`` if it is not standard JSON."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON")

    return json.loads(text, parse_int=float, parse_constant=reject_constant)


def _format_rounded_number(value: str | float) -> str:
    if isinstance(value, str):
        return json.dumps(sha256(value.encode(errors="surrogatepass")).hexdigest())
    return f"{value:.17e}".replace("inf", "1e999")
