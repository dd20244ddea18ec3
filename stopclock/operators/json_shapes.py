"""Profiling of the paths and types in JSON documents with an unknown schema.

Spark expressions cannot recurse to an arbitrary depth, so each task traverses its documents in Python and
emits partial counts per path and type. Spark then sums those counts.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stopclock.functions.json_limits import shrink_json

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_SCHEMA = (
    "json_path string, json_type string, value_count bigint, document_count bigint"
)


def profile_json_paths(documents: DataFrame) -> DataFrame:
    """Count the values and the documents containing them for each JSON path and type in the valid documents.

    Paths look like ``$.entity[].vehicle.timestamp``. If a document is nested too deeply even for Python's parser,
    only its first ``json_limits.MAX_NESTING_DEPTH`` levels are counted.
    """
    bodies = documents.select(
        when(col("document").isNotNull(), col("body")).alias("body")
    )
    return (
        bodies.mapInArrow(_count_path_types, _SCHEMA)
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("document_count").alias("document_count"),
        )
    )


def _iter_path_types(body: str) -> Iterator[tuple[str, str]]:
    try:
        stack = [("$", json.loads(body, parse_int=float))]
    except RecursionError:
        stack = [("$", json.loads(shrink_json(body), parse_int=float))]
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]


def _count_path_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, document_counts = Counter(), Counter()
        for body in batch["body"].drop_null():
            path_type_counts = Counter(_iter_path_types(body.as_py()))
            value_counts.update(path_type_counts)
            document_counts.update(path_type_counts.keys())
        if value_counts:
            # A JSON key may contain an escaped lone surrogate, which cannot be encoded as UTF-8.
            paths = [path.encode(errors="replace").decode() for path, _ in value_counts]
            columns = [
                paths,
                [json_type for _, json_type in value_counts],
                list(value_counts.values()),
                [document_counts[key] for key in value_counts],
            ]
            yield pa.record_batch(
                columns,
                names=["json_path", "json_type", "value_count", "document_count"],
            )
