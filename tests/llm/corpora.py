"""Helpers for building small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "I'll say it's  twice\n\n\nas   long, don't  \t you think?  ",
    "1234567 -- 89.0 \r\n\r\n tail\n",
    "naïve café\u00a0 \u2003 next\u3000 字漢 \U0001f600\U0001f600 e\u0301 \u0301 ΟΔΟΣ İi \x85 x\x1c y\x00z",
    "<|endoftext|> inside <|startoftext|>and <|ENDOFTEXT|>",
    "\ufeffmarked",
    "-" * 700 + " " * 300 + "a" * 900,
    "a very long text indeed " * 20_000,
]


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: pa.Schema = DOCUMENT_SCHEMA,
    partitions: int = 2,
) -> DataFrame:
    """Create a DataFrame from the given rows, filling omitted trailing columns with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return documents with edge-case texts, a duplicate row, a duplicate id with different text, and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (3, "another text"),
        (None, "no id at all"),
    ]


def read_table_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus Parquet table as tuples."""
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(
    rng: random.Random, count: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    node_components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if node_components[src] is not node_components[dst]:
            merged = node_components[src] | node_components[dst]
            for node in merged:
                node_components[node] = merged
    return node_components
