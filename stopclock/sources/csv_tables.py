"""Read and write CSV tables with a header row, so that string values round-trip unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json

from stopclock.functions.parsing import whole_number
from stopclock.session import run_concurrently

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip is not splittable: each part file is read by a single task, so keep the files small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _cast_text(text: Column, dtype: str) -> Column:
    value = text.try_cast(dtype)
    return coalesce(value, whole_number(text)) if dtype == "bigint" else value


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of part files, matching columns to ``schema`` by header name.

    Schema columns missing from the file are null, as are values that cannot be cast. Extra columns
    are appended as strings. ``multiline`` allows line breaks inside quoted fields, but prevents
    Spark from splitting a file across tasks.
    """
    schema = schema or {}
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=multiline).csv(path)
    typed_cols = [
        (
            _cast_text(_quoted_column(name), dtype)
            if name in raw_df.columns
            else lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in schema.items()
    ]
    return raw_df.select(
        *typed_cols,
        *(_quoted_column(name) for name in raw_df.columns if name not in schema),
    )


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite ``path`` with plain or gzipped CSV part files. Nested columns are serialized as JSON."""
    nested_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("map", "array", "struct"))
    ]
    serialized_df = df.withColumns(
        {name: to_json(_quoted_column(name)) for name in nested_cols}
    )
    serialized_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
    ).csv(path)


def write_csv_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    suffix: str = ".csv",
) -> dict[str, str]:
    """Write each table to ``<folder>/<name><suffix>`` and return the paths keyed by table name."""
    paths = {name: f"{folder}/{name}{suffix}" for name in tables}
    run_concurrently(spark, lambda name: write_csv(tables[name], paths[name]), tables)
    return paths
