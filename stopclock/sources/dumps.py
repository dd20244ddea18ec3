"""Parse position dumps: CSV files whose headers vary from file to file.

Spark's CSV reader applies one header to all files in a scan by position, which silently swaps the
values of reordered columns. This module instead parses each file's header into a *layout*, a struct
of column positions, and uses it to parse every record in that file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    get,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    try_element_at,
    unix_seconds,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from stopclock.frames import join_lookup
from stopclock.functions.clock import local_datetime
from stopclock.functions.parsing import whole_number
from stopclock.schemas import RAW_PING_SCHEMA
from stopclock.storage.tables import materialize

DUMP_PREFIX = "vehicle_positions"
DUMP_SUFFIX = ".csv"
DUMP_PATTERN = f"{DUMP_PREFIX}*{DUMP_SUFFIX}"

# Known header misspellings in logger output, mapped to the correct column names.
HEADER_CORRECTIONS = {"spped": "speed"}

# Hadoop's checksummed local file system cannot open a file whose name contains a colon.
COLON_SAFE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)"'
# A quote counts as an opening quote only at the start of a cell, and must then be closed.
_CELL_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}|(?!"))[^,]*+'
_VALID_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"


def select_dumps(files: DataFrame, file_name: str | None = None) -> DataFrame:
    """Filter a table of files to the position dumps, or to ``file_name`` if given."""
    name_col = col("file_name")
    return files.filter(
        name_col == file_name
        if file_name
        else name_col.startswith(DUMP_PREFIX) & name_col.endswith(DUMP_SUFFIX)
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    file_name: str | None = None,
) -> DataFrame:
    """Read the non-empty lines of every dump in a folder, or only of ``file_name``, as a batch or a stream.

    A large dump is split across tasks like any text file; ``offset`` is the byte offset of the line's input split.
    """
    pattern = (
        re.sub(r"([*?\[\]{}\\])", r"\\\1", file_name) if file_name else DUMP_PATTERN
    )
    lines = (
        reader.format("text")
        .options(**COLON_SAFE_OPTIONS, pathGlobFilter=pattern, lineSep="\n")
        .load(folder)
    )
    return lines.filter(~col("value").isin("", "\r")).select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        local_datetime(unix_seconds("_metadata.file_modification_time"), "UTC").alias(
            "exported_at"
        ),
        col("_metadata.file_block_start").alias("offset"),
        regexp_replace("value", r"\r\z", "").alias("record"),
    )


def parse_dumps(raw_df: DataFrame) -> DataFrame:
    """Return one row per record, with the raw ping columns, its file, and a ``record_no`` increasing in file order.

    ``raw_df`` contains either whole files from ``select_dumps`` or lines from ``scan_lines``. For duplicate header
    names, the first is used. Empty cells, missing cells and absent columns are null, and unknown columns are kept in
    the ``extra_columns`` map. A malformed record has a ``rejection`` reason and keeps its raw text in ``record``.
    """
    records = (
        _files_to_records(raw_df)
        if "content" in raw_df.columns
        else _lines_to_records(raw_df)
    )
    layout, cells = col("layout"), col("cells")

    def get_cell(position: Column) -> Column:
        return nullif(get(cells, position), lit(""))

    rejection = when(cells.isNull() | layout["width"].isNull(), "unclosed_quote")
    rejection = rejection.when(array_size(cells) > layout["width"], "too_many_cells")
    extra_cells = transform(layout["extra_positions"], get_cell)
    untyped_df = records.withColumn("cells", _split_csv_line(col("record"))).select(
        "file_name",
        "exported_at",
        "record_no",
        *(
            get_cell(layout["positions"][index]).alias(name)
            for index, name in enumerate(RAW_PING_SCHEMA)
        ),
        map_from_arrays(layout["extra_names"], extra_cells).alias("extra_columns"),
        rejection.alias("rejection"),
        when(rejection.isNotNull(), col("record")).alias("record"),
    )
    integer_cols = [
        name for name, dtype in RAW_PING_SCHEMA.items() if dtype == "bigint"
    ]
    return untyped_df.withColumns(
        {name: whole_number(col(name)) for name in integer_cols}
    )


def select_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records as raw pings."""
    return parsed.filter(col("rejection").isNull()).drop("rejection", "record")


def select_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records with their source file and rejection reason."""
    return parsed.filter(col("rejection").isNotNull()).select(
        "file_name", "record_no", "rejection", "record"
    )


def _files_to_records(files: DataFrame) -> DataFrame:
    """Explode whole files into records, and rebalance to avoid skew, since one file may contain most of them."""
    lines = array_remove(
        split(regexp_replace("content", _BYTE_ORDER_MARK, ""), r"\r?\n"), ""
    )
    return (
        _add_layout(files.withColumn("lines", lines), get("lines", 0))
        .select(
            "file_name",
            "exported_at",
            "layout",
            posexplode_outer("lines").alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
        .withColumn("record_no", col("record_no").cast("bigint"))
        .hint("rebalance")
    )


def _lines_to_records(lines: DataFrame) -> DataFrame:
    """Add the file's layout and a ``record_no`` to each line, and drop the header lines.

    A line is at least one byte long, so its index within a split plus the split's offset increases in file order.
    """
    lines = materialize(
        lines.withColumn("scan_no", monotonically_increasing_id()), "dump-lines"
    )
    split_keys = ["file_name", "offset"]
    splits = lines.groupBy(*split_keys).agg(F.min("scan_no").alias("first_scan_no"))
    file_starts = splits.groupBy("file_name").agg(
        min_by("first_scan_no", "offset").alias("scan_no")
    )
    headers = _add_layout(
        lines.join(file_starts, "scan_no", "left_semi"), col("record")
    )
    layouts = splits.join(
        headers.select("file_name", "layout", col("offset").alias("header_no")),
        "file_name",
    )
    return (
        join_lookup(lines, materialize(layouts, "dump-layouts"), split_keys)
        .withColumn("record_no", col("offset") + col("scan_no") - col("first_scan_no"))
        .filter(col("record_no") > col("header_no"))
    )


def _add_layout(files: DataFrame, header_line: Column) -> DataFrame:
    corrections = create_map(
        *(lit(name) for pair in HEADER_CORRECTIONS.items() for name in pair)
    )
    header_names = transform(
        _split_csv_line(header_line),
        lambda name: coalesce(try_element_at(corrections, name), name),
    )
    known_names = lit(list(RAW_PING_SCHEMA))
    extra_names = array_except("header", known_names)

    def get_position(name: Column) -> Column:
        return (array_position("header", name) - 1).cast("int")

    layout = struct(
        array_size("header").alias("width"),
        transform(known_names, get_position).alias("positions"),
        extra_names.alias("extra_names"),
        transform(extra_names, get_position).alias("extra_positions"),
    )
    return files.withColumn("header", header_names).withColumn("layout", layout)


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells, or return null if it has an unclosed quote."""
    raw_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    simple_split = when(~line.contains('"'), split(line, ","))
    return simple_split.when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, rf"\A{_QUOTED_TEXT_PATTERN}", 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(cell, rf"\A{_QUOTED_TEXT_PATTERN}", "")
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)
