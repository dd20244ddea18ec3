import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stopclock.llm.huffman import HuffmanCode, compute_code_lengths
from stopclock.llm.queries import stored_token_checksums, tokenizer_path
from stopclock.llm.token_store import (
    StoreLayout,
    read_tokens,
    read_window,
    write_tokens,
)
from stopclock.llm.tokenizer_files import TokenizerFile
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, make_dataframe, read_table_rows
from tests.settings import spark_settings

PATH = tokenizer_path("byte_bpe_50k.json")
TOKENIZER = TokenizerFile.read(PATH, word_by_word=True)
LIBRARY = Tokenizer.from_file(str(PATH))


def encode_with_reference(text):
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert 1 <= lengths.min() <= lengths.max() <= max_bits and (0.5**lengths).sum() <= 1
    assert (
        lengths @ np.array(counts)
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=200),
    st.integers(1, 9),
    st.sampled_from([6, 12, 20]),
)
def test_blocks_decode_independently(ids, block_size, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits), block_size)
    payload, checkpoints = code.encode(np.array(ids))
    assert code.decode(payload, checkpoints, len(ids)).tolist() == ids
    for block_index, checkpoint in enumerate(checkpoints):
        block = ids[block_index * block_size :][:block_size]
        assert code.decode(payload, [checkpoint], len(block)).tolist() == block


def test_edge_case_rows_round_trip_in_order_and_support_window_reads(spark, tmp_path):
    store_dir = str(tmp_path)
    documents = make_dataframe(spark, make_edge_case_rows()).withColumns(
        {"ids": lit(1), "copy": lit("x")}
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            documents,
            TOKENIZER,
            store_dir,
            0,
            StoreLayout(max_code_bits=9, block_ids=16, segment_ids=20),
        )
    stored = sorted(read_tokens(spark, store_dir).collect(), key=lambda row: row.start)
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in stored],
        [
            (doc_id, encode_with_reference(text))
            for doc_id, text in make_edge_case_rows()
        ],
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in make_edge_case_rows()[:-1]),
        None,
    ]
    assert [row.start for row in stored] == list(
        itertools.accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )

    token_stream = [token for row in stored for token in row.ids]
    for start, stop in [
        (0, 1),
        (5, 200),
        (1000, 1033),
        (len(token_stream) - 20, len(token_stream) + 5),
        (7, 7),
    ]:
        chunks = sorted(read_window(spark, store_dir, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == token_stream[
            start:stop
        ]
    with pytest.raises(FileExistsError):
        write_tokens(documents, TOKENIZER, store_dir, 0)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_reads_store_with_zero_or_one_distinct_token(spark, tmp_path, rows):
    write_tokens(make_dataframe(spark, rows), TOKENIZER, str(tmp_path), 0)
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)),
        [(doc_id, doc_id - 1, 1, [0]) for doc_id, _ in rows],
    )


def test_full_corpus_compresses_to_well_under_two_bytes_per_token(
    spark, small_feed, tmp_path
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_feed, "documents", "doc_id", "text")
    ):
        ids = np.array(encode_with_reference(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(
        stored_token_checksums(spark, small_feed, str(tmp_path)), expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("segments/*.parquet"))
        < 1.3 * offset
    )
