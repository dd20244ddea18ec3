import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stopclock.llm import bpe
from stopclock.llm.queries import bpe_round_trip, tokenizer_path
from stopclock.llm.transducer import Transducer
from stopclock.llm.utf8 import Utf8Stream
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, make_dataframe, read_table_rows

VOCABULARY = bpe.Vocabulary.read(tokenizer_path("byte_bpe_50k.tiktoken"))


def library(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=dict(ranks), special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_for_random_ranks(seed):
    # Random ranks cover ties, unreachable tokens, and merges ranked ahead of their constituent tokens.
    rng = random.Random(seed)
    ranks = {bytes([value]): value for value in range(256)}
    for _ in range(60):
        ranks.setdefault(
            "".join(rng.choices("abc", k=rng.randint(2, 5))).encode(), len(ranks)
        )
    transducer = Transducer(ranks, max_arcs=50 if seed % 2 else 10_000)
    reference_encode = library(ranks, ".+")
    for _ in range(300):
        text = "".join(rng.choices("aabc", k=rng.randint(1, 40)))
        assert transducer.encode(text.encode()) == reference_encode(text)


def test_transducer_state_stays_bounded_on_long_repetitive_input():
    transducer = Transducer(VOCABULARY.ranks)
    for text in ("-" * 5000, "ab" * 2500):
        assert transducer.encode(text.encode()) == library(VOCABULARY.ranks)(text)
    assert max(len(pending) for pending, _, _ in transducer._states.values()) < 300


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text(max_size=3).map(str.encode) | st.binary(max_size=3)).map(b"".join),
    st.integers(1, 5),
)
def test_utf8_stream_output_is_independent_of_chunk_size(data, chunk_size):
    stream = Utf8Stream()
    decoded_chunks = [
        stream.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    ]
    assert "".join(decoded_chunks) + stream.finish() == data.decode(errors="replace")


@pytest.mark.parametrize(
    "name, pattern",
    [
        ("byte_bpe_50k", bpe.SPLIT_PATTERN),
        ("byte_bpe_multi_50k", bpe.SPLIT_PATTERN),
        ("byte_bpe_50k", r"\S+ ?|\s"),
    ],
)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name, pattern):
    vocabulary = bpe.Vocabulary.read(tokenizer_path(f"{name}.tiktoken"), pattern)
    documents = make_dataframe(spark, make_edge_case_rows()).withColumns(
        {"ids": lit("x"), "decoded": lit(1)}
    )
    result = bpe.decode(bpe.encode(documents, vocabulary), vocabulary).select(
        "doc_id", "ids", "n_tokens", "decoded"
    )
    reference_encode = library(vocabulary.ranks, pattern)
    assert_rows_equal(
        result,
        [
            (doc_id, ids := reference_encode(text or ""), len(ids), text or "")
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_invalid_token_ids_decode_to_replacement_characters(spark):
    ascii_id = VOCABULARY.ranks[b"a"]
    lead_byte_id = VOCABULARY.ranks[b"\xc3"]
    df = spark.createDataFrame(
        [(1, None), (2, [ascii_id, None, -1, 99_999]), (3, [ascii_id, lead_byte_id])],
        "key int, ids array<int>",
    )
    assert_rows_equal(
        bpe.decode(df, VOCABULARY).drop("ids"),
        [(1, ""), (2, "a" + 3 * "\ufffd"), (3, "a\ufffd")],
    )


def test_empty_input_returns_no_rows(spark):
    assert not bpe.decode(
        bpe.encode(make_dataframe(spark, []), VOCABULARY, packed=True), VOCABULARY
    ).collect()


def test_full_corpus_round_trips(spark, small_feed):
    reference_encode = library(VOCABULARY.ranks)
    expected = []
    for doc_id, text in read_table_rows(small_feed, "documents", "doc_id", "text"):
        ids = np.array(reference_encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows_equal(bpe_round_trip(spark, small_feed), expected)
