import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stopclock.llm.queries import document_token_counts, tokenizer_path
from stopclock.llm.token_counts import count_tokens
from stopclock.llm.tokenizer_files import TokenizerFile
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_edge_case_rows, make_dataframe, read_table_rows

WORD_BPE_PATH = tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(WORD_BPE_PATH))
TEXT_FRAGMENTS = [
    *"aZé'sß1.,Σ字\u0301 \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    "the",
    "'ll",
    "<|endoftext|>",
]


def count_reference_tokens(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_encoding_matches_full_text_encoding(name):
    word_encoder, text_encoder = (
        TokenizerFile.read(tokenizer_path(name), word_by_word).encoder()
        for word_by_word in (True, False)
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
            | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        assert (
            word_encoder(pa.array(texts)).to_pylist()
            == text_encoder(pa.array(texts)).to_pylist()
        )

    assert_encodings_match()


def test_edge_case_counts_match_reference_tokenizer(spark, tmp_path):
    documents = make_dataframe(spark, make_edge_case_rows()).withColumns(
        {"n_tokens": lit("x"), "content_digest": lit(1)}
    )
    counts = count_tokens(
        documents, TokenizerFile.read(WORD_BPE_PATH, word_by_word=True), str(tmp_path)
    )
    assert_rows_equal(
        counts,
        [
            (doc_id, len((text or "").encode()), count_reference_tokens(text), False)
            for doc_id, text in make_edge_case_rows()
        ],
    )


def test_cache_appends_only_distinct_misses_and_is_keyed_by_tokenizer(spark, tmp_path):
    tokenizer = TokenizerFile.read(WORD_BPE_PATH)
    cache_dir = str(tmp_path)
    count_tokens(
        make_dataframe(spark, [(1, "red fish"), (2, "red fish"), (3, "red \n fish")]),
        tokenizer,
        cache_dir,
    )
    assert spark.read.parquet(cache_dir).count() == 1

    second_batch = make_dataframe(spark, [(4, "red\tfish"), (5, "one blue fish")])
    assert_rows_equal(
        count_tokens(second_batch, tokenizer, cache_dir).drop("n_bytes"),
        [(4, 2, True), (5, 3, False)],
    )
    assert_rows_equal(
        count_tokens(second_batch, tokenizer, cache_dir).drop("n_bytes"),
        [(4, 2, True), (5, 3, True)],
    )
    assert spark.read.parquet(cache_dir).count() == 2

    model_path = tokenizer_path("piece_bpe_32k.model")
    sp_processor = SentencePieceProcessor(model_file=str(model_path))
    expected = [
        (row.doc_id, len(sp_processor.encode(row.text)), False)
        for row in second_batch.collect()
    ]
    assert_rows_equal(
        count_tokens(second_batch, TokenizerFile.read(model_path), cache_dir).drop(
            "n_bytes"
        ),
        expected,
    )


def test_empty_input_returns_no_counts(spark, tmp_path):
    assert count_tokens(
        make_dataframe(spark, []), TokenizerFile.read(WORD_BPE_PATH), str(tmp_path)
    ).isEmpty()


def test_full_corpus_counts_match_reference_tokenizer(spark, small_feed):
    reference_counts = [
        (doc_id, text, count_reference_tokens(text))
        for doc_id, text in read_table_rows(small_feed, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in reference_counts
    ]
    assert_rows_equal(document_token_counts(spark, small_feed), expected)
