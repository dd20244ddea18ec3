import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from stopclock.llm import bpe
from stopclock.llm.queries import tokenizer_path


def test_each_stage_transforms_previous_stage_output(spark, small_feed, tmp_path):
    base_table = pq.read_table(f"{small_feed}/documents.parquet")
    original = max(
        base_table.to_pylist()[:20], key=lambda row: len(set(row["text"].split()))
    )
    injected_rows = [
        {"doc_id": 1000},
        original | {"doc_id": 1001, "text": "12 + 34"},
        original | {"doc_id": 1002},
        original | {"doc_id": 1003, "text": original["text"] + " the end"},
        # A synthetic email address, in a source small enough to be upsampled to the repetition limit.
        {
            "doc_id": 1004,
            "text": "This is the thing that was with the other. To someone@mail.example",
            "n_chars": 0,
        },
    ]
    table = pa.concat_tables(
        [base_table, pa.Table.from_pylist(injected_rows, base_table.schema)]
    )
    docs = spark.createDataFrame(
        table.append_column("score", pa.array(range(len(table))))
    )
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, small_feed).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())

    identified, deduplicated, sanitised, mixed, encoded = stage_outputs
    injected_ids = [
        sorted(row.doc_id for row in rows if row.doc_id >= 1000)
        for rows in stage_outputs
    ]
    assert injected_ids == [[1002, 1003, 1004], [1004], [1004], [1004] * 3, [1004] * 3]
    assert len(identified) > 0.98 * len(base_table) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert len(sanitised) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in sanitised
    )
    assert not any("@mail" in row.text for row in sanitised)
    token_bytes = list(
        bpe.Vocabulary.read(tokenizer_path("byte_bpe_50k.tiktoken")).ranks
    )
    decoded_texts = [
        b"".join(
            token_bytes[token_id] for token_id in np.frombuffer(row.ids, "<u4")
        ).decode()
        for row in encoded
    ]
    assert sorted(decoded_texts) == sorted(row.text for row in mixed) and all(
        row.round_trips for row in encoded
    )


def test_empty_corpus_returns_no_rows_and_preserves_session_config(
    spark, small_feed, tmp_path
):
    pq.write_table(
        pq.read_table(f"{small_feed}/documents.parquet").slice(0, 0),
        tmp_path / "documents.parquet",
    )
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec
