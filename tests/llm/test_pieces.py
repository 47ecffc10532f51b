import hashlib
import os
import random
import struct
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from sentencepiece import SentencePieceProcessor

from hearthroll.llm import queries
from hearthroll.llm.pieces import PieceModel, _segment_distinct_chunks, decode, encode
from tests.llm.corpus import (
    collect_multiset,
    make_documents_df,
    make_edge_case_documents,
)

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], queries.SENTENCEPIECE_MODEL_FILE)
MODEL = PieceModel.load(queries.SENTENCEPIECE_MODEL_FILE)
LIBRARY = SentencePieceProcessor(model_file=str(MODEL_PATH))
FRAGMENTS = [
    " ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    ";",
    "the",
    "ing",
    "É",
    "<s>",
    "<0x0A>",
    "\x00",
    "�",
    "😀",
    "日本",
]


def make_tokenizer_edge_cases() -> list[tuple]:
    rng = random.Random(5)
    return [
        (i, "".join(rng.choices(FRAGMENTS, k=i % 12))) for i in range(600)
    ] + make_edge_case_documents()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4))).map("".join)
)
def test_chunked_encoding_matches_full_text_encoding(text):
    chunks, counts = MODEL.cut(pa.array([text]))
    assert counts.tolist() == [len(chunks)]
    assert [
        token_id
        for chunk in chunks.to_pylist()
        for token_id in MODEL.segmenter.encode(chunk)
    ] == LIBRARY.encode(text)


@pytest.mark.parametrize(
    ("add_bos", "add_eos"), [(True, True), (False, True), (False, False)]
)
def test_edge_case_round_trip_matches_sentencepiece(spark, set_conf, add_bos, add_eos):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rows = make_tokenizer_edge_cases()
    expected_ids = [
        (doc_id, LIBRARY.encode(text or "", add_bos=add_bos, add_eos=add_eos))
        for doc_id, text in rows
    ]
    actual = collect_multiset(
        decode(encode(make_documents_df(spark, rows), MODEL, add_bos, add_eos), MODEL),
        "doc_id",
        "ids",
        "text",
    )
    assert actual == Counter(
        (doc_id, tuple(ids), LIBRARY.decode(ids)) for doc_id, ids in expected_ids
    )
    assert Counter(row[2] for row in actual.elements()) == Counter(
        (text or "").replace("▁", " ") for _, text in rows
    )


def test_each_distinct_chunk_is_segmented_once(spark, tmp_path):
    log_path = tmp_path / "calls"
    segmenter = MODEL.segmenter

    class SpySegmenter:
        def encode(self, chunk):
            with log_path.open("ab") as log_file:
                log_file.write(chunk)
            return segmenter.encode(chunk)

    docs = spark.range(0, 3000, numPartitions=6).selectExpr(
        "id AS doc_id", "concat('the the word', id % 50) AS text"
    )
    assert len(encode(docs, replace(MODEL, segmenter=SpySegmenter())).collect()) == 3000
    assert sorted(log_path.read_text().split()) == sorted(
        ["the", *(f"word{i}" for i in range(50))]
    )


def test_shard_handles_hot_key_with_bounded_request_buffering():
    requests = [
        [b" the", b" word%d" % (block % 70), b" own%d" % block] for block in range(500)
    ]
    consumed_requests = []
    segmented_chunks = []
    responses = []

    def generate_request_batches():
        for chunks in requests:
            consumed_requests.append(chunks)
            yield pa.record_batch(
                {"chunks": [b"".join(chunk + b"\xff" for chunk in chunks)]}
            )

    spy_segmenter = SimpleNamespace(
        encode=lambda chunk: segmented_chunks.append(chunk)
        or MODEL.segmenter.encode(chunk)
    )
    for batch in _segment_distinct_chunks(
        generate_request_batches(),
        SimpleNamespace(value=replace(MODEL, segmenter=spy_segmenter)),
        limit=200,
    ):
        assert len(consumed_requests) - len(responses) < 12
        responses += [
            np.frombuffer(ids, np.uint16).tolist() for ids in batch["ids"].to_pylist()
        ]
    ids_by_chunk = {
        chunk: [*MODEL.segmenter.encode(chunk), MODEL.end_of_ids]
        for chunks in requests
        for chunk in chunks
    }
    assert responses == [
        [token_id for chunk in chunks for token_id in ids_by_chunk[chunk]]
        for chunks in requests
    ]
    assert sorted(segmented_chunks) == sorted(ids_by_chunk)


def test_both_scans_start_concurrently_without_redundant_shuffles(spark):
    docs = (
        spark.range(5000)
        .groupBy(expr("id % 999 AS doc_id"))
        .agg(expr("string(sum(id)) AS text"))
    )
    encoded_df = encode(docs, MODEL)
    plan = encoded_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan[: plan.index("Union")]
        and plan.count("Exchange hashpartitioning(block") == 2
    )
    assert len(encoded_df.collect()) == 999


def test_normalizes_text_first_when_model_collapses_whitespace(spark, tmp_path):
    # Copy the sample model and enable remove_extra_whitespaces in its normalizer.
    (tmp_path / "squeezing.model").write_bytes(
        MODEL_PATH.read_bytes() + b"\x1a\x02\x20\x01"
    )
    model = PieceModel.load(str(tmp_path / "squeezing.model"))
    rows = make_tokenizer_edge_cases()
    assert MODEL.is_verbatim and not model.is_verbatim
    expected = Counter(
        (doc_id, tuple(model.processor.encode(text or ""))) for doc_id, text in rows
    )
    assert (
        collect_multiset(encode(make_documents_df(spark, rows), model), "doc_id", "ids")
        == expected
    )


def test_rejects_model_with_pieces_spanning_whitespace(tmp_path):
    # Copy the sample model and add a synthetic piece that spans a whitespace marker.
    (tmp_path / "crossing.model").write_bytes(
        MODEL_PATH.read_bytes() + b"\x0a\x0a\x0a\x08" + "of▁the".encode()
    )
    with pytest.raises(ValueError, match="cross white space"):
        PieceModel.load(str(tmp_path / "crossing.model"))


def test_tables_without_text(spark):
    assert encode(make_documents_df(spark, []), MODEL).collect() == []
    assert collect_multiset(
        encode(make_documents_df(spark, [(1, None), (1, "")]), MODEL, True, True),
        "doc_id",
        "ids",
    ) == {(1, (1, 2)): 2}


def test_handles_invalid_utf8_and_invalid_token_ids(spark):
    # The invalid UTF-8 byte is synthetic test data.
    docs = spark.sql("SELECT 1L AS doc_id, concat('a', string(X'FF')) AS text")
    assert encode(docs, MODEL).first().ids == LIBRARY.encode("a�")
    id_rows = [(None,), ([],), ([5, None],), ([-1],), ([32_000],), ([0, 200, 264],)]
    decoded_df = decode(
        spark.createDataFrame(id_rows, "ids array<int>").coalesce(1), MODEL
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        None,
        None,
        None,
        LIBRARY.decode([0, 200, 264]),
    ]


def test_raises_when_documents_change_between_scans(spark):
    def add_random_text(batches):
        for batch in batches:
            yield batch.append_column(
                "text", pa.array([os.urandom(8).hex()] * len(batch))
            )

    docs = (
        spark.range(1)
        .select(col("id").alias("doc_id"))
        .mapInArrow(add_random_text, "doc_id long, text string")
    )
    with pytest.raises(Exception, match="changed while"):
        encode(docs, MODEL).collect()


def test_round_trip_query_matches_sentencepiece_on_sample_documents(spark, data_dir):
    def compute_count_and_digests(text):
        ids = LIBRARY.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), LIBRARY.decode(ids).encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    actual = collect_multiset(
        queries.piece_round_trip(spark, data_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == Counter(
        (row["doc_id"], *compute_count_and_digests(row["text"])) for row in rows
    )
