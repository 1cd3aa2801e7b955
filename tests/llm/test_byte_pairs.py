"""Byte-pair encoding against the tiktoken library, and exact round trips."""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shipment_analytics.llm.byte_pairs import PATTERN, BytePairs, decode_tokens, encode_texts, read_ranks, token_report

RANKS = read_ranks()
CODEC = BytePairs(RANKS)
LIBRARY = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())}, special_tokens={}
)
SPACES = "  \u0085　 \t\n\r\x1c\x1f "


def _check(texts):
    encoded = CODEC.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(e, "<u4").tolist() for e in encoded] == [LIBRARY.encode_ordinary(t or "") for t in texts]
    assert CODEC.decode(pa.array(encoded, pa.binary())) == [(t or "").encode() for t in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(SPACES + "ab'sé1,«»“€"), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=6))
def test_same_as_library(texts):
    _check(texts)


def test_odd_texts():
    _check([])
    _check([None, "", " ", "  a  b ", "it's we'll 'S", "<|endoftext|>", "aaaa" * 50_000, "é" * 450, "word " * 50_000, "日本語 テキスト", "x\n\n \n y"])


def test_documents(spark, odd):
    report = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in token_report(spark, odd).collect()}
    want = set()
    for r in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = LIBRARY.encode_ordinary(r.text or "")
        want.add((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert report == want


def test_other_columns_stay(spark):
    df = spark.createDataFrame([(1, "some text", "a", 2.0)], "doc_id long, text string, row string, value double")
    encoded = encode_texts(df, RANKS)
    assert encoded.columns == ["doc_id", "text", "row", "value", "token_ids"]
    assert decode_tokens(encoded, RANKS).first().decoded == b"some text"
    assert encode_texts(df.limit(0), RANKS).count() == 0
