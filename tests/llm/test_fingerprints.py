"""Fingerprints against a plain version with sets of words."""

import re
import struct

import xxhash
from pyspark.sql import functions as F

from shipment_analytics.llm.fingerprints import SUBSETS, build_lexicon, fingerprint_texts, likeness

SEPARATORS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _hash(value, seed=42):
    """Spark's xxhash64 of a text or of integers, each hashed with the result before it as seed."""
    if isinstance(value, str):
        return xxhash.xxh64_intdigest(value.encode(), seed)
    for part, form in value:
        seed = xxhash.xxh64_intdigest(struct.pack(form, part), seed)
    return seed


def _words(text):
    return {w for w in SEPARATORS.split((text or "").lower()) if w}


def plain(texts, least=0.001, most=0.05):
    found = {}
    for text in texts:
        for word in _words(text):
            found[word] = found.get(word, 0) + 1
    lexicon = {w for w, n in found.items() if n >= least * len(texts) and (n <= most * len(texts) or n <= 10)}
    prints = []
    for text in texts:
        words = _words(text)
        chosen = words & lexicon if len(words & lexicon) >= 8 else words
        terms = [_hash(w) for w in chosen] or [_hash(text or "")]
        pieces = []
        for subset in range(1, SUBSETS + 1):
            ranks = sorted(_hash([(t, "<Q"), (subset, "<i")]) & (2**63 - 1) for t in terms)
            smallest = [r for r in ranks if r.bit_length() == ranks[0].bit_length()]
            pieces.append(f"{_hash([(r, '<Q') for r in smallest]) & 0xFFFFFFFF:08x}")
        prints.append("".join(pieces))
    return prints


def test_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
        texts = dict(map(tuple, documents.collect()))
        got = {r.doc_id: r.fingerprint for r in fingerprint_texts(documents, build_lexicon(documents)).collect()}
        assert got == dict(zip(texts, plain(list(texts.values()))))


def test_odd_rows(spark):
    story = " ".join(f"word{i}" for i in range(400))
    rows = [(1, story), (1, story), (2, story + " more"), (3, None), (4, ""), (5, " .\n"), (6, "The"), (7, "the!"), (None, story), (None, "x " * 100_000)]
    documents = spark.createDataFrame([(i, t, n, "old") for n, (i, t) in enumerate(rows)], "doc_id long, text string, term int, fingerprint string")
    got = fingerprint_texts(documents, build_lexicon(documents))
    assert got.columns == ["doc_id", "term", "fingerprint"]
    prints = {r.term: r.fingerprint for r in got.collect()}
    assert [prints[n] for n in range(len(rows))] == plain([t for _, t in rows])
    assert prints[0] == prints[1] == prints[8] and prints[3] == prints[4] != prints[5] and prints[6] == prints[7]
    same = spark.createDataFrame([(prints[0], prints[n]) for n in (0, 2, 6)], "a string, b string").select(likeness(F.col("a"), F.col("b"))).collect()
    assert same[0][0] == 1 and 0.9 < same[1][0] and same[2][0] == 0


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint_texts(documents, build_lexicon(documents)).count() == 0


def test_runs_without_python_workers(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    plan = fingerprint_texts(documents, build_lexicon(documents))._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Python" not in plan
