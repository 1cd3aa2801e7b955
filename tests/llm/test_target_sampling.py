"""Resampling towards a target against a plain version that counts every feature on its own."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from shipment_analytics.llm.target_sampling import Resampling, draw, resample, resampling_report, weigh

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [*words, *map(" ".join, zip(words, words[1:]))]


def plain(documents, target, percent=25, least=20):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s, t = (Counter(bucket(f) for text in texts for f in _features(text)[1]) for texts in ([x for _, x in documents], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = []
    for i, text in documents:
        n_words, features = _features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n + 1 for n, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((i, n, w, score, rank.get(i)) for i, _, n, w, score in rows)


def _texts(spark, folder, name, key):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]


def test_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        documents, target = _texts(spark, folder, "documents", "doc_id"), _texts(spark, folder, "benchmark", "item_id")
        assert sorted(tuple(r) for r in resampling_report(spark, folder).collect()) == plain(documents, [t for _, t in target])


@pytest.mark.parametrize("common", [0, 1, 20_000])
def test_common_words_change_nothing(spark, common):
    texts = [None, "", " .,;", "one", "ÉTÉ été 5x", "a b " * 50_000, *[f"word{i} likes word{i % 7} and the É{i % 3}" for i in range(60)]]
    documents, target = list(enumerate(texts)), ["the word3 and the word4", None]
    frame = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int")
    settings = Resampling(percent=50, least_words=2, common_words=common, common_pairs=common)
    weighed = weigh(frame, spark.createDataFrame([(t, "x") for t in target], "text string, extra string"), settings)
    got = sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in draw(weighed, settings).collect())
    assert got == plain(documents, target, 50, 2)


def test_odd_rows(spark):
    frame = spark.createDataFrame([(1, "a b c")] * 3 + [(None, "a b c"), (None, None)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    settings = Resampling(percent=100, least_words=1)
    ranked = draw(weigh(frame, target, settings), settings).collect()
    assert sorted(r["rank"] or 0 for r in ranked) == [0, 1, 2, 3, 4]
    assert resample(frame, target, settings).count() == 5
    assert draw(weigh(frame.limit(0), target, settings), settings).count() == 0
