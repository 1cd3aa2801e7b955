"""The trigram model: exact lookups, the same scores as a plain version, and gains on held-out text."""

import math
import re
import zlib
from collections import Counter

import numpy as np

from shipment_analytics.llm.language_model import EliasFano, score_held_out


def test_sequence_finds_exactly_its_members():
    draw = np.random.default_rng(1)
    for universe, count in ((10, 10), (1000, 7), (1 << 40, 5000), (1 << 64, 3000), (5, 0)):
        values = np.unique(draw.integers(0, min(universe, 2**64 - 1), count, dtype=np.uint64))
        probes = np.append(values, draw.integers(0, min(universe, 2**64 - 1), 500, dtype=np.uint64))
        places = {v: i for i, v in enumerate(values.tolist())}
        assert EliasFano.of(values, universe).find(probes).tolist() == [places.get(p, -1) for p in probes.tolist()]


def test_pointers_come_back_whole():
    draw = np.random.default_rng(2)
    for universe, count in ((0, 1), (9, 4), (1000, 3000), (1 << 20, 500)):
        values = np.sort(draw.integers(0, universe, count, endpoint=True, dtype=np.uint64))
        assert EliasFano.of(values, universe).at(np.arange(count)).tolist() == values.tolist()


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def _check(rows, found):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(t for i, text in rows if not held(i) for t in _tokens(text))
    total = sum(counts.values())
    # What followed each context of one and of two tokens.
    followed = {}
    for i, text in rows:
        if not held(i):
            tokens = ["\n", *_tokens(text)]
            for n in (1, 2):
                for at in range(n, len(tokens)):
                    followed.setdefault(tuple(tokens[at - n : at]), Counter())[tokens[at]] += 1
    sizes = {context: (sum(after.values()), len(after)) for context, after in followed.items()}

    def chance(tokens, at):
        p = (counts[tokens[at]] + 0.1) / (total + 0.1 * (len(counts) + 1))
        for n in (1, 2):
            context = tuple(tokens[max(0, at - n) : at])
            if len(context) == n and context in followed:
                all_after, different = sizes[context]
                p = (followed[context][tokens[at]] + different * p) / (all_after + different)
        return p

    want, scores = {}, {r.doc_id: r.score for r in found}
    for i, text in rows:
        tokens = _tokens(text)
        plain = sum(math.log10(chance(["\n", *tokens], at)) for at in range(1, len(tokens) + 1))
        assert abs(scores[i] - plain) <= 3e-4 * len(tokens)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        want[i] = (held(i), len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6))
    assert {r.doc_id: (r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found} == want


def test_built_rows(spark, scratch):
    texts = ["The cat sat", "the cat ran", "", None, "a\x00b é É the", " \t\n", "cat " * 30_000]
    rows = list(enumerate(texts * 4))
    df = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double")
    found = score_held_out(df, f"file://{scratch}/model").collect()
    _check(rows, found)
    assert all(r.score <= 0 for r in found)
    assert score_held_out(df.limit(0), f"file://{scratch}/none").count() == 0


def test_held_out_text_scores_better_than_single_words(spark, scratch, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = score_held_out(docs, f"file://{scratch}/model").collect()
    _check([tuple(r) for r in docs.collect()], found)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
