"""Benchmark search against a plain scan of every window."""

import re

from shipment_analytics.llm import decontamination
from shipment_analytics.llm.decontamination import benchmark_hits, drop_contaminated


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    """Words, hit words and items of one text, trying every window of every item."""
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for at in range(len(words) - size + 1) if size else ():
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                names.add(str(name) if name is not None else "null")
    return len(words), len(hit), sorted(names)


PASSAGE = " ".join(f"w{i}" for i in range(30))
ITEMS = [(10, PASSAGE), (9, "Two words"), (2, "two, WORDS!"), (7, PASSAGE + " more"), (5, None), (6, "..."), (None, "solo"), (4, "a b a b a b a b a b a b a b a b")]
TEXTS = [
    "x " * 40 + PASSAGE.upper().replace(" ", ", ") + " y" * 3000, PASSAGE, " ".join(PASSAGE.split()[1:13]), None, "", "two-words two", "solo",
    "b a " * 20, "éa" * 50_000, "words two", "filler " * 2000 + PASSAGE + " filler" * 1100 + " two words",
]


def _check(spark, rows, items):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, hit_items string")
    found = benchmark_hits(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in found} == {i: plain(t, items) for i, t in rows}
    assert all(sum(s.last - s.first + 1 for s in r.hit_spans) == r.n_hit for r in found)


def test_built_rows(spark):
    _check(spark, list(enumerate(TEXTS)), ITEMS)


def test_several_passes_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_BYTES", 100)
    _check(spark, list(enumerate(TEXTS)), ITEMS)


def test_repeated_items_and_shared_windows(spark):
    shared = [(i, f"item {i % 3} " + PASSAGE) for i in range(40)]
    _check(spark, list(enumerate(TEXTS)), shared + [(1, PASSAGE)] * 50 + [(None, "solo")] * 5 + [(3, "two words two words")] * 2)


def test_tables(spark, sf0001):
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
    _check(spark, read("documents"), read("benchmark"))


def test_filter_keeps_clean_rows(spark):
    df = spark.createDataFrame([(1, PASSAGE), (2, "clean text"), (3, None), (4, PASSAGE + " clean" * 600)], "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert sorted(r.doc_id for r in drop_contaminated(df, items).collect()) == [2, 3, 4]
    assert drop_contaminated(df.limit(0), items).count() == 0
    assert drop_contaminated(df, items.limit(0)).count() == 4
