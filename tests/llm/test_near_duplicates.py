"""Near-duplicate groups against a comparison of every pair."""

import random
import re

import pytest

from shipment_analytics.llm.near_duplicates import NearDuplicateSettings, near_duplicate_groups


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent):
    """``doc_id -> (set size, component)`` by comparing all pairs."""
    sets = {i: _set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def _made_up_rows(seed=5):
    """Copies with small edits, exact copies, short, empty and null texts (made up for the test)."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(4))
    rows, shared = [], [word() for _ in range(60)]
    for _ in range(40):
        base = [word() for _ in range(draw.choice([80, 150, 400]))]
        if draw.random() < 0.5:
            base[10:10] = shared
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 5])):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += ["one two", "One  two\n", "one two three", "", None, "  \t ", "x"]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("block_rows", [4096, 7])
def test_groups_match_all_pairs(spark, percent, block_rows):
    rows = _made_up_rows()
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    got = near_duplicate_groups(df, NearDuplicateSettings(percent=percent, block_rows=block_rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g"
    rows = [(3, text), (3, "other words that stand here alone"), (5, "other words that stand here alone"), (None, text), (1, text), (1, text)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (3, 1, False), (3, 1, False), (5, 1, False)
    ]


def test_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
