"""Top-k against all products."""

import numpy as np

from shipment_analytics.llm import top_k as module
from shipment_analytics.llm.top_k import nearest_vectors, top_k


def plain(rows, k, scale=64.0):
    """All products of every fifth row with all others, sorted."""
    kept = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            vector = [int(np.floor(scale * float(x))) for x in v]
            kept[i] = min(kept.get(i, vector), vector)
    out = []
    for q in sorted(i for i in kept if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q and len(v) == len(kept[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return out


def _check(spark, rows, k=7):
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    assert sorted(tuple(r) for r in top_k(df, "vec_id % 5 = 0", k).collect()) == plain(rows, k)


def test_lengths_clusters_and_ties(spark, monkeypatch):
    monkeypatch.setattr(module, "_BUCKET_ROWS", 50)
    monkeypatch.setattr(module, "_QUERY_ROWS", 16)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    tight = [(c + 0.01 * draw.normal(size=8)).tolist() for c in centres for _ in range(40)]
    spread = (draw.normal(size=(150, 8)) * draw.lognormal(0, 2, size=(150, 1))).tolist()
    rows = list(enumerate(tight + spread + [tight[0]] * 30 + [[0.0] * 8] * 5))
    _check(spark, rows)


def test_short_buckets_are_not_sent(spark, monkeypatch):
    monkeypatch.setattr(module, "_BUCKET_ROWS", 200)
    seen = spark.sparkContext.accumulator(0)

    def counted(k, search=module._search):
        def run(batches):
            def rows():
                for batch in batches:
                    seen.add(batch.num_rows)
                    yield batch
            return search(k)(rows())
        return run

    monkeypatch.setattr(module, "_search", counted)
    draw = np.random.default_rng(5)
    # Vectors of a narrow cone: a fifth is long, and no short one can reach its scores.
    cone = np.array([5.0, 5.0, 5.0]) + draw.uniform(0, 0.5, size=(2000, 3))
    _check(spark, [(i, (v * (10 if i % 5 == 0 else 0.1)).tolist()) for i, v in enumerate(cone)])
    blocks = -(-2000 // 200)
    assert 0 < seen.value < blocks


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [3.0]), (6, [2.0]),
            (7, [-1.0, 0.5]), (7, [-1.0, 0.5]), (0, [1.0, 2.0]), (None, [1.0, 1.0]), (10, [1e9, 1e9]), (15, []), (20, [])]
    _check(spark, rows)
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id % 5 = 0").count() == 0


def test_table(spark, sf0001):
    got = nearest_vectors(spark, sf0001).collect()
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    kept = {r.vec_id: np.floor(64 * np.array(r.embedding, float)).astype(int) for r in rows if r.embedding}
    query = next(q for q in sorted(kept) if q % 20 == 0)
    want = sorted((-int(kept[query] @ v), i) for i, v in kept.items() if i != query)[:20]
    assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == want


def test_zero_query_among_close_ones(spark, monkeypatch):
    monkeypatch.setattr(module, "_BUCKET_ROWS", 50)
    close = [[float(x), 0.1, 0.1] for x in np.sort(np.random.default_rng(4).uniform(9, 10, 600))]
    _check(spark, [*enumerate(close), (1000, [0.0, 0.0, 0.0])])


def test_opposite_query_among_close_ones(spark, monkeypatch):
    monkeypatch.setattr(module, "_BUCKET_ROWS", 50)
    lengths = np.sort(np.random.default_rng(4).uniform(0.95, 1, 600))
    close = [(x * np.array([6.0, 5.5, 5.0])).tolist() for x in lengths]
    # Matches of the opposite query that lie further along its longest coordinate than itself.
    beside = [(x * np.array([-8.6, 2.9, 2.9])).tolist() for x in lengths[::60]]
    _check(spark, [*enumerate(close), *[(5 * i + 1001, v) for i, v in enumerate(beside)], (1000, [-6.0, -5.5, -5.0])])
