"""Line dedup against a plain version over built rows."""

import hashlib

from shipment_analytics.llm.line_dedup import drop_repeated_lines, line_dedup_report

OUTER = " \t\n\v\f\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(OUTER))


def plain(rows):
    """``(id, lines, dropped, text)`` by looking at every line of every document."""
    owner = lambda i: float("inf") if i is None else i
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(_key(line), set()).add(owner(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 10 or len(holders[_key(x)]) < 2 or min(holders[_key(x)]) == owner(i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=lambda r: (owner(r[0]), r[3]))


def test_built_rows(spark):
    rows = [
        (7, "A shared line here\nown text of seven\n  a SHARED line here \t"),
        (3, "a shared line here\r\nshort\nshort"),
        (9, "short\nÉtoile shared\nétoile shared\n"),
        (4, "Étoile shared\nññññññññññ\nñññññ"),
        (5, "ññññññññññ\nñññññ"),
        (6, ""), (8, None), (2, "\n\n"), (3, "row with the same id\na shared line here"),
        (None, "a shared line here\nno id at all"), (None, "no id at all"), (1, "x" * 300_000),
    ]
    df = spark.createDataFrame([(i, t, 5, "r") for i, t in rows], "doc_id long, text string, n_lines int, rest string")
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "rest", "n_lines", "n_dropped"]
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()]
    assert sorted(found, key=lambda r: (float("inf") if r[0] is None else r[0], r[3])) == plain(rows)


def test_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        want = sorted((i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in plain(rows) if i is not None)
        assert sorted(tuple(r) for r in line_dedup_report(spark, folder).collect() if r.doc_id is not None) == want


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
