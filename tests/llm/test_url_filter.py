"""URL rules on built addresses, and shrinkage of host reputations."""

from shipment_analytics.llm.url_filter import judge_urls


def test_rules_and_parts(spark):
    urls = {
        "http://a.ORG/x?y": ("a.org", "/x", "org/", "allow"),
        "https://example.org/es/1#f": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://m.example.org/en/17": ("m.example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/?a=http://b.org/": ("x.com", "/de/", "com/de/", "block"),
        "x://org": ("org", "", None, "allow"),
        "http://x.com?q=/fr/": ("x.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, labels).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert judge_urls(df.limit(0), labels).count() == 0


def test_reputation_needs_evidence(spark):
    hosts = {"bad.one.net": (60, 57), "good.one.net": (400, 8), "few.two.net": (2, 2), "fine.two.net": (200, 10)}
    rows, labels = [], []
    for host, (pages, bad) in hosts.items():
        for i in range(pages):
            rows.append((len(rows), f"http://{host}/{i}"))
            labels.append((len(rows) - 1, i < bad))
    labels += [(0, None), (0, True), (10**6, True)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad boolean"))
    verdicts = {(r.host, r.verdict) for r in judged.select("host", "verdict").distinct().collect()}
    assert verdicts == {("bad.one.net", "block"), ("good.one.net", "allow"), ("few.two.net", "allow"), ("fine.two.net", "allow")}


def _verdicts(spark, hosts):
    """Verdict of each host, from ``hosts``: pages, labelled pages and bad ones."""
    rows, labels = [], []
    for host, (pages, labelled, bad) in hosts.items():
        for i in range(pages):
            if i < labelled:
                labels.append((len(rows), i < bad))
            rows.append((len(rows), f"http://{host}/{i}"))
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad boolean"))
    return {r.host: r.verdict for r in judged.select("host", "verdict").distinct().collect()}


def test_hosts_without_labels_follow_their_domain_and_suffix(spark):
    known = {f"{h}.{d}.net": (50, 50, bad) for d, bad in (("bad", 50), ("fine", 1), ("good", 0)) for h in "abc"}
    known |= {f"www.{d}.zz": (50, 50, 49) for d in "abcdef"} | {f"www.{d}.yy": (50, 50, 1) for d in "abcdef"}
    new = {"new.bad.net": "block", "new.fine.net": "allow", "www.new.zz": "block", "www.new.yy": "allow", "www.new.xx": "allow"}
    got = _verdicts(spark, known | {h: (2, 0, 0) for h in new})
    assert {h: got[h] for h in new} == new


def test_sites_under_a_suffix_of_two_parts_are_apart(spark):
    known = {f"{h}.{d}.co.uk": (50, 50, bad) for d, bad in (("bad", 50), ("fine", 0), ("good", 0)) for h in "abc"}
    got = _verdicts(spark, known | {"new.bad.co.uk": (2, 0, 0), "new.fine.co.uk": (2, 0, 0)})
    assert (got["new.bad.co.uk"], got["new.fine.co.uk"]) == ("block", "allow")
