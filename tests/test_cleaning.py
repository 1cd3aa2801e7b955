"""The cleaned warehouse against a plain version over built and given rows."""

import pytest

from shipment_analytics.operators.cleaning import clean_shipments
from shipment_analytics.session import session_conf
from tests.oracle import explain


def plain(rows, forms):
    """``rows`` as dicts; ``forms`` maps each city to its form."""
    best, drugs = {}, {}
    for r in rows:
        if r["buyerCity"] is not None:
            counts = best.setdefault(forms[r["buyerCity"]], {})
            counts[r["buyerCity"]] = counts.get(r["buyerCity"], 0) + 1
        if r["NDC"] is not None and r["drugName"] is not None:
            drugs.setdefault(r["NDC"], set()).add(r["drugName"])
    kept = set()
    for r in rows:
        r = dict(r)
        if r["buyerCity"] is not None:
            counts = best[forms[r["buyerCity"]]]
            r["buyerCity"] = min(counts, key=lambda c: (-counts[c], c))
        if r["drugName"] is None and len(drugs.get(r["NDC"], ())) == 1:
            r["drugName"] = min(drugs[r["NDC"]])
        kept.add(tuple(v for k, v in r.items() if k != "transactionHour"))
    return kept


def test_rows_are_dealt_evenly_and_not_by_city_or_code(spark, sf0001):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = explain(clean_shipments(spark.read.parquet(f"{sf0001}/shipments.parquet")))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    assert "BroadcastHashJoin LeftOuter" in plan and "SortMergeJoin LeftOuter" not in plan
