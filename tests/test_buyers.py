"""Buyer profiles, segments and activity on built rows; flagged supply against a plain sum."""

from collections import defaultdict

import pytest

from shipment_analytics.operators import buyers
from shipment_analytics.plans import analysis
from shipment_analytics.plans import buyers as plans

from .oracle import duck

SCHEMA = "buyerDEA string, buyerBusAct string, noReporterDEA string, drugName string, transactionDate string, dosageUnit double"


def _orders():
    """Made-up buyers of three kinds, told apart by order size and drug."""
    kinds = [("SMALL", 10.0, "OXYCODONE"), ("MIDDLE", 1000.0, "HYDROCODONE"), ("LARGE", 100000.0, "OXYCODONE")]
    for n in range(120):
        kind, size, drug = kinds[n % 3]
        for month in range(1, 4):
            yield f"B{n}", kind if n < 110 else None, f"D{month % 2}", drug, f"0{month}152007", size * (1 + n % 7 / 20)


@pytest.fixture(scope="module")
def profiles(spark):
    odd = [(None, "SMALL", "D", "OXYCODONE", "01012007", 1.0), ("X", "SMALL", "D", None, "99992007", 1.0)]
    return buyers.buyer_profiles(spark.createDataFrame([*_orders(), *odd], SCHEMA))


def test_profiles(profiles):
    rows = {r.buyerDEA: r for r in profiles.collect()}
    assert len(rows) == 120
    first = rows["B0"]
    assert (first.business_activity, first.shipments, first.units, first.active_months, first.distributors) == ("SMALL", 3, 30.0, 3, 2)
    assert (first.oxycodone_share, first.hydrocodone_share) == (1.0, 0.0) and rows["B119"].business_activity is None


def test_segments_find_the_kinds(profiles):
    rows = buyers.buyer_segments(profiles).collect()
    assert len(rows) == 120 and rows[0].silhouette > 0.8
    assert {(int(r.buyerDEA[1:]) % 3 + 1, r.segment) for r in rows} == {(1, 1), (2, 2), (3, 3)}
    assert {r.segment for r in buyers.buyer_segments(profiles.where("buyerDEA in ('B0', 'B1')")).collect()} == {1}
    assert buyers.buyer_segments(profiles.limit(0)).count() == 0


def test_activity_is_learned(profiles):
    found = buyers.classify_activity(profiles)
    judged = buyers.activity_accuracy(found).collect()
    assert sum(r.buyers for r in judged) > 10 and all(r.right == r.buyers for r in judged)
    kinds = ["SMALL", "MIDDLE", "LARGE"]
    assert all(r.predicted_activity == kinds[int(r.buyerDEA[1:]) % 3] for r in found.where("business_activity is null").collect())
    assert {r.predicted_activity for r in buyers.classify_activity(profiles.where("business_activity is null")).collect()} == {None}


def test_flagged_supply(spark, odd):
    flagged = {(r.buyerDEA, r.drugName, r.month) for r in analysis.order_anomaly_scores(spark, odd).where("flagged").collect()}
    rows = duck(odd).sql(
        "SELECT reporterFamily, buyerDEA, drugName, CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) d, coalesce(dosageUnit, 0) "
        "FROM shipments WHERE regexp_full_match(transactionDate, '[0-9]{8}') AND d IS NOT NULL AND buyerDEA IS NOT NULL AND drugName IS NOT NULL"
    ).fetchall()
    want = defaultdict(lambda: [0.0, 0.0, set(), set()])
    for family, buyer, drug, day, amount in rows:
        hit, group = (buyer, drug, f"{day:%Y-%m}") in flagged, want[family, day.year]
        group[0] += amount
        group[2].add(buyer)
        if hit:
            group[1] += amount
            group[3].add(buyer)
    got = plans.supply_to_flagged_buyers(spark, odd).collect()
    assert len(got) == len(want) and flagged
    for r in got:
        total, part, all_buyers, hit_buyers = want[r.reporterFamily, r.year]
        assert (r.units, r.flagged_units) == pytest.approx((total, part)) and (r.buyers, r.flagged_buyers) == (len(all_buyers), len(hit_buyers))
        assert r.flagged_share == (pytest.approx(part / total) if total else None)
