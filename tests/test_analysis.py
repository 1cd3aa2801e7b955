"""Analyst jobs against DuckDB, plus laws checked on built rows."""

import pytest

from shipment_analytics.operators import volumes
from shipment_analytics.plans import analysis
from tests.oracle import assert_same, duck

NAMES = [
    "pills_per_buyer_year", "reporter_market_share", "top_buyers_per_state", "shipments_rollup",
    "distinct_buyers_per_drug_month", "buyer_month_trailing_avg", "year_over_year_growth",
    "running_units_per_drug", "buyer_first_last_shipment", "mme_by_state_year", "top_cities_per_month",
    "ingestion_lag_report", "reporter_buyer_monthly", "text_phrase_search", "exact_field_lookup",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = getattr(analysis, name), getattr(analysis, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_shares_add_to_one(spark, sf001):
    rows = analysis.reporter_market_share(spark, sf001).groupBy("drugName", "transactionYear").sum("share").collect()
    assert all(r[2] is None or abs(r[2] - 1) < 1e-9 for r in rows)


def test_phrase_ignores_case_and_punctuation(spark):
    names = spark.createDataFrame(
        [("B1", "Main St. FAMILY-Pharmacy #2"), ("B2", "family pharmacyx"), ("B3", "Family  Pharmacy"),
         ("B4", None), ("B5", "pharmacy family")],
        "buyerDEA string, buyerName string",
    )
    got = {r.buyerDEA for r in volumes.text_phrase_search(names, "buyerName", "Family Pharmacy").collect()}
    assert got == {"B1", "B3"}


def test_trailing_average_counts_empty_months_as_zero(spark):
    rows = spark.createDataFrame(
        [("B", "X", "01152007", 60.0), ("B", "X", "03012007", 30.0), ("B", "X", "08012007", 6.0), ("B", "X", "13012007", 1.0)],
        "buyerDEA string, drugName string, transactionDate string, dosageUnit double",
    )
    got = {r.month: r.trailing_avg for r in volumes.buyer_month_trailing_avg(rows).collect()}
    assert got == {"2007-01": 0.0, "2007-03": 10.0, "2007-08": 5.0}


def _lower_quantile(values, q):
    """Smallest value with at least a share q of the values at or below it."""
    xs = sorted(values)
    for i, x in enumerate(xs):
        if (i + 1) / len(xs) >= q:
            return x
    return xs[-1]


def test_anomaly_scores_match_brute_force(spark, odd):
    import math
    from collections import defaultdict

    got = {(r.buyerDEA, r.buyerBusAct, r.drugName, r.month): r for r in analysis.order_anomaly_scores(spark, odd).collect()}
    con = duck(odd)
    monthly = con.sql(
        "SELECT buyerDEA, buyerBusAct, drugName, strftime(CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE), '%Y-%m') m, "
        "coalesce(sum(dosageUnit), 0) FROM shipments WHERE regexp_full_match(transactionDate, '[0-9]{8}') "
        "AND try_strptime(transactionDate, '%m%d%Y') IS NOT NULL AND buyerDEA IS NOT NULL AND drugName IS NOT NULL GROUP BY ALL"
    ).fetchall()
    groups = defaultdict(list)
    for b, act, drug, m, u in monthly:
        groups[(act, drug, m)].append(u)
    assert len(got) == len(monthly)
    for b, act, drug, m, u in monthly:
        values = groups[(act, drug, m)]
        med = _lower_quantile(values, 0.5)
        distance = [math.log1p(max(v, 0)) - math.log1p(max(med, 0)) for v in values]
        mad = _lower_quantile([abs(d) for d in distance], 0.5)
        score = (math.log1p(max(u, 0)) - math.log1p(max(med, 0))) / max(1.4826 * mad, 0.25)
        row = got[(b, act, drug, m)]
        assert row.peers == len(values) and row.peer_median == med and abs(row.peer_mad - mad) < 1e-9
        assert abs(row.score - score) < 1e-9 and row.flagged == (row.score > 3.5)


def test_forecast_matches_least_squares(spark, odd):
    from collections import defaultdict

    import numpy as np

    got = defaultdict(dict)
    for r in analysis.monthly_units_forecast(spark, odd).collect():
        got[(r.drugName, r.buyerState)][r.month] = (r.forecast_units, r.trend_per_month, r.history_months)
    series = defaultdict(dict)
    for drug, state, y, m, u in duck(odd).sql(
        "SELECT drugName, buyerState, year(d), month(d), coalesce(sum(dosageUnit), 0) FROM "
        "(SELECT *, CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) AS d FROM shipments "
        " WHERE regexp_full_match(transactionDate, '[0-9]{8}')) WHERE d IS NOT NULL GROUP BY ALL"
    ).fetchall():
        series[(drug, state)][y * 12 + m - 1] = u
    assert set(got) == set(series)
    last = max(t for points in series.values() for t in points)
    for key, points in series.items():
        ts = list(range(min(points), last + 1))
        ys = [points.get(t, 0.0) for t in ts]
        slope, intercept = (np.polyfit(ts, ys, 1) if len(ts) > 1 else (0.0, ys[0]))
        assert len(got[key]) == 3
        for step in (1, 2, 3):
            t = ts[-1] + step
            label = f"{t // 12:04d}-{t % 12 + 1:02d}"
            value, trend, n = got[key][label]
            assert n == len(ts) and abs(trend - slope) < 1e-6 * max(1.0, abs(slope))
            assert abs(value - max(intercept + slope * t, 0.0)) < 1e-6 * max(1.0, abs(intercept + slope * t))


def test_components_follow_long_chains(spark):
    from shipment_analytics.operators.graph import buyer_components

    # A made-up chain: buyer i shares distributor i with buyer i-1.
    edges = [(f"B{i:03d}", f"R{i:03d}") for i in range(12)] + [(f"B{i:03d}", f"R{i - 1:03d}") for i in range(1, 12)]
    edges.append(("LONE", None))
    rows = spark.createDataFrame(edges, "buyerDEA string, noReporterDEA string")
    got = {r.buyerDEA: (r.component, r.size) for r in buyer_components(rows).collect()}
    assert {got[f"B{i:03d}"] for i in range(12)} == {("R000", 12)}
    assert got["LONE"] == (None, 1)


def test_phrase_search_handles_unicode_letters_and_digits(spark):
    # Made-up buyer names with accented letters and digits.
    names = spark.createDataFrame(
        [("B1", "FARMÁCIA São Bento 24H"), ("B2", "farmácia são-bento"), ("B3", "Farmacia Sao Bento"), ("B4", "são bento farmácia")],
        "buyerDEA string, buyerName string",
    )
    got = {r.buyerDEA for r in volumes.text_phrase_search(names, "buyerName", "Farmácia São Bento").collect()}
    assert got == {"B1", "B2"}
    digits = {r.buyerDEA for r in volumes.text_phrase_search(names, "buyerName", "bento 24h").collect()}
    assert digits == {"B1"}
