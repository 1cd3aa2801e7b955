"""Recorded searches, saved searches and dashboard panels against DuckDB."""

import pytest

from shipment_analytics.plans import dashboard, searches
from tests.oracle import assert_same, duck, explain

CASES = [
    (searches.monthly_2007, searches.MONTHLY_2007_SQL),
    (searches.daily_2007, searches.DAILY_2007_SQL),
    (searches.monthly_all_years, searches.MONTHLY_ALL_YEARS_SQL),
    (searches.monthly_2006_city, searches.MONTHLY_2006_CITY_SQL),
    (searches.saved_search_hits, searches.SAVED_SEARCH_HITS_SQL),
    (searches.run_saved_searches, searches.RUN_SAVED_SEARCHES_SQL),
    (dashboard.panel_daily, dashboard.PANEL_DAILY_SQL),
    (dashboard.panel_monthly, dashboard.PANEL_MONTHLY_SQL),
    (dashboard.panel_top_cities, dashboard.PANEL_TOP_CITIES_SQL),
    (dashboard.dashboard_data, dashboard.DASHBOARD_DATA_SQL),
    (searches.hit_count, searches.HIT_COUNT_SQL),
    (dashboard.terms_sum, dashboard.TERMS_SUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_golden_bucket_keys(spark, sf001):
    keys = {r.key_as_string: r.key for r in searches.monthly_all_years(spark, sf001).collect()}
    # Published Paris month starts (they depend only on the calendar).
    assert keys["01012006"] == 1136070000000
    assert keys["02012006"] == 1138748400000
    assert keys["01012007"] == 1167606000000
    assert keys["07012007"] == 1183240800000
    assert keys["12012007"] == 1196463600000


def test_keys_do_not_depend_on_session_zone(spark, sf001):
    before = searches.monthly_2007(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = searches.monthly_2007(spark, sf001).collect()
        hits = sorted(r.hits for r in searches.saved_search_hits(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert hits == sorted(r.hits for r in searches.saved_search_hits(spark, sf001).collect())


def test_buckets_come_oldest_first(spark, sf001):
    keys = [r.key for r in searches.daily_2007(spark, sf001).collect()]
    assert keys == sorted(keys)


def test_top_cities_order_and_ties(spark, sf001):
    rows = dashboard.panel_top_cities(spark, sf001).collect()
    for drug in ("OXYCODONE", "HYDROCODONE"):
        mine = [r for r in rows if r.drugName == drug]
        assert [r.rank for r in mine] == list(range(1, len(mine) + 1))
        pairs = [(-r.value, r.key) for r in mine]
        assert pairs == sorted(pairs)


def test_range_filter_reaches_the_scan(spark, sf001):
    plan = explain(searches.monthly_2007(spark, sf001))
    assert "StringEndsWith(transactionDate,2007)" in plan
    assert "EqualTo(drugName,HYDROCODONE)" in plan
    assert "ReadSchema: struct<drugName:string,transactionDate:string>" in plan


def test_saved_searches_read_shipments_once(spark, sf001):
    plan = explain(searches.run_saved_searches(spark, sf001))
    assert plan.count("shipments.parquet") == 1
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_instant_range_rounds_to_whole_utc_days(spark):
    import datetime as dt

    from shipment_analytics.functions.dates import date_bounds
    from shipment_analytics.operators import filters

    assert date_bounds("2006-12-31T23:00:00Z", "2007-12-31T23:00:00Z") == (dt.date(2007, 1, 1), dt.date(2007, 12, 31))
    assert date_bounds("2007-01-01T00:00:00Z", "2007-01-01T00:00:00Z") == (dt.date(2007, 1, 1), dt.date(2007, 1, 1))
    rows = spark.createDataFrame(
        [("12312006",), ("01012007",), ("12312007",), ("01012008",), ("02302007",), (None,)],
        "transactionDate string",
    )
    inside = rows.where(filters.time_range("transactionDate", "2006-12-31T23:00:00Z", "2007-12-31T23:00:00Z"))
    assert sorted(r[0] for r in inside.collect()) == ["01012007", "12312007"]
    empty = rows.where(filters.time_range("transactionDate", "2007-01-01T01:00:00Z", "2007-01-01T22:00:00Z"))
    assert empty.count() == 0


def test_inverted_range_has_no_buckets_and_the_join_uses_keys(spark, sf0001, capsys):
    from pyspark.sql import functions as F

    from shipment_analytics.operators.searches import search_histograms
    from shipment_analytics.sources.tables import saved_searches, shipments

    searches = saved_searches(spark, sf0001).where("target = 'rows'").withColumn("min_doc_count", F.lit(0))
    inverted = searches.withColumn("range_from", F.col("range_to") + F.expr("interval 90 days"))
    assert search_histograms(shipments(spark, sf0001), inverted).count() == 0
    search_histograms(shipments(spark, sf0001), searches).explain()
    assert "NestedLoop" not in capsys.readouterr().out
