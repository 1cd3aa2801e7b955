"""Count marts written as files and read back, against DuckDB."""

import pytest

from shipment_analytics.operators import marts as ops
from shipment_analytics.plans import marts
from tests.oracle import assert_same, duck

CASES = [
    (marts.mart_day, marts.MART_DAY_SQL),
    (marts.mart_month, marts.MART_MONTH_SQL),
    (marts.mart_month_by_date, marts.MART_MONTH_BY_DATE_SQL),
    (marts.mart_city, marts.MART_CITY_SQL),
    (marts.mart_city_by_date, marts.MART_CITY_BY_DATE_SQL),
    (marts.build_marts, marts.BUILD_MARTS_SQL),
    (marts.export_marts_csv, marts.EXPORT_MARTS_CSV_SQL),
    (marts.conform_marts, marts.CONFORM_MARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_null_drug_group_counts_zero(spark):
    rows = spark.createDataFrame(
        [(None, "A", "01012007"), (None, "A", "01012007"), ("X", "A", "01012007"), ("X", None, "01012007")],
        "drugName string, buyerCity string, transactionDate string",
    )
    got = {(r.drugName, r.buyerCity): r["count"] for r in ops.mart_city(rows).collect()}
    assert got == {(None, "A"): 0, ("X", "A"): 1, ("X", None): 1}


def test_rerun_replaces_output(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/shipments.parquet")
    first = marts.build_marts_into(rows, scratch).groupBy().sum("count").collect()[0][0]
    second = marts.build_marts_into(rows, scratch).groupBy().sum("count").collect()[0][0]
    assert first == second


def test_one_scan_for_all_marts(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/shipments.parquet")
    plan = ops.all_marts(rows, ops.WAREHOUSE_MARTS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Expand" in plan


def test_conformed_marts_have_dates_and_long_counts(spark, odd):
    from shipment_analytics.operators.serving import conform_mart

    rows = spark.read.parquet(f"{odd}/shipments.parquet")
    month = conform_mart(ops.mart_month(rows))
    assert dict(month.dtypes)["transactionDate"] == "date" and dict(month.dtypes)["count"] == "bigint"
    firsts = {r.transactionDate.day for r in month.where("transactionDate is not null").collect()}
    assert firsts == {1}
    city = conform_mart(ops.mart_city(rows))
    assert "transactionDate" not in city.columns
