"""Laws across jobs: calendar keys, layouts versus raw text, marts versus rows."""

import datetime as dt
import io
import json
import os

import pytest
from pyspark.sql import functions as F

from shipment_analytics.functions.dates import bucket_key, bucket_label, bucket_start, local_date
from shipment_analytics.operators import histograms, marts
from shipment_analytics.plans import dashboard
from tests.oracle import spark_rows

# Published start keys of the Paris calendar months of 2006 and 2007
# (epoch milliseconds of local midnight on the first of each month).
PARIS_MONTH_KEYS = {
    "01012006": 1136070000000, "02012006": 1138748400000, "03012006": 1141167600000,
    "04012006": 1143842400000, "05012006": 1146434400000, "06012006": 1149112800000,
    "07012006": 1151704800000, "08012006": 1154383200000, "09012006": 1157061600000,
    "10012006": 1159653600000, "11012006": 1162335600000, "12012006": 1164927600000,
    "01012007": 1167606000000, "02012007": 1170284400000, "03012007": 1172703600000,
    "04012007": 1175378400000, "05012007": 1177970400000, "06012007": 1180648800000,
    "07012007": 1183240800000, "08012007": 1185919200000, "09012007": 1188597600000,
    "10012007": 1191189600000, "11012007": 1193871600000, "12012007": 1196463600000,
}


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_golden_month_keys_in_any_session_zone(spark, session_zone):
    days = [(dt.date(2006, 1, 1) + dt.timedelta(days=i),) for i in range(730)]
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        dates = spark.createDataFrame(days, "d date")
        zone = F.lit("Europe/Paris")
        start = bucket_start(local_date(F.col("d"), zone), "month")
        got = {r[0]: r[1] for r in dates.select(bucket_label(start), bucket_key(start, zone)).distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == PARIS_MONTH_KEYS


def test_new_york_buckets_move_new_year_to_december(spark):
    rows = spark.createDataFrame([("01012007",)], "transactionDate string")
    got = histograms.date_histogram(rows, unit="month", time_zone="America/New_York").collect()
    assert [(r.key_as_string, r.doc_count) for r in got] == [("12012006", 1)]


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_monthly_rollup_of_day_mart_equals_row_histogram(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/shipments.parquet")
    from_mart = dashboard.mart_histogram(marts.mart_day(rows), "month", gte="2006-01-01T00:00:00Z", lte="2012-12-31T00:00:00Z")
    wanted = rows.where(F.col("drugName").isin("OXYCODONE", "HYDROCODONE"))
    from_rows = histograms.date_histogram(
        wanted.where(F.col("transactionDate").rlike("^[0-9]{8}$")), "transactionDate", "month", "Europe/Paris", by=("drugName",),
        value_name="value",
    )
    assert _sorted(from_mart) == _sorted(from_rows)


class _Response(io.BytesIO):
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False
