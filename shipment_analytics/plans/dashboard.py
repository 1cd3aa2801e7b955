"""Data behind the six dashboard panels.

Panels read the marts, never the rows: daily and monthly counts come from
the day mart (a monthly panel rolls the day mart up, keeping only the days
inside its range), top cities from the city mart. Each panel pair covers
OXYCODONE and HYDROCODONE; the time range is June to September 2007 in
Paris time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filters, histograms, marts
from ..sources.tables import shipments
from .searches import PARIS

PANEL_DRUGS = ("OXYCODONE", "HYDROCODONE")
PANEL_FROM = "2007-05-31T22:00:00Z"
PANEL_TO = "2007-09-30T21:30:00Z"
TOP_CITIES = 20


def mart_histogram(
    day_mart: DataFrame,
    unit: str,
    drugs=PANEL_DRUGS,
    gte: str | dt.datetime = PANEL_FROM,
    lte: str | dt.datetime = PANEL_TO,
    time_zone: str = PARIS,
    ordered: bool = True,
) -> DataFrame:
    """Sum of day-mart counts per drug and calendar bucket."""
    inside = day_mart.where(F.col("drugName").isin(list(drugs)) & filters.time_range("transactionDate", gte, lte))
    return histograms.date_histogram(
        inside, "transactionDate", unit, time_zone, by=("drugName",), weight="count", value_name="value", ordered=ordered
    )


def top_cities(city_mart: DataFrame, drugs=PANEL_DRUGS, size: int = TOP_CITIES) -> DataFrame:
    """The ``size`` cities with the largest summed count, per drug."""
    sums = histograms.terms_sum(city_mart.where(F.col("drugName").isin(list(drugs))), "buyerCity", by=("drugName",))
    ranked = histograms.top_terms(sums, "buyerCity", "value", size, by=("drugName",))
    return ranked.select("drugName", F.col("rank").cast("int"), F.col("buyerCity").alias("key"), "value")


def panel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel values from the day mart."""
    return mart_histogram(marts.mart_day(shipments(spark, data_dir)), "day")


def panel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly panel values rolled up from the day mart."""
    return mart_histogram(marts.mart_day(shipments(spark, data_dir)), "month")


def panel_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 buyer cities per drug from the city mart."""
    return top_cities(marts.mart_city(shipments(spark, data_dir)))


def dashboard(day_mart: DataFrame, city_mart: DataFrame) -> DataFrame:
    """All six panels in one table: ``(panel, drugName, label, key, value)``."""
    daily = mart_histogram(day_mart, "day", ordered=False).select(
        F.lit("daily").alias("panel"), "drugName", F.col("key_as_string").alias("label"), "key", "value"
    )
    monthly = mart_histogram(day_mart, "month", ordered=False).select(
        F.lit("monthly").alias("panel"), "drugName", F.col("key_as_string").alias("label"), "key", "value"
    )
    cities = top_cities(city_mart).select(
        F.lit("top_cities").alias("panel"), "drugName", F.col("key").alias("label"), F.lit(None).cast("bigint").alias("key"), "value"
    )
    return reduce(DataFrame.unionByName, [daily, monthly, cities])


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind all six panels."""
    rows = shipments(spark, data_dir)
    return dashboard(marts.mart_day(rows), marts.mart_city(rows))


# Reference SQL (DuckDB) for the panels, computed straight from the rows:
# a day-mart sum per date equals the number of rows with that drug and date.
_PANEL_ROWS = """
WITH dated AS (
  SELECT drugName, CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) AS d
  FROM shipments
  WHERE drugName IN ('OXYCODONE', 'HYDROCODONE') AND regexp_full_match(transactionDate, '[0-9]{8}')
), local AS (
  SELECT drugName, date_trunc('UNIT', CAST(timezone('Europe/Paris', timezone('UTC', CAST(d AS TIMESTAMP))) AS DATE)) AS b
  FROM dated WHERE d BETWEEN DATE '2007-06-01' AND DATE '2007-09-30'
), panel AS (
  SELECT drugName, strftime(b, '%m%d%Y') AS key_as_string,
         epoch_ms(timezone('Europe/Paris', CAST(b AS TIMESTAMP))) AS key, count(*) AS value
  FROM local GROUP BY drugName, b
)
"""
PANEL_DAILY_SQL = _PANEL_ROWS.replace("UNIT", "day") + "SELECT * FROM panel"
PANEL_MONTHLY_SQL = _PANEL_ROWS.replace("UNIT", "month") + "SELECT * FROM panel"
PANEL_TOP_CITIES_SQL = """
SELECT drugName, CAST(rank AS INTEGER) AS rank, key, value FROM (
  SELECT drugName, buyerCity AS key, count(*) AS value,
         row_number() OVER (PARTITION BY drugName ORDER BY count(*) DESC, buyerCity) AS rank
  FROM shipments
  WHERE drugName IN ('OXYCODONE', 'HYDROCODONE') AND buyerCity IS NOT NULL
  GROUP BY drugName, buyerCity
) WHERE rank <= 20
"""
DASHBOARD_DATA_SQL = f"""
WITH daily AS ({_PANEL_ROWS.replace("UNIT", "day")} SELECT * FROM panel),
monthly AS ({_PANEL_ROWS.replace("UNIT", "month")} SELECT * FROM panel),
cities AS ({PANEL_TOP_CITIES_SQL})
SELECT 'daily' AS panel, drugName, key_as_string AS label, key, value FROM daily
UNION ALL SELECT 'monthly', drugName, key_as_string, key, value FROM monthly
UNION ALL SELECT 'top_cities', drugName, key, CAST(NULL AS BIGINT), value FROM cities
"""


def terms_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed city-mart counts per drug and buyer city, every city kept."""
    sums = histograms.terms_sum(marts.mart_city(shipments(spark, data_dir)), "buyerCity", by=("drugName",))
    return sums.select("drugName", F.col("buyerCity").alias("key"), "value")


TERMS_SUM_SQL = """
SELECT drugName, buyerCity AS key, count(drugName) AS value FROM shipments
WHERE buyerCity IS NOT NULL GROUP BY drugName, buyerCity
"""
