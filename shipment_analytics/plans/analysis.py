"""Analyst jobs over the warehouse: volumes, shares, trends and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import volumes
from ..sources.tables import shipments

PHRASE_FIELD, PHRASE = "buyerName", "family pharmacy"
LOOKUP_FIELD, LOOKUP_VALUE = "reporterAddlCoInfo", "DBA NORTHFIELD & KESTREL DRUG CO"


def pills_per_buyer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dosage units and base weight per buyer, drug and year."""
    return volumes.pills_per_buyer_year(shipments(spark, data_dir))


def reporter_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distributor family's share of a drug's yearly dosage units."""
    return volumes.reporter_market_share(shipments(spark, data_dir))


def top_buyers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten buyers with most dosage units per state and year."""
    return volumes.top_buyers_per_state(shipments(spark, data_dir))


def shipments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and units by drug > state > year, with subtotals."""
    return volumes.shipments_rollup(shipments(spark, data_dir))


def distinct_buyers_per_drug_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers and shipments per drug and month."""
    return volumes.distinct_buyers_per_drug_month(shipments(spark, data_dir))


def buyer_month_trailing_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units per buyer and drug beside their six-month trailing mean."""
    return volumes.buyer_month_trailing_avg(shipments(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly units per state and drug with last year's units and growth."""
    return volumes.year_over_year_growth(shipments(spark, data_dir))


def running_units_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative dosage units per drug, month by month."""
    return volumes.running_units_per_drug(shipments(spark, data_dir))


def buyer_first_last_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last shipment dates, distributors and shipments per buyer."""
    return volumes.buyer_first_last_shipment(shipments(spark, data_dir))


def mme_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morphine-equivalent grams per buyer state, drug and year."""
    return volumes.mme_by_state_year(shipments(spark, data_dir))


def top_cities_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 buyer cities with most shipments per drug and month."""
    return volumes.top_cities_per_month(shipments(spark, data_dir))


def ingestion_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingestion day: rows, dated rows, date range and rows over a year old."""
    return volumes.ingestion_lag_report(shipments(spark, data_dir))


def reporter_buyer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and units per distributor, buyer, drug and month."""
    return volumes.reporter_buyer_monthly(shipments(spark, data_dir))


def text_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers whose name contains "family pharmacy" as words, any case."""
    return volumes.text_phrase_search(shipments(spark, data_dir), PHRASE_FIELD, PHRASE)


def exact_field_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments per distributor with an exact additional-info value."""
    return volumes.exact_field_lookup(shipments(spark, data_dir), LOOKUP_FIELD, LOOKUP_VALUE)


# Reference SQL (DuckDB) for the analyst jobs.
_VALID = "CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE)"
_DATED = f"(SELECT *, {_VALID} AS d FROM shipments WHERE regexp_full_match(transactionDate, '[0-9]{{8}}') AND {_VALID} IS NOT NULL)"

PILLS_PER_BUYER_YEAR_SQL = """
SELECT buyerDEA, drugName, transactionYear, count(*) AS transactions,
       sum(dosageUnit) AS dosage_units, sum(calcBaseWTInGm) AS base_grams
FROM shipments GROUP BY ALL
"""

REPORTER_MARKET_SHARE_SQL = """
SELECT reporterFamily, drugName, transactionYear, units,
       CASE WHEN sum(units) OVER w <> 0 THEN units / sum(units) OVER w END AS share
FROM (SELECT reporterFamily, drugName, transactionYear, coalesce(sum(dosageUnit), 0) AS units FROM shipments GROUP BY ALL)
WINDOW w AS (PARTITION BY drugName, transactionYear)
"""

TOP_BUYERS_PER_STATE_SQL = """
SELECT buyerState, transactionYear, CAST(rank AS INTEGER) AS rank, buyerDEA, units FROM (
  SELECT *, row_number() OVER (PARTITION BY buyerState, transactionYear ORDER BY units DESC, buyerDEA) AS rank
  FROM (SELECT buyerState, transactionYear, buyerDEA, coalesce(sum(dosageUnit), 0) AS units
        FROM shipments WHERE buyerDEA IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
"""

SHIPMENTS_ROLLUP_SQL = """
SELECT CAST(3 - (grouping(drugName) + grouping(buyerState) + grouping(transactionYear)) AS INTEGER) AS level,
       drugName, buyerState, transactionYear, count(*) AS transactions, coalesce(sum(dosageUnit), 0) AS units
FROM shipments GROUP BY ROLLUP (drugName, buyerState, transactionYear)
"""

DISTINCT_BUYERS_PER_DRUG_MONTH_SQL = f"""
SELECT drugName, strftime(d, '%Y-%m') AS month, count(DISTINCT buyerDEA) AS buyers, count(*) AS shipments
FROM {_DATED} GROUP BY ALL
"""

BUYER_MONTH_TRAILING_AVG_SQL = f"""
WITH m AS (
  SELECT buyerDEA, drugName, year(d) * 12 + month(d) - 1 AS mi, strftime(min(d), '%Y-%m') AS month,
         coalesce(sum(dosageUnit), 0) AS units
  FROM {_DATED} WHERE buyerDEA IS NOT NULL AND drugName IS NOT NULL GROUP BY buyerDEA, drugName, mi
)
SELECT a.buyerDEA, a.drugName, a.month, a.units,
       coalesce((SELECT sum(b.units) FROM m b WHERE b.buyerDEA = a.buyerDEA AND b.drugName = a.drugName
                 AND b.mi BETWEEN a.mi - 6 AND a.mi - 1), 0) / 6 AS trailing_avg
FROM m a
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH y AS (
  SELECT buyerState, drugName, CAST(year(d) AS INTEGER) AS year, coalesce(sum(dosageUnit), 0) AS units
  FROM {_DATED} GROUP BY ALL
)
SELECT a.buyerState, a.drugName, a.year, a.units, p.units AS prev_units,
       CASE WHEN p.units <> 0 THEN a.units / p.units - 1 END AS growth
FROM y a LEFT JOIN y p
  ON p.buyerState IS NOT DISTINCT FROM a.buyerState AND p.drugName IS NOT DISTINCT FROM a.drugName AND p.year = a.year - 1
"""

RUNNING_UNITS_PER_DRUG_SQL = f"""
SELECT drugName, month, units, sum(units) OVER (PARTITION BY drugName ORDER BY month) AS cumulative_units
FROM (SELECT drugName, strftime(d, '%Y-%m') AS month, coalesce(sum(dosageUnit), 0) AS units FROM {_DATED} GROUP BY ALL)
"""

BUYER_FIRST_LAST_SHIPMENT_SQL = f"""
SELECT buyerDEA,
       min(CASE WHEN regexp_full_match(transactionDate, '[0-9]{{8}}') THEN {_VALID} END) AS first_date,
       max(CASE WHEN regexp_full_match(transactionDate, '[0-9]{{8}}') THEN {_VALID} END) AS last_date,
       count(DISTINCT noReporterDEA) AS reporters, count(*) AS shipments
FROM shipments WHERE buyerDEA IS NOT NULL GROUP BY buyerDEA
"""

MME_BY_STATE_YEAR_SQL = """
SELECT buyerState, drugName, transactionYear, count(*) AS transactions,
       coalesce(sum(calcBaseWTInGm * MMEConversionFactor), 0) AS mme_grams
FROM shipments GROUP BY ALL
"""

TOP_CITIES_PER_MONTH_SQL = f"""
SELECT drugName, month, CAST(rank AS INTEGER) AS rank, buyerCity, shipments FROM (
  SELECT *, row_number() OVER (PARTITION BY drugName, month ORDER BY shipments DESC, buyerCity) AS rank
  FROM (SELECT drugName, strftime(d, '%Y-%m') AS month, buyerCity, count(*) AS shipments
        FROM {_DATED} WHERE drugName IS NOT NULL AND buyerCity IS NOT NULL GROUP BY ALL)
) WHERE rank <= 20
"""

INGESTION_LAG_REPORT_SQL = f"""
WITH r AS (
  SELECT CAST(timezone('UTC', ingestedAt) AS DATE) AS ingest_date,
         CASE WHEN regexp_full_match(transactionDate, '[0-9]{{8}}') THEN {_VALID} END AS d
  FROM shipments
)
SELECT ingest_date, count(*) AS rows, count(d) AS dated, min(d) AS oldest, max(d) AS newest,
       count(*) FILTER (WHERE ingest_date - d > 365) AS over_365
FROM r GROUP BY ingest_date
"""

REPORTER_BUYER_MONTHLY_SQL = f"""
SELECT noReporterDEA, buyerDEA, drugName, strftime(d, '%Y-%m') AS month, count(*) AS shipments,
       coalesce(sum(dosageUnit), 0) AS units
FROM {_DATED} GROUP BY ALL
"""

TEXT_PHRASE_SEARCH_SQL = """
SELECT buyerDEA, buyerName, count(*) AS shipments FROM shipments
WHERE position(' family pharmacy ' IN ' ' || trim(regexp_replace(lower(buyerName), '[^\\p{L}\\p{N}]+', ' ', 'g')) || ' ') > 0
GROUP BY ALL
"""

EXACT_FIELD_LOOKUP_SQL = """
SELECT noReporterDEA, count(*) AS shipments FROM shipments
WHERE reporterAddlCoInfo = 'DBA NORTHFIELD & KESTREL DRUG CO' AND length(reporterAddlCoInfo) <= 256
GROUP BY ALL
"""


def buyer_reporter_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers grouped into networks linked through shared distributors."""
    from ..operators.graph import buyer_components

    return buyer_components(shipments(spark, data_dir))


# Components by reachability between distributors that share a buyer.
BUYER_REPORTER_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT buyerDEA AS b, noReporterDEA AS r FROM shipments
  WHERE buyerDEA IS NOT NULL AND noReporterDEA IS NOT NULL
), rr AS (
  SELECT DISTINCT e1.r AS a, e2.r AS c FROM edges e1 JOIN edges e2 ON e1.b = e2.b
), reach(a, c) AS (
  SELECT a, c FROM rr
  UNION
  SELECT reach.a, rr.c FROM reach JOIN rr ON reach.c = rr.a
), label AS (
  SELECT a AS r, min(c) AS component FROM reach GROUP BY a
), buyer AS (
  SELECT b.b AS buyerDEA, min(l.component) AS component
  FROM (SELECT DISTINCT buyerDEA AS b FROM shipments WHERE buyerDEA IS NOT NULL) b
  LEFT JOIN edges e ON e.b = b.b LEFT JOIN label l ON l.r = e.r
  GROUP BY b.b
)
SELECT buyerDEA, component,
       CASE WHEN component IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY component) END AS size
FROM buyer
"""


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-scores of buyer-month dosage units against comparable buyers."""
    return volumes.order_anomaly_scores(shipments(spark, data_dir))


def monthly_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next three months' dosage units per drug and buyer state, by linear trend."""
    return volumes.monthly_units_forecast(shipments(spark, data_dir))
