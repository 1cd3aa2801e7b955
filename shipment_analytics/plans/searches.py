"""The recorded row searches: HYDROCODONE histograms in Paris time.

Each is a filter (drug, optional city, inclusive instant range) followed by
a calendar histogram that omits empty buckets, oldest bucket first. The
saved-search runners answer a whole table of such searches at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import filters, histograms, searches
from ..sources.tables import saved_searches, shipments

PARIS = "Europe/Paris"
HYDROCODONE = "HYDROCODONE"


def row_search(
    rows: DataFrame,
    drug: str | None,
    gte: str | dt.datetime,
    lte: str | dt.datetime,
    unit: str,
    time_zone: str = PARIS,
    city: str | None = None,
    min_doc_count: int = 1,
) -> DataFrame:
    """Filtered date histogram over shipment rows."""
    clauses = [filters.match_all(), filters.time_range("transactionDate", gte, lte)]
    if drug is not None:
        clauses.append(filters.keyword("drugName", drug))
    if city is not None:
        clauses.append(filters.keyword("buyerCity", city))
    matching = rows.where(filters.all_of(*clauses))
    return histograms.date_histogram(matching, "transactionDate", unit, time_zone, min_doc_count)


def monthly_2007(spark: SparkSession, data_dir: str) -> DataFrame:
    """HYDROCODONE shipments per Paris month of 2007."""
    return row_search(shipments(spark, data_dir), HYDROCODONE, "2006-12-31T23:00:00Z", "2007-12-31T23:00:00Z", "month")


def daily_2007(spark: SparkSession, data_dir: str) -> DataFrame:
    """HYDROCODONE shipments per Paris day of 2007."""
    return row_search(shipments(spark, data_dir), HYDROCODONE, "2006-12-31T23:00:00Z", "2007-12-31T23:00:00Z", "day")


def monthly_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """HYDROCODONE shipments per Paris month, 2006 through 2013."""
    return row_search(shipments(spark, data_dir), HYDROCODONE, "2005-12-31T23:00:00Z", "2013-12-31T23:00:00Z", "month")


def monthly_2006_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """HYDROCODONE shipments to buyers in BROOKLYN per Paris month of 2006."""
    return row_search(
        shipments(spark, data_dir), HYDROCODONE, "2005-12-31T23:00:00Z", "2006-12-31T23:00:00Z", "month", city="BROOKLYN"
    )


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shipments each saved row search matches."""
    return searches.search_hits(shipments(spark, data_dir), saved_searches(spark, data_dir))


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved row search's histogram, in its own zone and bucket size."""
    return searches.search_histograms(shipments(spark, data_dir), saved_searches(spark, data_dir))


# Reference SQL (DuckDB) for the recorded searches, used by the tests: the
# strict date, the UTC-midnight instant range and Paris calendar buckets,
# computed the long way round.
def _row_histogram_sql(unit: str, first: str, last: str, city: str | None = None) -> str:
    city_clause = f"AND buyerCity = '{city}'" if city else ""
    return f"""
WITH dated AS (
  SELECT CASE WHEN regexp_full_match(transactionDate, '[0-9]{{8}}')
              THEN CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) END AS d
  FROM shipments
  WHERE drugName = 'HYDROCODONE' {city_clause}
), local AS (
  SELECT date_trunc('{unit}', CAST(timezone('Europe/Paris', timezone('UTC', CAST(d AS TIMESTAMP))) AS DATE)) AS b
  FROM dated WHERE d BETWEEN DATE '{first}' AND DATE '{last}'
)
SELECT strftime(b, '%m%d%Y') AS key_as_string,
       epoch_ms(timezone('Europe/Paris', CAST(b AS TIMESTAMP))) AS key,
       count(*) AS doc_count
FROM local GROUP BY b ORDER BY key
"""


MONTHLY_2007_SQL = _row_histogram_sql("month", "2007-01-01", "2007-12-31")
DAILY_2007_SQL = _row_histogram_sql("day", "2007-01-01", "2007-12-31")
MONTHLY_ALL_YEARS_SQL = _row_histogram_sql("month", "2006-01-01", "2013-12-31")
MONTHLY_2006_CITY_SQL = _row_histogram_sql("month", "2006-01-01", "2006-12-31", city="BROOKLYN")

SAVED_SEARCH_HITS_SQL = """
WITH rows AS (
  SELECT drugName, buyerCity,
         timezone('UTC', CAST(CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) AS TIMESTAMP)) AS instant
  FROM shipments WHERE regexp_full_match(transactionDate, '[0-9]{8}')
)
SELECT s.search_id, count(r.instant) AS hits
FROM saved_searches s
LEFT JOIN rows r
  ON (s.drug IS NULL OR r.drugName = s.drug)
 AND (s.city IS NULL OR r.buyerCity = s.city)
 AND r.instant BETWEEN s.range_from AND s.range_to
WHERE s.target = 'rows'
GROUP BY s.search_id
"""

RUN_SAVED_SEARCHES_SQL = """
WITH s AS (SELECT * FROM saved_searches WHERE target = 'rows'),
rows AS (
  SELECT drugName, buyerCity, CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) AS d
  FROM shipments WHERE regexp_full_match(transactionDate, '[0-9]{8}')
),
hits AS (
  SELECT s.search_id, s.time_zone,
         date_trunc(s.bucket, CAST(timezone(s.time_zone, timezone('UTC', CAST(r.d AS TIMESTAMP))) AS DATE)) AS b
  FROM s JOIN rows r
    ON (s.drug IS NULL OR r.drugName = s.drug)
   AND (s.city IS NULL OR r.buyerCity = s.city)
   AND timezone('UTC', CAST(r.d AS TIMESTAMP)) BETWEEN s.range_from AND s.range_to
),
counted AS (SELECT search_id, time_zone, b, count(*) AS n FROM hits GROUP BY ALL),
calendar AS (
  SELECT s.search_id, s.time_zone, CAST(g.b AS DATE) AS b
  FROM s, LATERAL (
    SELECT unnest(generate_series(
      CAST(date_trunc(s.bucket, CAST(timezone(s.time_zone, s.range_from) AS DATE)) AS TIMESTAMP),
      CAST(date_trunc(s.bucket, CAST(timezone(s.time_zone, s.range_to) AS DATE)) AS TIMESTAMP),
      CASE WHEN s.bucket = 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 DAY END)) AS b
  ) g
  WHERE s.min_doc_count = 0
),
buckets AS (
  SELECT c.search_id, c.time_zone, c.b, coalesce(n, 0) AS n FROM calendar c
  LEFT JOIN counted k ON k.search_id = c.search_id AND k.b = c.b
  UNION
  SELECT k.search_id, k.time_zone, k.b, k.n FROM counted k JOIN s USING (search_id) WHERE k.n >= s.min_doc_count
)
SELECT search_id, strftime(b, '%m%d%Y') AS key_as_string,
       epoch_ms(timezone(time_zone, CAST(b AS TIMESTAMP))) AS key, n AS doc_count
FROM buckets
"""


def hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of HYDROCODONE shipments in 2007, without returning them."""
    from ..operators import filters as flt

    rows = shipments(spark, data_dir).where(
        flt.all_of(flt.keyword("drugName", HYDROCODONE), flt.time_range("transactionDate", "2006-12-31T23:00:00Z", "2007-12-31T23:00:00Z"))
    )
    return histograms.hit_count(rows)


HIT_COUNT_SQL = """
SELECT count(*) AS hits FROM shipments
WHERE drugName = 'HYDROCODONE' AND regexp_full_match(transactionDate, '[0-9]{8}')
  AND CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) BETWEEN DATE '2007-01-01' AND DATE '2007-12-31'
"""
