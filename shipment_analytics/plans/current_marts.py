"""Jobs over the current marts: joined into one, and checked against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import current_marts
from ..session import work_folder
from ..sources.tables import mart_lines, shipments
from .mart_files import CONFORM_MART_LINES_SQL
from .quality import write_table
from .registrants import _DATED


def join_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's count beside its drug's totals for the day and month, stored as a mart of its own."""
    current = write_table(current_marts.current_rows(mart_lines(spark, data_dir)), work_folder(spark, "current-rows"))
    return write_table(current_marts.join_marts(current), work_folder(spark, "joined-mart"))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows that are missing, left over or wrongly counted."""
    return current_marts.reconcile_marts(current_marts.current_rows(mart_lines(spark, data_dir)), shipments(spark, data_dir))


_CURRENT = f"""typed AS ({CONFORM_MART_LINES_SQL.replace("SELECT mart,", "SELECT written_at, mart,", 1)}),
current AS (SELECT mart, drugName, buyerCity, transactionDate, max({{'w': written_at, 'r': run_id, 'c': count}}).c AS count FROM typed GROUP BY ALL)"""

JOIN_MARTS_SQL = f"""
WITH {_CURRENT}
SELECT *, CASE WHEN day_count > 0 THEN city_count / day_count END AS day_share FROM (
SELECT drugName, buyerCity, transactionDate, count AS city_count,
  (SELECT sum(d.count)::BIGINT FROM current d WHERE d.mart = 'day' AND d.drugName IS NOT DISTINCT FROM c.drugName AND d.transactionDate = c.transactionDate) AS day_count,
  (SELECT sum(m.count)::BIGINT FROM current m WHERE m.mart = 'month' AND m.drugName IS NOT DISTINCT FROM c.drugName AND date_trunc('month', m.transactionDate) = date_trunc('month', c.transactionDate)) AS month_count
FROM current c WHERE mart = 'city')
"""

RECONCILE_MARTS_SQL = f"""
WITH {_CURRENT}, dated AS ({_DATED}),
expected AS (
  SELECT mart, drugName, NULL AS buyerCity, day AS transactionDate, count(drugName) AS n FROM dated, (VALUES ('day'), ('month')) AS marts(mart) GROUP BY ALL
  UNION ALL SELECT 'city', drugName, buyerCity, day, count(drugName) FROM dated GROUP BY ALL
)
SELECT coalesce(c.mart, e.mart) AS mart, coalesce(c.drugName, e.drugName) AS drugName, coalesce(c.buyerCity, e.buyerCity) AS buyerCity, coalesce(c.transactionDate, e.transactionDate) AS transactionDate,
  CASE WHEN c.mart IS NULL THEN 'missing' WHEN e.mart IS NULL THEN 'left_over' ELSE 'count' END AS problem, c.count AS stored_count, e.n AS expected_count
FROM current c FULL JOIN expected e ON c.mart = e.mart AND c.drugName IS NOT DISTINCT FROM e.drugName AND c.buyerCity IS NOT DISTINCT FROM e.buyerCity AND c.transactionDate = e.transactionDate
WHERE c.count IS DISTINCT FROM e.n
"""
