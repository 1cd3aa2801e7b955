"""Jobs over files that are delivered again with corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.marts import DAY_KEYS
from ..operators.redelivery import delivery_changes
from ..sources.tables import file_deliveries
from .loads import _parse_sql


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added and removed, and dosage units before and after, for every correction of a file."""
    return delivery_changes(file_deliveries(spark, data_dir))


_DELIVERED = _parse_sql("file_deliveries", ["file", "delivery", "value"])
REDELIVERY_CHANGES_SQL = f"""
WITH parsed AS ({_DELIVERED}),
pairs AS (SELECT file, delivery, lag(delivery) OVER (PARTITION BY file ORDER BY delivery) AS previous FROM (SELECT DISTINCT file, delivery FROM parsed)),
texts AS (SELECT file, delivery, value, count(*) AS n, sum(dosageUnit) AS units FROM parsed GROUP BY ALL),
both_sides AS (
  SELECT p.file, p.delivery, t.value, 0 AS before, t.n AS after, 0 AS units_before, t.units AS units_after FROM pairs p JOIN texts t ON t.file = p.file AND t.delivery = p.delivery WHERE previous IS NOT NULL
  UNION ALL
  SELECT p.file, p.delivery, t.value, t.n, 0, t.units, 0 FROM pairs p JOIN texts t ON t.file = p.file AND t.delivery = p.previous
),
by_text AS (SELECT file, delivery, value, sum(before) AS b, sum(after) AS a, sum(units_before) AS ub, sum(units_after) AS ua FROM both_sides GROUP BY ALL)
SELECT file, delivery, sum(b)::BIGINT AS lines_before, sum(a)::BIGINT AS lines_after, sum(greatest(a - b, 0))::BIGINT AS added, sum(greatest(b - a, 0))::BIGINT AS removed,
  coalesce(sum(ub), 0) AS units_before, coalesce(sum(ua), 0) AS units_after
FROM by_text GROUP BY file, delivery
"""

LOAD_REDELIVERED_FILES_SQL = f"""
WITH parsed AS ({_DELIVERED}), newest AS (SELECT file, max(delivery) AS delivery FROM parsed GROUP BY file)
SELECT {', '.join(DAY_KEYS)}, count(drugName) AS count, coalesce(sum(dosageUnit), 0) AS units
FROM parsed JOIN newest USING (file, delivery) GROUP BY {', '.join(DAY_KEYS)}
"""
