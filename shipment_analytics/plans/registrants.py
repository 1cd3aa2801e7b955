"""Jobs over registrations: the directory, changes of distributor and successors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import registrants
from ..sources.tables import shipments


def registrant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed set of details per buyer and distributor registration."""
    return registrants.registrant_directory(shipments(spark, data_dir))


def distributor_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which buyers changed their main distributor for a drug."""
    return registrants.distributor_switches(shipments(spark, data_dir))


def successor_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers that probably carried on under a new registration."""
    return registrants.successor_registrations(shipments(spark, data_dir))


_DATED = "SELECT *, try_strptime(transactionDate, '%m%d%Y')::DATE AS day FROM shipments WHERE regexp_full_match(transactionDate, '[0-9]{8}') AND try_strptime(transactionDate, '%m%d%Y') IS NOT NULL"


def _directory_sql() -> str:
    def detail(role: str, key: str, name: str, column: str) -> str:
        ranked = f"SELECT {key} AS registration, {column} AS v, row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {column}) AS place FROM shipments WHERE {column} IS NOT NULL GROUP BY {key}, {column}"
        return f"SELECT registration, any_value(v) FILTER (place = 1) AS {name}, count(*) > 1 AS {name}_disputed FROM ({ranked}) GROUP BY registration"

    sides = []
    for role, key in registrants.REGISTRATION.items():
        parts = " ".join(f"LEFT JOIN ({detail(role, key, d, role + end)}) AS {d}_of USING (registration)" for d, end in registrants.DETAILS.items())
        disputed = " + ".join(f"coalesce({d}_disputed, false)::INT" for d in registrants.DETAILS)
        sides.append(
            f"SELECT '{role}' AS role, registration, {', '.join(registrants.DETAILS)}, shipments, {disputed} AS disputed "
            f"FROM (SELECT {key} AS registration, count(*) AS shipments FROM shipments WHERE {key} IS NOT NULL GROUP BY {key}) {parts}"
        )
    return " UNION ALL ".join(sides)


REGISTRANT_DIRECTORY_SQL = _directory_sql()

DISTRIBUTOR_SWITCHES_SQL = f"""
WITH monthly AS (
  SELECT buyerDEA, drugName, noReporterDEA, strftime(day, '%Y-%m') AS month, sum(coalesce(dosageUnit, 0)) AS units
  FROM ({_DATED}) WHERE buyerDEA IS NOT NULL AND drugName IS NOT NULL AND noReporterDEA IS NOT NULL GROUP BY ALL
),
main AS (SELECT * FROM monthly QUALIFY row_number() OVER (PARTITION BY buyerDEA, drugName, month ORDER BY units DESC, noReporterDEA) = 1),
compared AS (
  SELECT *, lag(month) OVER w AS previous_month, lag(noReporterDEA) OVER w AS from_reporter FROM main WINDOW w AS (PARTITION BY buyerDEA, drugName ORDER BY month)
)
SELECT buyerDEA, drugName, month, previous_month, from_reporter, noReporterDEA AS to_reporter,
  NOT EXISTS (SELECT 1 FROM monthly m WHERE m.buyerDEA = c.buyerDEA AND m.drugName = c.drugName AND m.noReporterDEA = c.noReporterDEA AND m.month < c.month) AS new_supplier
FROM compared c WHERE from_reporter <> noReporterDEA
"""

SUCCESSOR_REGISTRATIONS_SQL = f"""
WITH directory AS ({REGISTRANT_DIRECTORY_SQL}),
buyers AS (
  SELECT registration, zip, first, last, nullif(lower(trim(regexp_replace(name, '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'))), '') AS name, nullif(lower(trim(regexp_replace(address, '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'))), '') AS address
  FROM directory JOIN (SELECT buyerDEA AS registration, min(day) AS first, max(day) AS last FROM ({_DATED}) GROUP BY 1) USING (registration)
  WHERE role = 'buyer' AND zip IS NOT NULL
)
SELECT o.registration AS old_buyer, n.registration AS new_buyer, coalesce(o.name = n.name, false) AS same_name, coalesce(o.address = n.address, false) AS same_address, (n.first - o.last)::INT AS gap_days
FROM buyers o JOIN buyers n ON o.zip = n.zip AND n.first > o.last AND (o.name = n.name OR o.address = n.address)
"""
