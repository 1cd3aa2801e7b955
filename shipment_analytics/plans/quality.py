"""Data-quality and delivery jobs over the landed lines, the warehouse and
the send log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import delivery, quality
from ..operators.cleaning import clean_shipments
from ..schema import DRUG_KEYS
from ..session import work_folder
from ..sinks import warehouse as W
from ..sources.tables import send_outcomes, shipment_lines, shipments


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine_rejected_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write rejected lines, with their text and reason, to a quarantine table."""
    return write_table(quality.line_rejects(lines), path)


def clean_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mended copy of the warehouse, stored apart from the original and partitioned by drug."""
    rows, path = shipments(spark, data_dir), work_folder(spark, "clean-warehouse")
    W.write_partitioned(clean_shipments(rows), path, DRUG_KEYS)
    return W.read_partitioned(spark, path, rows.schema, DRUG_KEYS)


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that would be refused (too long) or rejected (bad date)."""
    kept = quarantine_rejected_lines(shipment_lines(spark, data_dir), work_folder(spark, "line-quarantine"))
    return kept.select("line_id", "chunk", "line_no", "reason")


def chunk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-chunk audit counts, written as the audit table and read back."""
    return write_table(quality.chunk_audit(shipment_lines(spark, data_dir)), work_folder(spark, "chunk-audit"))


def late_rows_by_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk, lines older than what earlier chunks already delivered."""
    return quality.late_rows_by_chunk(shipment_lines(spark, data_dir))


def replayed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks whose content repeats an earlier-landed chunk."""
    return quality.replayed_chunks(shipment_lines(spark, data_dir))


def dedup_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rewritten without rows that differ only in their hour."""
    return write_table(quality.dedup_shipments(shipments(spark, data_dir)), work_folder(spark, "deduplicated"))


def city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-city spellings that differ only in case or outer white space."""
    return quality.city_variants(shipments(spark, data_dir))


def ndc_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product codes mapped to more than one product or drug name."""
    return quality.ndc_product_conflicts(shipments(spark, data_dir))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct lines per response status of the send log."""
    return delivery.delivery_report(send_outcomes(spark, data_dir))


def resend_failed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines never acknowledged by the row index, to send again."""
    return delivery.unacknowledged_lines(shipment_lines(spark, data_dir), send_outcomes(spark, data_dir))


# Reference SQL (DuckDB). Line-level jobs reuse the parser's reference SQL.
def _with_parsed(keep: list[str]) -> str:
    from .loads import _parse_sql

    return f"WITH parsed AS ({_parse_sql('shipment_lines', keep)})\n"


_STRICT = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%m%d%Y') AS DATE) END"
)


def strict_date_sql(column: str) -> str:
    return _STRICT.format(c=column)


LINE_REJECTS_SQL = _with_parsed(["line_id", "chunk", "line_no", "value"]) + f"""
SELECT line_id, chunk, line_no,
       CASE WHEN octet_length(encode(value)) > 1024 THEN 'too_long' ELSE 'bad_date' END AS reason
FROM parsed
WHERE octet_length(encode(value)) > 1024
   OR (transactionDate IS NOT NULL AND {strict_date_sql('transactionDate')} IS NULL)
"""

CHUNK_AUDIT_SQL = _with_parsed(["chunk", "landed_at", "value"]) + f"""
SELECT chunk, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE octet_length(encode(value)) > 1024) AS over_1024,
       count(*) FILTER (WHERE transactionDate IS NOT NULL AND {strict_date_sql('transactionDate')} IS NULL) AS bad_date,
       count(*) FILTER (WHERE drugName IS NULL) AS no_drug,
       count(*) FILTER (WHERE regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '') AS blank
FROM parsed GROUP BY chunk
"""

LATE_ROWS_BY_CHUNK_SQL = _with_parsed(["chunk", "landed_at"]) + f"""
, dated AS (SELECT chunk, landed_at, {strict_date_sql('transactionDate')} AS d FROM parsed),
chunks AS (SELECT chunk, max(landed_at) AS landed_at, count(*) AS lines FROM dated GROUP BY chunk),
marks AS (
  SELECT c.chunk, (SELECT max(d) FROM dated e WHERE e.landed_at < c.landed_at) AS high FROM chunks c
)
SELECT c.chunk, c.landed_at, c.lines,
       (SELECT count(*) FROM dated x WHERE x.chunk = c.chunk AND x.d < m.high) AS late_lines
FROM chunks c JOIN marks m USING (chunk)
"""

REPLAYED_CHUNKS_SQL = """
WITH pairs AS (SELECT DISTINCT chunk, line_no, value FROM shipment_lines),
chunks AS (SELECT chunk, max(landed_at) AS landed_at, count(*) AS lines FROM shipment_lines GROUP BY chunk),
sizes AS (SELECT chunk, count(*) AS n FROM pairs GROUP BY chunk),
same AS (
  SELECT a.chunk AS chunk, b.chunk AS copy_of
  FROM sizes a JOIN sizes b ON a.n = b.n AND a.chunk <> b.chunk
  WHERE (SELECT count(*) FROM pairs p JOIN pairs q ON p.line_no = q.line_no AND p.value = q.value
         WHERE p.chunk = a.chunk AND q.chunk = b.chunk) = a.n
),
earlier AS (
  SELECT s.chunk, s.copy_of, o.landed_at AS at, o.chunk AS name
  FROM same s JOIN chunks c ON c.chunk = s.chunk JOIN chunks o ON o.chunk = s.copy_of
  WHERE o.landed_at < c.landed_at OR (o.landed_at = c.landed_at AND o.chunk < c.chunk)
)
SELECT e.chunk, arg_min(e.copy_of, (e.at, e.name)) AS copy_of, any_value(c.lines) AS lines
FROM earlier e JOIN chunks c ON c.chunk = e.chunk GROUP BY e.chunk
"""

def _dedup_sql() -> str:
    from ..schema import RECORD_COLUMNS

    others = [c for c in RECORD_COLUMNS + ["ingestedAt"] if c != "transactionHour"]
    cols = ", ".join(others)
    select = ", ".join(c if c != "transactionHour" else "min(transactionHour) AS transactionHour" for c in RECORD_COLUMNS + ["ingestedAt"])
    return f"SELECT {select} FROM shipments GROUP BY {cols}"


DEDUP_SHIPMENTS_SQL = _dedup_sql()

CITY_VARIANTS_SQL = """
WITH forms AS (
  SELECT lower(regexp_replace(buyerCity,
           '^[\\x09-\\x0D\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\x09-\\x0D\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$',
           '', 'g')) AS city_key, buyerCity
  FROM shipments WHERE buyerCity IS NOT NULL
)
SELECT city_key, list_sort(list(DISTINCT buyerCity)) AS spellings, count(*) AS rows
FROM forms GROUP BY city_key HAVING count(DISTINCT buyerCity) >= 2
"""

NDC_PRODUCT_CONFLICTS_SQL = """
SELECT NDC, list_sort(list(DISTINCT productName) FILTER (WHERE productName IS NOT NULL)) AS product_names,
       list_sort(list(DISTINCT drugName) FILTER (WHERE drugName IS NOT NULL)) AS drug_names, count(*) AS rows
FROM shipments WHERE NDC IS NOT NULL GROUP BY NDC
HAVING count(DISTINCT productName) > 1 OR count(DISTINCT drugName) > 1
"""

DELIVERY_REPORT_SQL = """
SELECT status, coalesce(status BETWEEN 200 AND 299, false) AS success, count(*) AS outcomes, count(DISTINCT line_id) AS lines
FROM (SELECT DISTINCT * FROM send_outcomes) GROUP BY status
"""

RESEND_FAILED_DOCUMENTS_SQL = """
WITH per_line AS (
  SELECT line_id,
         bool_or(coalesce(status BETWEEN 200 AND 299, false)) AS acked,
         count(DISTINCT attempt) AS attempts,
         arg_max_null(status, (sent_at, attempt)) AS last_status
  FROM send_outcomes GROUP BY line_id
)
SELECT l.line_id, coalesce(p.attempts, 0) AS attempts, p.last_status, l.value
FROM shipment_lines l LEFT JOIN per_line p USING (line_id)
WHERE NOT coalesce(p.acked, false)
"""
