"""Mart jobs: count marts written as JSON lines (or CSV) and read back.

Each job writes to a fresh folder under the shared checkpoint root and
returns what it wrote, read back with the mart's declared schema, so the
result is exactly what a consumer of the files sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts
from ..session import work_folder
from ..sinks.files import read_csv, read_json_lines, write_csv, write_json_lines
from ..sources.tables import shipments

_STRING = "string"


def mart_schema(keys: list[str]) -> str:
    return ", ".join([f"{k} {_STRING}" for k in keys] + ["count bigint"])


def write_mart(spark: SparkSession, mart: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Write one mart as JSON lines (replacing earlier output) and read it back."""
    write_json_lines(mart, path, mode="overwrite")
    return read_json_lines(spark, path, mart_schema(keys)).select(*keys, "count")


def _mart_job(spark: SparkSession, data_dir: str, name: str, keys: list[str]) -> DataFrame:
    mart = marts.count_mart(shipments(spark, data_dir), keys)
    return write_mart(spark, mart, keys, work_folder(spark, name))


def mart_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per drug and day, written as JSON lines."""
    return _mart_job(spark, data_dir, "mart-day", marts.DAY_KEYS)


def mart_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per drug, year and month, written as JSON lines."""
    return _mart_job(spark, data_dir, "mart-month", marts.MONTH_KEYS)


def mart_month_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month mart keyed by the full date too, written as JSON lines."""
    return _mart_job(spark, data_dir, "mart-month-by-date", marts.MONTH_BY_DATE_KEYS)


def mart_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per drug and buyer city, written as JSON lines."""
    return _mart_job(spark, data_dir, "mart-city", marts.CITY_KEYS)


def mart_city_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per drug, buyer city and date, written as JSON lines."""
    return _mart_job(spark, data_dir, "mart-city-by-date", marts.CITY_BY_DATE_KEYS)


def build_marts_into(rows: DataFrame, path: str, layout: dict[str, list[str]] = marts.WAREHOUSE_MARTS) -> DataFrame:
    """Build several marts in one scan and write each to ``path/mart=<name>``.

    The write replaces any earlier output of the job, so a rerun never
    doubles counts. Returns the marts read back from the files.
    """
    spark = rows.sparkSession
    union = marts.all_marts(rows, layout)
    write_json_lines(union, path, mode="overwrite", partition_by=["mart"])
    back = spark.read.schema(marts.MART_UNION_SCHEMA).json(path)
    return back.select(*marts.MART_UNION_COLUMNS)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month (full-date key) and city-by-date marts from one warehouse scan."""
    return build_marts_into(shipments(spark, data_dir), work_folder(spark, "marts"), marts.WAREHOUSE_MARTS)


def export_marts_csv_into(rows: DataFrame, path: str) -> DataFrame:
    """Day, month and city marts as CSV folders with a header line each.

    The three marts come from one grouping-sets aggregation, checkpointed
    once to the shared checkpoint folder, so the three writes do not scan
    the shipments again.
    """
    spark = rows.sparkSession
    union = marts.all_marts(rows, marts.ANALYST_MARTS).checkpoint(eager=True)
    parts = []
    for name, keys in marts.ANALYST_MARTS.items():
        folder = f"{path}/{name}"
        write_csv(union.where(F.col("mart") == name).select(*keys, "count"), folder)
        parts.append(marts.tag_mart(read_csv(spark, folder, mart_schema(keys)), name))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month and city marts exported as CSV for analysts."""
    return export_marts_csv_into(shipments(spark, data_dir), work_folder(spark, "marts-csv"))


# Reference SQL (DuckDB) for the marts: count(drugName) per exact key.
def _mart_sql(keys: list[str]) -> str:
    cols = ", ".join(keys)
    return f"SELECT {cols}, count(drugName) AS count FROM shipments GROUP BY {cols}"


MART_DAY_SQL = _mart_sql(marts.DAY_KEYS)
MART_MONTH_SQL = _mart_sql(marts.MONTH_KEYS)
MART_MONTH_BY_DATE_SQL = _mart_sql(marts.MONTH_BY_DATE_KEYS)
MART_CITY_SQL = _mart_sql(marts.CITY_KEYS)
MART_CITY_BY_DATE_SQL = _mart_sql(marts.CITY_BY_DATE_KEYS)


def _mart_union_sql(layout: dict[str, list[str]]) -> str:
    every = [c for c in marts.MART_UNION_COLUMNS if c not in ("mart", "count")]
    parts = []
    for name, keys in layout.items():
        cols = ", ".join(c if c in keys else f"CAST(NULL AS VARCHAR) AS {c}" for c in every)
        parts.append(f"SELECT '{name}' AS mart, {cols}, count(drugName) AS count FROM shipments GROUP BY {', '.join(keys)}")
    return "\nUNION ALL\n".join(parts)


BUILD_MARTS_SQL = _mart_union_sql(marts.WAREHOUSE_MARTS)
EXPORT_MARTS_CSV_SQL = _mart_union_sql(marts.ANALYST_MARTS)


def conform_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day, month and city marts typed for serving, in one table.

    Keys stay strings, the count is a long, and the day and month marts get
    a real date (the first of the month for the month mart).
    """
    from ..operators.serving import conform_mart

    rows = shipments(spark, data_dir)
    day = conform_mart(marts.mart_day(rows))
    month = conform_mart(marts.mart_month(rows))
    city = conform_mart(marts.mart_city(rows))
    columns = ["drugName", "transactionYear", "transactionMonth", "transactionDay", "buyerCity"]

    def shaped(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("mart"),
            *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns],
            F.col("transactionDate") if "transactionDate" in df.columns else F.lit(None).cast("date").alias("transactionDate"),
            "count",
        )

    return shaped(day, "day").unionByName(shaped(month, "month")).unionByName(shaped(city, "city"))


CONFORM_MARTS_SQL = """
WITH valid AS (
  SELECT *, CASE WHEN regexp_full_match(transactionDate, '[0-9]{8}') THEN CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) END AS d
  FROM shipments
)
SELECT 'day' AS mart, drugName, transactionYear, transactionMonth, transactionDay, CAST(NULL AS VARCHAR) AS buyerCity,
       d AS transactionDate, count(drugName) AS count
FROM valid GROUP BY drugName, transactionYear, transactionMonth, transactionDay, transactionDate, d
UNION ALL
SELECT 'month', drugName, transactionYear, transactionMonth, NULL, NULL,
       CASE WHEN regexp_full_match(transactionMonth || '01' || transactionYear, '[0-9]{8}')
            THEN CAST(try_strptime(transactionMonth || '01' || transactionYear, '%m%d%Y') AS DATE) END,
       count(drugName)
FROM shipments GROUP BY drugName, transactionYear, transactionMonth
UNION ALL
SELECT 'city', drugName, NULL, NULL, NULL, buyerCity, NULL, count(drugName) FROM shipments GROUP BY drugName, buyerCity
"""
