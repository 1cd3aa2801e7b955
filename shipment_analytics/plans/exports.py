"""Serving table, document exports, index delivery, SQL access and rechunking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.documents import encode_json
from ..operators import serving
from ..schema import DOCUMENT_COLUMNS
from ..session import work_folder
from ..sinks import search_index
from ..sources.tables import shipment_lines, shipments


def reset_row_index_into(rows: DataFrame, folder: str) -> DataFrame:
    """Drop and recreate the serving table at ``folder/rows``; rejects go to
    ``folder/rejected``. Returns the serving table as read back."""
    spark = rows.sparkSession
    table, rejected = serving.conform_documents(rows)
    table.write.mode("overwrite").parquet(f"{folder}/rows")
    rejected.write.mode("overwrite").parquet(f"{folder}/rejected")
    return spark.read.schema(table.schema).parquet(f"{folder}/rows")


def reset_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-level serving table with index types, rejects set aside."""
    return reset_row_index_into(shipments(spark, data_dir), work_folder(spark, "row-index"))


def reset_row_index_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows that the serving reset sets aside, unchanged, to be mended and loaded again."""
    folder, rows = work_folder(spark, "row-index"), shipments(spark, data_dir)
    reset_row_index_into(rows, folder)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rejected")


def export_documents_into(rows: DataFrame, folder: str) -> DataFrame:
    """Rows as gzip JSON-lines documents (45 record columns, nulls explicit),
    replacing an earlier export; returns the documents read back."""
    spark = rows.sparkSession
    rows.select(encode_json(DOCUMENT_COLUMNS).alias("value")).write.mode("overwrite").option(
        "compression", "gzip"
    ).text(folder)
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("document"))


def export_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows exported as JSON-lines documents for offline bulk loading."""
    return export_documents_into(shipments(spark, data_dir), work_folder(spark, "documents"))


def index_documents(rows: DataFrame) -> DataFrame:
    """Every serving row as ``(doc_id, document)``.

    A document's id hashes its content together with the row's position
    in its input partition: repeated identical rows stay separate
    documents, and a retried task, reading the same split, gives the same
    ids again instead of new ones.
    """
    table, _ = serving.conform_documents(rows)
    return table.select(encode_json(DOCUMENT_COLUMNS).alias("document")).select(
        F.sha2(F.concat_ws("#", F.col("document"), F.monotonically_increasing_id().cast("string")), 256).alias("doc_id"), "document"
    )


def publish_rows(rows: DataFrame, transport, outcomes_path: str, batch_size: int = 500) -> DataFrame:
    """Send every serving row as a document and record each outcome once."""
    return search_index.record_outcomes(search_index.send_documents(index_documents(rows), transport, batch_size), outcomes_path)


def publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every serving row written as bulk request files for the row index.

    Returns each request file with its number of documents. Any storage
    that Spark writes to will do. To send the documents and record what the
    index answers, call ``publish_rows`` with a transport.
    """
    return search_index.write_bulk_requests(index_documents(shipments(spark, data_dir)), work_folder(spark, "bulk-requests"))


def register_warehouse(rows: DataFrame, name: str = "shipments") -> str:
    """Expose a warehouse (any DataFrame over it) as a named view for SQL."""
    rows.createOrReplaceTempView(name)
    return name


WAREHOUSE_EXAMPLE_SQL = """
SELECT drugName, transactionYear, count(drugName) AS transactions, sum(dosageUnit) AS dosage_units
FROM shipments
GROUP BY drugName, transactionYear
"""


def warehouse_sql(spark: SparkSession, data_dir: str, sql: str = WAREHOUSE_EXAMPLE_SQL) -> DataFrame:
    """Run analyst SQL over the warehouse registered as ``shipments``."""
    register_warehouse(shipments(spark, data_dir))
    return spark.sql(sql)


def rechunk_into(values: DataFrame, folder: str, lines_per_file: int = 5_000_000) -> DataFrame:
    """Write lines as gzip text files of at most ``lines_per_file`` lines.

    Every task cuts its own files at the limit, so files never exceed it;
    the folder must be apart from the source dump so that a later load of
    the source never reads the chunks too. Returns one row per file with
    its line count, read back from the files.
    """
    spark = values.sparkSession
    values.select("value").write.mode("overwrite").option("compression", "gzip").option(
        "maxRecordsPerFile", lines_per_file
    ).option("lineSep", "\n").text(folder)
    back = spark.read.option("lineSep", "\n").text(folder)
    return back.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count(F.lit(1)).alias("lines"))


def rechunk_dump(spark: SparkSession, data_dir: str, lines_per_file: int = 5_000_000) -> DataFrame:
    """The whole raw dump split into gzip files of at most 5,000,000 lines."""
    return rechunk_into(shipment_lines(spark, data_dir), work_folder(spark, "rechunked"), lines_per_file)


# Reference SQL (DuckDB).
def _reset_row_index_sql() -> str:
    from ..schema import DOUBLE_COLUMNS, INT_COLUMNS

    cols = []
    for c in DOCUMENT_COLUMNS:
        if c == "transactionDate":
            cols.append(
                "CASE WHEN regexp_full_match(transactionDate, '[0-9]{8}') "
                "THEN CAST(try_strptime(transactionDate, '%m%d%Y') AS DATE) END AS transactionDate"
            )
        elif c in INT_COLUMNS:
            cols.append(f"CAST({c} AS BIGINT) AS {c}")
        elif c in DOUBLE_COLUMNS:
            cols.append(f"CAST({c} AS FLOAT) AS {c}")
        else:
            cols.append(c)
    return (
        f"SELECT {', '.join(cols)} FROM shipments WHERE transactionDate IS NULL OR "
        "(regexp_full_match(transactionDate, '[0-9]{8}') AND try_strptime(transactionDate, '%m%d%Y') IS NOT NULL)"
    )


RESET_ROW_INDEX_SQL = _reset_row_index_sql()
RESET_ROW_INDEX_REJECTS_SQL = """
SELECT * FROM shipments
WHERE transactionDate IS NOT NULL AND (NOT regexp_full_match(transactionDate, '[0-9]{8}') OR try_strptime(transactionDate, '%m%d%Y') IS NULL)
"""
COMPACT_WAREHOUSE_SQL = "SELECT * FROM shipments"
