"""Serving table, document export, delivery, SQL access, rechunking, compaction."""

import gzip
import json
import os

from pyspark.sql import functions as F

from shipment_analytics.operators import serving
from shipment_analytics.plans import exports
from shipment_analytics.schema import DOCUMENT_COLUMNS, TRANSACTION_DAY_KEYS, WAREHOUSE_SCHEMA
from shipment_analytics.sinks import versions
from tests.folder_transport import FolderTransport
from tests.oracle import assert_same, duck, spark_rows


def test_row_index_matches_reference_sql(spark, odd):
    assert_same(exports.reset_row_index(spark, odd), duck(odd), exports.RESET_ROW_INDEX_SQL)


def test_row_index_types_and_rejects(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/shipments.parquet")
    table = exports.reset_row_index_into(rows, scratch)
    types = dict(table.dtypes)
    assert types["transactionDate"] == "date" and types["buyerZip"] == "bigint" and types["dosageUnit"] == "float"
    assert "transactionHour" not in types and len(table.columns) == 45
    rejected = spark.read.parquet(f"{scratch}/rejected").count()
    assert table.count() + rejected == rows.count()


def test_exported_documents_parse_to_rows(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/shipments.parquet")
    docs = exports.export_documents_into(rows, scratch)
    assert all(f.endswith(".gz") for f in os.listdir(scratch) if f.startswith("part-"))
    got = sorted((json.dumps(json.loads(r.document)) for r in docs.collect()))
    want = sorted(json.dumps({c: r[c] for c in DOCUMENT_COLUMNS}) for r in rows.collect())
    assert got == want


def test_published_outcomes_written_once(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/shipments.parquet")
    transport = FolderTransport(os.path.join(scratch, "index"), "shipments")
    outcomes = exports.publish_rows(rows, transport, os.path.join(scratch, "outcomes"), batch_size=100)
    served, _ = serving.conform_documents(rows)
    assert outcomes.count() == served.count() == outcomes.count()
    sent = 0
    for name in os.listdir(os.path.join(scratch, "index", "shipments")):
        with gzip.open(os.path.join(scratch, "index", "shipments", name), "rt") as f:
            sent += sum(1 for _ in f) // 2
    assert sent == served.count()
    assert outcomes.select("doc_id").distinct().count() == served.count()


def test_folder_transport_rejects_non_objects(scratch):
    # A made-up document that is not a JSON object.
    got = FolderTransport(scratch, "i").send(["a", "b"], ['{"x": 1}', "[1]"])
    assert [s for s, _ in got] == [201, 400]


def test_warehouse_sql(spark, sf0001):
    total = exports.warehouse_sql(spark, sf0001).agg(F.sum("transactions")).first()[0]
    assert total == spark.read.parquet(f"{sf0001}/shipments.parquet").where("drugName is not null").count()


def test_rechunk_laws(spark, sf0001, scratch):
    values = spark.read.parquet(f"{sf0001}/shipment_lines.parquet")
    files = exports.rechunk_into(values, scratch, lines_per_file=70).collect()
    n = values.count()
    assert all(1 <= f.lines <= 70 for f in files)
    assert sum(f.lines for f in files) == n and len(files) >= -(-n // 70)
    back = spark.read.option("lineSep", "\n").text(scratch)
    assert sorted(spark_rows(back)) == sorted(spark_rows(values.select("value")))


def test_compaction_keeps_rows_and_bounds_files(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/shipments.parquet")
    made_up = rows.limit(3).withColumn("transactionYear", F.lit("~")).withColumn("drugName", F.lit("~~x"))
    before = rows.unionByName(made_up).select(*WAREHOUSE_SCHEMA.fieldNames())
    assert before.where("transactionYear = ''").count() > 0
    root = os.path.join(scratch, "table")
    path = versions.compact(before, root, TRANSACTION_DAY_KEYS, rows_per_file=40, max_files_per_partition=2)
    after = versions.read_latest(spark, root, WAREHOUSE_SCHEMA, TRANSACTION_DAY_KEYS)
    assert sorted(spark_rows(after), key=repr) == sorted(spark_rows(before), key=repr)
    local = path[len("file:"):] if path.startswith("file:") else path
    for folder, _, files in os.walk(local):
        assert len([f for f in files if f.endswith(".orc")]) <= 2
    assert versions.committed_versions(spark, root) == [os.path.basename(path)]


def test_bulk_requests_hold_every_document(spark, odd):
    requests = exports.publish_documents(spark, odd)
    served, _ = serving.conform_documents(spark.read.parquet(f"{odd}/shipments.parquet"))
    assert requests.agg(F.sum("documents")).first()[0] == served.count()
