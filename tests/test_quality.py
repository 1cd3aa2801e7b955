"""Quality and delivery jobs against DuckDB, plus hand-built edge rows."""

import datetime as dt

import pytest

from shipment_analytics.operators import delivery
from shipment_analytics.plans import quality as plans
from tests.oracle import assert_same, duck

NAMES = [
    "line_rejects",
    "chunk_audit",
    "late_rows_by_chunk",
    "replayed_chunks",
    "dedup_shipments",
    "city_variants",
    "ndc_product_conflicts",
    "delivery_report",
    "resend_failed_documents",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = getattr(plans, name), getattr(plans, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), duck(data_dir), sql)


LINES = "line_id long, chunk string, line_no int, landed_at timestamp, value string"


def _t(hour):
    return dt.datetime(2020, 3, 1, hour)


def test_last_status_can_be_no_response(spark):
    # Lines and send outcomes made up for the test.
    lines = spark.createDataFrame([(1, "c", 0, _t(1), "v1"), (2, "c", 1, _t(1), "v2"), (3, "c", 2, _t(1), "v3")], LINES)
    outcomes = spark.createDataFrame(
        [
            (10, 1, 1, _t(2), 503, "busy", 3), (11, 1, 2, _t(3), None, "reset", None),
            (12, 2, 1, _t(2), 429, "slow", 1), (13, 2, 2, _t(4), 201, None, 2),
        ],
        "outcome_id long, line_id long, attempt int, sent_at timestamp, status int, error string, took_ms int",
    )
    got = {r.line_id: (r.attempts, r.last_status) for r in delivery.unacknowledged_lines(lines, outcomes).collect()}
    assert got == {1: (2, None), 3: (0, None)}


def test_late_rows_scan_the_lines_once(spark, odd):
    from tests.oracle import explain

    df = plans.late_rows_by_chunk(spark, odd)
    df.collect()
    # The per-chunk, per-date counts are checkpointed once; the result plan
    # reads them back instead of scanning the landed lines again.
    assert "shipment_lines.parquet" not in explain(df)
