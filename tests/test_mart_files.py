"""Mart-file jobs against DuckDB, and merge laws on built runs."""

import datetime as dt
import json

import pytest

from shipment_analytics.operators import mart_files


SCHEMA = "run_id long, mart string, written_at timestamp, value string"


def _line(run, day, count, drug="X", date="01022007"):
    """A mart line made up for the test."""
    obj = {"drugName": drug, "transactionDate": date, "count": count}
    return (run, "day", dt.datetime(2020, 5, day), json.dumps(obj))


def test_reasons_in_order(spark):
    # Mart lines made up for the test, most of them deliberately broken.
    rows = spark.createDataFrame(
        [
            (1, "day", dt.datetime(2020, 5, 1), '{"drugName":"X","count":3'),
            (1, "day", dt.datetime(2020, 5, 1), "[1, 2]"),
            (1, "day", dt.datetime(2020, 5, 1), '{"transactionDate":"02302007","count":-1}'),
            (1, "day", dt.datetime(2020, 5, 1), '{"transactionDate":"02282007","count":2.5}'),
            (1, "day", dt.datetime(2020, 5, 1), '{"transactionDate":"02282007","count":"2"}'),
            (1, "day", dt.datetime(2020, 5, 1), '{"transactionDate":"02282007","count":0}'),
        ],
        SCHEMA,
    )
    got = [r.reason for r in mart_files.mart_line_rejects(rows).collect()]
    assert got == ["malformed", "malformed", "bad_date", "bad_count", "bad_count"]


GOOD = '{"transactionDate":"02282007","count":1}'


@pytest.mark.parametrize(
    "value, reason",
    [
        # Mart lines made up for the test.
        (GOOD, None),
        (f" {GOOD}\n", None),
        (GOOD + "junk", "malformed"),
        (GOOD + GOOD, "malformed"),
        (GOOD + "," + GOOD, "malformed"),
        (GOOD + "] junk", "malformed"),
        (GOOD + "} junk", "malformed"),
        (GOOD.replace('"', "'"), "malformed"),
        ("", "malformed"),
        (None, "malformed"),
        ("null", "malformed"),
        ('{"transactionDate":12282007,"count":1}', "bad_date"),
        ('{"transactionDate":null,"count":1}', "bad_date"),
    ],
)
def test_only_whole_json_objects_pass(spark, value, reason):
    rows = spark.createDataFrame([(1, "day", dt.datetime(2020, 5, 1), value)], SCHEMA)
    assert [r.reason for r in mart_files.mart_line_rejects(rows).collect()] == [reason][: reason is not None]


def test_a_document_fills_one_line(spark):
    rows = spark.createDataFrame([(1, "day", dt.datetime(2020, 5, 1), GOOD.replace(",", ",\n"))], SCHEMA)
    document = mart_files.bulk_documents(rows).first().document
    assert "\n" not in document and json.loads(document) == json.loads(GOOD)


def test_index_definitions_declare_types():
    mapping = json.loads(mart_files.mart_index_definition("city"))["mappings"]["properties"]
    assert mapping["buyerCity"] == {"type": "keyword"}
    assert mapping["transactionDate"] == {"type": "date", "format": "MMddyyyy"}
    assert mapping["count"] == {"type": "long"}


def test_merge_treats_missing_keys_as_equal(spark):
    # Made-up city-mart lines without a drug (count 0) and without a city.
    lines = [
        (1, "city", dt.datetime(2020, 5, 1), '{"buyerCity":"A","transactionDate":"01022007","count":0}'),
        (2, "city", dt.datetime(2020, 5, 2), '{"buyerCity":"A","transactionDate":"01022007","count":0}'),
        (1, "city", dt.datetime(2020, 5, 1), '{"drugName":"X","transactionDate":"01022007","count":3}'),
        (2, "city", dt.datetime(2020, 5, 2), '{"drugName":"X","transactionDate":"01022007","count":4}'),
    ]
    merged = mart_files.merge_mart_runs(spark.createDataFrame(lines, SCHEMA))
    got = sorted((r.drugName or "", r.buyerCity or "", r.run_id, r["count"]) for r in merged.collect())
    assert got == [("", "A", 2, 0), ("X", "", 2, 4)]
