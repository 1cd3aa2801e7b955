"""Redelivered files: changes between deliveries, and a day mart that survives any order, replay and restart."""

import os
import random

import pytest
from pyspark.sql import functions as F

from shipment_analytics.operators.redelivery import delivery_changes
from shipment_analytics.plans import redelivery as plans
from shipment_analytics.streaming import redelivery
from tests.oracle import assert_same, duck
from tests.test_loads import _fields, _line


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(plans.redelivery_changes(spark, data_dir), duck(data_dir), plans.REDELIVERY_CHANGES_SQL)


def test_changes_count_repeated_lines(spark):
    # Made-up lines with dosage units in place 32.
    a, b, c = (_line(_fields(p0=name, p32=units)) for name, units in (("A", "1.5"), ("B", "2"), ("C", "null")))
    texts = {("f", 1): [a, a, b], ("f", 4): [b, a, c, c], ("f", 5): [c, c, a, b], ("g", 2): [a]}
    lines = spark.createDataFrame([(f, d, v) for (f, d), values in texts.items() for v in values], "file string, delivery int, value string")
    got = sorted(tuple(r) for r in delivery_changes(lines).collect())
    assert got == [("f", 4, 3, 4, 2, 1, 5.0, 3.5), ("f", 5, 4, 4, 0, 0, 3.5, 3.5)]


def _land(spark, lines, deliveries, landing, start):
    for number, (file, delivery) in enumerate(deliveries, start):
        path = os.path.join(landing, f"{number:03d}")
        lines.where((F.col("file") == file) & (F.col("delivery") == delivery)).coalesce(1).write.parquet(path)


def _check(spark, root, data_dir):
    assert_same(redelivery.current_day_mart(spark, root), duck(data_dir), plans.LOAD_REDELIVERED_FILES_SQL)
