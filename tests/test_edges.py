"""Edges of words, numbers and time zones."""

import subprocess
import sys

from pyspark.sql import functions as F

from shipment_analytics.functions.parsing import lenient_int, lenient_long
from shipment_analytics.functions.text import contains_phrase
from shipment_analytics.session import session_conf
from shipment_analytics.sinks.warehouse import utc_parts


def test_hours_that_autumn_repeats_stay_apart(spark):
    # 05:30Z and 06:30Z on 4 November 2007 are both 01:30 in New York.
    times = spark.range(2).select(F.timestamp_seconds(F.lit(1194154200) + F.col("id") * 3600).alias("t"))
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert sorted(tuple(r) for r in times.select(*utc_parts(F.col("t"))).collect()) == [("2007", "11", "04", "05"), ("2007", "11", "04", "06")]


def test_integers_hold_only_a_sign_and_digits(spark):
    texts = ["12", "+5", "-7", "007", "12\x7f", "\x0112", "1.0", "", "2147483648", "\u0661"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(lenient_int(F.col("t")), lenient_long(F.col("t"))).collect()
    assert [r[0] for r in got] == [12, 5, -7, 7, None, None, None, None, None, None]
    assert [r[1] for r in got] == [12, 5, -7, 7, None, None, None, None, 2147483648, None]


def test_words_are_split_before_lower_casing(spark):
    df = spark.createDataFrame([("\u0130STANBUL PHARMACY",), ("\u0130FAMILY PHARMACY",)], "t string")
    assert [r[0] for r in df.select(contains_phrase(F.col("t"), "\u0130STANBUL PHARMACY")).collect()] == [True, False]
    assert [r[0] for r in df.select(contains_phrase(F.col("t"), "family pharmacy")).collect()] == [False, False]


def test_work_folder_on_a_plain_session():
    code = "from shipment_analytics.session import build_session, work_folder; print(work_folder(build_session('local[1]'), 'x'))"
    assert subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120).returncode == 0
