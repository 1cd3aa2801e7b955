"""Saved row searches answered over a per-day count table.

A saved search filters shipments by drug, buyer city (either may be absent,
meaning any) and an inclusive instant range, then counts or buckets the
matches. Instead of testing every shipment against every search, shipments
are first counted per (drug, city, date): partial aggregation shrinks that
table to at most one row per distinct key before the shuffle. The searches,
a small configuration table whose size is checked, are then joined to those
counts by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import (
    bucket_key,
    bucket_label,
    bucket_start,
    local_date,
    local_date_of_instant,
    strict_date,
    utc_midnight,
)


def daily_counts(rows: DataFrame) -> DataFrame:
    """Rows per (drugName, buyerCity, valid date); invalid dates are dropped."""
    return (
        rows.select("drugName", "buyerCity", strict_date(F.col("transactionDate")).alias("_date"))
        .where(F.col("_date").isNotNull())
        .groupBy("drugName", "buyerCity", "_date")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def row_searches(searches: DataFrame) -> DataFrame:
    return searches.where(F.col("target") == "rows")


def match(counts: DataFrame, searches: DataFrame) -> DataFrame:
    """Pair each search with the day counts it matches.

    A search may leave its drug, its city or both open. Each count is offered
    under all four combinations, so that the join is one of equal keys.
    """
    drug, city, none = F.col("drugName"), F.col("buyerCity"), F.lit(None).cast("string")
    keys = [F.array(d, c) for d in (drug, none) for c in (city, none)]
    offered = counts.withColumn("_key", F.explode(F.array_distinct(F.array(*keys))))
    condition = (F.col("c._key") == F.array("s.drug", "s.city")) & utc_midnight(F.col("c._date")).between(
        F.col("s.range_from"), F.col("s.range_to")
    )
    return offered.alias("c").join(searches.alias("s"), condition, "inner")


def search_hits(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Matching rows per row search; 0 for a search without matches."""
    wanted = row_searches(searches)
    hits = match(daily_counts(rows), wanted).groupBy(F.col("s.search_id").alias("search_id")).agg(
        F.sum("c._n").cast("bigint").alias("hits")
    )
    return (
        wanted.select("search_id")
        .join(hits, "search_id", "left")
        .select("search_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
    )


def search_histograms(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Every row search's date histogram, in its own zone and bucket size.

    A search with ``min_doc_count`` 0 lists every bucket from the one holding
    ``range_from`` to the one holding ``range_to``, empty ones with 0.
    """
    wanted = row_searches(searches).select("search_id", "drug", "city", "range_from", "range_to", "bucket", "time_zone", "min_doc_count")
    matched = match(daily_counts(rows), wanted)
    zone, unit = F.col("s.time_zone"), F.col("s.bucket")
    start = bucket_start(local_date(F.col("c._date"), zone), unit)
    counted = (
        matched.select(
            F.col("s.search_id").alias("search_id"),
            bucket_key(start, zone).alias("key"),
            bucket_label(start).alias("key_as_string"),
            F.col("c._n").alias("_n"),
        )
        .groupBy("search_id", "key", "key_as_string")
        .agg(F.sum("_n").cast("bigint").alias("doc_count"))
    )
    # Empty buckets for searches that keep them: the calendar between the
    # buckets holding the two range ends, generated per search.
    first = bucket_start(local_date_of_instant(F.col("range_from"), F.col("time_zone")), F.col("bucket"))
    last = bucket_start(local_date_of_instant(F.col("range_to"), F.col("time_zone")), F.col("bucket"))
    steps = F.when(
        F.col("bucket") == "month", F.sequence(first, last, F.expr("interval 1 month"))
    ).otherwise(F.sequence(first, last, F.expr("interval 1 day")))
    calendar = (
        wanted.where((F.col("min_doc_count") <= 0) & (first <= last))
        .select("search_id", "time_zone", F.explode(steps).alias("_start"))
        .select(
            "search_id",
            bucket_key(F.col("_start"), F.col("time_zone")).alias("key"),
            bucket_label(F.col("_start")).alias("key_as_string"),
        )
    )
    # One pass: the calendar's zero rows and the counts are summed together,
    # then each search keeps the buckets its min_doc_count allows.
    limits = wanted.select("search_id", "min_doc_count")
    return (
        counted.unionByName(calendar.withColumn("doc_count", F.lit(0).cast("bigint")))
        .groupBy("search_id", "key", "key_as_string")
        .agg(F.sum("doc_count").cast("bigint").alias("doc_count"))
        .join(limits, "search_id")
        .where(F.col("doc_count") >= F.col("min_doc_count"))
        .select("search_id", "key_as_string", "key", "doc_count")
        .orderBy("search_id", "key")
    )
