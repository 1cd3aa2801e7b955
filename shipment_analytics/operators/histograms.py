"""Date histograms, re-aggregations of marts and top-k terms.

Counting is done per date first, which partial aggregation shrinks before
any shuffle; time-zone bucketing then runs on one row per date instead of
one per shipment, and the per-bucket sum is tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import bucket_key, bucket_label, bucket_start, local_date, strict_date

HISTOGRAM_SCHEMA = "key_as_string string, key bigint, doc_count bigint"


def bucketize(per_date: DataFrame, date_col: str, unit: str, time_zone: str) -> DataFrame:
    """Add ``key`` and ``key_as_string`` of the calendar bucket holding each date."""
    zone = F.lit(time_zone)
    start = bucket_start(local_date(F.col(date_col), zone), unit)
    return per_date.withColumn("_start", start).withColumn("key", bucket_key(F.col("_start"), zone)).withColumn(
        "key_as_string", bucket_label(F.col("_start"))
    )


def date_histogram(
    rows: DataFrame,
    date_text: str = "transactionDate",
    unit: str = "month",
    time_zone: str = "UTC",
    min_doc_count: int = 1,
    by: tuple[str, ...] = (),
    weight: str | None = None,
    value_name: str = "doc_count",
    ordered: bool = True,
) -> DataFrame:
    """Rows (or summed ``weight``) per calendar bucket, oldest first.

    Rows whose date text is not a valid ``MMddyyyy`` date are left out.
    Buckets with fewer than ``min_doc_count`` rows are omitted; empty
    buckets never appear here (see the saved-search runner for that).
    ``ordered=False`` skips the final sort when the result feeds a union.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    per_date = (
        rows.select(*by, strict_date(F.col(date_text)).alias("_date"), *( [F.col(weight)] if weight else []))
        .where(F.col("_date").isNotNull())
        .groupBy(*by, "_date")
        .agg(measure.cast("bigint").alias("_n"))
    )
    buckets = (
        bucketize(per_date, "_date", unit, time_zone)
        .groupBy(*by, "key_as_string", "key")
        .agg(F.sum("_n").cast("bigint").alias(value_name))
        .where(F.col(value_name) >= F.lit(min_doc_count))
    )
    out = buckets.select(*by, "key_as_string", "key", value_name)
    return out.orderBy(*by, "key") if ordered else out


def hit_count(rows: DataFrame) -> DataFrame:
    """Exact number of rows, as a one-row table."""
    return rows.agg(F.count(F.lit(1)).alias("hits"))


def terms_sum(mart: DataFrame, field: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``sum(count)`` per value of ``field``; rows with a NULL field are left out."""
    return (
        mart.where(F.col(field).isNotNull())
        .groupBy(*by, field)
        .agg(F.sum("count").cast("bigint").alias("value"))
    )


def top_terms(buckets: DataFrame, key: str, value: str, size: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The ``size`` largest buckets per group; ties go to the smaller key.

    A ranked window with a limit is planned as a group limit below the
    shuffle, so each task keeps only its local top ``size`` rows per group.
    """
    order = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(key).asc())
    return buckets.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
