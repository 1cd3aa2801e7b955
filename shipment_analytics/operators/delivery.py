"""Delivery of documents to the row index: outcome reports.

Each send request logs one outcome row (status NULL when no response came).
A logged outcome may be duplicated, so reports count rows that are equal in
every column once. A request succeeded only with a 2xx status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_success(status: Column) -> Column:
    """2xx only; any other status, or no response, is a failure."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def delivery_report(outcomes: DataFrame) -> DataFrame:
    """Per response status: requests, distinct lines and whether it succeeded."""
    return (
        outcomes.distinct()
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("outcomes"), F.countDistinct("line_id").alias("lines"))
        .select("status", is_success(F.col("status")).alias("success"), "outcomes", "lines")
    )


def unacknowledged_lines(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Lines with no 2xx outcome, with their attempts and last status.

    Outcomes are reduced to one row per line first (partial aggregation
    keeps this cheap even for a line retried many times), then joined to
    the lines; lines never sent have 0 attempts.
    """
    per_line = outcomes.groupBy("line_id").agg(
        F.max(is_success(F.col("status")).cast("int")).alias("_acked"),
        F.countDistinct("attempt").alias("attempts"),
        F.max_by("status", F.struct("sent_at", "attempt")).alias("last_status"),
    )
    return (
        lines.select("line_id", "value")
        .join(per_line, "line_id", "left")
        .where(F.coalesce(F.col("_acked"), F.lit(0)) == 0)
        .select(
            "line_id",
            F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
            F.col("last_status").cast("int").alias("last_status"),
            "value",
        )
    )


def status_windows(outcomes: DataFrame, minutes: int = 10) -> DataFrame:
    """Outcomes per status in fixed windows of send time (UTC boundaries)."""
    return (
        outcomes.dropDuplicates()
        .groupBy(F.window("sent_at", f"{minutes} minutes").alias("_w"), "status")
        .agg(F.count(F.lit(1)).alias("outcomes"))
        .select(F.col("_w.start").alias("window_start"), "status", "outcomes")
    )
