"""The current marts together: joined with each other, and checked against the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .mart_files import MERGE_KEY, conform_mart_lines
from .volumes import with_valid_date


def current_rows(lines: DataFrame) -> DataFrame:
    """``mart, drugName, buyerCity, transactionDate, count``: the last written row of each key."""
    last = F.max(F.struct("written_at", "run_id", "count")).alias("last")
    return conform_mart_lines(lines, keep=("written_at",)).groupBy(*MERGE_KEY).agg(last).select(*MERGE_KEY, F.col("last.count").alias("count"))


def join_marts(current: DataFrame) -> DataFrame:
    """Each city row beside its drug's totals for the day and for the month.

    ``current`` comes from ``current_rows``. The totals are added up before
    the join, so every city row meets one row at most, and rows without a drug
    meet each other.
    """
    month = F.trunc("transactionDate", "month")

    def totals(mart: str, date, name: str) -> DataFrame:
        rows = current.filter(F.col("mart") == mart).groupBy(F.col("drugName").alias(f"{name}_drug"), date.alias(f"{name}_date"))
        return rows.agg(F.sum("count").alias(f"{name}_count"))

    joined = current.filter("mart = 'city'")
    for name, date in (("day", F.col("transactionDate")), ("month", month)):
        joined = joined.join(totals(name, date, name), F.col("drugName").eqNullSafe(F.col(f"{name}_drug")) & (date == F.col(f"{name}_date")), "left")
    share = F.when(F.col("day_count") > 0, F.col("count") / F.col("day_count"))
    return joined.select("drugName", "buyerCity", "transactionDate", F.col("count").alias("city_count"), "day_count", "month_count", share.alias("day_share"))


def reconcile_marts(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Keys on which the stored marts and the warehouse ``rows`` disagree, with both counts.

    One scan counts the warehouse for the day and month marts and, by city, for
    the city mart. Stored and expected rows are then grouped instead of joined,
    which treats missing keys as equal.
    """
    kinds = F.array(*[F.struct(F.lit(m).alias("mart"), (F.col("buyerCity") if m == "city" else F.lit(None).cast("string")).alias("city")) for m in ("day", "month", "city")])
    by_city = with_valid_date(rows).groupBy("drugName", "buyerCity", F.col("_date").alias("transactionDate")).agg(F.count("drugName").alias("n"))
    expected = by_city.select("*", F.explode(kinds).alias("kind")).groupBy("kind.mart", "drugName", F.col("kind.city").alias("buyerCity"), "transactionDate").agg(F.sum("n").alias("expected_count"))
    both = current.withColumnRenamed("count", "stored_count").unionByName(expected, allowMissingColumns=True)
    compared = both.groupBy(*MERGE_KEY).agg(F.max("stored_count").alias("stored_count"), F.max("expected_count").alias("expected_count"))
    problem = (
        F.when(F.col("stored_count").isNull(), "missing").when(F.col("expected_count").isNull(), "left_over").when(F.col("stored_count") != F.col("expected_count"), "count")
    )
    return compared.select(*MERGE_KEY, problem.alias("problem"), "stored_count", "expected_count").filter("problem is not null")
