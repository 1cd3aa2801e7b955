"""Files that are delivered again with corrections.

Each delivery holds a whole file, and the one with the largest number counts.
Deliveries are compared as multisets of line texts, and a stored day mart takes
back what an older delivery had added when a newer one arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .marts import DAY_KEYS
from .parse import parse_shipments

#: Sums in this type are exact, so what is taken back later leaves no remainder.
EXACT = "decimal(38,10)"
DELIVERY = ["file", "delivery"]


def _units(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("double")


def delivery_changes(lines: DataFrame) -> DataFrame:
    """What every delivery changed against the one before it of the same file.

    ``lines(file, delivery, value)``. A line text counts once more for each
    time it was added and once less for each time it was removed; its place in
    the file does not matter. The first delivery of a file gives no row.
    """
    parsed = parse_shipments(lines, keep=(*DELIVERY, "value")).select(*DELIVERY, F.sha2("value", 256).alias("text"), "dosageUnit")
    counted = parsed.groupBy(*DELIVERY, "text").agg(F.count("*").alias("lines"), F.sum(F.col("dosageUnit").cast(EXACT)).alias("units"))
    # One row for each delivery.
    in_order = Window.partitionBy("file").orderBy("delivery")
    follows = lines.select(*DELIVERY).distinct().select(*DELIVERY, F.lead("delivery").over(in_order).alias("next"), F.lag("delivery").over(in_order).alias("previous"))
    zero = F.lit(0)
    sides = F.array(
        F.struct(F.when(F.col("previous").isNotNull(), F.col("delivery")).alias("delivery"), zero.alias("before"), F.col("lines").alias("after"), zero.cast(EXACT).alias("units_before"), F.col("units").alias("units_after")),
        F.struct(F.col("next").alias("delivery"), F.col("lines").alias("before"), zero.alias("after"), F.col("units").alias("units_before"), zero.cast(EXACT).alias("units_after")),
    )
    compared = counted.join(follows, DELIVERY).select("file", "text", F.explode(sides).alias("side")).select("file", "text", "side.*").filter("delivery is not null")
    sums = [F.sum(c).alias(c) for c in ("before", "after", "units_before", "units_after")]
    by_text = compared.groupBy(*DELIVERY, "text").agg(*sums)
    more = F.col("after") - F.col("before")
    return by_text.groupBy(*DELIVERY).agg(
        F.sum("before").alias("lines_before"),
        F.sum("after").alias("lines_after"),
        F.sum(F.greatest(more, zero)).alias("added"),
        F.sum(F.greatest(-more, zero)).alias("removed"),
        _units(F.sum("units_before")).alias("units_before"),
        _units(F.sum("units_after")).alias("units_after"),
    )


def delivery_day_counts(parsed: DataFrame) -> DataFrame:
    """Lines, transactions and dosage units of each delivery by day-mart key."""
    return parsed.groupBy(*DELIVERY, *DAY_KEYS).agg(
        F.count("*").alias("lines"), F.count("drugName").alias("count"), F.coalesce(F.sum(F.col("dosageUnit").cast(EXACT)), F.lit(0)).cast(EXACT).alias("units")
    )


def newest(deliveries: DataFrame) -> DataFrame:
    """The delivery that counts of each file."""
    return deliveries.groupBy("file").agg(F.max("delivery").alias("delivery"))


def day_mart(counts: DataFrame) -> DataFrame:
    """Add up signed counts by key. Keys left without lines disappear."""
    sums = [F.sum(c).cast(t).alias(c) for c, t in (("lines", "bigint"), ("count", "bigint"), ("units", EXACT))]
    return counts.groupBy(*DAY_KEYS).agg(*sums).filter("lines > 0")
