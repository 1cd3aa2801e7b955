"""Profiles of the warehouse: its columns and its possible partition layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import RECORD_COLUMNS, type_of
from ..sinks.warehouse import utc_parts

DAY = ["drugName", "transactionYear", "transactionMonth", "transactionDay"]
LAYOUTS = {"drug": ["drugName"], "drug_day": DAY, "ingestion_hour": ["hour", "drugName"], "ingestion_hour_day": ["hour", *DAY]}


def profile_columns(rows: DataFrame) -> DataFrame:
    """Missing, blank, distinct and most common values of every record column.

    One scan turns each row into one value for each column and counts equal
    values before and after a single shuffle. Whole numbers keep a type of
    their own, so that large ones stay apart.
    """
    kinds = {"string": "text", "int": "whole", "bigint": "whole", "double": "number"}
    types = {"text": "string", "whole": "bigint", "number": "double"}

    def value(column: str) -> Column:
        own = kinds[type_of(column)]
        return F.struct(F.lit(column).alias("column"), *[(F.col(column) if kind == own else F.lit(None)).cast(t).alias(kind) for kind, t in types.items()])

    values = rows.select(F.explode(F.array(*[value(c) for c in RECORD_COLUMNS])).alias("v")).select("v.*")
    counted = values.groupBy("column", *types).agg(F.count("*").alias("n"))
    missing = F.col("text").isNull() & F.col("whole").isNull() & F.col("number").isNull()
    top = F.min(F.when(~missing, F.struct((-F.col("n")).alias("less"), *types)))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    found = counted.groupBy("column").agg(total(missing).alias("nulls"), total(F.trim("text") == "").alias("blanks"), F.count_if(~missing).alias("distinct_values"), top.alias("top"))
    return found.select(
        "column", "nulls", "blanks", "distinct_values", F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_rows"),
        F.col("top.text").alias("top_text"), F.coalesce("top.number", F.col("top.whole").cast("double")).alias("top_number"),
    )


def layout_cells(rows: DataFrame) -> DataFrame:
    """Row counts by everything that a layout can partition by: UTC hour of ingestion, drug and day."""
    return rows.withColumn("hour", F.concat(*utc_parts(F.col("ingestedAt")))).groupBy("hour", *DAY).agg(F.count("*").alias("rows"))


def _read(partitions: DataFrame, cells: DataFrame, wanted: list[str], keys: list[str], name: str) -> DataFrame:
    """Mean partitions and rows that a lookup of each distinct ``wanted`` reads: all that agree on the shared keys."""
    shared = ["every", *(k for k in keys if k in wanted)]
    # Every distinct lookup weighs the same, so groups count by their number of lookups.
    lookups = cells.select("every", *wanted).distinct().groupBy(*shared).agg(F.count("*").alias("lookups"))
    reads = partitions.groupBy(*shared).agg(F.count("*").alias("partitions"), F.sum("rows").alias("rows"))
    joined = lookups.join(reads, [lookups[k].eqNullSafe(reads[k]) for k in shared])
    mean = lambda c: (F.sum(F.col("lookups") * F.col(c)) / F.sum("lookups")).alias(f"{name}_{c}")
    return joined.agg(mean("partitions"), mean("rows"))


def compare_layouts(cells: DataFrame) -> DataFrame:
    """Number and largest size of partitions of each layout, and what lookups read on average.

    ``cells`` comes from ``layout_cells`` and should be stored, since every
    layout adds it up anew. Nothing is written in the layouts themselves.
    """
    cells = cells.withColumn("every", F.lit(0))
    found = None
    for layout, keys in LAYOUTS.items():
        partitions = cells.groupBy("every", *keys).agg(F.sum("rows").alias("rows"))
        for part in (
            partitions.agg(F.count("*").alias("partitions"), F.max("rows").alias("largest")),
            _read(partitions, cells, DAY, keys, "day"),
            _read(partitions, cells, ["hour"], keys, "hour"),
        ):
            row = part.withColumn("layout", F.lit(layout))
            found = row if found is None else found.unionByName(row, allowMissingColumns=True)
    figures = [c for c in found.columns if c != "layout"]
    return found.groupBy("layout").agg(*[F.max(c).alias(c) for c in figures]).filter("partitions > 0")
