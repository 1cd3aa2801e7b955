"""Keep a warehouse and its day mart right while files are delivered again.

Under one root lie three tables. ``warehouse`` holds parsed lines by the UTC
hour of delivery, drug, file and delivery. ``counts`` holds the day-mart counts
of each delivery. ``state`` is versioned: the day mart and the delivery that
counts of each file, committed together, so that a stop between two writes
never leaves one ahead of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.marts import DAY_KEYS
from ..operators.parse import parse_shipments
from ..operators.redelivery import DELIVERY, EXACT, day_mart, delivery_day_counts, newest
from ..schema import DELIVERED_LINES_SCHEMA, INGESTION_HOUR_KEYS
from ..sinks import versions
from ..sinks import warehouse as W
from .jobs import run_until_caught_up
from .sources import batch_limit

_STATE = ", ".join(["part string", "file string", "delivery int", *(f"{k} string" for k in DAY_KEYS), "lines bigint", "count bigint", f"units {EXACT}"])
_COUNTS = ", ".join([*(f"{k} string" for k in DAY_KEYS), "lines bigint", "count bigint", f"units {EXACT}", "file string", "delivery int"])
LINES_SCHEMA = W.schema_with([("file", T.StringType()), ("delivery", T.IntegerType())], W.INGESTION_READ_SCHEMA)
WAREHOUSE_KEYS = [*INGESTION_HOUR_KEYS, "file", "delivery"]


def delivered_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered files (Parquet), oldest first. A delivery lands as one file, so no batch splits it."""
    return spark.readStream.schema(DELIVERED_LINES_SCHEMA).options(**batch_limit(files_per_batch)).parquet(landing)


def _state(spark: SparkSession, root: str) -> DataFrame:
    if not versions.committed_versions(spark, f"{root}/state"):
        return spark.createDataFrame([], _STATE)
    return spark.read.schema(_STATE).parquet(versions.latest_version(spark, f"{root}/state"))


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return W.read_partitioned(spark, f"{root}/counts", T.StructType.fromDDL(_COUNTS), ["file"], fmt="parquet")


def load_delivered_files(lines: DataFrame, root: str, checkpoint: str) -> None:
    """Load arriving deliveries into the tables under ``root``.

    A batch replaces its own deliveries in ``warehouse`` and ``counts``, so a
    replay repeats nothing. The mart changes only for files of which the batch
    brings a newer delivery than the one that counts: its counts are added and
    those of the older one taken back. Older deliveries that arrive late are
    stored but never count.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = W.with_ingestion_parts(parse_shipments(batch, keep=(*DELIVERY, "delivered_at")), "delivered_at").drop("delivered_at").persist()
        try:
            if parsed.isEmpty():
                return
            W.write_partitioned(parsed, f"{root}/warehouse", WAREHOUSE_KEYS, replace_partitions=True)
            W.write_partitioned(delivery_day_counts(parsed), f"{root}/counts", DELIVERY, replace_partitions=True, fmt="parquet", compression="zstd")
            arrived = newest(parsed.select(*DELIVERY))
            before = _state(spark, root)
            files = before.filter("part = 'files'").select("file", F.col("delivery").alias("old"))
            changed = arrived.join(files, "file", "left").filter("old is null or delivery > old")
            signs = F.explode(F.array(F.struct("delivery", F.lit(1).alias("sign")), F.struct(F.col("old").alias("delivery"), F.lit(-1).alias("sign"))))
            signed = _counts(spark, root).join(F.broadcast(changed.select("file", signs.alias("c")).select("file", "c.*")), DELIVERY)
            measures = ("lines", "count", "units")
            moved = signed.select(*DAY_KEYS, *[(F.col(m) * F.col("sign")).alias(m) for m in measures])
            mart = day_mart(before.filter("part = 'mart'").select(*DAY_KEYS, *measures).unionByName(moved))
            counting = newest(before.filter("part = 'files'").select(*DELIVERY).unionByName(arrived))
            state = mart.withColumn("part", F.lit("mart")).unionByName(counting.withColumn("part", F.lit("files")), allowMissingColumns=True)
            state.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in T.StructType.fromDDL(_STATE)]).write.parquet(versions.new_version_path(f"{root}/state"))
        finally:
            parsed.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(load), checkpoint)


def current_day_mart(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and dosage units per drug and day over the deliveries that count."""
    return _state(spark, root).filter("part = 'mart'").select(*DAY_KEYS, "count", F.col("units").cast("double").alias("units"))


def current_lines(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows of the deliveries that count."""
    rows = W.read_partitioned(spark, f"{root}/warehouse", LINES_SCHEMA, WAREHOUSE_KEYS)
    return rows.join(_state(spark, root).filter("part = 'files'").select(*DELIVERY), DELIVERY, "left_semi")
