"""Versioned table folders: rewrite a table without readers seeing it half done.

A table root holds one folder per version (``version=<millis>-<id>``).
Spark writes a ``_SUCCESS`` marker when a write job commits, so readers
take the newest version that has one: a version being written is invisible
until it is complete, and the previous version stays readable meanwhile.
Old versions are left in place for readers still using them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import session_conf
from .warehouse import KEEP_WRITE_PARALLELISM, ORC_COMPRESSION_CHUNK_BYTES, file_system, mark_empty_keys, restore_empty_keys

SUCCESS_MARKER = "_SUCCESS"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions under ``root``, oldest first."""
    fs, path = file_system(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                found.append(name)
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> str:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    return f"{root.rstrip('/')}/{versions[-1]}"


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def numbered_version_path(root: str, number: int) -> str:
    """A version named by a sequence number (for example a stream's batch id)."""
    return f"{root.rstrip('/')}/version={number:020d}"


def latest_number(spark: SparkSession, root: str) -> int | None:
    """Sequence number of the newest complete numbered version, if any."""
    numbers = [int(v.split("=", 1)[1]) for v in committed_versions(spark, root) if v.split("=", 1)[1].isdigit()]
    return max(numbers) if numbers else None


def compact(
    rows: DataFrame,
    root: str,
    keys: Sequence[str],
    rows_per_file: int = 2_000_000,
    max_files_per_partition: int = 16,
    fmt: str = "orc",
    compression: str = "zlib",
) -> str:
    """Rewrite a partitioned table as a new version with few, large files.

    Each partition gets ``ceil(rows / rows_per_file)`` files, at most
    ``max_files_per_partition``: a small partition becomes one file, and a
    hot partition is split over several tasks instead of one. The row
    counts per partition come from a first, cheap aggregation over the
    partition columns only. Rows are spread by a hash of all their
    columns, so a retried task writes the same rows. Read the table with
    ``read_latest``, which tells empty keys from NULL. Returns the new
    version's path, visible to readers once its write has committed.
    """
    spark = rows.sparkSession
    renamed = {k: f"_key{i}" for i, k in enumerate(keys)}
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.least(F.greatest(F.ceil(F.col("_rows") / rows_per_file), F.lit(1)), F.lit(max_files_per_partition)).alias("_files"),
    )
    condition = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = rows.join(stats, condition, "inner").drop(*renamed.values())
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_files"))
    spread = joined.repartition(*[F.col(k) for k in keys], salt.alias("_salt")).drop("_files")
    target = new_version_path(root)
    with session_conf(spark, KEEP_WRITE_PARALLELISM):
        writer = mark_empty_keys(spread, keys).write.partitionBy(*keys).format(fmt).option("compression", compression)
        if fmt == "orc":
            writer = writer.option("orc.compress.size", ORC_COMPRESSION_CHUNK_BYTES)
        writer.save(target)
    return target


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], fmt: str = "orc") -> DataFrame:
    """The newest complete version of a table that ``compact`` wrote with ``keys``."""
    rows = spark.read.schema(schema).format(fmt).load(latest_version(spark, root)).select(*schema.fieldNames())
    return restore_empty_keys(rows, keys)
