"""Warehouse writers: partitioned ORC with zlib, in the project's layouts.

Before a partitioned write the rows are rebalanced on the partition keys.
Rebalancing groups each key's rows into few tasks (few files per partition
folder), and adaptive execution splits a key that holds too many rows into
several tasks instead of sending, say, one busy day's third of the data
through a single writer. It also merges tiny keys into shared tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_wall
from ..session import session_conf
from ..schema import INGEST_PART_COLUMNS, RECORD_SCHEMA

COMPRESSION = "zlib"

#: Partition column that names the landed file a row came from.
LANDED_FILE = "landedFile"

# ORC compresses each column stream in chunks of this size. zlib's window is
# 32 KiB, so larger chunks barely improve the ratio, while every open file
# allocates a chunk buffer per column stream (47 columns): partitioned
# writes that open thousands of small files spend less time and memory.
ORC_COMPRESSION_CHUNK_BYTES = 32 * 1024

# Partitioned writes keep every rebalanced partition instead of letting
# adaptive execution merge small ones: a partition folder is written by one
# task either way, and with many small folders (one per drug and day) the
# cost is the number of files, so spreading folders over all tasks matters
# more than the bytes per task. Skewed keys are still split.
KEEP_WRITE_PARALLELISM = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    mode: str = "append",
    replace_partitions: bool = False,
    fmt: str = "orc",
    compression: str = COMPRESSION,
    max_records_per_file: int | None = None,
    together: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``keys``.

    ``together`` names the keys whose rows go to one task, by default all of
    them. Folders are made by every task for itself, level by level, so with
    many small partitions under a common parent it is cheaper to name the
    parent's keys: one task then writes all folders below it.

    ``replace_partitions`` overwrites only the partitions present in ``df``
    (dynamic partition overwrite), which makes reloading a batch idempotent:
    a retried or replayed batch replaces its own partitions and leaves every
    other partition alone. A table that does not exist yet has nothing to
    replace and is written plainly, which moves whole subtrees into place
    instead of one partition after the other. Read the table with ``read_partitioned``, which
    tells empty keys from NULL.
    """
    out = mark_empty_keys(df, keys).hint("rebalance", *(together or keys))
    writer = out.write.partitionBy(*keys).format(fmt).option("compression", compression)
    if fmt == "orc":
        writer = writer.option("orc.compress.size", ORC_COMPRESSION_CHUNK_BYTES)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if replace_partitions and path_exists(df.sparkSession, path):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append" if replace_partitions else mode)
    with session_conf(df.sparkSession, KEEP_WRITE_PARALLELISM):
        writer.save(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], fmt: str = "orc") -> DataFrame:
    """Read a table that ``write_partitioned`` wrote with ``keys``, with its declared schema.

    The declared schema keeps partition values as strings, so month ``03``
    reads back as ``03`` and not as the integer 3.
    """
    rows = spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())
    return restore_empty_keys(rows, [k for k in keys if k in schema.fieldNames()])


def _texts(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [k for k in keys if isinstance(df.schema[k].dataType, T.StringType)]


def mark_empty_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make empty-string partition values storable: Spark's folders cannot tell ``''`` from NULL.

    An empty value becomes ``~``, and a value that starts with ``~`` gets
    another one in front, so ``restore_empty_keys`` gives back every value.
    Keys of other types stay as they are.
    """
    marked = {k: F.when((F.col(k) == "") | F.col(k).startswith("~"), F.concat(F.lit("~"), k)).otherwise(F.col(k)) for k in _texts(df, keys)}
    return df.withColumns(marked)


def restore_empty_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Undo ``mark_empty_keys``. Filters on the keys still prune partitions."""
    return df.withColumns({k: F.when(F.col(k).startswith("~"), F.expr(f"substring(`{k}`, 2)")).otherwise(F.col(k)) for k in _texts(df, keys)})


def schema_with(extra: Sequence[tuple[str, T.DataType]], base: T.StructType = RECORD_SCHEMA) -> T.StructType:
    return T.StructType(base.fields + [T.StructField(n, t, True) for n, t in extra])


def utc_parts(instant: Column) -> list[Column]:
    """Year, month, day and hour (zero-padded text) of an instant in UTC."""
    return [F.date_format(utc_wall(instant), part) for part in ("yyyy", "MM", "dd", "HH")]


def with_ingestion_parts(df: DataFrame, landed_at: str = "landed_at") -> DataFrame:
    """Add ingestYear/Month/Day/Hour from the landing time of each row's file.

    Ingestion time comes from the landed file, not the clock, so reloading a
    file puts its rows back into the same partitions.
    """
    parts = utc_parts(F.col(landed_at))
    return df.select("*", *[p.alias(n) for p, n in zip(parts, INGEST_PART_COLUMNS)])


WAREHOUSE_READ_SCHEMA = RECORD_SCHEMA
INGESTION_READ_SCHEMA = schema_with([(c, T.StringType()) for c in INGEST_PART_COLUMNS])
CHUNK_READ_SCHEMA = T.StructType(
    [T.StructField("chunk", T.StringType(), True), T.StructField("line_no", T.IntegerType(), True)] + RECORD_SCHEMA.fields
)
