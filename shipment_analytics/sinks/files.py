"""JSON-lines, CSV and text files.

File counts follow the data: adaptive execution coalesces the final
shuffle's partitions to its advisory size, so a small mart lands in one
file and a large one in as many files as its size needs, without forcing
everything through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_json_lines(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    files: int | None = None,
) -> None:
    """JSON objects, one per line; NULL fields are left out of the object.

    ``files`` sets an exact file count (per partition folder) when a
    consumer needs one; it adds a shuffle.
    """
    out = df if files is None else df.repartition(files)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)


# Marks a quoted empty field while reading, so it can be told from NULL.
_EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header line; values are written exactly, spaces included.

    A NULL is written as an empty field and an empty string as ``""``, so
    the two stay apart when the file is read back.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv``: empty field NULL, ``""`` empty string."""
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
