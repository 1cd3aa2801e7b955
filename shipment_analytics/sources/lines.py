"""Landed raw text: plain or gzipped files read as one row per line.

Lines are framed on ``\\n`` only, so a carriage return at the end of a line
stays part of the line (the parser trims it) instead of being eaten as a
line ending. Gzip files cannot be split, so each file is one task: land
large dumps as many files (see ``sinks.files.rechunk``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines of every file matching ``source`` (a folder or glob).

    Compression follows the file extension. Besides ``value`` the result
    names the file each line came from (``chunk``) and when that file was
    last modified (``landed_at``), taken from the file source's metadata.
    """
    return spark.read.option("lineSep", "\n").text(source).select(
        F.col("_metadata.file_name").alias("chunk"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )
