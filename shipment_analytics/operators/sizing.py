"""Broadcast only what is proven small.

A broadcast side is copied to every executor, so it must have a size bound
that does not grow with the data. These helpers check the bound with a
cheap count of a small table before hinting; above the bound the plan falls
back to an ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` has at most ``max_rows`` rows.

    ``limit(max_rows + 1).count()`` stops reading as soon as the bound is
    passed, so checking a large table costs little.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df), True) if small else (df, False)


def spread_narrow_input(df: DataFrame) -> DataFrame:
    """Spread an input read as fewer partitions than there are cores.

    A small table stored as one file and one row group is read by one
    task, so CPU-heavy per-row work (the 42-field parse) would run on a
    single core. Such an input is redistributed round-robin first; that
    shuffle is as small as the input. An input with enough partitions,
    which any large table has, is returned unchanged, so large jobs gain
    no extra shuffle. Streams are left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
