"""Work on groups of rows inside a partition, and small shared helpers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_analytics.session import work_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps that read it more than once do not recompute it, and a lost
    executor costs a re-read instead of a re-run.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal ``keys`` (integer columns) in batches already sorted by them."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if not table.num_rows:
            continue
        table = table.combine_chunks()
        changed = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = table.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def blocked_groups(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Deal groups out so that one task never needs more than two blocks of a group.

    Adds ``left_block`` and ``right_block``. A group of at most ``block_rows``
    rows is one unit (0, 0). A larger one is split into blocks by a hash of
    ``member``, and every pair of blocks becomes a unit, so each pair of
    members still meets in one of them. Groups of one row are left out. The
    sizes are stored first, so that the join can split a large group over tasks.
    """
    sizes = stored(rows.groupBy(group).agg(F.count("*").alias("group_rows")).filter("group_rows > 1"), "group-sizes")
    blocks = F.ceil(F.col("group_rows") / F.lit(block_rows)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        rows.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
        .withColumn("other", other)
        .withColumn("left_block", F.least("own", "other"))
        .withColumn("right_block", F.greatest("own", "other"))
        .drop("group_rows", "blocks", "own", "other")
    )


def dealt(units: DataFrame, *keys: str) -> DataFrame:
    """Rows of each unit together in one partition, sorted by unit."""
    return units.repartition(*keys).sortWithinPartitions(*keys)
