"""Serving types: records conformed to the row index's declared types.

The index stores the date as a real date read from ``MMddyyyy``, widens
zip codes to long and narrows measures to float. A record whose date is
present but unreadable would be refused by the index, so it is set aside
with the rejects; a record without a date is kept with a NULL date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import is_bad_date, strict_date
from ..functions.documents import encode_json
from ..schema import DOCUMENT_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS

SERVING_COLUMNS = DOCUMENT_COLUMNS


def _serving_column(name: str):
    if name == "transactionDate":
        return strict_date(F.col(name)).alias(name)
    if name in INT_COLUMNS:
        return F.col(name).cast("bigint").alias(name)
    if name in DOUBLE_COLUMNS:
        return F.col(name).cast("float").alias(name)
    return F.col(name)


def conform_documents(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(serving, rejected)``: typed rows, and rows whose date is unreadable."""
    bad = is_bad_date(F.col("transactionDate"))
    serving = rows.where(~bad).select(*[_serving_column(c) for c in SERVING_COLUMNS])
    rejected = rows.where(bad)
    return serving, rejected


def documents(rows: DataFrame, columns=DOCUMENT_COLUMNS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One compact JSON document per row, columns in record order."""
    return rows.select(*keep, encode_json(columns).alias("document"))


def conform_mart(mart: DataFrame) -> DataFrame:
    """A mart typed for serving: string keys, a real date, a long count.

    Day and city marts carry their ``MMddyyyy`` date as a date; a mart
    keyed by year and month only gets the first day of that month, so
    every serving mart has a time field. Groups whose date cannot be read
    get a NULL date.
    """
    if "transactionDate" in mart.columns:
        date = strict_date(F.col("transactionDate"))
    elif {"transactionYear", "transactionMonth"} <= set(mart.columns):
        date = strict_date(F.concat(F.col("transactionMonth"), F.lit("01"), F.col("transactionYear")))
    else:
        date = None
    columns = [F.col(c).cast("string") for c in mart.columns if c not in ("count", "transactionDate")]
    if date is not None:
        columns.append(date.alias("transactionDate"))
    return mart.select(*columns, F.col("count").cast("bigint").alias("count"))
