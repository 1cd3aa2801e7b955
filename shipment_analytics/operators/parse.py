"""Raw lines to typed shipment records, as one Spark projection.

No per-row Python: the line is split once, and each of the 42 fields is a
built-in column expression, so the whole parse runs inside whole-stage code
generation and unused fields are never cast. Every line gives exactly one
row; a field that does not parse becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..schema import DOCUMENT_COLUMNS, RECORD_COLUMNS, SOURCE_FIELDS
from .sizing import spread_narrow_input

DATE_POSITION = [name for name, _ in SOURCE_FIELDS].index("transactionDate")


def _typed(field, spark_type: str):
    if spark_type == "string":
        return P.clean_null(field)
    if spark_type == "int":
        return P.lenient_int(field)
    if spark_type == "bigint":
        return P.lenient_long(field)
    if spark_type == "double":
        return P.lenient_double(field)
    raise ValueError(spark_type)


def parse_shipments(
    lines: DataFrame, value_column: str = "value", keep: Sequence[str] = (), spread: bool = True
) -> DataFrame:
    """Parse a column of raw lines into the 46 record columns.

    ``keep`` names input columns to carry through in front (for example
    ``line_id`` or ``chunk``). With ``spread``, an input read as fewer
    partitions than there are cores is spread over them first, so the
    parse never runs on a single core.
    """
    if spread:
        lines = spread_narrow_input(lines)
    tokens = lines.select(*keep, F.col(value_column).alias("_line"), P.split_fields(F.col(value_column)).alias("_tokens"))
    fields = {}
    for position, (name, spark_type) in enumerate(SOURCE_FIELDS):
        fields[name] = _typed(P.field_at(F.col("_tokens"), position), spark_type)
    raw_date = P.field_at(F.col("_tokens"), DATE_POSITION)
    day, month, year = P.date_parts(raw_date)
    fields["transactionDay"] = day
    fields["transactionMonth"] = month
    fields["transactionYear"] = year
    fields["transactionHour"] = P.hour_bucket(F.col("_line"))
    return tokens.select(*keep, *[fields[c].alias(c) for c in RECORD_COLUMNS])


def parse_documents(lines: DataFrame, value_column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The search-path record: the same parse without the hour bucket."""
    return parse_shipments(lines, value_column, keep).select(*keep, *DOCUMENT_COLUMNS)
