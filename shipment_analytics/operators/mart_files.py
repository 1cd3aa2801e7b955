"""Written mart files: typing, rejects, merging runs and bulk bodies.

A mart file holds one JSON object per line with the group keys and a
``count``; keys whose value is NULL are left out. A line can be served when
it is a JSON object and nothing else, with a calendar-valid ``MMddyyyy``
string as date and a non-negative integer count. An object that names a key
twice counts as malformed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DATE_FORMAT, strict_date

KEY_FIELDS = ["drugName", "transactionYear", "transactionMonth", "transactionDay", "buyerCity"]
_KEYS_SCHEMA = ", ".join(f"{k} string" for k in KEY_FIELDS) + ", transactionDate string"
TYPED_COLUMNS = ["mart", "run_id", *KEY_FIELDS, "transactionDate", "count"]

# Index per mart, and the bulk action that precedes each document.
MART_INDEX = {"day": "shipments_day", "month": "shipments_month", "city": "shipments_city"}
BULK_ACTION = '{"index":{}}'


def _type(path: str) -> Column:
    """The JSON type found at ``path`` of the parsed line."""
    return F.schema_of_variant(F.try_variant_get("_line", path, "variant"))


def _fields(lines: DataFrame) -> DataFrame:
    """Parse once: the keys as text, the count as an integer (NULL if not one)."""
    # Parsers stop after the first value. Text after it can continue an array
    # or an object, but never both, so a line that fits into both is one value.
    in_array = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"line":'), "value", F.lit("}")))
    return lines.select("*", in_array.isNotNull().alias("_single"), in_object.alias("_line")).select(
        *lines.columns,
        (F.col("_single") & _type("$.line").startswith("OBJECT")).alias("_object"),
        (_type("$.line.transactionDate") == "STRING").alias("_date_is_text"),
        F.from_json("value", _KEYS_SCHEMA).alias("_k"),
        F.from_json("value", "count bigint").getField("count").alias("_count"),
    )


def reject_reason(parsed: DataFrame) -> Column:
    date = F.col("_k.transactionDate")
    return (
        F.when(~F.coalesce("_object", F.lit(False)), F.lit("malformed"))
        .when(~F.coalesce("_date_is_text", F.lit(False)) | strict_date(date).isNull(), F.lit("bad_date"))
        .when(F.col("_count").isNull() | (F.col("_count") < 0), F.lit("bad_count"))
    )


def mart_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be served, with the first reason that applies."""
    parsed = _fields(lines)
    return parsed.select("run_id", "mart", "value", reject_reason(parsed).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def accepted(lines: DataFrame) -> DataFrame:
    parsed = _fields(lines)
    return parsed.where(reject_reason(parsed).isNull())


def conform_mart_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines typed for serving: string keys, a date, a long count."""
    return accepted(lines).select(
        "mart",
        "run_id",
        *[F.col(f"_k.{k}").alias(k) for k in KEY_FIELDS],
        strict_date(F.col("_k.transactionDate")).alias("transactionDate"),
        F.col("_count").alias("count"),
        *keep,
    )


MERGE_KEY = ["mart", "drugName", "buyerCity", "transactionDate"]


def merge_mart_runs(lines: DataFrame) -> DataFrame:
    """One current row per mart key: the latest run's row wins.

    Latest means the largest ``written_at``, then the largest ``run_id``.
    Runs are never added up. Grouping treats NULL keys as equal, and the
    winner is picked by ``max_by`` inside the aggregation, so there is no
    sort and no group is ever collected.
    """
    typed = conform_mart_lines(lines, keep=("written_at",))
    payload = F.struct(*[c for c in TYPED_COLUMNS if c not in MERGE_KEY])
    merged = typed.groupBy(*MERGE_KEY).agg(F.max_by(payload, F.struct("written_at", "run_id")).alias("_row"))
    return merged.select(*[F.col(c) if c in MERGE_KEY else F.col(f"_row.{c}").alias(c) for c in TYPED_COLUMNS])


def upsert_current(current: DataFrame | None, new_lines: DataFrame) -> DataFrame:
    """The current mart after applying newly written lines.

    ``current`` is an earlier result of this function, or None at the start.
    Merging is associative, so replaying a run that was already merged
    changes nothing.
    """
    both = conform_mart_lines(new_lines, keep=("written_at",))
    if current is not None:
        both = current.select(*both.columns).unionByName(both)
    payload = F.struct(*[c for c in TYPED_COLUMNS if c not in MERGE_KEY], "written_at")
    merged = both.groupBy(*MERGE_KEY).agg(F.max_by(payload, F.struct("written_at", "run_id")).alias("_row"))
    return merged.select(*[F.col(c) if c in MERGE_KEY else F.col(f"_row.{c}").alias(c) for c in TYPED_COLUMNS + ["written_at"]])


def bulk_documents(lines: DataFrame) -> DataFrame:
    """Accepted lines as bulk requests: target index, action and document.

    In valid JSON, line breaks stand only between tokens. They become spaces,
    so that each document fills one line of the request.
    """
    index = F.element_at(F.create_map(*[F.lit(x) for kv in MART_INDEX.items() for x in kv]), F.col("mart"))
    return accepted(lines).select("run_id", index.alias("target_index"), F.lit(BULK_ACTION).alias("action"), F.translate("value", "\r\n", "  ").alias("document"))


def bulk_body(documents: DataFrame) -> DataFrame:
    """Bulk request text: the action line, then the document line."""
    return documents.select("target_index", F.concat_ws("\n", "action", "document").alias("value"))


def mart_index_definition(mart: str) -> str:
    """Index settings for a mart: keyword keys, an ``MMddyyyy`` date, a long count."""
    properties = {k: {"type": "keyword"} for k in KEY_FIELDS}
    properties["transactionDate"] = {"type": "date", "format": DATE_FORMAT}
    properties["count"] = {"type": "long"}
    return json.dumps({"mappings": {"properties": properties}}, sort_keys=True)
