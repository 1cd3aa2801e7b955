"""Drop lines that many documents share, keeping them in one document.

Every line gets a key: the line without outer white space, in ASCII lower
case. Keys are hashed, the distinct documents of each hash are counted, and a
line whose key reaches ``min_documents`` stays only in the document with the
smallest id. What is left of each text is joined again in its old order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipment_analytics.llm.groups import stored
from shipment_analytics.sources.tables import read_table

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_OUTER = b" \t\n\v\f\r"
#: Stands for a missing id, after every real one.
_NO_ID = 2**63 - 1


def line_keys(lines: list[bytes], min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of each line's key; none for a key under ``min_chars`` code points."""
    keys: list[bytes | None] = []
    for line in lines:
        key = line.strip(_OUTER).translate(_LOWER)
        long_enough = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return keys


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    for text in batch.column(column).cast(pa.large_binary()):
        yield text.as_py() or b""


def drop_repeated_lines(documents: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """``documents(doc_id, text, ...)`` with shared lines removed from ``text``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; input columns with
    these names are replaced. Keys under ``min_chars`` code points never count
    as shared. A null or empty text is one empty line and comes back empty.
    Rows with one ``doc_id`` are one document: a shared line stays in all of
    them or in none. Rows without an id count together as one document that
    comes after all others.
    """
    documents = documents.drop("n_lines", "n_dropped")
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, keys = [], []
            for doc, text in zip(batch.column("owner").to_pylist(), _texts(batch, "text")):
                found = {k for k in line_keys(text.split(b"\n"), min_chars) if k}
                keys += found
                owners += [doc] * len(found)
            yield pa.record_batch({"owner": pa.array(owners, pa.int64()), "line": pa.array(keys, pa.binary())})

    lines = stored(documents.select(owner.alias("owner"), "text").mapInArrow(keys_of, "owner long, line binary"), "line-keys")
    counted = lines.groupBy("line").agg(F.count_distinct("owner").alias("documents"), F.min("owner").alias("first"))
    # Stored, so that both sides of the join are plain exchanges and a very common line can be split over tasks.
    shared = stored(counted.filter(F.col("documents") >= min_documents).select("line", "first"), "shared-lines")
    drops = lines.join(shared, "line").filter("owner <> first").groupBy("owner").agg(F.collect_set("line").alias("__drops"))

    names = documents.columns
    packed = documents.select(owner.alias("owner"), "text", F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("rest"))
    joined = packed.join(drops, "owner", "left").select("text", "rest", "__drops")
    rest_type = packed.schema["rest"].dataType
    schema = T.StructType().add("text", "string").add("rest", rest_type).add("n_lines", "long").add("n_dropped", "long")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, drop in zip(_texts(batch, "text"), batch.column("__drops").to_pylist()):
                lines = text.split(b"\n")
                before.append(len(lines))
                if drop:
                    gone = set(drop)
                    lines = [line for line, key in zip(lines, line_keys(lines, min_chars)) if key not in gone]
                dropped.append(before[-1] - len(lines))
                texts.append(b"\n".join(lines) if drop else text)
            yield pa.record_batch(
                [pc.cast(pa.array(texts, pa.binary()), pa.string()), batch.column("rest"), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
                ["text", "rest", "n_lines", "n_dropped"],
            )

    rebuilt = joined.mapInArrow(rebuild, schema)
    columns = [F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in names]
    return rebuilt.select(*columns, "n_lines", "n_dropped")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text for every document."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
