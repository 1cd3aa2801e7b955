"""From raw documents to training tokens, one stored table after another.

Every stage takes an empty table, null or empty texts and repeated rows. Rows
with one ``doc_id`` are one document: all of them stay or go together, except
in the quality stage, which judges each text by itself. A document without id
takes part like any other; near dedup never drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_analytics.llm.byte_pairs import encode_and_decode, read_ranks
from shipment_analytics.llm.decontamination import drop_contaminated
from shipment_analytics.llm.groups import stored
from shipment_analytics.llm.line_dedup import drop_repeated_lines
from shipment_analytics.llm.near_duplicates import near_duplicate_groups
from shipment_analytics.llm.document_quality import keep_good
from shipment_analytics.sources.tables import read_table

#: White space around a line or a text.
OUTER = " \t\n\v\f\r"


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier accepts."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; a document left without text goes."""
    kept = drop_repeated_lines(docs).filter((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(OUTER)) != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    dropped = near_duplicate_groups(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages do not cover by a twentieth of their words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a flag that they decode to the same text."""
    coded = encode_and_decode(docs.select("doc_id", "text"), read_ranks())
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "token_ids", F.expr("length(token_ids) div 4").alias("n_tokens"), same.alias("decodes_to_text"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
