"""Streaming jobs: incremental warehouse load, live marts, line dedup,
document delivery and delivery monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.documents import encode_json
from ..operators import delivery, marts, quality
from ..operators.parse import parse_documents, parse_shipments
from ..schema import DOCUMENT_COLUMNS, INGESTION_HOUR_KEYS
from ..sinks import search_index
from ..sinks import warehouse as W
from ..sinks.warehouse import LANDED_FILE
from ..session import session_conf
from ..sinks.files import write_json_lines


# State of stateful streams lives in RocksDB on local disk, checkpointed to
# the stream's checkpoint folder: large state (one entry per distinct line)
# does not sit in executor memory, and is restored after a lost executor. A
# batch stores what it changed, not a snapshot of the whole state.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_until_caught_up(stream_writer, checkpoint: str, stateful: bool = False, small_state: bool = False) -> None:
    """Start a stream that processes all landed input, then stops.

    Every batch opens and commits every partition of the state, however
    little it holds. ``small_state`` is for state that stays small whatever
    the input's size: it gets no more partitions than there are cores. The
    number is kept in the checkpoint.

    Failures surface here: ``awaitTermination`` re-raises the error that
    stopped the query. The checkpoint records finished batches, so the
    next start resumes after the last committed one.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    settings = dict(STATE_STORE) if stateful else {}
    if small_state:
        settings["spark.sql.shuffle.partitions"] = str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))
    with session_conf(spark, settings):
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _replace_partition(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).format(fmt).save(path)


# Incremental load -----------------------------------------------------------

def incremental_load(lines: DataFrame, warehouse: str, mart_counts: str, checkpoint: str) -> None:
    """Load landed files into the ingestion-hour warehouse and count them for the marts.

    Both tables are also partitioned by the landed file (a hash of its path), and a batch replaces
    the partitions of its files: its rows in ``warehouse`` and its mart counts
    in ``mart_counts``. A batch replayed after a crash, or files read again
    with a new checkpoint, change nothing, and files that share an hour or a
    chunk name stay apart. The work per batch grows with the batch alone.
    Late transaction dates load like any other. ``current_marts`` sums the
    counts.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = W.with_ingestion_parts(parse_shipments(batch, keep=("landed_at", LANDED_FILE))).drop("landed_at")
        parsed = parsed.persist()
        try:
            W.write_partitioned(parsed, warehouse, [*INGESTION_HOUR_KEYS, LANDED_FILE], replace_partitions=True)
            counts = marts.all_marts(parsed.select(LANDED_FILE, *_mart_inputs()), marts.WAREHOUSE_MARTS, by=[LANDED_FILE])
            _replace_partition(counts.hint("rebalance", LANDED_FILE), mart_counts, [LANDED_FILE])
        finally:
            parsed.unpersist()

    keyed = lines.withColumn(LANDED_FILE, F.sha2(F.input_file_name(), 256))
    run_until_caught_up(keyed.writeStream.foreachBatch(load_batch), checkpoint)


def current_marts(spark: SparkSession, mart_counts: str) -> DataFrame:
    """The marts over every file loaded so far."""
    counts = spark.read.parquet(mart_counts)
    summed = counts.groupBy("mart", *marts.MART_KEY_COLUMNS).agg(F.sum("count").cast("bigint").alias("count"))
    return summed.select(*marts.MART_UNION_COLUMNS)


def _mart_inputs() -> list[str]:
    return ["drugName", "transactionYear", "transactionMonth", "transactionDay", "transactionDate", "buyerCity"]


# Live day mart --------------------------------------------------------------

def stream_day_counts(lines: DataFrame, mart_path: str, checkpoint: str) -> None:
    """Keep the day mart current as chunks arrive.

    The counts live in the stream's state store, keyed by the mart's keys
    and restored from the checkpoint on restart, so a replay never counts a
    chunk twice. No watermark: a line dated years back still counts. Each
    batch rewrites the stored mart with the full current counts.
    """
    counts = marts.mart_day(parse_shipments(lines).select(*marts.DAY_KEYS))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_json_lines(batch, mart_path, mode="overwrite")

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint, stateful=True, small_state=True)


# Dedup of raw lines -----------------------------------------------------------

def dedup_lines(lines: DataFrame, log_path: str, checkpoint: str) -> None:
    """Track, per distinct line text, its first arrival across all batches.

    The state store holds, per SHA-256 digest of a line's text, the
    earliest ``(landed_at, line_id)`` seen and its chunk: about 80 bytes per
    distinct line instead of the whole text. Each batch appends the digests
    whose earliest arrival changed to a log partitioned by batch (a replayed
    batch replaces its partition). ``first_arrivals`` reduces the log and
    joins the texts back from the landed lines.
    """
    firsts = lines.groupBy(F.sha2("value", 256).alias("_digest")).agg(
        F.min_by(F.struct("line_id", "chunk", "landed_at"), F.struct("landed_at", "line_id")).alias("_first")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        _replace_partition(batch.withColumn("batch_id", F.lit(batch_id)), log_path, ["batch_id"])

    run_until_caught_up(firsts.writeStream.outputMode("update").foreachBatch(store), checkpoint, stateful=True)


def first_arrivals(spark: SparkSession, log_path: str, lines: DataFrame) -> DataFrame:
    """One row per distinct line text: the first arrival's line id, chunk and text."""
    log = spark.read.parquet(log_path)
    best = log.groupBy("_digest").agg(F.min_by("_first", F.struct("_first.landed_at", "_first.line_id")).alias("_first"))
    ids = best.select(F.col("_first.line_id").alias("line_id"), F.col("_first.chunk").alias("chunk"))
    return ids.join(lines.select("line_id", "value"), "line_id").select("line_id", "chunk", "value")


# Documents to the row index -------------------------------------------------------

def _deliver(documents: DataFrame, folder: str, batch_id: int, transport, batch_size: int) -> None:
    """Store a batch's ``(doc_id, document, batch_id, ...)`` rows, then write them as bulk requests or send them."""
    _replace_partition(documents, f"{folder}/documents", ["batch_id"])
    written = documents.sparkSession.read.parquet(f"{folder}/documents").where(F.col("batch_id") == batch_id)
    written = written.select(F.col("doc_id").cast("string").alias("doc_id"), "document", "batch_id")
    if transport is None:
        _replace_partition(written.select(search_index.bulk_body().alias("value"), "batch_id"), f"{folder}/requests", ["batch_id"], fmt="text")
    else:
        outcomes = search_index.send_documents(written.drop("batch_id"), transport, batch_size)
        _replace_partition(outcomes.withColumn("batch_id", F.lit(batch_id)), f"{folder}/outcomes", ["batch_id"])


def stream_lines_to_index(lines: DataFrame, folder: str, checkpoint: str, transport=None, batch_size: int = 500) -> None:
    """Turn each landed line into a JSON document for the row index; quarantine over-long lines.

    Per micro-batch: lines over 1,024 bytes go to ``folder/quarantine``, the
    others are parsed, encoded and written to ``folder/documents``. Without a
    ``transport`` they also become bulk request files in ``folder/requests``,
    ready to be loaded. With one they are sent, and what the index answers to
    each is recorded in ``folder/outcomes``. The line id is the document id, so
    a resent batch overwrites the same documents. Every table is partitioned by
    batch and replaced on replay.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id))
        long_lines = quality.too_long(F.col("value"))
        _replace_partition(tagged.where(long_lines).select("line_id", "chunk", "line_no", "value", "batch_id"), f"{folder}/quarantine", ["batch_id"])
        documents = parse_documents(tagged.where(~long_lines), keep=("line_id", "batch_id"))
        documents = documents.select(F.col("line_id").alias("doc_id"), "batch_id", encode_json(DOCUMENT_COLUMNS).alias("document"))
        _deliver(documents, folder, batch_id, transport, batch_size)

    run_until_caught_up(lines.writeStream.foreachBatch(deliver), checkpoint)


def stream_text_to_index(lines: DataFrame, folder: str, checkpoint: str, transport=None, batch_size: int = 500) -> None:
    """Like ``stream_lines_to_index``, for landed text files (plain or gzip) without line ids.

    A document's id hashes its file, its text and its position in the
    micro-batch, which a replay of the batch reads identically, so a resent
    batch overwrites the same documents.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id)).withColumn(
            "doc_id",
            F.sha2(F.concat_ws("#", "chunk", "value", F.monotonically_increasing_id().cast("string"), F.lit(str(batch_id))), 256),
        )
        long_lines = quality.too_long(F.col("value"))
        _replace_partition(tagged.where(long_lines).select("doc_id", "chunk", "value", "batch_id"), f"{folder}/quarantine", ["batch_id"])
        documents = parse_documents(tagged.where(~long_lines), keep=("doc_id", "chunk", "batch_id"))
        _deliver(documents.select("doc_id", "chunk", "batch_id", encode_json(DOCUMENT_COLUMNS).alias("document")), folder, batch_id, transport, batch_size)

    run_until_caught_up(lines.writeStream.foreachBatch(deliver), checkpoint)


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of the streamed deliveries per response status."""
    outcomes = spark.read.parquet(f"{folder}/outcomes").withColumn("line_id", F.col("doc_id"))
    return delivery.delivery_report(outcomes.drop("doc_id", "batch_id"))


# Delivery monitoring ------------------------------------------------------------

def delivery_status_windows(
    outcomes: DataFrame, log_path: str, checkpoint: str, minutes: int = 10
) -> None:
    """Outcome counts per status in ten-minute windows of send time, as they stream in.

    A logged outcome may repeat; copies share their outcome id, so the
    stream drops repeated ids. Window counts are kept in the state store
    and each batch appends the windows it changed to a log partitioned by
    batch; ``window_counts`` keeps each window's latest count.

    There is no watermark: a late outcome still counts, and the state keeps
    every outcome id seen.
    """
    distinct = outcomes.dropDuplicates(["outcome_id"])
    counts = (
        distinct
        .groupBy(F.window("sent_at", f"{minutes} minutes").alias("_w"), "status")
        .agg(F.count(F.lit(1)).alias("outcomes"))
        .select(F.col("_w.start").alias("window_start"), "status", "outcomes")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        _replace_partition(batch.withColumn("batch_id", F.lit(batch_id)), log_path, ["batch_id"])

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(store), checkpoint, stateful=True)


def window_counts(spark: SparkSession, log_path: str) -> DataFrame:
    log = spark.read.parquet(log_path)
    return log.groupBy("window_start", "status").agg(F.max_by("outcomes", "batch_id").alias("outcomes"))


# Chunk audit as chunks land -----------------------------------------------------------

def audit_chunks(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Append each landed chunk's audit row to the audit table as it lands."""

    def store(batch: DataFrame, batch_id: int) -> None:
        _replace_partition(quality.chunk_audit(batch).withColumn("batch_id", F.lit(batch_id)), table, ["batch_id"])

    run_until_caught_up(lines.writeStream.foreachBatch(store), checkpoint)
