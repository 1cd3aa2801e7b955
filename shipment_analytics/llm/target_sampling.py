"""Draw documents that read like a target text collection.

Features are single words and pairs of neighbouring words, each counted in the
bucket that the CRC-32 of its bytes names. A document weighs more, the more its
buckets are common in the target and rare in the corpus. Gumbel noise from a
hash of the document id turns the highest scores into a draw without
replacement, in which a document's chance grows with its weight.

Most features are a few common words and pairs. One pass finds them, and every
task gets the exact CRC state of each common word and the exact bucket of each
common pair. All other features take their CRC directly, so the bucket totals
are exact whatever counts as common.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipment_analytics.llm.groups import stored
from shipment_analytics.llm.words import PUNCTUATION, slices, split_words
from shipment_analytics.sources.tables import read_table


@dataclass(frozen=True)
class Resampling:
    """``percent`` of the documents with at least ``least_words`` words are drawn.
    ``common_words`` and ``common_pairs`` are sent to every task; they change the
    speed only."""

    percent: int = 25
    least_words: int = 20
    buckets: int = 10_000
    seed: int = 7
    common_words: int = 20_000
    common_pairs: int = 200_000


def _pairs(bounds: np.ndarray, codes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that a word of the same text follows, and a number for each such pair."""
    follows = np.ones(len(codes), bool)
    follows[bounds[1:][bounds[1:] > 0] - 1] = False
    first = np.flatnonzero(follows)
    return first, codes[first].astype(np.int64) * words + codes[first + 1]


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, and pairs joined by a space, that make up a ten-thousandth of their slice: at most 20,000 rows for each."""
    for whole in batches:
        for batch in slices(whole, "text"):
            bounds, codes, words = split_words(batch.column("text"), PUNCTUATION)
            counts = np.bincount(codes, minlength=len(words))
            often = np.flatnonzero(counts * 10_000 >= max(1, len(codes)))
            pairs, pair_counts = np.unique(_pairs(bounds, codes, len(words))[1], return_counts=True)
            pairs, pair_counts = (x[pair_counts * 10_000 >= max(1, len(codes))] for x in (pairs, pair_counts))
            first, second = (words.take(pa.array(x)) for x in np.divmod(pairs, max(1, len(words))))
            names = pa.chunked_array([words.take(pa.array(often)), pc.binary_join_element_wise(first, second, pa.scalar(" ", pa.large_string()))], pa.large_string())
            yield pa.record_batch(
                {"feature": names.combine_chunks().cast(pa.string()), "pair": pa.array(np.repeat([False, True], [len(often), len(pairs)])), "n": pa.array(np.append(counts[often], pair_counts))}
            )


class Vocabulary:
    """CRC states of common words and buckets of common pairs."""

    def __init__(self, words: list[str], pairs: list[str], buckets: int) -> None:
        self.words, self.buckets = pa.array(words, pa.large_string()), buckets
        self.states = np.array([zlib.crc32(w.encode()) for w in words], np.int64)
        place = {w: i for i, w in enumerate(words)}
        known = [(place[a], place[b], zlib.crc32(p.encode()) % buckets) for p in pairs for a, b in [p.split(" ")] if a in place and b in place]
        keys = np.array([a * len(words) + b for a, b, _ in known], np.int64)
        order = np.argsort(keys)
        self.pairs, self.pair_buckets = keys[order], np.array([k[2] for k in known], np.int64)[order]

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word bounds by text, then the bucket of each word and of the pair it begins (-1 for a last word)."""
        bounds, codes, words = split_words(texts, PUNCTUATION)
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        states = self.states[place] if len(self.states) else np.zeros(len(words), np.int64)
        spelled = words.cast(pa.large_binary()).to_pylist()
        for word in np.flatnonzero(place < 0).tolist():
            states[word] = zlib.crc32(spelled[word])
        at, keys = _pairs(bounds, codes, len(words))
        distinct, which = np.unique(keys, return_inverse=True)
        first, second = np.divmod(distinct, max(1, len(words)))
        found = np.full(len(distinct), -1, np.int64)
        if len(self.pairs):
            common = place[first] * len(self.words) + place[second]
            near = np.minimum(np.searchsorted(self.pairs, common), len(self.pairs) - 1)
            hit = (place[first] >= 0) & (place[second] >= 0) & (self.pairs[near] == common)
            found[hit] = self.pair_buckets[near[hit]]
        tail = np.flatnonzero(found < 0)
        after = [b" " + word for word in spelled]
        found[tail] = [zlib.crc32(after[b], state) % self.buckets for b, state in zip(second[tail].tolist(), states[first[tail]].tolist())]
        pairs = np.full(len(codes), -1, np.int64)
        pairs[at] = found[which]
        return bounds, (states % self.buckets)[codes], pairs


def common_vocabulary(documents: DataFrame, settings: Resampling) -> Vocabulary:
    """The most common words and pairs of ``documents(text)``, as many as the settings allow."""
    counted = documents.select("text").mapInArrow(_common, "feature string, pair boolean, n long").groupBy("pair", "feature").agg(F.sum("n").alias("n"))
    most = [counted.filter(F.col("pair") == pair).orderBy(F.desc("n"), "feature").limit(limit) for pair, limit in ((False, settings.common_words), (True, settings.common_pairs))]
    rows = most[0].unionByName(most[1]).select("pair", "feature").toArrow().to_pylist()
    return Vocabulary([r["feature"] for r in rows if not r["pair"]], [r["feature"] for r in rows if r["pair"]], settings.buckets)


def bucket_totals(documents: DataFrame, vocabulary) -> np.ndarray:
    """Features of all of ``documents(text)`` by bucket. ``vocabulary`` is a broadcast ``Vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        totals = np.zeros(known.buckets + 1, np.int64)
        for whole in batches:
            for batch in slices(whole, "text"):
                _, words, pairs = known.features(batch.column("text"))
                totals += np.bincount(words, minlength=len(totals)) + np.bincount(pairs + 1, minlength=len(totals))[np.r_[1 : len(totals), 0]]
        yield pa.record_batch({"bucket": pa.array(np.arange(known.buckets)), "n": pa.array(totals[:-1])})

    rows = documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(vocabulary.value.buckets, np.int64)
    totals[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight: thousandths of a log ratio of smoothed shares."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = (float((t + 1) * (all_corpus + size)) / float((s + 1) * (all_target + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(documents: DataFrame, target: DataFrame, settings: Resampling = Resampling()) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``documents(doc_id, text)``.

    ``weight`` is the mean gain of the text's features, rounded down; 0 without
    any. A null or empty text has no features, nor has an empty ``target(text)``.
    """
    context = documents.sparkSession.sparkContext
    vocabulary = context.broadcast(common_vocabulary(documents, settings))
    gains = bucket_gains(bucket_totals(documents, vocabulary), bucket_totals(target, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(gains, 0)
        for whole in batches:
            for batch in slices(whole, "text"):
                bounds, words, pairs = vocabulary.value.features(batch.column("text"))
                total = np.append(0, np.cumsum(padded[words] + padded[pairs]))
                n_words, sums = np.diff(bounds), np.diff(total[bounds])
                n_features = np.maximum(2 * n_words - 1, 0)
                columns = (n_words, n_features, sums // np.maximum(n_features, 1))
                yield pa.record_batch([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, settings: Resampling = Resampling()) -> DataFrame:
    """Add ``score`` and, for drawn rows, their ``rank`` from 1 to the result of ``weigh``.

    Scores are whole numbers, and the noise spreads equal weights over
    thousands of them. So a small table of scores tells how many rows lie above
    each, and only rows with one score are ordered together. Ties go to the
    smaller ``doc_id``, then to the smaller weight; rows without id come last.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    fits = F.col("n_words") >= settings.least_words
    scored = stored(weighed.withColumn("score", (F.col("weight") + noise).cast("long")), "resampling-scores")
    by_score = scored.filter(fits).groupBy("score").agg(F.count("*").alias("rows"))
    above = by_score.select("score", F.sum("rows").over(Window.orderBy(F.desc("score"))).alias("reached"), "rows", F.sum("rows").over(Window.partitionBy()).alias("all"))
    above = above.select("score", (F.col("reached") - F.col("rows")).alias("above"), F.expr(f"all * {settings.percent} div 100").alias("most")).filter("above < most")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "fits").orderBy(F.col("doc_id").asc_nulls_last(), "weight", "n_features"))
    ranked = scored.withColumn("fits", fits).join(F.broadcast(above), "score", "left").withColumn("place", place)
    return ranked.select(*weighed.columns, "score", F.when(F.col("fits") & (F.col("place") <= F.col("most")), F.col("place")).cast("long").alias("rank"))


def resample(documents: DataFrame, target: DataFrame, settings: Resampling = Resampling()) -> DataFrame:
    """The drawn rows of ``documents(doc_id, text, ...)``. Rows with one id go together."""
    drawn = draw(weigh(documents, target, settings), settings).filter("rank is not null").select("doc_id").distinct()
    return documents.join(drawn, documents["doc_id"].eqNullSafe(drawn["doc_id"]), "left_semi")


def resampling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document, with the benchmark texts as target."""
    drawn = draw(weigh(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
