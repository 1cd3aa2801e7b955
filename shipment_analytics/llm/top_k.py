"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are rounded to integers, sorted by length and cut into buckets of
similar length. The longest bucket gives every query a first bound on its
k-th best score. Buckets too short to reach any bound of a query block are
never sent to it. For another bucket that bound becomes a cosine threshold: a
bucket with a high threshold is pruned by one coordinate of the query, any
other by length, and so is every bucket for a query without a positive
threshold. Full products verify what is left.

Queries are compared with all rows, block by block, so the work is their
number times the number of rows, spread over tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipment_analytics.llm.groups import stored
from shipment_analytics.sources.tables import read_table

#: Rows of a bucket and of a query block.
_BUCKET_ROWS, _QUERY_ROWS = 4096, 1024
#: Median cosine threshold from which a bucket is pruned by coordinate.
_COORDINATE_FROM = 0.8

#: ``block`` is the id of the first vector, which no other block of the same kind holds.
_BLOCK = "block long, width int, longest double, ids binary, vectors binary, lengths binary"


def _pack(rows_per_block: int):
    """Blocks of at most ``rows_per_block`` rows with one vector width, longest vectors first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(v) for v in batch.column("vector").to_pylist()])
            for width in np.unique(widths).tolist():
                chosen = batch.filter(pa.array(widths == width))
                vectors = chosen.column("vector").flatten().to_numpy().reshape(-1, width) if width else np.zeros((len(chosen), 0), np.int64)
                lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
                order = np.argsort(-lengths, kind="stable")
                ids, vectors, lengths = chosen.column("vec_id").to_numpy()[order], vectors[order], lengths[order]
                for at in range(0, len(ids), rows_per_block):
                    part = slice(at, at + rows_per_block)
                    yield pa.record_batch(
                        {"block": pa.array(ids[at : at + 1]), "width": pa.array([width], pa.int32()), "longest": pa.array(lengths[at : at + 1])}
                        | {n: pa.array([x[part].tobytes()], pa.binary()) for n, x in (("ids", ids), ("vectors", vectors), ("lengths", lengths))}
                    )

    return run


def _unpack(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[prefix + "ids"], np.int64)
    return ids, np.frombuffer(row[prefix + "vectors"], np.int64).reshape(len(ids), row["width"]), np.frombuffer(row[prefix + "lengths"], float)


def products(left: np.ndarray, right: np.ndarray, largest: float) -> np.ndarray:
    """All inner products, in floating point where every partial sum is exact."""
    kind = np.float32 if largest < 2**24 else float if largest < 2**53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def best(queries: tuple, bucket: tuple, k: int, bounds: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (by position) the best ids and scores of a bucket that reach its bound."""
    ids, vectors, lengths = queries
    other_ids, others, other_lengths = bucket
    # A cosine bound from the longest vector of the bucket; rounding must never prune a true match.
    cosines = np.full(len(ids), -1.0)
    if bounds is not None and other_lengths[0] > 0:
        cosines = np.divide(bounds, lengths * other_lengths[0], out=np.full(len(ids), -1.0), where=lengths > 0) - 1e-9
    possible = np.flatnonzero(cosines <= 1)
    if not len(possible):
        return
    # A zero vector has no direction, and a negative score no lower cosine bound: their threshold is below 0.
    by_coordinate = (cosines >= 0) & (np.median(cosines[possible]) >= _COORDINATE_FROM)
    whole = possible[~by_coordinate[possible]]
    reach = len(other_ids)
    if bounds is not None and len(whole):
        least = (bounds[whole] / np.maximum(lengths[whole], 1e-9)).min() - 1e-6
        reach = int(np.searchsorted(-other_lengths, -least, "right"))
    if len(whole) < len(possible):
        units = others / np.maximum(other_lengths, 1e-9)[:, None]
    if len(whole):
        scores = products(vectors[whole], others[:reach], float(lengths.max() * other_lengths[0]))
    for query in possible.tolist():
        if by_coordinate[query]:
            unit = vectors[query] / lengths[query]
            at = int(np.abs(unit).argmax())
            room = np.sqrt(max(0.0, (1 - cosines[query] ** 2) * (1 - unit[at] ** 2))) + 1e-6
            left = np.flatnonzero(np.abs(units[:, at] - unit[at] * cosines[query]) <= room + abs(unit[at]) * (1 - cosines[query]))
            own = products(vectors[query : query + 1], others[left], float(lengths[query] * other_lengths[0]))[0]
            names = other_ids[left]
        else:
            own, names = scores[np.searchsorted(whole, query)], other_ids[:reach]
        fits = names != ids[query]
        if bounds is not None:
            fits &= own >= bounds[query]
        own, names = own[fits], names[fits]
        if len(own) > k:
            near = own >= np.partition(own, len(own) - k)[len(own) - k]
            own, names = own[near], names[near]
        order = np.lexsort((names, -own))[:k]
        yield query, names[order], own[order]


def _first_bounds(k: int):
    """Each query block with the k-th best scores in the first bucket, if it has so many rows, and the least length that can match."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                queries = _unpack(row, "")
                bounds = np.full(len(queries[0]), -np.inf)
                for query, _, scores in best(queries, _unpack(row, "first_"), k, None):
                    if len(scores) == k:
                        bounds[query] = scores[-1]
                # No score exceeds the product of two lengths. A zero vector scores 0 with every other.
                least = np.divide(bounds, queries[2], out=np.full(len(bounds), -np.inf), where=queries[2] > 0).min() * (1 - 1e-9)
                own = batch.slice(i, 1).select(["block", "width", "ids", "vectors", "lengths"])
                yield own.append_column("bounds", pa.array([bounds.tobytes()], pa.binary())).append_column("least", pa.array([least]))

    return run


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, bounds = _unpack(row, ""), np.frombuffer(row["bounds"], float)
                found = [(np.full(len(names), queries[0][q]), names, scores) for q, names, scores in best(queries, _unpack(row, "b_"), k, bounds)]
                if found:
                    columns = [np.concatenate(c) for c in zip(*found)]
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: str, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each query row.

    ``vectors(vec_id, embedding)``: components become ``floor(scale * x)`` and
    the score is their inner product; ties go to the smaller ``vec_id``.
    ``is_query`` is an SQL condition on the rows. A row without id, or whose
    vector is null or holds null or non-finite components, takes no part.
    Vectors are compared with those of the same width. Repeated rows count
    once, and of different vectors with one id the smallest takes part.
    """
    numbers = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * F.lit(scale)).cast("long"))
    odd = F.exists(F.col("embedding").cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(~odd)
    whole = stored(whole.groupBy("vec_id").agg(F.min(numbers).alias("vector")), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    by_length = whole.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length")).select("vec_id", "vector")
    buckets = stored(by_length.mapInArrow(_pack(_BUCKET_ROWS), _BLOCK), "buckets")
    queries = whole.filter(is_query).mapInArrow(_pack(_QUERY_ROWS), _BLOCK)

    # One bucket for each width, so this side stays a few rows: the longest vectors, if they are enough for a bound.
    enough = F.length("ids") > 8 * k
    first = buckets.groupBy("width").agg(F.max_by(F.struct("ids", "vectors", "lengths"), F.struct(enough, "longest")).alias("f"))
    first = first.select("width", *[F.col(f"f.{n}").alias(f"first_{n}") for n in ("ids", "vectors", "lengths")])
    bounds = "block long, width int, ids binary, vectors binary, lengths binary, bounds binary, least double"
    bounded = stored(queries.join(first, "width").mapInArrow(_first_bounds(k), bounds), "query-blocks")

    # Pairs are chosen by lengths alone. Then the smaller side of each pair, its queries, travels to the bucket.
    ends = buckets.select("width", "longest", F.col("block").alias("bucket"))
    chosen = bounded.select("block", "width", "least").join(ends, "width").filter("longest >= least").select("block", "bucket")
    blocks = buckets.select(F.col("block").alias("bucket"), *[F.col(n).alias(f"b_{n}") for n in ("ids", "vectors", "lengths")])
    pairs = chosen.join(bounded.drop("least"), "block").join(blocks, "bucket")
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches in ``embeddings`` for every twentieth vector."""
    return top_k(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
