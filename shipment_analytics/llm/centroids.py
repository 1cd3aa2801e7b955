"""Exact k-means over vectors kept in Hilbert order, with zone maps.

Vectors become integers and are sorted along a Hilbert curve, so that near ones
lie together. Consecutive rows form blocks, and each block keeps the smallest
and largest value of every component. In a round, the distances between that
box and the centroids leave a few centroids that can be nearest to any row of
the block. Only these are compared with its vectors, exactly. Integer sums make
the result independent of how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_analytics.llm.groups import stored
from shipment_analytics.sources.tables import read_table

_BLOCK_ROWS = 512
#: Components from this many steps on are refused: squared distances of up to 1,024 of them fit into 64 bits.
_MOST = 1 << 25
_BLOCK = "ids binary, vectors binary, low binary, high binary"


def hilbert_keys(grid: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row of ``grid`` (values below ``2 ** bits``) on a Hilbert curve, as sortable bytes.

    The curve is built by exchanging and inverting the lower bits of the
    coordinates from the highest bit down, then Gray-coding the result.
    """
    x = grid.T.astype(np.int64).copy()
    if not len(x):
        return [b""] * len(grid)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for row in x:
            inverted = (row >> bit) & 1 == 1
            swap = np.where(inverted, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(inverted, below, swap)
            row ^= swap
    for before, row in zip(x, x[1:]):
        row ^= before
    turn = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    planes = np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]).T.astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes, axis=1)]


def _matrix(vectors: bytes, width: int) -> np.ndarray:
    return np.frombuffer(vectors, np.int32).reshape(-1, width).astype(np.int64)


def whole_vectors(vectors: DataFrame, width: int, scale: float) -> DataFrame:
    """``vec_id, vector``: the usable rows with components ``floor(scale * x)`` as packed 32-bit integers."""
    values = F.col("embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * F.lit(scale)) < _MOST))
    rows = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") == width) & usable)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.floor(scale * batch.column("x").flatten().to_numpy()).astype(np.int32).reshape(-1, width)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": pa.array([v.tobytes() for v in steps], pa.binary())})

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("x")).mapInArrow(pack, "vec_id long, vector binary")


def hilbert_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Rows of ``whole_vectors`` along a Hilbert curve in blocks of up to 512, each with its box.

    Every component is cut in four around its mean, and those that vary most
    come first on the curve. Equal vectors are told apart by id, so that a very
    common one spreads over partitions.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, squares = 0, np.zeros(width), np.zeros(width)
        for batch in batches:
            x = _matrix(b"".join(batch.column("vector").to_pylist()), width).astype(float)
            count, total, squares = count + len(x), total + x.sum(axis=0), squares + (x**2).sum(axis=0)
        yield pa.record_batch({"component": pa.array(range(width), pa.int32()), "n": pa.array([count] * width), "total": pa.array(total), "squares": pa.array(squares)})

    found = rows.select("vector").mapInArrow(moments, "component int, n long, total double, squares double")
    found = found.groupBy("component").agg(F.sum("n"), F.sum("total"), F.sum("squares")).orderBy("component").collect()
    n, total, squares = np.array([r[1:] for r in found], float).reshape(-1, 3).T
    mean = total / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 0))
    order = np.argsort(-spread, kind="stable")

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(b"".join(batch.column("vector").to_pylist()), width)[:, order]
            # Quarters of a normal distribution.
            grid = sum((x > mean[order] + step * spread[order]).astype(np.int64) for step in (-0.674, 0, 0.674))
            yield batch.append_column("place", pa.array(hilbert_keys(grid, 2), pa.binary()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_ROWS):
                part = batch.slice(at, _BLOCK_ROWS)
                x = _matrix(b"".join(part.column("vector").to_pylist()), width)
                block = (part.column("vec_id").to_numpy(), *(v.astype(np.int32) for v in (x, x.min(axis=0), x.max(axis=0))))
                yield pa.record_batch([pa.array([b.tobytes()], pa.binary()) for b in block], ["ids", "vectors", "low", "high"])

    placed = rows.mapInArrow(add_keys, "vec_id long, vector binary, place binary").repartitionByRange("place", "vec_id")
    return placed.sortWithinPartitions("place", "vec_id").select("vec_id", "vector").mapInArrow(pack, _BLOCK)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box from ``low`` to ``high``."""
    nearest = ((centroids - np.clip(centroids, low, high)) ** 2).sum(axis=1)
    farthest = (np.maximum(abs(centroids - low), abs(centroids - high)) ** 2).sum(axis=1)
    return np.flatnonzero(nearest <= farthest.min())


def assign(block: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of a block, the number of the nearest centroid of each and its squared distance."""
    width = centroids.shape[1]
    x, low, high = _matrix(block["vectors"], width), *(_matrix(block[n], width)[0] for n in ("low", "high"))
    left = candidates(low, high, centroids)
    distances = np.stack([((x - centroid) ** 2).sum(axis=1) for centroid in centroids[left]], axis=1)
    nearest = distances.argmin(axis=1)
    return x, left[nearest], distances[np.arange(len(x)), nearest]


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the rounded-down means of their vectors. One without vectors stays."""
    k, width = centroids.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            for block in batch.to_pylist():
                x, cluster, _ = assign(block, centroids)
                for number in np.unique(cluster).tolist():
                    own = x[cluster == number]
                    sums[number] += np.append(own.sum(axis=0), len(own))
        yield pa.record_batch({"place": pa.array(np.arange(sums.size)), "total": pa.array(sums.ravel())})

    rows = blocks.mapInArrow(total, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    sums = {r.place: int(r.total) for r in rows}
    moved = centroids.copy()
    for number in range(k):
        *parts, count = (sums.get(number * (width + 1) + i, 0) for i in range(width + 1))
        if count:
            moved[number] = [part // count for part in parts]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: float = 1024.0, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of ``vectors(vec_id, embedding)`` and the final centroids.

    Components become ``floor(scale * x)``, distances are squared. A row takes
    no part without id, or if its vector has not ``width`` components or one
    that is null, not finite or 2 ** 25 steps or more. The first centroids are
    the ``k`` vectors with the smallest hashes of seed and id; there are fewer
    if there are fewer vectors. Repeated rows count each time, and ties go to
    the centroid with the smaller number. No vectors give no rows.
    """
    rows = stored(whole_vectors(vectors, width, scale), "whole-vectors")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(name, "vector").limit(k).select("vector").collect()
    centroids = _matrix(b"".join(bytes(r.vector) for r in first), width)
    if not len(centroids):
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    blocks = stored(hilbert_blocks(rows, width), "vector-blocks")
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                _, cluster, distance = assign(block, centroids)
                ids = np.frombuffer(block["ids"], np.int64)
                yield pa.record_batch({"vec_id": pa.array(ids), "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    return blocks.mapInArrow(label, "vec_id long, cluster int, distance long"), centroids


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the inertia and a digest of the centroid of its cluster."""
    labelled, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    labelled = stored(labelled, "vector-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # One row for each centroid.
    inertia = {r.cluster: r.inertia for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in digests], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
