"""Near-duplicate documents by MinHash, banding and exact confirmation.

1. Each document becomes its set of word shingles. Many universal hashes give
   the minima that form its signature; runs of minima form band keys.
2. Documents with equal sets collapse to one representative, so a group of
   exact copies costs one row from here on.
3. Representatives that share a band key are compared by signature. Those
   whose estimated similarity is within reach of the threshold form families.
4. Within a family, links are confirmed on the full shingle sets.
5. Connected components of the confirmed links are the near-duplicate groups.

No step emits all pairs of a group: comparisons run inside a task, and only
links that join two parts are written. A group larger than ``block_rows`` is
compared block against block in several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_analytics.llm.components import connected_components
from shipment_analytics.llm.groups import blocked_groups, dealt, sorted_groups, stored
from shipment_analytics.llm.words import WHITE_SPACE, hash_words, slices, split_words
from shipment_analytics.sources.tables import read_table

#: Odd multipliers of the rolling combination of word hashes.
_MIX = np.random.default_rng(20).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``percent``: least similarity that links two documents, in hundredths.

    With 36 bands of 5 minima, a pair at a similarity of 0.8 shares no band
    with probability 6e-7. ``slack`` is how far below the threshold a
    signature's estimate may fall before the pair is dropped: five standard
    deviations of the estimate.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 36
    band_minima: int = 5
    slack: float = 0.15
    block_rows: int = 4096


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    bounds, codes, words = split_words(texts, WHITE_SPACE)
    hashes = hash_words(words)[codes]
    full = max(0, len(hashes) - width + 1)
    rolled = np.zeros(full, np.uint64)
    for i in range(width):
        rolled += hashes[i : i + full] * _MIX[i]
    rolled ^= rolled >> np.uint64(31)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            yield np.unique(rolled[start : end - width + 1])
        elif end > start:
            yield np.sum(hashes[start:end] * _MIX[: end - start], keepdims=True) + _MIX[[width + end - start]]
        else:
            yield np.zeros(0, np.uint64)


def _minima(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` minima under universal hashes for each non-empty set, one row per set."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2**32, count, dtype=np.uint32)
    result = np.empty((count, len(sets)), np.uint32)
    sizes = np.array([len(s) for s in sets])
    block = np.cumsum(sizes) // 50_000
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sets)]
    for a, z in zip(cuts, cuts[1:]):
        values = (np.concatenate(sets[a:z]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[a:z]) - sizes[a:z]
        hashed = np.empty_like(values)
        for i in range(count):
            np.multiply(values, factors[i], out=hashed)
            np.add(hashed, shifts[i], out=hashed)
            np.minimum.reduceat(hashed, starts, out=result[i, a:z])
    return result.T


def _sign(settings: NearDuplicateSettings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = list(shingle_sets(batch.column("text"), settings.shingle_words))
                digests = [xxhash.xxh3_128_digest(s) for s in sets]
                filled = [i for i, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                sketches: list = [None] * len(sets)
                if filled:
                    minima = _minima([sets[i] for i in filled], settings.bands * settings.band_minima)
                    mixed = np.zeros((len(filled), settings.bands), np.uint64)
                    for k in range(settings.band_minima):
                        mixed += (minima[:, k :: settings.band_minima].astype(np.uint64) + np.uint64(1)) * _MIX[k]
                    mixed = (mixed + _MIX[: settings.bands]) * _MIX[-1]
                    keys = (mixed ^ (mixed >> np.uint64(29))).view(np.int64)
                    low = (minima & 0xFF).astype(np.uint8)
                    for row, i in enumerate(filled):
                        bands[i], sketches[i] = keys[row], low[row].tobytes()
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id"),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_digest": pa.array(digests, pa.binary()),
                        "bands": pa.array(bands, pa.list_(pa.int64())),
                        "sketch": pa.array(sketches, pa.binary()),
                    }
                )

    return run


def _grow(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join ``count`` items into the components of ``alike``.

    ``alike(i, others)`` says which of ``others`` are linked with ``i``. An
    item is compared only with those that nothing has reached yet.
    """
    waiting = np.arange(count)
    while len(waiting) > 1:
        root, waiting = int(waiting[0]), waiting[1:]
        reached = [root]
        while reached and len(waiting):
            item = reached.pop()
            hit = alike(item, waiting)
            if hit.any():
                for found in waiting[hit].tolist():
                    yield root, found
                    reached.append(found)
                waiting = waiting[~hit]


def _edges(ids: np.ndarray, links: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(list(links), np.int64).reshape(-1, 2)
    return pa.record_batch({"a": pa.array(ids[pairs[:, 0]], pa.int64()), "b": pa.array(ids[pairs[:, 1]], pa.int64())})


def _link_by_sketch(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["band", "left_block", "right_block"]):
            ids = group.column("member").to_numpy()
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
            # Bytes of two different minima are equal once in 256 cases.
            equal = sketches.shape[1] * (least + (1 - least) / 256)
            yield _edges(ids, _grow(len(ids), lambda i, rest: (sketches[rest] == sketches[i]).sum(axis=1) >= equal))

    return run


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pa.RecordBatch:
    """Links among ``sets`` whose overlap is at least ``percent`` hundredths of their union."""
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.append(0, np.cumsum(sizes))
    marks = np.zeros(len(values), np.int32)
    left: dict[str, np.ndarray] = {"of": np.zeros(0, np.int64)}

    def alike(item: int, rest: np.ndarray) -> np.ndarray:
        if len(left["of"]) != len(rest):  # items were reached since the last call
            left["of"] = rest
            left["flat"] = np.concatenate([flat[bounds[i] : bounds[i + 1]] for i in rest.tolist()])
            left["starts"] = np.cumsum(sizes[rest]) - sizes[rest]
        own = flat[bounds[item] : bounds[item + 1]]
        marks[own] = 1
        shared = np.add.reduceat(marks[left["flat"]], left["starts"])
        marks[own] = 0
        return 100 * shared >= percent * (sizes[item] + sizes[rest] - shared)

    return _edges(ids, _grow(len(ids), alike))


def _link_by_set(settings: NearDuplicateSettings) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["family", "left_block", "right_block"]):
            sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            yield link_sets(group.column("member").to_numpy(), sets, settings.percent)

    return run


def _collect_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
                yield pa.record_batch({"family": batch.column("family"), "member": batch.column("member"), "shingles": pa.array(sets, pa.binary())})

    return run


def near_duplicate_groups(documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` of the group and ``kept`` marks
    the document with that id. Other columns of the input are ignored. A null
    or wordless text has no shingles and is linked with nothing. Rows that
    share a ``doc_id`` count as one document with the links of all of them. A
    row without ``doc_id`` is linked with nothing, has no component and is
    kept.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        texts.mapInArrow(_sign(settings), "doc_id long, n_shingles long, set_digest binary, bands array<long>, sketch binary"),
        "signatures",
    )
    filled = signed.filter("doc_id is not null and n_shingles > 0")
    unique = filled.groupBy("set_digest").agg(F.min("doc_id").alias("member"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    unique = stored(unique, "representatives")

    keys = unique.select("set_digest", F.explode("bands").alias("band"))
    buckets = blocked_groups(keys, "band", "set_digest", settings.block_rows)
    buckets = buckets.join(unique.select("member", "set_digest", "sketch"), "set_digest")
    units = dealt(buckets.select("band", "left_block", "right_block", "member", "sketch"), "band", "left_block", "right_block")
    close = units.mapInArrow(_link_by_sketch(settings.percent / 100 - settings.slack), "a long, b long")
    families = stored(connected_components(close).withColumnRenamed("component", "family").withColumnRenamed("node", "member"), "families")

    members = texts.join(families, texts.doc_id == families.member).select("family", "member", "text")
    sets = members.mapInArrow(_collect_sets(settings.shingle_words), "family long, member long, shingles binary")
    sets = stored(sets.filter(F.length("shingles") > 0), "shingle-sets")
    units = dealt(blocked_groups(sets, "family", "member", settings.block_rows), "family", "left_block", "right_block")
    links = units.mapInArrow(_link_by_set(settings), "a long, b long")

    # A row whose id also stands for another set joins the groups of both.
    repeated = filled.groupBy("doc_id").agg(F.min("set_digest").alias("least"), F.max("set_digest").alias("most")).filter("least <> most")
    owners = filled.join(repeated.select("doc_id"), "doc_id", "left_semi").join(unique, "set_digest")
    components = connected_components(links.unionByName(owners.select(F.col("member").alias("a"), F.col("doc_id").alias("b"))))

    groups = unique.join(components, unique.member == components.node, "left").select("set_digest", F.coalesce("component", "member").alias("group"))
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_digest")
        .join(groups, "set_digest", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` whose shingle sets overlap by 85 hundredths or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), NearDuplicateSettings(percent=85))
