"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

Patterns are runs of consecutive benchmark words. The search looks at the
last two words under a window's end: a shift table says how far the window
may jump before any pattern can end there, a jump of zero leads to the bucket
of patterns with that ending, and a direct comparison of all words decides.
All stretches of a batch move forward together, each with its own position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipment_analytics.llm.groups import stored
from shipment_analytics.llm.words import PUNCTUATION, slices, split_words
from shipment_analytics.sources.tables import read_table

#: Benchmark text searched for in one pass over the documents, in bytes.
PASS_BYTES = 8 << 20
_TABLE_BITS = 20
_STRETCH = 1024


def _block(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The shift-table entry of two neighbouring words."""
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _hash(words: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """A hash of the ``count`` words up to each of ``ends``."""
    total = np.zeros(len(ends), np.uint64)
    for back in range(count):
        total = total * np.uint64(0x100000001B3) + words[ends - back].astype(np.uint64)
    return total.view(np.int64)


class WuManber:
    """Runs of ``length`` words as patterns.

    ``codes`` are the word numbers (from 1 up) of all items, ``starts`` the
    positions where patterns begin and ``owners`` the item of each. Patterns
    stay positions in ``codes``, which takes a tenth of the memory of copies.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> None:
        self.codes, self.length = codes, length
        self.shifts = np.full(1 << _TABLE_BITS, length - 1, np.int16)
        if length > 1:  # a single word has no block before its end
            blocks = _block(codes[:-1], codes[1:]).astype(np.int32)
            for end in range(1, length):  # the shift falls from step to step, so the least one stays
                self.shifts[blocks[starts + end - 1]] = length - 1 - end
        ends = starts + length - 1
        endings, whole = _hash(codes, ends, min(4, length)), _hash(codes, ends, length)
        order = np.lexsort((whole, endings))
        starts, endings, whole = starts[order], endings[order], whole[order]
        # Equal patterns are neighbours now: keep one of them, with all its owners.
        twins = np.flatnonzero(whole[1:] == whole[:-1])
        for step in range(length):
            twins = twins[codes[starts[twins] + step] == codes[starts[twins + 1] + step]]
        first = np.ones(len(starts), bool)
        first[twins + 1] = False
        kept = np.flatnonzero(first)
        self.starts, self.endings = starts[kept], endings[kept]
        self._owners, self._bounds = owners[order], np.append(kept, len(starts)).astype(np.int32)

    def owners(self, pattern: int) -> list[int]:
        return self._owners[self._bounds[pattern] : self._bounds[pattern + 1]].tolist()

    def search(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last positions and pattern numbers of all occurrences inside ``words[start:end]`` of each text."""
        length = self.length
        first, last = starts + length - 1, ends
        pieces = np.maximum(0, -(-(last - first) // _STRETCH))
        text = np.repeat(np.arange(len(starts)), pieces)
        at = first[text] + _STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        stop = np.minimum(at + _STRETCH, last[text])
        found_at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shifts[_block(words[at - 1], words[at])] if length > 1 else np.zeros(len(at), np.int16)
            candidates = at[shift == 0]
            if len(candidates):
                keys = _hash(words, candidates, min(4, length))
                low, high = np.searchsorted(self.endings, keys), np.searchsorted(self.endings, keys, "right")
                candidates, low, high = candidates[high > low], low[high > low], high[high > low]
                while len(candidates):
                    window = words[candidates[:, None] + np.arange(1 - length, 1)]
                    same = (window == self.codes[self.starts[low][:, None] + np.arange(length)]).all(axis=1)
                    found_at.append(candidates[same])
                    found.append(low[same])
                    low = low + 1
                    more = (low < high) & ~same  # patterns differ, so one match is the only one
                    candidates, low, high = candidates[more], low[more], high[more]
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return np.concatenate(found_at), np.concatenate(found)


class PassageSearch:
    """All windows of the benchmark items ``(item, text)``, searched for by length."""

    def __init__(self, items: pa.Table, window: int) -> None:
        bounds, codes, self.words = split_words(items.column("text").combine_chunks(), PUNCTUATION)
        codes = codes.astype(np.int32) + 1
        self.names = items.column("item").to_pylist()
        lengths = np.minimum(np.diff(bounds), window)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            chosen = np.flatnonzero(lengths == length)
            counts = bounds[chosen + 1] - bounds[chosen] - length + 1
            starts = (np.repeat(bounds[chosen] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())).astype(np.int32)
            self.searches.append(WuManber(codes, starts, np.repeat(chosen, counts).astype(np.int32), length))

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """The word bounds of each text, a flag for each word, and the items found in each text."""
        bounds, codes, words = split_words(texts, PUNCTUATION)
        known = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False).astype(np.int32) + 1
        numbers = known[codes]
        steps = np.zeros(len(numbers) + 1, np.int32)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for search in self.searches:
            ends, patterns = search.search(numbers, bounds[:-1], bounds[1:])
            np.add.at(steps, ends + 1 - search.length, 1)
            np.add.at(steps, ends + 1, -1)
            seen = np.unique(np.stack([np.searchsorted(bounds, ends, "right") - 1, patterns]), axis=1)
            for text, pattern in seen.T.tolist():
                items[text].update(self.names[i] for i in search.owners(pattern))
        return bounds, np.cumsum(steps[:-1]) > 0, [sorted(x) for x in items]


_HITS = "n_words long, n_hit long, hit_spans array<struct<first:int,last:int>>, hit_items array<string>"


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``documents(doc_id, text, ...)`` with the benchmark passages found in each text.

    Adds ``n_words``, ``n_hit`` (words inside passages), ``hit_spans`` (first
    and last word of each stretch of them, from 0) and ``hit_items`` (sorted
    ids, as strings); input columns with these names are replaced. A window is ``window`` consecutive words of an
    item of ``benchmark(item_id, text)``; a shorter item is one window. A null
    text has no words, a null item id is written ``null``, and rows may repeat.

    Only benchmark text is sent to the tasks, about ``PASS_BYTES`` in one
    pass. A larger benchmark is dealt into several passes by a hash of the
    item, with the documents written to the shared folder in between. Repeated
    rows of the benchmark are dropped first, so they cannot fill one pass.
    """
    hits = T.StructType.fromDDL(_HITS)
    documents = documents.drop(*hits.names)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    items = stored(items.distinct(), "benchmark-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    names = documents.columns
    rest = F.struct(*[F.col(f"`{c}`") for c in names if c != "text"])
    found = documents.select("text", rest.alias("rest"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in hits])
    for number in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow()
        found = found.mapInArrow(_search_pass(_packed(part), window), found.schema)
        if number + 1 < passes:
            found = stored(found, "benchmark-hits")
    return found.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c) for c in names], *hits.names)


def _spans(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]])))
    return [{"first": a, "last": z - 1} for a, z in edges.reshape(-1, 2).tolist()]


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


@lru_cache(maxsize=1)
def _passage_search(items: bytes, window: int) -> PassageSearch:
    """Search tables for packed items, built once in each worker process and used by all its tasks."""
    return PassageSearch(pa.ipc.open_stream(items).read_all(), window)


def _search_pass(items: bytes, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _passage_search(items, window)
        for whole in batches:
            for batch in slices(whole, "text"):
                bounds, flags, names = search.hits(batch.column("text"))
                for i, spans in enumerate(batch.column("hit_spans").to_pylist()):  # of earlier passes
                    for span in spans or ():
                        flags[bounds[i] + span["first"] : bounds[i] + span["last"] + 1] = True
                earlier = batch.column("hit_items").to_pylist()
                total = np.append(0, np.cumsum(flags))
                n_hit = total[bounds[1:]] - total[bounds[:-1]]
                spans = [_spans(flags[a:z]) if n else [] for a, z, n in zip(bounds[:-1].tolist(), bounds[1:].tolist(), n_hit.tolist())]
                columns = {
                    "n_words": pa.array(np.diff(bounds), pa.int64()),
                    "n_hit": pa.array(n_hit, pa.int64()),
                    "hit_spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    "hit_items": pa.array([sorted({*a, *b}) if a else b for a, b in zip(earlier, names)], pa.list_(pa.string())),
                }
                yield pa.record_batch({"text": batch.column("text"), "rest": batch.column("rest")} | columns)

    return run


def contaminated() -> Column:
    """Whether passages cover at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that benchmark passages do not cover by a twentieth or more."""
    return benchmark_hits(documents, benchmark).filter(~contaminated()).select(*[F.col(f"`{c}`") for c in documents.columns])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    documents, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = benchmark_hits(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
