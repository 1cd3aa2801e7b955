"""Score texts with a trigram model held in an Elias-Fano trie.

The first level of the trie numbers the training words. The second holds, for
each word, the words that followed it, and the third does so for each pair of
words. The entries of a level lie in the order of their contexts. So a rising
sequence of pointers, in Elias-Fano code, says where the successors of each
context begin, and a word is searched only among them.

A level keeps two quantised numbers: the share of a successor in what followed
its context, and the rest that a context leaves to the next shorter one, after
Witten and Bell. A probability is the share plus the rest of the probability
one level up.

Levels are files in the shared folder, each for a range of contexts. Tasks map
them into memory one by one and touch only what they look up. The model grows
with the corpus and is never sent to a task whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_analytics.llm.groups import stored
from shipment_analytics.llm.words import WHITE_SPACE, hash_words, slices, split_words
from shipment_analytics.session import work_folder
from shipment_analytics.sources.tables import read_table

#: Longest n-gram.
ORDER = 3
#: Entries of one file, about.
_WORDS_PER_FILE, _ENTRIES_PER_FILE = 1 << 20, 1 << 20
#: Text counted or scored at once: more of it repeats more n-grams, which then cost one row or lookup.
_TEXT_BYTES = 8 << 20
#: Quantisation steps of a probability's tenfold.
_STEPS = 4000
#: Hash of the token that ends every text; no word holds a line break.
_END = hash_words(pa.array(["\n"]))[0]


#: Place of the n-th one in each byte.
_ONE_IN_BYTE = np.argsort(1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"), axis=1, kind="stable").astype(np.int64)


def _nth_one(words: np.ndarray, before: np.ndarray, number: np.ndarray, flip: bool = False) -> np.ndarray:
    """Places in a bit vector of the ones (zeros, with ``flip``) with these numbers, from 0.

    ``before`` counts them ahead of each 64-bit word.
    """
    word = np.searchsorted(before, number, "right") - 1
    chosen = ~words[word] if flip else words[word]
    in_bytes = chosen.view(np.uint8).reshape(-1, 8)
    ends = np.cumsum(np.bitwise_count(in_bytes), axis=1, dtype=np.uint8)
    left = (number - before[word]).astype(np.int64)
    byte, row = (ends <= left[:, None]).sum(axis=1), np.arange(len(number))
    left -= np.where(byte > 0, ends[row, byte - 1], 0)
    return word * 64 + byte * 8 + _ONE_IN_BYTE[in_bytes[row, byte], left]


class EliasFano:
    """A rising sequence of integers as low bits and unary-coded high parts."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, shift: int) -> None:
        self.low, self.high, self.ones, self.shift = low, high, ones, np.uint64(shift)

    @staticmethod
    def of(values: np.ndarray, universe: int) -> EliasFano:
        """Code ``values`` up to ``universe`` that never fall."""
        shift = max(0, (universe // max(1, len(values))).bit_length() - 1)
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(k).bits >= shift)
        heads = (values >> np.uint64(shift)).astype(np.int64)
        bits = np.zeros(-(-(len(values) + (universe >> shift) + 2) // 64) * 64, np.uint8)
        bits[heads + np.arange(len(values))] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))
        return EliasFano((values & np.uint64((1 << shift) - 1)).astype(kind), high, ones, shift)

    @cached_property
    def zeros(self) -> np.ndarray:
        """Zeros ahead of each 64-bit word."""
        return np.arange(len(self.ones)) * 64 - self.ones

    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        heads = _nth_one(self.high, self.ones, places) - places
        return (heads << np.int64(self.shift)) | self.low[places].astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value in the sequence, or -1."""
        found = np.full(len(values), -1, np.int64)
        for at in range(0, len(values) if len(self.low) else 0, 100_000):
            part = values[at : at + 100_000]
            heads = (part >> self.shift).astype(np.int64)
            low = (part & np.uint64((1 << int(self.shift)) - 1)).astype(self.low.dtype)
            # The ones after a head's zero are its entries, up to the next zero.
            bit = np.where(heads > 0, _nth_one(self.high, self.zeros, np.maximum(heads - 1, 0), flip=True) + 1, 0)
            place, left = bit - heads, np.arange(len(part))
            while len(left):
                at_bit = bit[left]
                left = left[(self.high[at_bit >> 6] >> (at_bit & 63).astype(np.uint64)) & np.uint64(1) == 1]
                same = self.low[place[left]] == low[left]
                found[at + left[same]] = place[left[same]]
                left = left[~same]
                place[left] += 1
                bit[left] += 1
        return found


def _local(folder: str) -> str:
    """The path of a folder on storage that all machines mount."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"a memory-mapped model needs a mounted shared folder, not {folder}")
    return unquote(parts.path)


def _save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write a level file; only a finished attempt takes its name."""
    path = os.path.join(_local(folder), name)
    attempt = f"{path}-attempt-{TaskContext.get().taskAttemptId()}"
    os.makedirs(attempt)
    for part, array in arrays.items():
        np.save(os.path.join(attempt, part), array)
    if not os.path.exists(path):
        os.rename(attempt, path)


def _load(folder: str, name: str, *parts: str) -> list[np.ndarray]:
    return [np.load(os.path.join(_local(folder), name, f"{part}.npy"), mmap_mode="r") for part in parts]


def _coded(sequence: EliasFano) -> dict[str, np.ndarray]:
    return {"low": sequence.low, "high": sequence.high, "ones": sequence.ones, "shift": np.array([sequence.shift])}


@lru_cache(maxsize=4096)
def _words(folder: str, name: str) -> tuple[EliasFano, np.ndarray]:
    low, high, ones, shift, counts = _load(folder, name, "low", "high", "ones", "shift", "counts")
    return EliasFano(low, high, ones, int(shift[0])), counts


class Words:
    """The first level: a number and a training count for each word."""

    def __init__(self, folder: str, firsts: list[int], tokens: int) -> None:
        self.folder, self.firsts, self.tokens = folder, firsts, tokens

    @property
    def count(self) -> int:
        return self.firsts[-1]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (-1 if unknown) and counts of hashed words."""
        numbers, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        parts = _part(hashes, len(self.firsts) - 1)
        for part in np.unique(parts).tolist():
            chosen = np.flatnonzero(parts == part)
            if self.firsts[part] == self.firsts[part + 1]:
                continue
            sequence, values = _words(self.folder, f"words-{part}")
            place = sequence.find(hashes[chosen])
            chosen, place = chosen[place >= 0], place[place >= 0]
            numbers[chosen], counts[chosen] = self.firsts[part] + place, values[place]
        return numbers, counts

    def frequency(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed share of a word among all tokens; unknown words share one more place."""
        return (counts + 0.1) / (self.tokens + 0.1 * (self.count + 1))


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(parts)).astype(np.int64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds by text, a code by token (each text ends with the end token) and the hashes of the codes."""
    bounds, codes, words = split_words(texts, WHITE_SPACE)
    hashes = np.append(hash_words(words), _END)
    return bounds + np.arange(len(bounds)), np.insert(codes, bounds[1:], len(words)), hashes


def _quantised(shares: np.ndarray) -> np.ndarray:
    return np.round(-_STEPS * np.log10(shares)).astype(np.uint16)


@dataclass
class Level:
    """Successors of numbered contexts. A file holds those of ``span`` contexts,
    and its first entry has the number ``firsts[file]``."""

    folder: str
    name: str
    span: int
    firsts: list[int]

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each context and word: the number of the entry (-1 if there is none), its share and the context's rest.

        Unknown contexts are -1 and leave everything to the level above.
        """
        numbers, shares, rests = np.full(len(words), -1, np.int64), np.zeros(len(words)), np.ones(len(words))
        order = np.argsort(contexts, kind="stable")
        files = contexts[order] // self.span
        for file in np.unique(files[files >= 0]).tolist():
            if self.firsts[file] == self.firsts[file + 1]:
                continue
            at = order[np.searchsorted(files, file) : np.searchsorted(files, file, "right")]
            low, high, ones, shift, successors, share, rest = _load(self.folder, f"{self.name}-{file}", "low", "high", "ones", "shift", "successors", "share", "rest")
            pointers = EliasFano(low, high, ones, int(shift[0]))
            own = contexts[at] - file * self.span
            # Each context is looked up once.
            distinct, again = np.unique(own, return_inverse=True)
            start, end = (pointers.at(distinct + step)[again] for step in (0, 1))
            place = _search(successors, start, end, words[at])
            hit = place >= 0
            rests[at] = 10.0 ** (rest[own] / -_STEPS)
            shares[at[hit]] = 10.0 ** (share[place[hit]] / -_STEPS)
            numbers[at[hit]] = self.firsts[file] + place[hit]
        return numbers, shares, rests


def _search(successors: np.ndarray, start: np.ndarray, end: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The place of each word among the sorted successors from ``start`` to before ``end``, or -1."""
    first, last = start.copy(), end.copy()
    left = np.flatnonzero(first < last)
    while len(left):
        middle = (first[left] + last[left]) >> 1
        before = successors[middle] < words[left]
        first[left[before]] = middle[before] + 1
        last[left[~before]] = middle[~before]
        left = left[first[left] < last[left]]
    found = first < end
    found[found] = successors[first[found]] == words[found]
    return np.where(found, first, -1)


def _steps(bounds: np.ndarray, codes: np.ndarray, numbers: np.ndarray, levels: list[Level]) -> Iterator[tuple]:
    """Walk down the trie with all tokens of a slice, one level at a time.

    Yields the contexts and words of the level's distinct n-grams, their
    counts, the n-gram of each token, and what the level found for them
    (nothing below the last level). A text starts after an end.
    """
    size = len(numbers)
    known, place = numbers, np.append(size - 1, codes[:-1])
    place[bounds[:-1]] = size - 1
    for level in [*levels, None]:
        keys, which, counts = np.unique(place * size + codes, return_inverse=True, return_counts=True)
        contexts, words = known[keys // size], numbers[keys % size]
        found = level.find(contexts, words) if level else None
        yield contexts, words, counts, which, found
        if found:
            # The next context ends one token earlier; none reaches back over the start of a text.
            known, place = np.append(found[0], -1), np.append(len(keys), which[:-1])
            place[bounds[:-1]] = len(keys)


def _by_byte(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on: the high bytes are mostly zeros, which compress away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _add_level(texts: DataFrame, words: Words, levels: list[Level]) -> Level:
    """Count the successors of all contexts that end the trie so far, and write them as its next level."""
    contexts = levels[-1].firsts[-1] if levels else words.count
    files = 1 + words.tokens // _ENTRIES_PER_FILE
    span, name = max(1, -(-contexts // files)), f"level-{len(levels) + 2}"
    kind = np.uint32 if words.count < 1 << 32 else np.uint64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", _TEXT_BYTES):
                bounds, codes, hashes = _tokens(batch.column("text"))
                *_, (own, successors, counts, _, _) = _steps(bounds, codes, words.look_up(hashes)[0], levels)
                order = np.argsort(own, kind="stable")
                order = order[np.searchsorted(own[order], 0) :]
                own = own[order]
                part, starts = np.unique(own // span, return_index=True)
                # Steps between sorted contexts are small numbers, which the shuffle compresses well.
                gaps = np.diff(own, prepend=0)
                gaps[starts] = own[starts] - part * span
                ends = [*starts.tolist(), len(own)]
                columns = (gaps.astype(np.uint32), successors[order].astype(kind), counts[order].astype(np.uint32))
                packed = [pa.array([_by_byte(c[a:z]) for a, z in zip(ends, ends[1:])], pa.binary()) for c in columns]
                yield pa.record_batch([pa.array(part, pa.int32()), *packed], ["file", "gaps", "successors", "counts"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        own = np.concatenate([np.cumsum(_from_bytes(r["gaps"], np.uint32), dtype=np.uint64) for r in rows])
        successors, counts = (np.concatenate([_from_bytes(r[c], t) for r in rows]) for c, t in (("successors", kind), ("counts", np.uint32)))
        file, size = rows[0]["file"], np.uint64(words.count)
        del rows
        keys = own * size + successors
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts, keys = np.add.reduceat(counts[order].astype(np.int64), starts), keys[starts]
        own = (keys // size).astype(np.int64)
        different = np.bincount(own, minlength=span)
        total = np.bincount(own, counts, minlength=span) + different
        pointers = EliasFano.of(np.append(0, np.cumsum(different)).astype(np.uint64), len(keys))
        rest = _quantised(np.divide(different, total, out=np.ones(span), where=total > 0))
        _save(words.folder, f"{name}-{file}", **_coded(pointers), successors=(keys % size).astype(kind), share=_quantised(counts / total[own]), rest=rest)
        yield pa.record_batch({"file": pa.array([file], pa.int32()), "n": pa.array([len(keys)])})

    counted = texts.mapInArrow(count, "file int, gaps binary, successors binary, counts binary").repartitionById(files, F.col("file"))
    sizes = {r.file: r.n for r in counted.mapInArrow(write, "file int, n long").collect()}
    return Level(words.folder, name, span, np.append(0, np.cumsum([sizes.get(f, 0) for f in range(files)])).tolist())


def train(documents: DataFrame, folder: str) -> tuple[Words, list[Level]]:
    """Write a model of ``documents(text)`` to ``folder`` and return its levels."""
    texts = documents.select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", _TEXT_BYTES):
                _, codes, hashes = _tokens(batch.column("text"))
                yield pa.record_batch({"word": pa.array(hashes.view(np.int64)), "n": pa.array(np.bincount(codes, minlength=len(hashes)))})

    counted = stored(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n_words, n_tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = 1 + n_words // _WORDS_PER_FILE

    def of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("part", pa.array(_part(batch.column("word").to_numpy().view(np.uint64), parts), pa.int32()))

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("word", pa.int64()), ("n", pa.int64()), ("part", pa.int32())]))
        if table.num_rows:
            words, part = table["word"].to_numpy().view(np.uint64), table["part"][0].as_py()
            order = np.argsort(words)
            _save(folder, f"words-{part}", **_coded(EliasFano.of(words[order], 1 << 64)), counts=table["n"].to_numpy()[order])
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "n": pa.array([table.num_rows])})

    dealt = counted.mapInArrow(of_part, "word long, n long, part int").repartitionById(parts, F.col("part"))
    sizes = {r.part: r.n for r in dealt.mapInArrow(write_words, "part int, n long").collect()}
    words = Words(folder, np.append(0, np.cumsum([sizes.get(p, 0) for p in range(parts)])).tolist(), n_tokens)
    levels: list[Level] = []
    while len(levels) + 1 < ORDER:
        levels.append(_add_level(texts, words, levels))
    return words, levels


def score_texts(documents: DataFrame, words: Words, levels: list[Level]) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, base_score, score`` of ``documents(doc_id, held_out, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", _TEXT_BYTES):
                bounds, codes, hashes = _tokens(batch.column("text"))
                numbers, counts = words.look_up(hashes)
                frequency = words.frequency(counts)
                chance = frequency[codes]
                for _, (_, _, _, which, found) in zip(levels, _steps(bounds, codes, numbers, levels)):
                    chance = found[1][which] + found[2][which] * chance
                total = lambda values: np.add.reduceat(values, bounds[:-1])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id"),
                        "held_out": batch.column("held_out"),
                        "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                        "n_known": pa.array(total((counts[codes] > 0).astype(np.int64))),
                        "base_score": pa.array(total(np.log10(frequency)[codes])),
                        "score": pa.array(total(np.log10(chance))),
                    }
                )

    return documents.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def score_held_out(documents: DataFrame, folder: str) -> DataFrame:
    """Train on nine tenths of ``documents(doc_id, text)`` and score them all.

    A document is held out if the CRC-32 of its id is divisible by ten; one
    without id is not. A null or empty text is an end token alone. Repeated
    rows count each time. Without training texts every token is unknown.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held.alias("held_out"), "text")
    words, levels = train(documents.filter("not held_out"), folder)
    return score_texts(documents, words, levels).withColumn("train_tokens", F.lit(words.tokens).cast("long"))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and model scores of every document."""
    return score_held_out(read_table(spark, data_dir, "documents"), work_folder(spark, "language-model"))
