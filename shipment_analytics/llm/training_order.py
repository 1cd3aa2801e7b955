"""Write token sequences in training order as fixed-stride binary shards.

Every sequence gets a global slot from a keyed Feistel permutation of its
number, so the order looks random, needs no sort of the whole data and can be
computed again from the key. Slots are dealt to shards by range. All sequences
take the same number of bytes, so a reader can start at any slot.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipment_analytics.llm.byte_pairs import PATTERN, cut_pieces, parse_ranks, read_ranks
from shipment_analytics.llm.words import slices, string_buffers
from shipment_analytics.session import work_folder
from shipment_analytics.sources.tables import read_table


#: Encoded pieces remembered for the next batches.
_REMEMBERED = 1_000_000
#: Text bytes tokenised at once.
_TEXT_BYTES = 6 << 20


@dataclass(frozen=True)
class ShardLayout:
    """``length`` tokens of two bytes per sequence, ``per_shard`` sequences per file."""

    length: int = 2048
    per_shard: int = 4096
    end_of_text: int = 50256
    key: int = 20

    @property
    def stride(self) -> int:
        return 2 * self.length


def feistel_slots(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of ``0 .. count - 1``, applied to ``numbers``.

    Four rounds permute the next power of four; values that land outside walk
    on along their cycle until they are inside.
    """
    half = np.uint64(max(1, -(-max(1, count - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    values, waiting = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(waiting):
        left, right = values[waiting] >> half, values[waiting] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) % 2**32)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        values[waiting] = (left << half) | right
        waiting = waiting[values[waiting] >= count]
    return values.astype(np.int64)


class _Pieces:
    """Tokenises each distinct piece once and remembers it for the next batches and tasks of the process."""

    def __init__(self, ranks: bytes) -> None:
        self.library = tiktoken.Encoding("sequences", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
        self.known: dict[str, bytes] = {}

    def encoded(self, pieces: pa.Array) -> list[bytes]:
        """Token ids of two bytes for every piece."""
        names = pieces.to_pylist()
        if len(self.known) > _REMEMBERED:
            self.known = {}
        for piece in names:
            if piece not in self.known:
                self.known[piece] = array("H", self.library.encode_ordinary(piece)).tobytes()
        return [self.known[piece] for piece in names]


@lru_cache(maxsize=1)
def _pieces(ranks: bytes) -> _Pieces:
    return _Pieces(ranks)


def _count_tokens(texts: pa.Array, ranks: bytes) -> int:
    """Tokens of all ``texts``, each with its end of text."""
    _, codes, pieces = cut_pieces(texts)
    lengths = np.array([len(ids) // 2 for ids in _pieces(ranks).encoded(pieces)], np.int64)
    return int(lengths[codes].sum()) + len(texts)


class _Tokens:
    """Joins the tokens of batches and cuts the stream into sequences."""

    def __init__(self, ranks: bytes, layout: ShardLayout) -> None:
        self.ranks, self.layout, self.rest = ranks, layout, np.zeros(0, np.uint16)

    def sequences(self, texts: pa.Array) -> np.ndarray:
        """Full sequences after adding ``texts``, one per row."""
        bounds, codes, pieces = cut_pieces(texts)
        coded = _pieces(self.ranks).encoded(pieces)
        offsets, data = string_buffers(pa.array(coded, pa.large_binary()).take(pa.array(codes, pa.int64())))
        ends = offsets[bounds[1:]] // 2
        stream = np.concatenate([self.rest, np.insert(np.frombuffer(data, np.uint16), ends, self.layout.end_of_text)])
        full = len(stream) // self.layout.length * self.layout.length
        self.rest = stream[full:].copy()
        return stream[:full].reshape(-1, self.layout.length)

    def last(self) -> np.ndarray:
        """What is left, filled up with ends of text."""
        fill = -len(self.rest) % self.layout.length
        return np.append(self.rest, np.full(fill, self.layout.end_of_text, np.uint16)).reshape(-1, self.layout.length)


def _all_sequences(batches: Iterator[pa.RecordBatch], ranks: bytes, layout: ShardLayout) -> Iterator[np.ndarray]:
    tokens = _Tokens(ranks, layout)
    for whole in batches:
        for batch in slices(whole, "text", _TEXT_BYTES):
            yield tokens.sequences(batch.column("text"))
    yield tokens.last()


def write_shards(documents: DataFrame, folder: str, ranks: bytes, layout: ShardLayout = ShardLayout()) -> DataFrame:
    """Tokenise ``documents(text)`` and write them to ``folder`` in training order.

    The documents of each input partition are joined, each followed by an end
    of text, and cut into sequences. Returns one row per shard: ``shard,
    first_slot, n_sequences, n_bytes, sha256, path``. A null or empty text is
    an end of text alone, and no rows give no shards.

    Texts are tokenised twice: once to count the sequences of each partition
    and once to place them, so no token table is stored in between. Should a
    partition differ between the passes, the job fails.
    """
    texts = documents.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sum(_count_tokens(batch.column("text"), ranks) for whole in batches for batch in slices(whole, "text", _TEXT_BYTES))
        total = -(-tokens // layout.length)
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": pa.array([total], pa.int64())})

    counts = {r.part: r.n for r in texts.mapInArrow(count, "part int, n long").collect()}
    parts = sorted(counts)
    firsts = dict(zip(parts, np.append(0, np.cumsum([counts[p] for p in parts]))[:-1].tolist()))
    total = sum(counts.values())
    n_shards = max(1, -(-total // layout.per_shard))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        done = 0
        for found in _all_sequences(batches, ranks, layout):
            slots = feistel_slots(firsts[part] + done + np.arange(len(found)), total, layout.key)
            done += len(found)
            rows = [row.tobytes() for row in found]
            yield pa.record_batch({"shard": pa.array(slots // layout.per_shard, pa.int32()), "slot": pa.array(slots), "tokens": pa.array(rows, pa.binary())})
        if done != counts[part]:
            raise RuntimeError(f"partition {part} gave {done} sequences after {counts[part]}")

    placed = texts.mapInArrow(place, "shard int, slot long, tokens binary")
    dealt = placed.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("slot")
    return dealt.mapInArrow(_write_shard(folder, layout), "shard int, first_slot long, n_sequences long, n_bytes long, sha256 string, path string")


def _write_shard(folder: str, layout: ShardLayout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        digest, first, written, out = hashlib.sha256(), None, 0, None
        for batch in batches:
            if out is None and len(batch):
                first = batch.column("slot")[0].as_py()
                store.create_dir(root, recursive=True)
                attempt = f"{root}/attempt-{TaskContext.get().taskAttemptId()}"
                out = store.open_output_stream(attempt)
            for tokens in batch.column("tokens").to_pylist():
                out.write(tokens)
                digest.update(tokens)
                written += 1
        if out is not None:
            out.close()
            shard = first // layout.per_shard
            path = f"{root}/shard-{shard:08d}.bin"
            store.move(attempt, path)  # only a finished attempt takes the shard's name
            row = {"shard": shard, "first_slot": first, "n_sequences": written, "n_bytes": written * layout.stride, "sha256": digest.hexdigest(), "path": path}
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    return run


def read_sequences(folder: str, start: int = 0, layout: ShardLayout = ShardLayout()) -> Iterator[np.ndarray]:
    """Sequences from slot ``start`` on, in order; a stopped reader resumes at the next slot."""
    store, root = fs.FileSystem.from_uri(folder)
    shard, skip = divmod(start, layout.per_shard)
    while store.get_file_info(path := f"{root}/shard-{shard:08d}.bin").type == fs.FileType.File:
        with store.open_input_file(path) as file:
            file.seek(skip * layout.stride)
            while tokens := file.read(layout.stride):
                yield np.frombuffer(tokens, np.uint16)
        shard, skip = shard + 1, 0


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of all ``documents``, written under the shared work folder."""
    return write_shards(read_table(spark, data_dir, "documents"), work_folder(spark, "training-shards"), read_ranks())
