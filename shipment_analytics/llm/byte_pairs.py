"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

Text is split at places where no match of the split pattern can continue, so
each distinct piece of a batch is matched and encoded once. Encoding is a
recursive query: rows of (word, position, token) meet the merge table, each
word contracts its leftmost pair of least rank, and words leave the recursion
when no pair is left. Decoding joins token rows with the vocabulary and
aggregates their bytes in order.

The recursion needs a round for each merge of its longest word. A single word
of over a thousand bytes, such as one letter repeated for pages, would take
thousands of rounds and goes to the tiktoken library instead.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipment_analytics.llm.words import slices, string_buffers
from shipment_analytics.sources.tables import read_table

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Every way to cut a vocabulary entry into two others, with the entry's rank.
MERGES_SQL = """
CREATE TABLE merges AS
SELECT (l.token::BIGINT << 20) | r.token AS pair, v.token AS merged
FROM (SELECT token, hex, unnest(range(2, len(hex), 2)) AS cut FROM vocabulary) v
JOIN vocabulary l ON l.hex = v.hex[1 : v.cut]
JOIN vocabulary r ON r.hex = v.hex[v.cut + 1 :]
"""

#: A row is a token at a place: the word's number times 2^20 plus the position in
#: the word. A round finds each word's least pair, puts the merged token at its
#: left place and leaves out the right one. A rank is also the merged
#: token's id, so the least id is the least rank, and ties go to the left.
ENCODE_SQL = """
WITH RECURSIVE step AS (
    SELECT place, token, 0 AS done FROM start
    UNION ALL
    (
        WITH pairs AS MATERIALIZED (
            SELECT s.place, s.token, s.before, (m.merged::BIGINT << 20) | (s.place & 1048575) AS found
            FROM (
                SELECT place, token, lag(place) OVER w AS before, lead(place) OVER w AS next, lead(token) OVER w AS after
                FROM step WHERE done = 0 WINDOW w AS (ORDER BY place)
            ) s
            LEFT JOIN merges m ON m.pair = (s.token::BIGINT << 20) | s.after AND (s.next >> 20) = (s.place >> 20)
        ),
        least AS (SELECT (place >> 20) AS word, min(found) AS best FROM pairs GROUP BY word)
        SELECT place,
               CASE WHEN (best & 1048575) = (place & 1048575) THEN (best >> 20)::INTEGER ELSE token END,
               CASE WHEN best IS NULL THEN 1 ELSE 0 END
        FROM pairs JOIN least ON word = (place >> 20)
        WHERE best IS NULL OR before IS NULL OR before <> ((word << 20) | (best & 1048575))
    )
)
SELECT (place >> 20) AS word, token FROM step WHERE done = 1 ORDER BY place
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes
FROM tokens JOIN vocabulary USING (token)
GROUP BY text ORDER BY text
"""

#: Words encoded by one run of the recursive query.
_WORDS_AT_ONCE = 20_000
#: Bytes of the longest word that the recursive query takes.
_LONGEST_WORD = 1_000
#: Text bytes encoded at once.
_ENCODE_BYTES = 4 << 20
#: Token bytes decoded by one query.
_DECODE_BYTES = 1 << 20
#: Encoded words remembered for the next batches.
_REMEMBERED = 800_000


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content. The path defaults to ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """The rank of each token in a rank file's content."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def cut_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Pieces of every text: bounds by text, a code by piece, and the distinct pieces.

    A piece starts at a single space between two other characters. No match of
    the split pattern runs across such a place. Characters that might be wide
    Unicode spaces are never next to a cut.
    """
    offsets, data = string_buffers(texts)
    raw = np.frombuffer(data, np.uint8)
    cuts = np.zeros(len(raw), bool)
    if len(raw) > 2:
        cuts[1:-1] = (raw[1:-1] == 0x20) & (raw[:-2] > 0x20) & (raw[2:] > 0x20)
        wide = (raw == 0xC2) | ((raw >= 0xE1) & (raw <= 0xE3))
        cuts[:-1] &= ~wide[1:]
        cuts[2:] &= raw[:-2] != 0xC2
        cuts[3:] &= ~wide[:-3]
    cuts[offsets[:-1][offsets[:-1] < len(raw)]] = True
    starts = np.flatnonzero(cuts)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(data))
    encoded = pieces.dictionary_encode()
    return np.searchsorted(starts, offsets), encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


class BytePairs:
    """Encoding and decoding for one vocabulary."""

    def __init__(self, ranks: bytes) -> None:
        ids = parse_ranks(ranks)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self.vocabulary = {token: int(rank).to_bytes(4, "little") for token, rank in ids.items()}
        self.words: dict[bytes, bytes] = {}
        self.pattern = regex.compile(PATTERN)
        self.long_words = tiktoken.Encoding("long-words", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.db = duckdb.connect(config={"threads": 1})
        vocabulary = pa.table({"hex": [token.hex() for token in ids], "token": pa.array(ids.values(), pa.int32())})
        self.db.register("loaded", vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM loaded")
        self.db.unregister("loaded")
        self.db.execute(MERGES_SQL)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words that are no tokens themselves, by the recursive query."""
        lengths = np.array([len(w) for w in words])
        start = {
            "place": pa.array((np.repeat(np.arange(len(words)), lengths) << 20) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)),
            "token": pa.array(self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]),
        }
        self.db.register("start", pa.table(start))
        merged = self.db.sql(ENCODE_SQL).to_arrow_table().combine_chunks()
        self.db.unregister("start")
        bounds = (4 * np.searchsorted(merged["word"].to_numpy(), np.arange(len(words) + 1))).tolist()
        ids = merged["token"].to_numpy().astype("<u4").tobytes()
        return [ids[a:z] for a, z in zip(bounds, bounds[1:])]

    def _learn(self, words: set[bytes]) -> None:
        """Encode words that are neither tokens nor remembered."""
        new = [w for w in words if w not in self.vocabulary and w not in self.words]
        if len(self.words) + len(new) > _REMEMBERED:
            self.words = {}
            new = [w for w in words if w not in self.vocabulary]
        for word in [w for w in new if len(w) > _LONGEST_WORD]:
            self.words[word] = np.array(self.long_words.encode_ordinary(word.decode()), "<u4").tobytes()
        new = [w for w in new if len(w) <= _LONGEST_WORD]
        for at in range(0, len(new), _WORDS_AT_ONCE):
            part = new[at : at + _WORDS_AT_ONCE]
            self.words.update(zip(part, self._merge(part)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        bounds, codes, pieces = cut_pieces(texts)
        matches = [[w.encode() for w in self.pattern.findall(piece)] for piece in pieces.to_pylist()]
        self._learn({w for words in matches for w in words})
        known = self.vocabulary | self.words
        ids = pa.array([b"".join([known[w] for w in words]) for words in matches], pa.large_binary())
        offsets, data = string_buffers(ids.take(pa.array(codes, pa.int64())))
        ends = offsets[bounds].tolist()
        return [data[a:z] for a, z in zip(ends, ends[1:])]

    def decode(self, ids: pa.Array) -> list[bytes]:
        """The bytes of each sequence of token ids. Ids outside the vocabulary add nothing."""
        offsets, data = string_buffers(ids)
        counts = np.diff(offsets) // 4
        tokens = {
            "text": pa.array(np.repeat(np.arange(len(ids)), counts), pa.int32()),
            "pos": pa.array(np.arange(counts.sum()), pa.int64()),
            "token": pa.array(np.frombuffer(data, "<u4").astype(np.int64)),
        }
        self.db.register("tokens", pa.table(tokens))
        decoded = self.db.sql(DECODE_SQL).to_arrow_table()
        self.db.unregister("tokens")
        result = [b""] * len(ids)
        for text, value in zip(decoded["text"].to_pylist(), decoded["bytes"].to_pylist()):
            result[text] = value
        return result


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> BytePairs:
    return BytePairs(ranks)


def _converted(documents: DataFrame, source: str, targets: list[str], convert: Callable[[pa.Array], list[list[bytes]]], limit: int) -> DataFrame:
    """``documents`` with binary columns ``targets`` made from ``source`` by ``convert``, batch by batch."""
    names = [c for c in documents.columns if c not in targets]
    packed = documents.select(F.col(source).alias("value"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    made = [f"made_{i}" for i in range(len(targets))]
    schema = T.StructType([packed.schema["row"], *[T.StructField(m, T.BinaryType()) for m in made]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "value", limit):
                columns = [pa.array(values, pa.binary()) for values in convert(batch.column("value"))]
                yield pa.record_batch([batch.column("row"), *columns], ["row", *made])

    rows = packed.mapInArrow(run, schema)
    return rows.select(*[F.col(f"row.`{c}`").alias(c) for c in names], *[F.col(m).alias(t) for m, t in zip(made, targets)])


def encode_texts(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``documents(text, ...)`` with ``token_ids``: the ids as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded separately and there are no
    special tokens. A null or empty text has no tokens. An input column named
    ``token_ids`` is replaced. ``ranks`` is a rank file's content.
    """
    return _converted(documents, "text", ["token_ids"], lambda texts: [_codec(ranks).encode(texts)], _ENCODE_BYTES)


def decode_tokens(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``documents(token_ids, ...)`` with ``decoded``: the bytes that the ids stand for.

    Null or empty ids decode to no bytes, and ids outside the vocabulary add
    none. An input column named ``decoded`` is replaced.
    """
    return _converted(documents, "token_ids", ["decoded"], lambda ids: [_codec(ranks).decode(ids)], _DECODE_BYTES)


def encode_and_decode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``token_ids`` and ``decoded`` of ``documents(text, ...)`` in one pass, to check that texts survive encoding."""

    def convert(texts: pa.Array) -> list[list[bytes]]:
        ids = _codec(ranks).encode(texts)
        parts = slices(pa.record_batch({"ids": pa.array(ids, pa.binary())}), "ids", _DECODE_BYTES)
        return [ids, [text for part in parts for text in _codec(ranks).decode(part.column("ids"))]]

    return _converted(documents, "text", ["token_ids", "decoded"], convert, _ENCODE_BYTES)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes for every document."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_ranks())
    return coded.select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
