"""Vectorised word splitting over Arrow string columns.

Whole batches are split at once: bytes are folded through a 256-entry table
(separators become spaces, ``A-Z`` becomes ``a-z``), word starts are found by
comparing neighbouring bytes, and Arrow dictionary-encodes the words, so later
steps touch each distinct word once and each occurrence only as an integer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text processed at once, in bytes, whatever the size of the incoming batch. Arrays over it take many times its size.
SLICE_BYTES = 4 << 20


def fold_table(separators: bytes) -> bytes:
    """A translation that turns ``separators`` into spaces and lower-cases ASCII letters."""
    table = bytearray(range(256))
    for byte in range(ord("A"), ord("Z") + 1):
        table[byte] = byte + 32
    for byte in separators:
        table[byte] = 0x20
    return bytes(table)


#: Words are runs without ASCII white space.
WHITE_SPACE = fold_table(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
PUNCTUATION = fold_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Offsets (from 0) and bytes of a string or binary array; a null has no bytes."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(1, np.int64), b""
    data = texts.buffers()[2]
    return offsets - offsets[0], b"" if data is None else data[offsets[0] : offsets[-1]].to_pybytes()


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text; a longer text stays whole."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of every text: bounds by text, a code by word, and the distinct words the codes index.

    The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
    """
    offsets, data = string_buffers(texts)
    raw = np.frombuffer(data.translate(table), np.uint8)
    inside = raw != 0x20
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(raw)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    packed = np.cumsum(inside, dtype=np.int32 if len(raw) < 1 << 31 else np.int64)
    word_offsets = np.append(packed[starts] - 1, packed[-1] if len(packed) else 0).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(word_offsets), pa.py_buffer(raw[inside]))
    encoded = words.dictionary_encode()
    return np.searchsorted(starts, offsets), encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.cast(pa.large_binary()).to_pylist()), np.uint64, len(words))
