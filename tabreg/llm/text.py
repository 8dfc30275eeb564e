"""Texts as arrays of bytes: words and rolling hashes of whole Arrow batches at once.

Python stages of this package get documents as Arrow batches. An Arrow string
column already holds all its texts side by side as UTF-8, so words, n-grams and
hashes of thousands of documents are a few numpy passes over that buffer, with
no loop over rows. Batches are cut into blocks of about ``BLOCK_BYTES`` of text
first, which bounds the memory of a task whatever the documents' lengths; one
text longer than that forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 1 << 20

# Bytes between words: space, tab, newline, vertical tab, form feed, return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# Odd multiplier of the polynomial hashes; arithmetic is modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array, and where each begins (n + 1 offsets)."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(batches: Iterable[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of bytes outside ``breaks``; no run crosses rows."""
    solid = ~breaks[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
    after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    start = np.flatnonzero(solid & ~before)
    end = np.flatnonzero(solid & ~after) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(size: int, base: int = BASE) -> np.ndarray:
    """``base**0 .. base**(size - 1)`` modulo 2**64; tables are kept by powers of two."""
    return _powers(1 << max(16, int(size - 1).bit_length()), base)[:size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class PrefixHash:
    """Polynomial hashes of any span of a sequence, from sums over its prefixes."""

    def __init__(self, codes: np.ndarray, base: int = BASE):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers(max(len(codes), 1), base)[: len(codes)], dtype=np.uint64, out=self.sums[1:])
        self.back = powers(len(codes) + 1, pow(base, -1, 2**64))

    @classmethod
    def of_bytes(cls, data: np.ndarray, base: int = BASE) -> PrefixHash:
        return cls(_BYTE_CODES[data], base)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per span; equal spans have equal hashes wherever they lie."""
        return (self.sums[end] - self.sums[start]) * self.back[start]


def word_numbers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and for each word its place among them."""
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[start] += 1
    change[end] -= 1
    letters = data[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    edges = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; no pattern of letters makes different words agree, as it can with polynomials."""
    distinct, number = word_numbers(data, start, end)
    return np.fromiter(map(xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))[number]


def shingles(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every run of ``n`` words within a row."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + hashes[i : len(hashes) - n + 1 + i]
    inside = np.flatnonzero(row[: len(total)] == row[n - 1 :])
    return mixed(total[inside]), inside


def add_columns(
    docs: DataFrame,
    added: str,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    keep: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """``docs`` with further columns that ``compute`` gets from blocks of rows.

    ``added`` declares them ("name type, name type"); a column of ``docs`` with
    one of their names is replaced. ``keep`` lists the columns of ``docs`` to
    return, all by default, so that texts need not travel back.
    """
    new = T.StructType.fromDDL(added)
    passed = [f for f in docs.schema.fields if f.name not in new.names and (keep is None or f.name in keep)]
    names = [f.name for f in passed]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield pa.RecordBatch.from_arrays([*[block.column(n) for n in names], *compute(block)], [*names, *new.names])

    used = docs if keep is None else docs.select(*dict.fromkeys([*names, text]))
    return used.mapInArrow(run, T.StructType([*passed, *new.fields]))
