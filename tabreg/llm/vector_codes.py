"""Embeddings compressed to a byte per part, by product quantization in exact integers.

Components become whole numbers, ``floor(SCALE * x)``. Vectors are cut into equal
parts, and each part position has a codebook of entries. Lloyd's rounds assign every
part to the nearest entry and then move each entry to the mean of its parts.

Only what a move can change is computed again. Every part remembers its entry and the
exact distance to it. If that entry didn't move, the part is compared with the entries
that did, and with nothing else. If it moved, the part is compared with all. Of equally
near entries the one with the lower index wins in both cases, so the outcome is that of
comparing everything. When no entry moves, the rounds are over.

The entries begin as the parts of the vectors with the smallest ids; rows with one id
have a fixed order. Vectors that are null or hold a null or
non-finite component are dropped; repeated rows are coded each. With fewer vectors than
entries, codebooks are smaller. All vectors must have one length, a multiple of the
number of parts, and components small enough for exact distances in 64 bits (over 100
million for parts of a hundred components); otherwise the job fails and says so. Only
the named columns are read. An empty table gives an empty result.

Rounds pass over cached rows. The driver gets sums for each entry, whose number
doesn't depend on the rows. A lost executor's rows are computed again from the input,
through as many steps as there were rounds.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.shared import kept
from tabreg.sources.tables import read_table

PARTS = 8
ENTRIES = 16  # per codebook, 256 at most
ROUNDS = 6
SCALE = 4096


def whole_numbers(column: pa.Array, parts: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector is complete, and those vectors in whole numbers."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(column.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False) & (bad[ends[1:]] == bad[ends[:-1]]))
    widths = np.unique(sizes[rows])
    if not len(widths):
        return rows, np.zeros((0, parts), dtype=np.int64)
    if len(widths) > 1 or widths[0] % parts or not widths[0]:
        raise ValueError(f"vectors need one length that {parts} divides, not {widths.tolist()}")
    at = ends[rows][:, None] + np.arange(widths[0])
    scaled = np.floor(scale * values[at])
    most = math.isqrt((2**63 - 1) // int(widths[0] // parts)) // 2
    if np.abs(scaled).max() > most:
        raise ValueError(f"components must lie within {most / scale} of 0")
    return rows, scaled.astype(np.int64)


def distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``part`` to each entry."""
    return ((part[:, None, :] - entries) ** 2).sum(axis=2)


def reassign(vectors: np.ndarray, codes: np.ndarray, nearest: np.ndarray, books: np.ndarray, moved: np.ndarray) -> None:
    """Update ``codes`` and the distances ``nearest`` after the entries marked in ``moved`` changed.

    ``vectors`` is (rows, parts, width), ``books`` (parts, entries, width).
    """
    for p in range(len(books)):
        entries = np.flatnonzero(moved[p])
        if not len(entries):
            continue
        part, code, least = vectors[:, p], codes[:, p], nearest[:, p]
        lost = moved[p][code]
        rows = np.flatnonzero(lost)
        every = distances(part[rows], books[p])
        code[rows] = every.argmin(axis=1)
        least[rows] = every.min(axis=1)
        rows = np.flatnonzero(~lost)
        some = distances(part[rows], books[p][entries])
        best, entry = some.min(axis=1), entries[some.argmin(axis=1)]
        closer = (best < least[rows]) | ((best == least[rows]) & (entry < code[rows]))
        code[rows[closer]], least[rows[closer]] = entry[closer], best[closer]


def _matrix(column: pa.Array, kind: str, rows: int) -> np.ndarray:
    """A column of equally long binary values as a writable matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1).copy()


def _binary(values: np.ndarray) -> pa.Array:
    raw, width = values.tobytes(), values.itemsize * values.shape[1]
    return pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.binary())


def _numbered(vectors: DataFrame, column: str, keep: list[str], parts: int, scale: int) -> DataFrame:
    """``row`` (the columns kept) and ``numbers``, without incomplete vectors."""
    rows = vectors.select(F.struct(*keep).alias("row"), F.col(column).alias("vector"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            complete, numbers = whole_numbers(batch.column("vector"), parts, scale)
            if len(complete):
                yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(complete)), _binary(numbers)], ["row", "numbers"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, numbers binary")


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with ``codes`` and ``nearest`` brought up to date with the codebooks."""
    parts = len(books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = _matrix(batch.column("numbers"), "<i8", batch.num_rows)
            if numbers.shape[1] != parts * books.shape[2]:
                raise ValueError("vectors need one length")
            if "codes" in batch.schema.names:
                codes, nearest = (_matrix(batch.column(c), k, batch.num_rows) for c, k in (("codes", "u1"), ("nearest", "<i8")))
            else:
                codes = np.zeros((batch.num_rows, parts), np.uint8)
                nearest = np.zeros((batch.num_rows, parts), np.int64)
            reassign(numbers.reshape(batch.num_rows, parts, -1), codes, nearest, books, moved)
            columns = [batch.column("row"), batch.column("numbers"), _binary(codes), _binary(nearest), pa.array(nearest.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "numbers", "codes", "nearest", "error"])

    kind = state.schema["row"].dataType.simpleString()
    return state.mapInArrow(run, f"row {kind}, numbers binary, codes binary, nearest binary, error bigint")


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width), np.int64)
        count = np.zeros(parts * entries, np.int64)
        for batch in batches:
            if batch.num_rows:
                slot = (_matrix(batch.column("codes"), "u1", batch.num_rows) + np.arange(parts) * entries).ravel()
                np.add.at(sums, slot, _matrix(batch.column("numbers"), "<i8", batch.num_rows).reshape(-1, width))
                count += np.bincount(slot, minlength=len(count))
        used = np.repeat(np.flatnonzero(count), width)
        at = np.tile(np.arange(width), len(used) // width)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (used, at, sums[used, at], count[used])], ["slot", "at", "total", "n"])

    partial = state.select("numbers", "codes").mapInArrow(run, "slot bigint, at bigint, total bigint, n bigint")
    books = books.reshape(-1, width).copy()
    for slot, at, total, n in partial.groupBy("slot", "at").agg(F.sum("total"), F.sum("n")).collect():
        books[slot, at] = total // n
    return books.reshape(parts, entries, width)


def compress(
    vectors: DataFrame,
    keep: list[str],
    key: str = "vec_id",
    column: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all complete vectors, and the codebooks (parts, entries, width).

    The table holds ``row`` (the columns ``keep``, ``key`` among them), ``codes`` (a byte
    for each part) and ``error``, the squared distance in whole numbers.
    """
    state = _numbered(vectors, column, keep, parts, scale).persist()
    first = state.orderBy(F.col(f"row.{key}").asc_nulls_last(), F.hex("numbers")).limit(entries).select("numbers").collect()
    width = len(first[0]["numbers"]) // 8 // parts if first else 0
    numbers = np.frombuffer(b"".join(r["numbers"] for r in first), "<i8").reshape(len(first), parts, width)
    books = numbers.transpose(1, 0, 2).copy()
    moved = np.ones(books.shape[:2], dtype=bool)
    for done in range(rounds + 1):
        before, state = state, _assigned(state, books, moved).persist()
        if done == rounds or not moved.any():
            break
        means = _means(state, books)
        before.unpersist()
        moved = (means != books).any(axis=2)
        books = means
    coded = kept(state.select("row", "codes", "error"))
    before.unpersist()
    state.unpersist()
    return coded, books



def decode(codes: list[bytes], books: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vectors that codes stand for: the middle of each component's whole number."""
    code = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), len(books))
    return (books[np.arange(len(books)), code].reshape(len(codes), -1) + 0.5) / scale


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every embedding, its error, that of all embeddings with its label, and a digest of the codebooks."""
    coded, books = compress(read_table(spark, sf_dir, "embeddings"), ["vec_id", "label"])
    # A label may stand for many rows; they meet its sum in several tasks.
    salts = 16
    rows = coded.select("row.*", "codes", "error", F.pmod(F.xxhash64("row.vec_id"), F.lit(salts)).alias("salt"))
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    sums = sums.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("to"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
