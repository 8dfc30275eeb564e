"""Removing every long string that occurs more than once, byte by byte.

Any byte covered by a string of ``LENGTH`` bytes that also starts somewhere else,
in another document or the same one, is removed. Sorting all suffixes of a corpus
would bring equal strings together, but needs several times its size. So the
sort is kept to the places where it can matter:

* Every window of ``LENGTH`` bytes has an anchor, its ``GRAM``-byte string with the
  smallest hash. Equal windows have equal anchors, so only windows whose anchor
  occurs twice can repeat. Neighbouring windows mostly share their anchor; they
  form a run.
* A run whose whole text occurs twice is settled: all its windows repeat.
* Of the other runs, one copy each of those that share an anchor goes to one task.
  There the suffixes starting at their windows are merge-sorted by the hash of
  their first ``LENGTH`` bytes, from polynomial hashes of prefixes, so a
  comparison costs the same whatever the length. Neighbours with equal hashes are
  verified on their bytes.

An anchor shared by very many different runs (a passage that countless documents
quote) would be too much for one task. Runs of such an anchor are told apart by
counting the hashes of their windows across the cluster instead.

Texts are UTF-8 bytes; null is empty. Texts shorter than ``LENGTH`` never change.
Repeated rows are copies of each other and go entirely; a text is cut alike in
all rows of its doc_id. Rows without a doc_id take no part and stay whole. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.shared import kept
from tabreg.llm.text import BASE, PrefixHash, add_columns, blocks, mixed, texts
from tabreg.sources.tables import read_table

LENGTH = 400
GRAM = 32
# Windows looked at in one go; also the range of positions packed beside a hash.
STRETCH = 1 << 21
# Different runs of one anchor that one task compares, at most.
GROUP_RUNS = 20_000
# Bytes that go into one polynomial hash.
PART = 128


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def string_hashes(sums: PrefixHash, start: np.ndarray, length: int) -> np.ndarray:
    """One hash per ``length``-byte string.

    Polynomials over hundreds of bytes agree for some different texts of few
    letters, so short parts are hashed and each is mixed in before the next.
    """
    total = np.zeros(len(start), dtype=np.uint64)
    for at in range(0, length, PART):
        total = mixed(total * np.uint64(BASE) + sums.spans(start + at, start + min(at + PART, length)))
    return total


def runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """All runs of windows with one anchor: row, anchor's hash, hash of the run's text, first and last start."""
    found: dict[str, list] = {"row": [], "anchor": [], "body": [], "first": [], "last": []}
    low = np.uint64(STRETCH * 2 - 1)
    for begin in range(0, len(data) - length + 1, STRETCH):
        part = data[begin : begin + STRETCH + length - 1]
        sums = PrefixHash.of_bytes(part)
        at = np.arange(len(part) - gram + 1)
        grams = mixed(sums.spans(at, at + gram))
        # Equal hashes are told apart by place, so the leftmost is taken.
        best = _least((grams & ~low) | at.astype(np.uint64), length - gram + 1)
        start = np.arange(len(best))
        row = np.searchsorted(offsets, start + begin, "right") - 1
        inside = start + begin + length <= offsets[row + 1]
        start, row, anchor = start[inside], row[inside], (best[inside] & low).astype(np.int64)
        if not len(start):
            continue
        edge = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]), True])
        first, last, anchor, row = start[edge[:-1]], start[edge[1:] - 1], anchor[edge[:-1]], row[edge[:-1]]
        # The first and the last window both hold the anchor, so together they cover the run.
        body = string_hashes(sums, first, length) * np.uint64(BASE) + string_hashes(sums, last, length)
        body = mixed(body + mixed((last - first).astype(np.uint64)))
        values = (row, grams[anchor], body, first + begin - offsets[row], last + begin - offsets[row])
        for name, value in zip(found, values):
            found[name].append(value)
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in found.items()}


def _lists(owner: np.ndarray, rows: int, columns: dict[str, np.ndarray]) -> pa.ListArray:
    """Values sorted by their row as one list of structs per row."""
    ends = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    values = [pa.array(v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int64)) for v in columns.values()]
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(values, list(columns)))


def text_runs(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """doc_id, anchor, body, first and last of every run."""

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        found = runs(*texts(block.column("text")), length, gram)
        return [_lists(found.pop("row"), block.num_rows, found)]

    kind = "runs array<struct<anchor:bigint,body:bigint,first:bigint,last:bigint>>"
    return add_columns(docs, kind, compute, keep=["doc_id"]).select("doc_id", F.inline("runs"))


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """True at each start of a ``length``-byte string that starts elsewhere too, within the pieces given."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    start = np.flatnonzero(np.arange(len(data)) + length <= ends)
    hashes = string_hashes(PrefixHash.of_bytes(data, base), start, length)
    order = np.argsort(hashes, kind="stable")  # a merge sort: equal strings stay in order of place
    equal = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    one, other = start[order[equal]], start[order[equal + 1]]
    # Neighbouring windows mostly repeat the same neighbours; each stretch is verified once.
    by_place = np.argsort(one, kind="stable")
    one, other = one[by_place], other[by_place]
    edge = np.flatnonzero(np.r_[True, (np.diff(one) != 1) | (np.diff(other) != 1), True][: len(one) + 1]) if len(one) else np.zeros(1, int)
    size = one[edge[1:] - 1] - one[edge[:-1]] + length
    for a in range(0, len(size), 4096):
        some = size[a : a + 4096]
        step = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        left = np.repeat(one[edge[a : a + len(some)]], some) + step
        right = np.repeat(other[edge[a : a + len(some)]], some) + step
        if not np.array_equal(data[left], data[right]):
            # Different strings with one hash: start over with another polynomial.
            return repeated_starts(data, offsets, length, (base * 5 + 2) % 2**64)
    found = np.zeros(len(data), dtype=bool)
    found[one] = found[other] = True
    return found


def _windows(pieces: DataFrame, length: int) -> DataFrame:
    """Windows that repeat among the pieces of one anchor, as ranges of starts: doc_id, first, last."""
    id_type = pieces.schema["doc_id"].dataType.simpleString()

    def resolve(table: pa.Table) -> pa.RecordBatch:
        data, offsets = texts(table.column("piece").combine_chunks().cast(pa.string(), safe=False))
        found = repeated_starts(data, offsets, length)
        edge = np.diff(np.r_[False, found, False].astype(np.int8))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        piece = np.searchsorted(offsets, first, "right") - 1
        shift = table.column("first").to_numpy()[piece] - offsets[piece]
        ids = table.column("doc_id").combine_chunks().take(pa.array(piece))
        return pa.RecordBatch.from_arrays([ids, pa.array(first + shift), pa.array(last + shift)], ["doc_id", "first", "last"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for block in blocks(batches, "piece"):
            anchors = block.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next block
            if cut or (held and held[-1].column("anchor")[-1].as_py() != anchors[0]):
                done = pa.Table.from_batches([*held, block.slice(0, cut)])
                held = []
                yield resolve(done)
            held.append(block.slice(cut))
        if held:
            yield resolve(pa.Table.from_batches(held))

    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first")
    return ordered.mapInArrow(run, f"doc_id {id_type}, first bigint, last bigint")


def _pieces(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` runs (doc_id, anchor, first, last, crowded) with their bytes, as ``piece``."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last", "crowded")).alias("runs"))

    def cut(block: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for text, wanted_runs in zip(block.column("text").cast(pa.binary()).to_pylist(), block.column("runs").to_pylist()):
            out.append([r | {"piece": text[r["first"] : r["last"] + length]} for r in wanted_runs])
        kinds = [("anchor", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("crowded", pa.bool_()), ("piece", pa.binary())]
        return [pa.array(out, pa.list_(pa.struct(kinds)))]

    kind = "pieces array<struct<anchor:bigint,first:bigint,last:bigint,crowded:boolean,piece:binary>>"
    joined = docs.join(lists, "doc_id")
    return add_columns(joined, kind, cut, keep=["doc_id", "runs"]).select("doc_id", F.inline("pieces"))


def _counted_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Like ``_windows``, by counting window hashes across the cluster: no anchor is too common for it."""

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        lists = []
        for piece, first in zip(block.column("piece").to_pylist(), block.column("first").to_pylist()):
            data = np.frombuffer(piece, np.uint8)
            start = np.arange(len(data) - length + 1)
            both = [string_hashes(PrefixHash.of_bytes(data, base), start, length) for base in (BASE, BASE * 5 + 2 & 2**64 - 1)]
            lists.append(_lists(np.zeros(len(start), np.int64), 1, {"h1": both[0], "h2": both[1], "at": start + first}))
        return [pa.concat_arrays(lists)]

    hashed = add_columns(pieces, "w array<struct<h1:bigint,h2:bigint,at:bigint>>", compute, keep=["doc_id", "first"], text="piece")
    windows = kept(hashed.select("doc_id", F.inline("w")))
    twice = windows.groupBy("h1", "h2").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return windows.join(twice, ["h1", "h2"]).select("doc_id", F.col("at").alias("first"), F.col("at").alias("last"))


def repeated_windows(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group_runs: int = GROUP_RUNS) -> DataFrame:
    """Ranges of starts (doc_id, first, last) of all ``length``-byte strings that occur more than once."""
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    found = kept(text_runs(docs, length, gram))
    bodies = found.groupBy("anchor", "body").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
    bodies = kept(bodies)
    anchors = bodies.groupBy("anchor").agg(F.count("*").alias("bodies")).filter("bodies > 1")
    settled = found.join(bodies.filter("copies > 1").select("anchor", "body"), ["anchor", "body"])
    wanted = bodies.join(anchors, "anchor").select("anchor", "one.*", (F.col("bodies") > group_runs).alias("crowded"))
    pieces = kept(_pieces(docs, wanted, length))
    return (
        settled.select("doc_id", "first", "last")
        .union(_windows(pieces.filter("not crowded"), length))
        .union(_counted_windows(pieces.filter("crowded"), length))
    )


def _remaining(text: bytes, ranges: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes removed and of separate cuts."""
    left, cuts, end = [], 0, 0
    at = 0  # everything before is kept or removed already
    for r in sorted(ranges or (), key=lambda r: r["first"]):
        if r["first"] > end or not cuts:
            left.append(text[at : r["first"]])
            cuts += 1
        end = max(end, r["last"] + length)
        at = end
    left.append(text[at:])
    rest = b"".join(left)
    return rest, len(text) - len(rest), cuts


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, group_runs: int = GROUP_RUNS) -> DataFrame:
    """doc_id, the remaining bytes as ``rest``, and n_bytes, n_removed and n_spans (separate cuts)."""
    ranges = repeated_windows(docs, length, gram, group_runs)
    lists = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    rows = docs.select("doc_id", "text").join(lists, "doc_id", "left")

    def cut(block: pa.RecordBatch) -> list[pa.Array]:
        whole = pc.fill_null(block.column("text"), "").cast(pa.binary()).to_pylist()
        out = [_remaining(t, r, length) for t, r in zip(whole, block.column("ranges").to_pylist())]
        rest, removed, spans = zip(*out)
        sizes = [len(t) for t in whole]
        return [pa.array(rest, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]

    kind = "rest binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return add_columns(rows, kind, cut, keep=["doc_id", "ranges"]).drop("ranges")


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what remains."""
    cut = without_repeated_strings(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
