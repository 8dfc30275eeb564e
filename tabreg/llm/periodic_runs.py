"""Stretches of words that repeat themselves, found through a grammar of the texts.

A run is a stretch whose words recur at a fixed distance, its smallest period, and
which its neighbours can't extend. Runs of at least ``LEAST`` words and ``TIMES``
periods are the loops that broken pages, templates and language models leave.

The words of many texts are first compressed into one grammar by Re-Pair: the pair
of symbols that occurs most often becomes a new symbol wherever it occurs, again and
again. A round replaces all pairs at once that are more frequent than the pairs
overlapping them. When a round gains less than ``LEAST_GAIN``, the symbols left in
each text are joined in pairs to a tree. Every run lies in some symbol whose two
halves meet inside it, so it is enough to look across that boundary, once per symbol
and not once per occurrence: a run of period p has 2p words on one side of it, of
which the first p equal the next p. The runs are then placed wherever the symbol
occurs in the texts, and of those with one period only the widest stay.

Spans are compared by hashes modulo a prime; the runs found are checked on the words
themselves, and other hashes are taken should one be wrong.

Null and empty texts have no runs, nor do those of fewer than ``LEAST`` words. Texts
don't affect each other, so repeated rows get equal results. A text of any length is
compressed whole. Columns other than those named are not read. An empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.text import add_columns, mixed, texts, word_numbers, words

LEAST = 6
TIMES = 4
# Share of the symbols that a round must remove for another to follow.
LEAST_GAIN = 0.01
# Periods tried in one go.
_STEP = 1 << 20

_PRIME = np.uint64(2**31 - 1)


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    x = (x & _PRIME) + (x >> np.uint64(31))
    x = (x & _PRIME) + (x >> np.uint64(31))
    return np.where(x >= _PRIME, x - _PRIME, x)


class ShiftHash:
    """Compares spans of a sequence with those a given distance further on."""

    def __init__(self, codes: np.ndarray, seed: int):
        base = np.uint64(np.random.default_rng(seed).integers(1 << 20, 2**31 - 2))
        size = 1
        self.powers = np.ones(1 << len(codes).bit_length(), dtype=np.uint64)
        while size < len(self.powers):
            step = _reduced(self.powers[size - 1 : size] * base)
            self.powers[size : 2 * size] = _reduced(self.powers[:size] * step)
            size *= 2
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        values = mixed(codes.astype(np.uint64) + np.uint64(seed + 1)) >> np.uint64(34)
        np.cumsum(_reduced(values * self.powers[: len(codes)]), out=self.sums[1:])

    def equal(self, at: np.ndarray, shift: np.ndarray, length: np.ndarray) -> np.ndarray:
        """False only where the ``length`` words from ``at`` differ from those ``shift`` further on."""
        here = _reduced(self.sums[at + length] - self.sums[at])
        there = _reduced(self.sums[at + shift + length] - self.sums[at + shift])
        return _reduced(here * self.powers[shift]) == there

    def reach(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How far the sequence equals itself ``shift`` further on, from ``at`` forwards or back."""
        low, high = np.zeros_like(most), most
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at - middle if back else at, shift, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def grammar(symbols: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols made of two others: their first occurrence (start, middle, end), and all (symbol, start).

    ``symbols`` are the words' numbers and ``opens`` is True where a text begins.
    """
    at, size = np.arange(len(symbols)), np.ones(len(symbols), dtype=np.int64)
    total = int(symbols.max()) + 1 if len(symbols) else 0
    spans, owners, places = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    made = 0

    def join(chosen: np.ndarray, kind: np.ndarray) -> None:
        nonlocal symbols, at, size, opens, total, made
        _, example, number = np.unique(kind, return_index=True, return_inverse=True)
        first = chosen[example]
        middle = at[first] + size[first]
        spans.append(np.column_stack([at[first], middle, middle + size[first + 1]]))
        owners.append(made + number)
        places.append(at[chosen])
        symbols[chosen] = total + number
        size[chosen] += size[chosen + 1]
        stay = np.ones(len(symbols), dtype=bool)
        stay[chosen + 1] = False
        symbols, at, size, opens = symbols[stay], at[stay], size[stay], opens[stay]
        total, made = total + len(first), made + len(first)

    while len(symbols) > 1:
        kind = pa.array(symbols[:-1] * total + symbols[1:]).dictionary_encode().indices.to_numpy().astype(np.int64)
        inside = ~opens[1:]
        count = np.bincount(kind[inside], minlength=int(kind.max()) + 1)
        weight = np.where(inside & (count[kind] > 1), count[kind] << 31 | (mixed(kind.astype(np.uint64)) >> np.uint64(33)).astype(np.int64), 0)
        # A repeated symbol makes overlapping pairs of one kind; every other one of them can be taken.
        new = np.r_[True, (kind[1:] != kind[:-1]) | (inside[1:] != inside[:-1])]
        stretch, head = np.cumsum(new) - 1, np.flatnonzero(new)
        heavy = weight[head]
        wins = (heavy > np.r_[0, heavy[:-1]]) & (heavy > np.r_[heavy[1:], 0])
        chosen = np.flatnonzero(wins[stretch] & ((np.arange(len(kind)) - head[stretch]) % 2 == 0))
        if len(chosen) <= LEAST_GAIN * len(symbols):
            break
        join(chosen, kind[chosen])
    while not opens.all():
        head = np.flatnonzero(opens)
        place = np.arange(len(symbols)) - head[np.cumsum(opens) - 1]
        chosen = np.flatnonzero((place[:-1] % 2 == 0) & ~opens[1:])
        join(chosen, chosen)
    return np.concatenate(spans), np.concatenate(owners), np.concatenate(places)


def _across(spans: np.ndarray, hashes: ShiftHash) -> tuple[np.ndarray, ...]:
    """Runs around the middle of each span, within it: span, start, end, period."""
    found = []
    start, middle, end = spans.T
    for ahead, room in ((True, end - middle), (False, middle - start)):
        periods = np.where(end - start >= LEAST, np.minimum(room // 2, (end - start) // TIMES), 0)
        edges = np.concatenate([[0], np.cumsum(periods)])
        for low in range(0, edges[-1], _STEP):
            step = np.arange(low, min(low + _STEP, edges[-1]))
            span = np.searchsorted(edges, step, "right") - 1
            period = step - edges[span] + 1
            at = middle[span] - (0 if ahead else 2 * period)
            hit = np.flatnonzero(hashes.equal(at, period, period))
            span, period = span[hit], period[hit]
            at = middle[span] - (0 if ahead else period)
            back = hashes.reach(at, period, at - start[span], back=True)
            on = hashes.reach(at, period, end[span] - period - at, back=False)
            found.append((span, at - back, at + on + period, period))
    span, first, last, period = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 4
    long = last - first >= np.maximum(LEAST, TIMES * period)
    return span[long], first[long], last[long], period[long]


def _widest(first: np.ndarray, last: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs that lie in no other of their period, with their smallest period, by start."""
    order = np.lexsort((-last, first, period))
    first, last, period = first[order], last[order], period[order]
    # Of one period, a run is contained in another if it ends no later than one that begins before.
    reach = np.maximum.accumulate(last + period * (int(last.max(initial=0)) + 1))
    new = np.r_[True, reach[1:] > reach[:-1]][: len(first)]
    first, last, period = first[new], last[new], period[new]
    order = np.lexsort((period, last, first))
    first, last, period = first[order], last[order], period[order]
    least = np.r_[True, (first[1:] != first[:-1]) | (last[1:] != last[:-1])][: len(first)]
    return first[least], last[least], period[least]


def runs(symbols: np.ndarray, opens: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run of the words, by start and then end."""
    spans, owners, places = grammar(symbols.copy(), opens)
    span, first, last, period = _across(spans, ShiftHash(symbols, seed))
    # To all occurrences of the symbols that hold runs.
    order = np.argsort(owners, kind="stable")
    edges = np.searchsorted(owners[order], np.arange(len(spans) + 1))
    times = np.diff(edges)[span]
    run = np.repeat(np.arange(len(span)), times)
    occurrence = np.repeat(edges[span] - np.cumsum(times) + times, times) + np.arange(times.sum())
    shift = places[order[occurrence]] - spans[span[run], 0]
    first, last, period = _widest(first[run] + shift, last[run] + shift, period[run])
    compared = last - first - period
    at = np.repeat(first - np.cumsum(compared) + compared, compared) + np.arange(compared.sum())
    if not np.array_equal(symbols[at], symbols[at + np.repeat(period, compared)]):
        return runs(symbols, opens, seed + 1)
    return first, last, period


def with_runs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs``, then ``runs`` and ``collapsed``.

    ``runs`` holds start (a word's number, from 0), length and period, by start and
    then period. ``collapsed`` is the text with its words one space apart, without
    those that a run repeats: only its first period stays.
    """

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = texts(pc.fill_null(block.column("text"), ""))
        start, end, row = words(data, offsets)
        _, symbols = word_numbers(data, start, end)
        first, last, period = runs(symbols, np.r_[True, row[1:] != row[:-1]][: len(row)])
        order = np.lexsort((period, first))
        first, last, period = first[order], last[order], period[order]

        change = np.zeros(len(start) + 1, dtype=np.int64)
        np.add.at(change, first + period, 1)
        np.add.at(change, last, -1)
        stay = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        # A word's own bytes and, if another follows in its text, the one behind it as a space.
        more = np.r_[row[stay][1:] == row[stay][:-1], False][: len(stay)]
        spaced = data.copy()
        spaced[end[stay][more]] = 0x20
        taken = np.zeros(len(data) + 1, dtype=np.int64)
        taken[start[stay]] += 1
        np.subtract.at(taken, end[stay] + more, 1)
        bytes_kept = np.cumsum(taken[:-1]) > 0
        ends = np.concatenate([[0], np.cumsum(bytes_kept)])[offsets]
        collapsed = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(spaced[bytes_kept])])

        word_edges = np.searchsorted(row, np.arange(block.num_rows + 1))
        owner = np.searchsorted(word_edges, first, "right") - 1
        values = [first - word_edges[owner], last - first, period]
        listed = pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "length", "period"])
        run_edges = np.searchsorted(owner, np.arange(block.num_rows + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(run_edges, listed), collapsed.cast(pa.large_string()).cast(pa.string())]

    # The texts travel under a name of their own, so that any column may be kept.
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    added = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return add_columns(rows, added, compute, keep=["row"]).select("row.*", "runs", "collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    # The most periods first, then the smallest start and period.
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("n"))
    )
    return (
        with_runs(docs, ["doc_id"])
        .withColumn("top", F.array_max(ranked))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("top.s")).alias("start"),
            F.col("top.n").alias("length"),
            (-F.col("top.p")).alias("period"),
            F.expr("1000 * top.n div -top.p").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
