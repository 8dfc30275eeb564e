"""Finding benchmark items inside training documents by greedy string tiling.

A test item leaks when much of its text stands in a document, in whatever order.
Word runs of five that a document shares with an item are the seeds; only pairs
with enough seeds are compared in full. The comparison covers both texts with
tiles: the longest run of words that both have left is marked in both, again and
again, until no run of ``LEAST`` words is left. Runs of one length are found by
Karp-Rabin, comparing rolling hashes and then the words themselves; since a
shared run contains shared shorter ones, the longest length is found by bisection.
The pair leaks if tiles cover at least ``COVERAGE`` of the item's words, so moved
passages count as much as passages left in place.

Words compare in lower case, and anything but letters and digits separates them.
Items with fewer than ``LEAST`` words have no seed and never leak, nor do null
texts. Repeated items are reported each. Repeated documents get equal results.
Empty tables give empty results.

Seeds meet by joins, so benchmarks may be of any size. Documents first drop the word
runs that no item has, by a table of ``TABLE_BITS`` bits that every task gets. The
rest are joined with the items' seeds, each spread over ``SPREAD`` parts in case very
many documents share it. Texts are fetched only for pairs with enough seeds, and equal
texts are compared once. Pairs of longest runs that tie are marked in the order of
their place in the item, then in the document. Very long texts are compared whole.
A column of the documents called ``leaks`` is replaced, all others stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.shared import BROADCAST_ROWS, broadcast_if_few, kept
from tabreg.llm.text import PrefixHash, add_columns, shingles, texts, word_hashes, words
from tabreg.sources.tables import read_table

LEAST = 5
COVERAGE = 0.5
# Bits of the table of seeds, as a power of two: 16 MB.
TABLE_BITS = 27
SPREAD = 16
# Items compared with a document in one go.
ITEMS_AT_ONCE = 100

# ASCII bytes other than digits and small letters separate words.
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[48:58] = _BREAKS[97:123] = _BREAKS[128:] = False


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word of the lower-cased texts."""
    data, offsets = texts(pc.utf8_lower(pc.fill_null(column, "")))
    start, end, row = words(data, offsets, _BREAKS)
    return word_hashes(data, start, end), row


def _free_runs(marked: np.ndarray, length: int) -> np.ndarray:
    """Starts of runs of ``length`` words without a mark."""
    total = np.concatenate([[0], np.cumsum(marked)])
    return np.flatnonzero(total[length:] == total[:-length])


def tiles(item: np.ndarray, doc: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (start in item, start in doc, length), longest first."""
    in_item, in_doc = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    item_hash, doc_hash = PrefixHash(item), PrefixHash(doc)

    def shared(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        a, b = _free_runs(in_item, length), _free_runs(in_doc, length)
        ha, hb = item_hash.spans(a, a + length), doc_hash.spans(b, b + length)
        return a, b, ha, hb

    found: list[tuple[int, int, int]] = []
    longest = min(len(item), len(doc))
    while longest >= least:
        low, high = least - 1, longest  # the longest shared length lies in low..high
        while low < high:
            middle = (low + high + 1) // 2
            _, _, ha, hb = shared(middle)
            low, high = (middle, high) if np.isin(ha, hb).any() else (low, middle - 1)
        if low < least:
            break
        a, b, ha, hb = shared(low)
        common = np.isin(hb, ha)
        places: dict[int, list[int]] = {}
        for at, h in zip(b[common].tolist(), hb[common].tolist()):
            places.setdefault(h, []).append(at)
        for at, h in zip(a.tolist(), ha.tolist()):
            for other in places.get(h, ()):
                if in_item[at : at + low].any():
                    break
                same = np.array_equal(item[at : at + low], doc[other : other + low])
                if same and not in_doc[other : other + low].any():
                    in_item[at : at + low] = in_doc[other : other + low] = True
                    found.append((at, other, low))
        longest = low - 1
    return found


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.ListArray:
    """``values``, sorted by the row that owns them, as one list per row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def same_text(text: Column | str) -> Column:
    """A 16-byte digest that stands for the text; null for null."""
    return F.unhex(F.md5(text))


def item_seeds(items: DataFrame) -> DataFrame:
    """item, n_words, seed and place (its first word) of all word runs of the items."""

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        hashes, row = plain_words(block.column("text"))
        ends = np.searchsorted(row, np.arange(block.num_rows + 1))
        seeds, first = shingles(hashes, row, LEAST)
        places = pa.array(first - ends[row[first]], pa.int32())
        found = pa.StructArray.from_arrays([pa.array(seeds.view(np.int64)), places], ["seed", "place"])
        return [pa.array(np.diff(ends), pa.int32()), _lists(found, row[first], block.num_rows)]

    kind = "n_words int, seeds array<struct<seed:bigint,place:int>>"
    return add_columns(items, kind, compute, keep=["item"]).select("item", "n_words", F.inline("seeds"))


def seed_table(seeds: DataFrame) -> np.ndarray:
    """A bit for the leading bits of every seed; its size does not depend on their number."""
    place = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    filled = seeds.select(place.alias("place")).groupBy(F.expr("place div 64").alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[filled.column("slot").to_numpy()] = filled.column("bits").to_numpy()
    return table.view(np.uint64)


def shared_seeds(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """The word runs of each text (key, seed) that may be seeds."""
    table = docs.sparkSession.sparkContext.broadcast(seed_table(seeds))

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        hashes, row = plain_words(block.column("text"))
        runs, first = shingles(hashes, row, LEAST)
        place = runs >> np.uint64(64 - TABLE_BITS)
        hit = (table.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return [_lists(pa.array(runs[hit].view(np.int64)), row[first[hit]], block.num_rows)]

    return add_columns(docs, "seeds array<bigint>", compute, keep=["key"]).select("key", F.explode("seeds").alias("seed")).distinct()


def candidates(docs: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    """Pairs of texts (key, item) whose common seeds could cover enough of the item."""
    seeds = kept(item_seeds(items))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    met = (
        shared_seeds(docs, seeds)
        .withColumn("part", F.pmod(F.xxhash64("key"), F.lit(SPREAD)).cast("int"))
        .join(seeds.select("*", parts), ["seed", "part"])
        .groupBy("key", "item", "n_words")
        .agg(F.array_sort(F.collect_set("place")).alias("places"))
    )
    covered = F.aggregate(
        "places",
        F.struct(F.lit(-LEAST).alias("last"), F.lit(0).alias("n")),
        lambda s, at: F.struct(at.alias("last"), (s["n"] + F.least(F.lit(LEAST), at - s["last"])).alias("n")),
    )["n"]
    return met.filter(covered >= coverage * F.col("n_words")).select("key", "item")


def _tiled(pairs: DataFrame, coverage: float) -> DataFrame:
    """key, item, coverage and tiles of the leaks among texts given with ``items`` (item, item_text)."""
    kind = pa.list_(pa.struct([("item", pa.binary()), ("coverage", pa.float64()), ("tiles", pa.int32())]))

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        doc_words, doc_row = plain_words(block.column("text"))
        lists = block.column("items")
        listed = lists.flatten()
        item_words, item_row = plain_words(listed.field("item_text"))
        doc_ends = np.searchsorted(doc_row, np.arange(block.num_rows + 1))
        item_ends = np.searchsorted(item_row, np.arange(len(listed) + 1))
        names = listed.field("item").to_pylist()
        found: list[list[dict]] = [[] for _ in range(block.num_rows)]
        for i, row in enumerate(np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy()).tolist()):
            item = item_words[item_ends[i] : item_ends[i + 1]]
            tiling = tiles(item, doc_words[doc_ends[row] : doc_ends[row + 1]])
            covered = sum(length for _, _, length in tiling)
            if covered >= coverage * len(item):
                found[row].append({"item": names[i], "coverage": covered / len(item), "tiles": len(tiling)})
        return [pa.array(found, kind)]

    declared = "found array<struct<item:binary,coverage:double,tiles:int>>"
    return add_columns(pairs, declared, compute, keep=["key", "items"]).select("key", F.inline("found"))


def text_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Every leak, once for equal texts: key (see ``same_text``), item_id, coverage and number of tiles."""
    docs = docs.filter("text is not null").select(same_text("text").alias("key"), "text")
    named = benchmark.filter("text is not null").select("item_id", same_text("text").alias("item"), "text")
    items = named.select("item", "text").dropDuplicates(["item"])
    pairs = kept(candidates(docs, items, coverage))
    numbered = F.row_number().over(Window.partitionBy("key").orderBy("item"))
    lists = (
        pairs.withColumn("portion", F.floor((numbered - 1) / ITEMS_AT_ONCE))
        .join(items.withColumnRenamed("text", "item_text"), "item")
        .groupBy("key", "portion")
        .agg(F.collect_list(F.struct("item", "item_text")).alias("items"))
    )
    wanted = docs.join(broadcast_if_few(pairs.select("key").distinct()), "key", "left_semi").dropDuplicates(["key"])
    found = _tiled(wanted.join(lists, "key").select("key", "text", "items"), coverage)
    return kept(found.join(named.select("item", "item_id"), "item").select("key", "item_id", "coverage", "tiles"))


def with_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``leaks``: item_id, coverage and number of tiles of every item that leaks into the text."""
    found = text_leaks(docs, benchmark, coverage)
    leaks = F.array_sort(F.collect_list(F.struct("item_id", "coverage", "tiles"))).alias("leaks")
    lists = found.groupBy("key").agg(leaks)
    few = found.count() <= BROADCAST_ROWS
    passed = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c != "leaks"]
    rows = docs.select(F.struct(*passed).alias("row"), same_text("text").alias("key"))
    joined = rows.join(F.broadcast(lists) if few else lists, "key", "left")
    return joined.select("row.*", F.coalesce("leaks", F.array().cast(lists.schema["leaks"].dataType)).alias("leaks"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that leaks into it."""
    docs = read_table(spark, sf_dir, "documents")
    found = with_leaks(docs, read_table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.inline("leaks"))
