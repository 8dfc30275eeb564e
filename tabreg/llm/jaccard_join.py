"""Exact similarity join of documents on their sets of shingles, of three words by default.

Two similar sets differ in few shingles: in at most H, which is a ninth of the
smaller set at a similarity of 0.9 and a quarter at 0.8. The universe of shingles is hashed into segments. A pair that
differs in at most H shingles agrees fully on all but H of its segments, so
sharing a segment's hash leads from one to the other (pigeonhole). H, and with
it the number of segments, follows from a band of set sizes; a document near the
edge of its band also takes part in the band below, where its smaller partners are.

What a document must be indexed under is allocated by cost:

* In most bands there are more segments than the H + 1 needed, by the part ``SPARE``.
  Of all, a document may leave out those it shares with the most others, down to
  H + 1. Segments that nobody shares cost nothing and come first, so most documents
  are done without meeting anyone.
* Small sets would have segments of a few shingles, which many documents share by
  chance. They have few large segments instead, indexed whole and with each one
  shingle left out; then a pair need only agree on a segment up to one shingle.

Candidates are verified on the words of their texts. Equal sets are joined first and then
stand as one document. In each index entry, all documents are compared with the
most typical one; what is connected by that needs no further comparison, so a
large group of near copies costs one comparison each and not one per pair. Only
documents still apart are compared with each other. No pair is compared whose
parity sketches rule it out: a sketch holds, for each of ``SKETCH`` bits, whether
an odd number of shingles falls on it, so two sketches differ in at most as many
bits as the sets differ in shingles.

A-Z are lower-cased; texts with fewer words than a shingle have the whole text as
their only shingle. Null texts and texts without words have an empty set and link with
nothing. Repeated rows are copies of each other. An empty table gives an empty
result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.llm.components import components
from tabreg.llm.shared import broadcast_if_few, kept
from tabreg.llm.text import PrefixHash, add_columns, mixed, shingles, texts, word_hashes, word_numbers, words
from tabreg.sources.tables import read_table

WORDS = 3
SIMILAR = 90  # percent
BAND_RATIO = 1.5
# Up to this many differences, sets have large segments with one shingle left out.
FEW_DIFFERENCES = 3
# Segments beyond those needed. More of them leave more to choose from and to index.
SPARE = 0.25

# Bits of the sketch that rules out pairs before their texts are compared.
SKETCH = 512

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted, and where each text's begin (rows + 1 offsets)."""
    data, offsets = texts(pc.ascii_lower(pc.fill_null(column, "")))
    start, end, row = words(data, offsets)
    hashes = word_hashes(data, start, end)
    found, first = shingles(hashes, row, n)
    owner = row[first]
    count = np.bincount(row, minlength=len(column))
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        begin = np.searchsorted(row, short)
        whole = mixed(PrefixHash(hashes).spans(begin, begin + count[short]) + count[short].astype(np.uint64))
        found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    return _distinct(found, owner, len(column))


def _distinct(found: np.ndarray, owner: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row, sorted, and where each row's begin."""
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    return found, np.searchsorted(owner, np.arange(rows + 1))


def numbered_sets(column: pa.Array, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_sets``, with numbers that stand for the very words; they hold for this column only."""
    data, offsets = texts(pc.ascii_lower(pc.fill_null(column, "")))
    start, end, row = words(data, offsets)
    distinct, number = word_numbers(data, start, end)
    begin = np.searchsorted(row, np.arange(len(column) + 1))
    left = begin[1:][row] - np.arange(len(row))  # words from here to the end of the text
    first = np.flatnonzero((left >= n) | ((left < n) & (np.arange(len(row)) == begin[row])))
    code = number[first]
    for i in range(1, n):
        inside = i < left[first]
        following = np.where(inside, number[np.where(inside, first + i, first)], len(distinct))
        code = pa.array(code * (len(distinct) + 1) + following).dictionary_encode().indices.to_numpy().astype(np.int64)
    return _distinct(code, row[first], len(column))


class Bands:
    """Bands of set sizes, with the differences that their pairs can have and their segments."""

    def __init__(self, similar: int = SIMILAR, largest: int = 1 << 40):
        self.similar = similar
        edges = [-(-similar // (100 - similar))]  # smaller sets only link with equal ones
        while edges[-1] < largest:
            edges.append(int(edges[-1] * BAND_RATIO) + 1)
        self.edges = np.array(edges)
        self.differences = (self.edges[1:] - 1) * (100 - similar) // similar
        self.few = self.differences <= FEW_DIFFERENCES
        self.segments = np.where(
            self.few, (self.differences + 2) // 2, np.ceil((1 + SPARE) * (self.differences + 1)).astype(np.int64)
        )

    def of(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, band) of the band that each size lies in, then of the band below where it has partners."""
        own = np.searchsorted(self.edges, sizes, "right") - 1
        rows = np.flatnonzero(own >= 0)
        below = np.flatnonzero((own > 0) & (-(-self.similar * sizes // 100) < self.edges[np.maximum(own, 0)]))
        return [(rows, own[rows]), (below, own[below] - 1)]


def index_keys(found: np.ndarray, offsets: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys and rows of all index entries; the low six bits of a key are its band."""
    sizes = np.diff(offsets)
    keys, owners = [], []
    for rows, band in bands.of(sizes):
        if not len(rows):
            continue
        segments = bands.segments[band]
        base = np.cumsum(segments) - segments
        size = sizes[rows]
        item = np.repeat(np.arange(len(rows)), size)
        member = found[np.repeat(offsets[rows] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        spread = mixed(member * _SPREAD)
        at = base[item] + (spread % segments[item].astype(np.uint64)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        running = np.concatenate([[np.uint64(0)], np.cumsum(spread[order], dtype=np.uint64)])
        edges = np.searchsorted(at[order], np.arange(segments.sum() + 1))
        sums = running[edges[1:]] - running[edges[:-1]]
        whose = np.repeat(np.arange(len(rows)), segments)
        place = (np.arange(len(sums)) - base[whose]).astype(np.uint64)
        few = bands.few[band][item]
        sums = np.concatenate([sums, (sums[at] - spread)[few]])
        place = np.concatenate([place, place[at][few]])
        whose = np.concatenate([whose, item[few]])
        key = mixed(mixed(sums + place * _SPREAD) + band[whose].astype(np.uint64))
        keys.append((key & ~np.uint64(63)) | band[whose].astype(np.uint64))
        owners.append(rows[whose])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def set_hashes(docs: DataFrame, width: int = WORDS) -> DataFrame:
    """doc_id, the size of its set, a 128-bit hash of the set and its parity sketch."""

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        found, offsets = shingle_sets(block.column("text"), width)
        sums = []
        for salt in (1, 2):
            running = np.concatenate([[np.uint64(0)], np.cumsum(mixed(found + np.uint64(salt)), dtype=np.uint64)])
            sums.append((running[offsets[1:]] - running[offsets[:-1]]).view(np.int64))
        sizes = np.diff(offsets)
        bit = np.repeat(np.arange(len(sizes)), sizes) * SKETCH + (found % np.uint64(SKETCH)).astype(np.int64)
        odd = np.bincount(bit, minlength=SKETCH * len(sizes)) & 1
        sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
        ends = np.arange(len(sizes) + 1, dtype=np.int32) * (SKETCH // 64)
        return [pa.array(sizes), *map(pa.array, sums), pa.ListArray.from_arrays(ends, pa.array(sketch))]

    return add_columns(docs, "n bigint, h1 bigint, h2 bigint, sketch array<bigint>", compute, keep=["doc_id"])


def index_entries(docs: DataFrame, bands: Bands, width: int = WORDS) -> DataFrame:
    """doc_id and ``key`` of every index entry."""

    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        keys, owners = index_keys(*shingle_sets(block.column("text"), width), bands)
        order = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[order], np.arange(block.num_rows + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(ends, pa.array(keys[order].view(np.int64)))]

    return add_columns(docs, "keys array<bigint>", compute, keep=["doc_id"]).select("doc_id", F.explode("keys").alias("key"))


def shared_entries(docs: DataFrame, sets: DataFrame, bands: Bands, width: int = WORDS) -> DataFrame:
    """The entries under which documents must meet: key, doc_id and ``typical`` (lower is more typical)."""
    # Windows count and select in a single shuffle of all entries; a join would take two.
    alike = Window.partitionBy("key")
    shared = (
        index_entries(docs, bands, width)
        .select("key", "doc_id", *[f("doc_id").over(alike).alias(n) for f, n in ((F.count, "sharers"), (F.min, "low"), (F.max, "high"))])
        .filter("low < high")
        .drop("low", "high")
    )
    # Of equal sets one document stays.
    firsts = sets.filter("doc_id = first").select("doc_id").distinct()
    band = F.col("key").bitwiseAND(63).cast("int") + 1
    look = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values[:64]]), band)
    mine = Window.partitionBy("doc_id", "band")
    return (
        shared.join(firsts, "doc_id")
        .withColumn("band", band)
        .withColumn("alone", look(bands.segments) - F.count("*").over(mine))
        .withColumn("rank", F.row_number().over(mine.orderBy("sharers", "key")))
        .filter(look(bands.few).cast("boolean") | (F.col("rank") <= look(bands.differences) + 1 - F.col("alone")))
        .select("key", "doc_id", F.col("alone").alias("typical"))
    )


def may_be_similar(similar: int) -> Column:
    """False only for pairs whose sizes or sketches prove them too different."""
    bits = sum(F.bit_count(F.get("sketch", i).bitwiseXOR(F.get("other_sketch", i))) for i in range(SKETCH // 64))
    sizes_fit = 100 * F.least("n", "other_n") >= similar * F.greatest("n", "other_n")
    return sizes_fit & ((100 + similar) * bits <= (100 - similar) * (F.col("n") + F.col("other_n")))


def verified(pairs: DataFrame, docs: DataFrame, similar: int = SIMILAR, width: int = WORDS) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    ids = kept(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    candidates = kept(docs.select("doc_id", "text").join(broadcast_if_few(ids), "doc_id", "left_semi"))
    text = lambda side: candidates.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))

    def compare(block: pa.RecordBatch) -> list[pa.Array]:
        rows = block.num_rows
        found, offsets = numbered_sets(pa.concat_arrays([block.column("text_a"), block.column("text_b")]), width)
        size = np.diff(offsets)
        pair = np.repeat(np.arange(2 * rows) % rows, size)
        order = np.lexsort((found, pair))
        found, pair = found[order], pair[order]
        same = np.bincount(pair[1:][(found[1:] == found[:-1]) & (pair[1:] == pair[:-1])], minlength=rows)
        return [pa.array(100 * same >= similar * (size[:rows] + size[rows:] - same))]

    joined = pairs.join(text("a"), "a").join(text("b"), "b")
    return add_columns(joined, "similar boolean", compare, keep=["a", "b", "text_b"], text="text_a").filter("similar").select("a", "b")


def similar_links(docs: DataFrame, sets: DataFrame, similar: int = SIMILAR, width: int = WORDS) -> DataFrame:
    """Links (a, b) that connect all documents with similar but different sets."""
    entries = kept(shared_entries(docs, sets, Bands(similar), width))
    sketches = sets.filter("doc_id = first").select("doc_id", "n", "sketch").distinct()
    hubs = entries.groupBy("key").agg(F.min_by("doc_id", F.struct("typical", "doc_id")).alias("hub"))
    met = entries.join(hubs, "key").filter("doc_id <> hub").select("doc_id", "hub").distinct()
    to_hub = kept(
        met.join(sketches, "doc_id")
        .join(sketches.toDF("hub", "other_n", "other_sketch"), "hub")
        .filter(may_be_similar(similar))
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
        .distinct()
    )
    links = kept(verified(to_hub, docs, similar, width))

    groups = components(links).select(F.col("node").alias("doc_id"), "component")
    apart = entries.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    apart = apart.join(split.select("key"), "key").select("key", "doc_id", "component")
    apart = kept(apart.join(sketches, "doc_id").select("key", "doc_id", "n", "sketch", "component"))
    others = apart.toDF("other_key", "b", "other_n", "other_sketch", "other_component")
    unlinked = (F.col("doc_id") < F.col("b")) & (F.col("component") != F.col("other_component"))
    rest = (
        apart.join(others, (F.col("key") == F.col("other_key")) & unlinked & may_be_similar(similar))
        .select(F.col("doc_id").alias("a"), "b")
        .distinct()
        .join(to_hub, ["a", "b"], "left_anti")
    )
    return links.union(verified(kept(rest), docs, similar, width))


def similarity_groups(docs: DataFrame, similar: int = SIMILAR, width: int = WORDS) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable over links.

    Links join sets of ``width``-word shingles that are at least ``similar`` percent alike.
    """
    docs = docs.select("doc_id", "text")
    hashed = set_hashes(docs, width)
    firsts = hashed.filter("n > 0").groupBy("n", "h1", "h2").agg(F.min("doc_id").alias("first"))
    sets = kept(hashed.join(firsts, ["n", "h1", "h2"], "left").select("doc_id", "n", "sketch", F.coalesce("first", "doc_id").alias("first")))
    groups = components(similar_links(docs, sets, similar, width)).withColumnRenamed("node", "first")
    return sets.join(groups, "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity_groups(read_table(spark, sf_dir, "documents"))
