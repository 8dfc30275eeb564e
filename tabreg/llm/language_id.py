"""Language identification with Bloom filters that answer for all languages at once.

Each language has a Bloom filter of the n-grams typical of it. The filters are
sliced by bit: position p of the table holds one bit per language, so a lookup
returns a bitmask, and combining the masks at an n-gram's hash positions with AND
gives all languages that contain it. A text's hits per language are the set bits
over all its n-grams. A filter also answers yes by chance, at a rate known from
how full it is; that share is taken off before the languages are compared.

N-grams are runs of ``GRAM`` bytes of the lower-cased text, everything but
letters read as a space; those without a letter don't count. An n-gram is typical of a language if it makes up at
least ``LEAST_SHARE`` of the language's n-grams, which bounds their number, and at
least ``RIVAL_SHARE`` of what it makes up in any other language.

Filters are learned from at most about ``SAMPLE_DOCS`` documents per language,
chosen by a hash of their id, whole texts each. Null text and text without a
letter get ``und`` and score 0. If no n-gram is known, the first language in
order is returned with score 0. Ties go to the first language too. With nothing
to learn from, every text is ``und``. Repeated rows get equal results.

The score compares the languages with each other, so it can be high for a text in
none of them. How much of the text the winner explains is told by ``known``: most
of the n-grams in a text of a learned language, next to none in other scripts or
in random letters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.text import add_columns, mixed, texts
from tabreg.sources.tables import read_table

GRAM = 4
SAMPLE_DOCS = 4000
LEAST_SHARE = 2e-5
RIVAL_SHARE = 0.25
TABLE_BITS = 20
HASHES = 2
UNKNOWN = "und"
# Share of a text's n-grams that its language must contain to be believed.
LEAST_KNOWN = 0.2

# Bytes that may be part of a letter: a-z and everything beyond ASCII.
_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_BLANK = np.uint32(int.from_bytes(b" " * GRAM, "big"))


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as integers, and where each text's begin (n + 1 offsets)."""
    lower = pc.utf8_lower(pc.fill_null(column, ""))
    # Spaces around a text make its first and last letters part of whole n-grams.
    data, offsets = texts(pc.binary_join_element_wise(" ", lower, "   ", ""))
    codes = _LETTERS[data].astype(np.uint32)
    found = codes[: len(codes) - GRAM + 1].copy()
    for i in range(1, GRAM):
        found = (found << np.uint32(8)) | codes[i : len(codes) - GRAM + 1 + i]
    return found, offsets


def _places(found: np.ndarray) -> list[np.ndarray]:
    h = mixed(found.astype(np.uint64) + np.uint64(1))
    mask = np.uint64((1 << TABLE_BITS) - 1)
    return [((h >> np.uint64(TABLE_BITS * i)) & mask).astype(np.int64) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """Bit-sliced filters: one table for every 64 languages."""

    languages: list[str]
    tables: list[np.ndarray]
    chance: np.ndarray  # how often each language's filter answers yes for no reason

    @classmethod
    def of(cls, typical: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(typical)
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        tables = [np.zeros(1 << TABLE_BITS, kind) for _ in range(0, len(languages), 64)]
        chance = np.zeros(len(languages))
        for i, language in enumerate(languages):
            table, bit = tables[i // 64], kind(1 << i % 64)
            for places in _places(typical[language]):
                table[places] |= bit
            chance[i] = np.count_nonzero(table & bit) / len(table)
        return cls(languages, tables, chance**HASHES)

    def shares(self, column: pa.Array) -> np.ndarray:
        """Share of each text's n-grams that each language contains, less what chance explains."""
        found, offsets = grams(column)
        places = _places(found)
        ends = offsets[1:] - GRAM + 1
        written = found != _BLANK
        running = np.concatenate([[0], np.cumsum(written, dtype=np.int64)])
        size = np.maximum(running[ends] - running[offsets[:-1]], 1)[:, None]
        hits = np.zeros((len(column), len(self.languages)))
        for t, table in enumerate(self.tables):
            masks = table[places[0]]
            for more in places[1:]:
                masks &= table[more]
            masks *= written
            for bit in range(min(64, len(self.languages) - 64 * t)):
                running = np.concatenate([[0], np.cumsum((masks >> table.dtype.type(bit)) & table.dtype.type(1), dtype=np.int64)])
                hits[:, 64 * t + bit] = running[ends] - running[offsets[:-1]]
        return np.clip((hits / size - self.chance) / (1 - self.chance), 0, 1)


def learn_filters(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Filters for every value of ``lang`` in ``labelled`` (doc_id, text, lang); null values are left out."""
    labelled = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    share = {r["lang"]: min(1.0, sample_docs / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not share:
        return LanguageFilters.of({})
    chosen = F.lit(False)
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1_000_000
    for language, part in share.items():
        chosen = chosen | ((F.col("lang") == language) & (draw < part))

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        found, offsets = grams(batch.column("text"))
        each = [np.unique(found[a:b], return_counts=True) for a, b in zip(offsets[:-1], offsets[1:] - GRAM + 1)]
        ends = np.cumsum([0, *(len(value) for value, _ in each)], dtype=np.int32)
        columns = [np.concatenate(part).astype(np.int64) for part in zip(*each)]
        return [pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(map(pa.array, columns)), ["gram", "n"]))]

    counts = (
        add_columns(labelled.filter(chosen), "grams array<struct<gram:bigint,n:bigint>>", count, keep=["lang"])
        .select("lang", F.inline("grams"))
        .groupBy("gram")
        .pivot("lang", sorted(share))
        .agg(F.sum("n"))
        .fillna(0)
    )
    return LanguageFilters.of(_typical(counts, sorted(share)))


def _typical(counts: DataFrame, languages: list[str]) -> dict[str, np.ndarray]:
    """Typical n-grams per language; ``LEAST_SHARE`` bounds how many there can be."""
    columns = [f"c{i}" for i in range(len(languages))]
    counts = counts.toDF("gram", *columns).persist()
    total = counts.agg(*[F.sum(c).alias(c) for c in columns]).first()
    part = {c: F.col(c) / F.lit(float(total[c] or 1)) for c in columns}
    most = F.greatest(*part.values()) if len(columns) > 1 else part[columns[0]]
    typical = {}
    for language, c in zip(languages, columns):
        rows = counts.filter((part[c] >= LEAST_SHARE) & (part[c] >= RIVAL_SHARE * most)).select("gram").toPandas()
        typical[language] = rows["gram"].to_numpy(np.uint32)
    counts.unpersist()
    return typical


def identify(docs: DataFrame, filters: LanguageFilters, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the winner's part of all languages' shares) and ``known`` (its share)."""

    def predict(block: pa.RecordBatch) -> list[pa.Array]:
        column = block.column("text")
        written = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not filters.languages:
            return [pa.array([UNKNOWN] * len(column), pa.string()), *[pa.array(np.zeros(len(column)))] * 2]
        shares = filters.shares(column)
        best, total = shares.argmax(axis=1), shares.sum(axis=1)
        score = np.where(written & (total > 0), shares.max(axis=1) / np.where(total > 0, total, 1), 0.0)
        names = np.array([*filters.languages, UNKNOWN], dtype=object)
        known = np.where(written, shares.max(axis=1), 0.0)
        return [pa.array(names[np.where(written, best, -1)], pa.string()), pa.array(score), pa.array(known)]

    return add_columns(docs, "lang_pred string, score double, known double", predict, keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; ``held_out`` marks those not learned from."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify(docs, learn_filters(docs.filter(~held_out())), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "known")
