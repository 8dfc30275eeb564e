"""Corpora as token ids in compressed, searchable binary files.

``write_shards`` encodes every text, ends it with ``end_id`` and writes the ids of
all documents in ascending order of doc_id. Each file, a shard, holds a run of whole
documents: a table of their ids and lengths, and a wavelet matrix of their tokens
(see ``wavelet``), which takes about half the space of plain 32-bit ids and needs no
unpacking for a search. ``read_shards`` gives the documents back, ``count_token`` and
``find_token`` look a token up without decoding the rest.

Rows without a doc_id come first. Rows that repeat a doc_id are separate documents,
in a fixed order. Null and empty texts consist of the end id alone. A text is never
split: a shard grows past ``SHARD_TOKENS`` to hold the last of its documents. Only
doc_id and text are read, whatever other columns there are. An empty table gives a
folder without shards, which reads as an empty table.

Files are written and read by Spark, so any storage that Spark knows will do. A file
ends with a line feed that doesn't belong to the shard. It begins with 8 bytes of
``MAGIC`` and three big-endian numbers of 8 bytes: the partition that wrote it, its
place in there, and its number of tokens. Shards in order of the first two hold the
documents in order.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tabreg.llm.text import blocks, texts
from tabreg.llm.wavelet import WaveletMatrix
from tabreg.sources.runs import new_run_dir
from tabreg.sources.tables import read_table

MAGIC = b"TOKENS01"
SHARD_TOKENS = 1 << 22
# Bytes of text encoded in one go.
TEXT_BYTES = 8 << 20
# Pieces of text whose ids a task remembers, at most; twice as many for a moment.
REMEMBERED = 400_000
# Pieces encoded as one text.
JOINED = 50
# Shards whose first positions are sent to every task rather than joined by shuffle, at most.
FEW_SHARDS = 100_000

# In UTF-8, white space beyond ASCII begins with one of these bytes.
_BLANK_2, _BLANK_3 = 0xC2, (0xE1, 0xE2, 0xE3)
# Last bytes of solid characters, unless one of those bytes begins the character; then their first bytes.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[0x21:0x7F] = _SOLID[0x80:] = True
_SOLID_FIRST = _SOLID & ~np.isin(np.arange(256), [_BLANK_2, *_BLANK_3])
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
# After a letter or digit, each of these starts a token.
STOPS = '.,;:!?)"$%&*#'
_STOPS = np.isin(np.arange(256), list(STOPS.encode()))
# Pieces that begin with a space before a solid character and end with a solid one.
_INNER = re.compile(r" \S(.*\S)?", re.DOTALL).fullmatch


def _separable(definition: str) -> bool:
    """True if a text may be encoded piece by piece: before a space between solid characters, or a stop after a letter.

    That holds for byte-level encodings whose split pattern starts a token at each
    such place, as long as nothing else looks across it.
    """
    parts = json.loads(definition)
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    split = parts.get("pre_tokenizer") or {}
    added = [t for t in parts["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"] or set(t["content"]) & set(" " + STOPS)]
    return (
        all(split.get(k) == v for k, v in plain.items())
        and not added
        and not any(parts.get(k) for k in ("normalizer", "truncation", "padding"))
    )


class Encoder:
    """Encodes Arrow text columns with a tokenizer, given as the text of its JSON file."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.separable = _separable(definition)
        # A byte-level token has a character for each of its bytes.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin that can be encoded on their own, and the end."""
        starts = np.zeros(len(data) + 1, dtype=bool)
        if self.separable and len(data) > 2:
            spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
            before = lambda n: data[np.maximum(spaces - n, 0)]
            blank = (before(2) == _BLANK_2) | np.isin(before(3), _BLANK_3)
            starts[spaces] = _SOLID[before(1)] & ~blank & _SOLID_FIRST[data[spaces + 1]]
            starts[1:-1] |= _STOPS[data[1:]] & _ALNUM[data[:-1]]
        starts[offsets] = True
        return np.flatnonzero(starts)

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        tokens = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(t.ids, dtype="<u4").tobytes() for t in tokens]

    def _joined(self, pieces: list[str]) -> list[bytes]:
        """The same for pieces that may follow each other in a text, which saves most of the time for short ones."""
        ids = b"".join(self._encoded(["".join(pieces[i : i + JOINED]) for i in range(0, len(pieces), JOINED)]))
        reached = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
        ends = np.cumsum([len(p.encode()) for p in pieces])
        last = np.searchsorted(reached, ends)
        if len(pieces) and (last[-1] != len(reached) - 1 or not np.array_equal(reached[last], ends)):
            return self._encoded(pieces)  # the vocabulary lacks some of the bytes
        edges = [0, *(4 * (last + 1)).tolist()]
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each piece, remembered or new."""
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        found = list(map(self.recent.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.older.get(pieces[i])
        new = [i for i in missing if found[i] is None]
        inner = [i for i in new if self.separable and _INNER(pieces[i])]
        outer = set(new).difference(inner)
        for some, encode in ((inner, self._joined), (sorted(outer), self._encoded)):
            for i, ids in zip(some, encode([pieces[i] for i in some])):
                found[i] = ids
        self.recent.update((pieces[i], found[i]) for i in missing if len(pieces[i]) < 64)
        return found

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of each text."""
        data, offsets = texts(column)
        edges = self._pieces(data, offsets)
        whole = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        distinct = whole.cast(pa.large_string()).dictionary_encode()
        pieces = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()  # quicker than to_pylist
        ids = pa.array(self._ids(pieces), pa.large_binary()).take(distinct.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) // 4
        tokens = np.frombuffer(ids.buffers()[2] or b"", "<u4", ends[-1])
        # Texts begin where pieces do; an empty text begins and ends at the same one.
        before = ends[np.searchsorted(edges, offsets)]
        return tokens, np.diff(before)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python process."""
    return Encoder(definition)


def _shard(ids: list[pa.Array], counts: list[np.ndarray], tokens: list[np.ndarray], part: int, place: int) -> bytes:
    matrix = WaveletMatrix.of(np.concatenate(tokens))
    rows = pa.table({"doc_id": pa.chunked_array(ids), "n_tokens": np.concatenate(counts)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_table(rows)
    table = sink.getvalue().to_pybytes()
    table += bytes(-len(table) % 8)
    numbers = np.array([part, place, matrix.size, len(table)], dtype=">i8")
    return MAGIC + numbers.tobytes() + table + matrix.to_bytes()


def write_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) by the tokenizer file ``tokenizer`` and write the shards to a new folder ``path``."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        part, place = TaskContext.get().partitionId(), 0
        held: tuple[list, list, list] = [], [], []
        size = 0
        for block in blocks(batches, "text", TEXT_BYTES):
            tokens, counts = encode(pc.fill_null(block.column("text"), ""))
            ended = np.insert(tokens, np.cumsum(counts), end_id)
            for kept, values in zip(held, (block.column("doc_id"), counts + 1, ended)):
                kept.append(values)
            size += len(ended)
            if size >= SHARD_TOKENS:
                yield pa.RecordBatch.from_arrays([pa.array([_shard(*held, part, place)])], ["shard"])
                held, size, place = ([], [], []), 0, place + 1
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([_shard(*held, part, place)])], ["shard"])

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    # A row of a text file may hold any bytes.
    ordered.mapInArrow(run, "shard binary").select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


class Shard:
    """An opened shard: ``doc_ids``, where each document ends, and the ``matrix`` of tokens."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token shard")
        self.part, self.place, _, table = np.frombuffer(data, ">i8", 4, 8).tolist()
        rows = pa.ipc.open_stream(pa.py_buffer(data)[40 : 40 + table]).read_all().combine_chunks()
        self.doc_ids = rows.column("doc_id")
        self.ends = np.cumsum(rows.column("n_tokens").to_numpy())
        self.matrix = WaveletMatrix.from_bytes(data, 40 + table)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).filter("length > 0")


def _each_shard(spark: SparkSession, path: str, added: str, id_type: str, read) -> DataFrame:
    """Rows that ``read`` gets from every shard: the columns declared by ``added``, after doc_id."""
    schema = T.StructType.fromDDL(f"doc_id {id_type}, {added}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = Shard(content.as_py())
                rows, columns = read(shard)
                ids = shard.doc_ids.combine_chunks().take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], schema.names)

    return _files(spark, path).select("content").mapInArrow(run, schema)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """part, place and ``first``: the number of tokens in all shards before."""
    number = lambda at: F.conv(F.hex(F.substring("content", at, 8)), 16, 10).cast("long")
    sizes = _files(spark, path).select(number(9).alias("part"), number(17).alias("place"), number(25).alias("tokens"))
    ahead = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per writing task is all that meets in one place.
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", ahead(Window.orderBy("part")).alias("before"))
    inside = sizes.select("part", "place", ahead(Window.partitionBy("part").orderBy("place")).alias("inside"))
    return inside.join(parts, "part").select("part", "place", (F.col("before") + F.col("inside")).alias("first"))


def read_shards(spark: SparkSession, path: str, tokens: bool = True, id_type: str = "bigint") -> DataFrame:
    """The documents under ``path``: doc_id, ``start`` (tokens of all documents before), n_tokens, ids_crc32 and ``tokens``.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers.
    Without ``tokens``, the ids themselves are left out. ``id_type`` is the type of doc_id.
    """

    def read(shard: Shard) -> tuple[np.ndarray, list]:
        ids = shard.matrix.tokens().astype("<u4", copy=False)
        n, raw = len(shard.ends), memoryview(ids).cast("B")
        first = np.concatenate([[0], shard.ends[:-1]])
        sums = np.fromiter((zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first, shard.ends)), np.int64, n)
        columns = [np.full(n, shard.part), np.full(n, shard.place), first, shard.ends - first, sums]
        if tokens:
            edges = np.concatenate([[0], shard.ends]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(edges, pa.array(ids.astype(np.int32))))
        return np.arange(n), columns

    added = "part bigint, place bigint, inside bigint, n_tokens bigint, ids_crc32 bigint" + ", tokens array<int>" * tokens
    starts = shard_starts(spark, path)
    if _files(spark, path).select("path").count() <= FEW_SHARDS:
        starts = F.broadcast(starts)
    joined = _each_shard(spark, path, added, id_type, read).join(starts, ["part", "place"])
    start = (F.col("first") + F.col("inside")).alias("start")
    return joined.select("doc_id", start, "n_tokens", "ids_crc32", *["tokens"] * tokens)


def count_token(spark: SparkSession, path: str, token: int, id_type: str = "bigint") -> DataFrame:
    """doc_id and ``times`` for all documents that hold the token."""

    def read(shard: Shard) -> tuple[np.ndarray, list]:
        rows, times = np.unique(np.searchsorted(shard.ends, shard.matrix.find(token), "right"), return_counts=True)
        return rows, [times]

    return _each_shard(spark, path, "times bigint", id_type, read)


def find_token(spark: SparkSession, path: str, token: int, id_type: str = "bigint") -> DataFrame:
    """doc_id and ``at`` (counted from 0 in the document) for every occurrence of the token."""

    def read(shard: Shard) -> tuple[np.ndarray, list]:
        at = shard.matrix.find(token)
        rows = np.searchsorted(shard.ends, at, "right")
        return rows, [at - np.concatenate([[0], shard.ends])[rows]]

    return _each_shard(spark, path, "at bigint", id_type, read)


def corpus_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and report where each stands in them, with a checksum of its ids.

    The tokenizer is the file byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = new_run_dir(spark, "token-shards")
    write_shards(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_shards(spark, path, tokens=False)
