"""Token shards against plain encoding of every text, and the wavelet matrix against numpy."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabreg.llm import token_shards
from tabreg.llm.token_shards import corpus_shards, count_token, find_token, read_shards, write_shards
from tabreg.llm.wavelet import WaveletMatrix
from tests.llm.conftest import frame, sentence

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(texts):
    encoded = Tokenizer.from_file(FILE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*e.ids, 0] for e in encoded]


@pytest.mark.parametrize("size, symbols", [(0, 1), (1, 1), (700, 1), (511, 2), (512, 3), (5000, 300), (3000, 70000)])
def test_wavelet_matrix(size, symbols):
    ids = np.random.default_rng(size).integers(0, symbols, size, dtype=np.uint32) * 3
    matrix = WaveletMatrix.from_bytes(b"12345678" + WaveletMatrix.of(ids).to_bytes() + b"\n", 8)
    assert np.array_equal(matrix.tokens(), ids)
    at = np.random.default_rng(1).permutation(size)
    assert np.array_equal(matrix.access(at), ids[at])
    for token in [*ids[:5].tolist(), 1, 10**6]:
        assert np.array_equal(matrix.find(token), np.flatnonzero(ids == token))
        assert matrix.count(token, size // 3, size // 2) == (ids[size // 3 : size // 2] == token).sum()


def test_shards_hold_every_text(spark, tmp_path, odd_docs, odd_texts):
    path = str(tmp_path / "shards")
    write_shards(odd_docs.withColumn("n_tokens", F.lit("taken")), FILE, path)
    rows = read_shards(spark, path).orderBy("doc_id").collect()
    expected = plain_ids(odd_texts)
    assert [r["tokens"] for r in rows] == expected
    assert [r["n_tokens"] for r in rows] == list(map(len, expected))
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert [r["ids_crc32"] for r in rows] == [zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected]
    token = expected[0][3]
    places = {(i, k) for i, ids in enumerate(expected) for k, t in enumerate(ids) if t == token}
    assert {tuple(r) for r in find_token(spark, path, token).collect()} == places
    assert sum(r["times"] for r in count_token(spark, path, token).collect()) == len(places)


def test_pieces_change_no_ids():
    texts = [
        "It's 3.14, isn't it?  Two  spaces,\ttabs .\n\nAnd... so!? 'tis <|endoftext|> x<|endoftext|>.",
        " leading, trailing ",
        "naïve café , señor.   odd　spaces  .\x1c.",
        "a.b,c;d 1,000.50 ?!",
        "",
        "...",
        " ",
    ]
    encoder = token_shards.Encoder(open(FILE, encoding="utf-8").read())
    assert encoder.separable
    for _ in range(2):  # the second time from memory
        tokens, counts = encoder.encode(pa.array(texts))
        got = [[*ids.tolist(), 0] for ids in np.split(tokens, np.cumsum(counts))[:-1]]
        assert got == plain_ids(texts)


def test_words_of_any_script_are_pieces():
    encoder = token_shards.Encoder(open(FILE, encoding="utf-8").read())
    data = token_shards.texts(pa.array(["señor está aquí (sí) и это да 한국 사람"]))
    assert len(encoder._pieces(*data)) - 1 == 9  # one per word
    # Random text made up for the test: letters, marks and white space of several scripts.
    parts = [*"aé\u0301Ωж한中🙂'$)*1_<|>", " ", " ", " ", "\n", "\u0085", "\u00a0", "\u2003", "\u2028", "\u3000", "\u1680", "<|endoftext|>", "it's", "—"]
    texts = ["".join(np.random.default_rng(i).choice(parts, 60)) for i in range(1500)]
    tokens, counts = encoder.encode(pa.array(texts))
    assert [[*ids.tolist(), 0] for ids in np.split(tokens, np.cumsum(counts))[:-1]] == plain_ids(texts)


def test_many_shards_and_repeated_ids(spark, tmp_path, monkeypatch):
    texts = [sentence(i % 40, 50) for i in range(120)]
    docs = frame(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.floor(F.col("doc_id") / 2).cast("string")))
    path = str(tmp_path / "shards")
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 500)
    monkeypatch.setattr(token_shards, "TEXT_BYTES", 1000)
    write_shards(docs, FILE, path)
    rows = read_shards(spark, path, id_type="string").orderBy("start").collect()
    assert sorted(r["tokens"] for r in rows) == sorted(plain_ids(texts))
    ids = [r["doc_id"] or "" for r in rows]
    assert ids == sorted(ids)
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows]])[:-1].tolist()


def test_no_documents(spark, tmp_path, no_docs):
    write_shards(no_docs, FILE, str(tmp_path / "none"))
    assert read_shards(spark, str(tmp_path / "none")).count() == 0


def test_whole_corpus(spark, sf0001):
    rows = corpus_shards(spark, sf0001).collect()
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id").select("doc_id", "text").collect()
    expected = plain_ids([t["text"] for t in texts])
    start = np.cumsum([0, *map(len, expected)]).tolist()
    want = [(t["doc_id"], s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for t, s, ids in zip(texts, start, expected)]
    assert sorted(map(tuple, rows)) == want
