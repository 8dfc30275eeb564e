"""Vector codes against Lloyd's rounds in plain Python, comparing everything each time."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tabreg.llm.vector_codes import compress, decode, embedding_codes, reassign

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def lloyd(rows, parts=8, entries=16, rounds=6):
    """Codes and errors by row, and all codebook components."""
    usable = [(i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    numbers = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in usable)
    cut = lambda v, p: v[p * len(v) // parts : (p + 1) * len(v) // parts]
    books = [[cut(v, p) for _, v in numbers[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((far(part, e), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v in numbers:
                members.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            for k, found in members.items():
                book[k] = [sum(xs) // len(found) for xs in zip(*found)]
    out = []
    for i, v in numbers:
        best = [nearest(cut(v, p), books[p]) for p in range(parts)]
        out.append((i, bytes(k for _, k in best), sum(d for d, _ in best)))
    return out, [x for book in books for entry in book for x in entry]


def vectors(n, width, seed, steps=5):
    """Few distinct components, so that many distances tie."""
    r = random.Random(seed)
    return [(i, [r.randrange(-steps, steps) / 4096 for _ in range(width)], r.choice([1, 2, None])) for i in range(n)]


def check(spark, rows, **how):
    coded, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(3), ["vec_id"], **how)
    expected, components = lloyd(rows, **how)
    assert sorted((r["row"]["vec_id"], bytes(r["codes"]), r["error"]) for r in coded.collect()) == sorted(expected)
    assert books.ravel().tolist() == components


def test_ties_and_odd_rows(spark):
    rows = vectors(400, 16, 1)
    odd = [None, [None, *[0.0] * 15], [float("nan")] * 16, [float("inf"), *[0.0] * 15]]
    rows += [(-k, v, None) for k, v in enumerate(odd, 1)]
    rows += [(1000 + k, rows[k][1], None) for k in range(50)] + [rows[7]] * 3
    check(spark, rows)


def test_fewer_vectors_than_entries(spark):
    check(spark, vectors(5, 8, 2))
    check(spark, vectors(90, 12, 3, steps=300), parts=3, entries=7, rounds=2)


def test_no_vectors(spark):
    coded, _ = compress(spark.createDataFrame([(1, None, None)], SCHEMA), ["vec_id"])
    assert coded.count() == 0


def test_only_moved_entries_change_an_assignment():
    r = np.random.default_rng(4)
    data = r.integers(-9, 9, (500, 2, 3))
    codes, nearest = np.zeros((500, 2), np.uint8), np.zeros((500, 2), np.int64)
    books, moved = r.integers(-9, 9, (2, 6, 3)), np.ones((2, 6), bool)
    for _ in range(20):
        reassign(data, codes, nearest, books, moved)
        every = ((data[:, :, None] - books) ** 2).sum(axis=3)
        assert np.array_equal(codes, every.argmin(axis=2)) and np.array_equal(nearest, every.min(axis=2))
        moved = r.random((2, 6)) < 0.3
        books = np.where(moved[:, :, None], r.integers(-9, 9, (2, 6, 3)), books)


def test_decoded_vectors_are_near(spark):
    rows = vectors(16, 8, 5, steps=900)
    coded, books = compress(spark.createDataFrame(rows, SCHEMA), ["vec_id"])
    found = {r["row"]["vec_id"]: bytes(r["codes"]) for r in coded.collect()}
    assert np.allclose(decode([found[i] for i in range(16)], books), [v for _, v, _ in rows], atol=1 / 4096)


def test_all_embeddings(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    expected, components = lloyd(rows)
    label = {i: name for i, _, name in rows}
    total = {}
    for i, _, error in expected:
        total[label[i]] = total.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    want = [(i, code.hex(), error, total[label[i]], digest) for i, code, error in expected]
    assert sorted(map(tuple, embedding_codes(spark, sf0001).collect())) == want
    assert table.select(F.count("*")).first()[0] >= len(want)
