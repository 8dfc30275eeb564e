"""Leaks are found whole, reordered and in upper case; chance overlaps are not."""

import numpy as np

from tabreg.llm import decontamination as d
from tests.llm.conftest import frame, sentence


def test_tiles_are_longest_first_and_disjoint():
    item = np.arange(30, dtype=np.uint64)
    doc = np.concatenate([[99], item[18:], [98], item[:12], [97], item[:12]]).astype(np.uint64)
    got = d.tiles(item, doc)
    assert sorted(got) == [(0, 14, 12), (18, 1, 12)]
    assert d.tiles(item, item[:4]) == []


def longest_first(item, doc):
    """The same tiling by comparing all places with each other."""
    item, doc, found = list(item), list(doc), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(doc)):
                n = 0
                while a + n < len(item) and b + n < len(doc) and item[a + n] is not None and item[a + n] == doc[b + n]:
                    n += 1
                if n > best[2]:
                    best = (a, b, n)
        a, b, n = best
        if n < d.LEAST:
            return found
        found.append(best)
        item[a : a + n] = doc[b : b + n] = [None] * n


def test_tiles_equal_those_of_a_full_comparison():
    r = np.random.default_rng(4)
    for _ in range(300):
        item, doc = (r.integers(0, 3, r.integers(0, 40)).astype(np.uint64) for _ in range(2))
        assert d.tiles(item, doc) == longest_first(item.tolist(), doc.tolist())


def test_all_leaks_equal_those_of_a_full_comparison(spark):
    r = np.random.default_rng(5)
    passages = [sentence(700 + i, 8) for i in range(12)]
    build = lambda n: " ".join(r.choice(passages, n)) if n else None
    items, texts = [build(i % 4) for i in range(30)], [build(i % 9) for i in range(60)]
    items[7] = items[6]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    want = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            if item and text:
                tiling = longest_first(item.split(), text.split())
                share = sum(n for _, _, n in tiling) / len(item.split())
                if share >= d.COVERAGE:
                    want[i, k] = (share, len(tiling))
    rows = d.with_leaks(frame(spark, texts), benchmark).collect()
    assert {(x["doc_id"], y["item_id"]): (y["coverage"], y["tiles"]) for x in rows for y in x["leaks"]} == want


def test_other_columns_stay(spark, odd_docs):
    names = ["key", "item", "seeds", "more", "row", "a.b"]
    docs = odd_docs.selectExpr("*", *[f"doc_id as `{n}`" for n in names], "1 as leaks")
    benchmark = spark.createDataFrame([(1, sentence(1, 120))], "item_id bigint, text string")
    rows = d.with_leaks(docs.union(docs), benchmark).collect()
    assert len(rows) == 26 and all(r[n] == r["doc_id"] for r in rows for n in names)
    assert sorted(r["doc_id"] for r in rows if r["leaks"]) == [0, 0, 1, 1, 2, 2]


def leaks(docs, benchmark, **how):
    return {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in d.with_leaks(docs, benchmark, **how).collect()}


def test_leaks(spark, monkeypatch):
    items = [sentence(500 + i, 40) for i in range(4)] + ["too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    w = items[1].split()
    texts = [
        sentence(1, 200),
        f"{sentence(2, 50)} {items[0].upper()}! {sentence(3, 50)}",
        " ".join([sentence(4, 9), *w[25:], sentence(5, 9), *w[:25]]),
        " ".join([sentence(6, 9), *items[2].split()[:12]]),
        None,
        "",
        "too short",
        f"{items[3]}\n{items[0]}",
    ]
    want = {0: [], 1: [0], 2: [1], 3: [], 4: [], 5: [], 6: [], 7: [0, 3]}
    assert {k: sorted(v) for k, v in leaks(frame(spark, texts), benchmark).items()} == want
    monkeypatch.setattr(d, "ITEMS_AT_ONCE", 1)
    monkeypatch.setattr(d, "BROADCAST_ROWS", 0)
    assert {k: sorted(v) for k, v in leaks(frame(spark, texts), benchmark, keep=["doc_id"]).items()} == want


def test_nothing_to_compare(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert set(map(tuple, leaks(odd_docs, benchmark).values())) == {()}
    assert leaks(no_docs, benchmark) == {}
