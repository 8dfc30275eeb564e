"""Periodic runs against a search of every period in every text."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tabreg.llm.periodic_runs import run_digests, runs, with_runs
from tests.llm.conftest import frame


def all_runs(words):
    """(start, end, period) of every run, by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def loops(r):
    words = [r.choice("abc") for _ in range(r.randint(0, 30))]
    for _ in range(r.randint(0, 3)):
        unit = [r.choice("abcd") for _ in range(r.randint(1, 6))]
        words += (unit * 9)[: r.randint(1, 9 * len(unit))] + [r.choice("abcd")]
    return words


def test_runs_of_many_texts_at_once():
    r = random.Random(3)
    for _ in range(200):
        texts = [t for t in (loops(r) for _ in range(5)) if t]
        texts += texts[:2]
        numbers = np.array([ord(w) for t in texts for w in t])
        begin = np.cumsum([0, *map(len, texts)])
        first, last, period = runs(numbers, np.isin(np.arange(len(numbers)), begin))
        expected = [(a + b, e + b, p) for t, b in zip(texts, begin.tolist()) for a, e, p in all_runs(t)]
        assert sorted(zip(first.tolist(), last.tolist(), period.tolist())) == sorted(expected)


def test_words_that_never_repeat_three_times():
    # The number of ones in i, even or odd: polynomial hashes modulo 2**64 confuse its parts.
    symbols = np.array([i.bit_count() % 2 for i in range(1 << 13)])
    assert len(runs(symbols, np.arange(len(symbols)) == 0)[0]) == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_row(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = sorted((a, e - a, p) for a, e, p in all_runs(words))
    gone = {i for a, n, p in found for i in range(a + p, a + n)}
    top = min(found, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
    times = None if top[0] is None else 1000 * top[1] // top[2]
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    return (doc_id, len(found), *top, times, digest("".join(f"{a},{n},{p}\n" for a, n, p in found)), digest(kept))


def test_digests(spark, odd_texts):
    r = random.Random(4)
    texts = [*odd_texts, *["\n ".join(loops(r)) + "\t" for _ in range(60)], "é ü " * 500 + "x", " a" * 5, " a" * 6]
    docs = frame(spark, texts).withColumn("runs", F.lit("taken"))
    assert sorted(map(tuple, run_digests(docs).collect())) == [expected_row(i, t) for i, t in enumerate(texts)]
    rows = with_runs(docs, ["doc_id", "lang"]).filter("doc_id = 9").collect()
    assert rows[0]["collapsed"] == "same line here" and rows[0]["runs"] == [(0, 120, 3)] and rows[0]["lang"] == "en"


def test_no_documents(no_docs):
    assert run_digests(no_docs).count() == 0
