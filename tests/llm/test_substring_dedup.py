"""Removal of repeated strings against a count of every window."""

import random
from collections import Counter

import pytest

from tabreg.llm.substring_dedup import without_repeated_strings
from tests.llm.conftest import frame, sentence


def remaining(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(b[k : k + length] for b in data for k in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = set()
        for k in range(len(b) - length + 1):
            if count[b[k : k + length]] > 1:
                gone.update(range(k, k + length))
        spans = sum(1 for k in gone if k - 1 not in gone)
        out.append((bytes(c for k, c in enumerate(b) if k not in gone), len(b), len(gone), spans))
    return out


def check(docs, texts, length, **how):
    got = {r[0]: (bytes(r[1]), *r[2:]) for r in without_repeated_strings(docs, length, **how).collect()}
    assert [got[i] for i in range(len(texts))] == remaining(texts, length)


@pytest.mark.parametrize("group_runs", [2, 20_000])
def test_odd_texts(odd_docs, odd_texts, group_runs):
    check(odd_docs, odd_texts, 400, group_runs=group_runs)


@pytest.mark.parametrize("group_runs", [2, 20_000])
def test_quoted_passages(spark, group_runs):
    r = random.Random(5)
    quotes = [sentence(900 + i, 12) for i in range(4)]
    texts = [" ".join([sentence(i, r.randint(0, 9)), r.choice(quotes), sentence(-i, r.randint(0, 9)), "é" * r.randint(0, 30)]) for i in range(60)]
    check(frame(spark, texts), texts, 40, gram=8, group_runs=group_runs)


@pytest.mark.parametrize("group_runs", [1, 20_000])
def test_different_texts_with_equal_polynomial_hashes(spark, group_runs):
    # Made up: the texts swap two letters in a pattern that a polynomial modulo 2**64 can't see.
    signs = [1]
    for step in (1, 2, 4, 8, 16, 32, 64, 96, 256):
        signs = [a - b for a, b in zip([0] * step + signs, signs + [0] * step)]
    r = random.Random(568)
    same = [r.choice("abcdefgh") for _ in signs]
    texts = ["".join({0: c, 1: one, -1: two}[sign] for c, sign in zip(same, signs)) for one, two in (")J", "J)")]
    check(frame(spark, texts), texts, 400, group_runs=group_runs)


def test_no_documents(no_docs):
    assert without_repeated_strings(no_docs).count() == 0
