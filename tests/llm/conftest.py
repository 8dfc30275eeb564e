"""Small made-up documents that hold the odd cases every corpus job must take."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(words))


def frame(spark, texts, langs=None, sources=None):
    langs, sources = langs or {}, sources or {}
    rows = [(i, t, langs.get(i, "en"), sources.get(i, "a"), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def odd_texts():
    base = sentence(1, 120)
    return [
        base,
        base,  # an exact copy
        base.replace(base.split()[60], "changed"),  # a near copy
        None,
        "",
        " \n\t ",
        "one",
        "Ünï cödé \U0001f600 text",
        "x" * 5000,  # one word
        "same line here\n" * 40,
        sentence(2, 3000),
        "a b c",
        "A B C",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    return frame(spark, odd_texts, {3: None, 5: None}, {4: None, 7: "b", 10: "b"})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
