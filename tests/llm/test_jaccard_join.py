"""Groups of near copies against all pairs compared one by one."""

import random
import re

import pytest

from tabreg.llm import jaccard_join
from tabreg.llm.components import components
from tests.llm.conftest import frame, sentence


def all_pairs(texts, similar=90, width=3):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        runs = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)}
        sets.append(runs or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def check(docs, texts, *rule):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similarity_groups(docs, *rule).collect()}
    assert [got[i] for i in range(len(texts))] == all_pairs(texts, *rule)


@pytest.mark.parametrize("rule", [(90, 3), (80, 5)])
def test_odd_texts(odd_docs, odd_texts, rule):
    check(odd_docs, odd_texts, *rule)


@pytest.mark.parametrize("rule", [(90, 3), (80, 5)])
@pytest.mark.parametrize("words", [8, 13, 25, 60, 300])
def test_near_copies_around_the_limit(spark, words, rule):
    r = random.Random(words)
    texts = []
    for family in range(6):
        base = sentence(100 * words + family, words).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(r.randint(0, 1 + words // 40)):
                at = r.randrange(len(copy))
                copy[at : at + 1] = r.choice([[], ["new"], [copy[at], "more"]])
            texts.append(" ".join(copy))
    check(frame(spark, texts), texts, *rule)


def test_no_documents(no_docs):
    assert jaccard_join.similarity_groups(no_docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100 + i, 200) for i in range(20)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in [*range(100, 120), 200]}


@pytest.mark.parametrize("letters", [1024, 4096])
def test_words_that_polynomial_hashes_confuse_stay_apart(spark, letters):
    word = "".join("ab"[i.bit_count() % 2] for i in range(letters))
    texts = [word, word.translate(str.maketrans("ab", "ba")), f"{word} c d", f"{word} c d"]
    check(frame(spark, texts), texts)
