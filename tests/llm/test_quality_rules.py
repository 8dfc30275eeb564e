"""Counts, the binomial limit and the guarantee of the chosen cutoffs."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tabreg.llm import quality_rules as rules
from tests.llm.conftest import frame, sentence


def counted(text):
    t = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", t)
    runs = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
    twice = Counter(runs)
    covered = {k + i for k, run in enumerate(runs) if twice[run] > 1 for i in range(3)}
    lines = [line for line in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))


def test_counts(spark, odd_docs, odd_texts):
    got = {r["doc_id"]: tuple(r)[1:6] for r in rules.text_counts(odd_docs).collect()}
    assert [got[i] for i in range(len(odd_texts))] == [counted(t) for t in odd_texts]


def test_limit_is_the_exact_binomial_one(spark):
    for n, rate, doubt in [(10, 0.1, 0.01), (700, 0.01, 0.0025), (5000, 0.02, 0.01), (200_000, 0.01, 0.001)]:
        k, below = -1, 0.0
        while True:
            log_term = math.lgamma(n + 1) - math.lgamma(k + 2) - math.lgamma(n - k) + (k + 1) * math.log(rate) + (n - k - 1) * math.log(1 - rate)
            below += math.exp(log_term)
            if below > doubt:
                break
            k += 1
        assert spark.range(1).select(rules.most_rejections(F.lit(n), rate, doubt)).first()[0] == k


def test_bad_texts_go_and_good_ones_stay(spark):
    texts = [sentence(i, 60) if i % 4 else sentence(i, 60).replace(" ", "### ") for i in range(4000)]
    docs = frame(spark, texts)
    labels = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 0, 1) as quality")
    counts = rules.with_base_rules(rules.text_counts(docs)).cache()
    verdicts = {r["doc_id"]: r["kept"] for r in rules.judged(counts, rules.safe_cutoffs(counts, labels)).collect()}
    assert not any(verdicts[i] for i in range(0, 4000, 4))
    assert sum(not verdicts[i] for i in range(4000) if i % 4) <= 150
    few = rules.safe_cutoffs(counts, labels.limit(50))
    assert few.count() == 0  # too few labels to prove anything


def measured(spark, rows):
    """Documents of 1000 letters in 100 words, given as (doc_id, stratum, symbols, capitals)."""
    docs = spark.createDataFrame(rows, "doc_id long, stratum int, n_symbols long, n_capitals long")
    zeros = [F.lit(0).alias(c) for c in ("n_exclamations", "n_dup_lines", "n_repeat_words")]
    fixed = [F.lit(1000).alias("word_chars"), F.lit(100).alias("n_words"), F.lit(1).alias("n_lines")]
    return docs.select("*", *zeros, *fixed, F.lit(False).alias("base_failed"))


def test_a_hundred_good_labels_are_enough(spark):
    rows = [(i, 0, 300 if i % 3 == 0 else i % 20, i % 90) for i in range(450)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    counts = measured(spark, rows)
    verdicts = {r["doc_id"]: r["kept"] for r in rules.judged(counts, rules.safe_cutoffs(counts, labels)).collect()}
    assert verdicts == {i: i % 3 > 0 for i in range(450)}
    assert rules.safe_cutoffs(counts, labels.filter("doc_id < 120")).count() == 0  # 80 good ones prove nothing


def test_false_rejections_stay_within_the_limit(spark):
    """Good and bad overlap in 300 strata; a cutoff may cost over 5% of the good in 1.25% of them."""
    r = random.Random(11)
    rows, labels = [], []
    for stratum in range(300):
        for _ in range(320):
            kind = r.choice(("good", "good", "bad", "unknown"))
            good = kind == "good" or (kind == "unknown" and r.random() < 0.7)
            # Symbols of good documents are spread evenly over 0 to 399, those of bad ones over 200 to 599.
            rows.append((len(rows), stratum, r.randrange(400) + (0 if good else 200), r.randrange(1000)))
            if kind != "unknown":
                labels.append((rows[-1][0], int(good)))
    counts = measured(spark, rows)
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    cutoffs = {}
    for c in rules.safe_cutoffs(counts, labels).collect():
        cutoffs.setdefault(c["stratum"], {})[c["rule"]] = c["cutoff"]
    stay = [min(1, c.get("symbols", 100) / 40) * min(1, c.get("capitals", 100) / 100) for c in cutoffs.values()]
    assert len(cutoffs) > 250
    assert sum(share < 0.95 for share in stay) <= 10


def test_no_documents(no_docs):
    counts = rules.with_base_rules(rules.text_counts(no_docs))
    labels = no_docs.selectExpr("doc_id", "1 as quality")
    assert rules.judged(counts, rules.safe_cutoffs(counts, labels)).count() == 0
