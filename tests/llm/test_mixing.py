"""Targets, words taken and training positions."""

import pytest

from tabreg.llm import mixing
from tests.llm.conftest import frame, sentence


def refilled(sizes, weights, most=3):
    """Share by weight, cap, and share what is left again, until nothing is above its cap."""
    total, full = sum(sizes), set()
    while True:
        left = total - sum(most * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        target = [most * s if i in full else left * weights[i] / open_weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(target) if t > most * sizes[i] + 1e-9}
        if not over:
            return target
        full |= over


def test_targets_and_words_taken(spark):
    sizes = [40, 900, 10, 300, 5, 77, 1000]
    texts, sources = [], {}
    for s, size in enumerate(sizes):
        for part in range(5):
            sources[len(texts)] = "abcdef"[s] if s < 6 else None
            texts.append(sentence(s * 10 + part, size // 5 + (size % 5 if part == 0 else 0)))
    rows = mixing.mixed_documents(frame(spark, texts, sources=sources)).collect()
    want = refilled(sizes, [5, 2, 1, 5, 2, 1, 5])
    for s, size in enumerate(sizes):
        own = [r for r in rows if r["doc_id"] // 5 == s]
        assert {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(want[s])
        assert sum(r["taken"] for r in own) == pytest.approx(want[s], abs=0.51)
        assert all(r["taken"] <= 3 * r["size"] for r in own)


def test_running_size_does_not_depend_on_buckets(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', null) as source", "id % 7 as size")
    for buckets in (1000, 7):
        rows = mixing.running_size(docs, bucket_rows=buckets).collect()
        for source in ("hot", None):
            own = sorted((r["before"], r["before"] + r["size"]) for r in rows if r["source"] == source)
            filled = [x for x in own if x[0] < x[1]]
            assert filled[0][0] == 0 and all(a[1] == b[0] for a, b in zip(filled, filled[1:]))


def test_position_inverts_the_schedule(spark):
    df = spark.sql("select explode(array(0.0D, 0.25D, 0.5D, 1.0D)) as share, array(1.0D, 0.0D, 3.0D) as phases")
    got = [r[0] for r in df.select(mixing.position_of(df.share, df.phases)).collect()]
    assert got == pytest.approx([0, 1 / 3, (2 + 1 / 3) / 3, 1])


def test_odd_and_no_documents(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in mixing.mixed_documents(odd_docs).collect()}
    assert len(rows) == 13 and rows[3]["taken"] == 0 and rows[3]["position"] is None
    assert mixing.mixed_documents(no_docs).count() == 0
