"""Language and quality models on documents held out from learning."""

import numpy as np
import pyarrow as pa
import pytest

from tabreg.llm import language_id, quality_model
from tests.llm.conftest import frame, sentence


def test_languages_of_held_out_documents(spark, data_dir):
    got = language_id.document_languages(spark, f"{data_dir}/sf0.01")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").selectExpr("doc_id", "lang")
    right = [r["lang"] == r["lang_pred"] for r in got.filter("held_out").join(truth, "doc_id").collect()]
    assert len(right) > 200 and np.mean(right) > 0.97


def test_language_of_odd_texts(spark, odd_docs, no_docs):
    filters = language_id.learn_filters(odd_docs)
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd_docs, filters, keep=["doc_id"]).collect()}
    assert {i for i, p in got.items() if p == "und"} == {3, 4, 5}
    assert language_id.identify(no_docs, filters).count() == 0
    nothing = language_id.learn_filters(no_docs)
    assert {r["lang_pred"] for r in language_id.identify(odd_docs, nothing).collect()} == {"und"}


def test_more_languages_than_one_table_holds():
    grams = {f"l{i:02d}": np.arange(100 * i, 100 * i + 100, dtype=np.uint32) for i in range(70)}
    filters = language_id.LanguageFilters.of(grams)
    assert len(filters.tables) == 2 and filters.chance.max() < 1e-6


def test_quality_of_held_out_documents(spark, data_dir):
    got = quality_model.document_quality(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").selectExpr("doc_id", "quality")
    right = [r["predicted"] == r["quality"] for r in got.join(labels, "doc_id").collect()]
    assert len(right) > 500 and np.mean(right) > 0.95


def test_quality_of_odd_texts(odd_docs, no_docs):
    model = quality_model.learn(odd_docs, odd_docs.filter("doc_id < 3"))
    scores = [r["score"] for r in quality_model.score(odd_docs, model).collect()]
    assert len(scores) == 13 and all(0 <= s <= 1 for s in scores)
    assert quality_model.learn(odd_docs, no_docs) is None
    assert {r["score"] for r in quality_model.score(odd_docs, None).collect()} == {0.5}


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.85])
def test_estimated_prior_is_near_the_true_share(prior):
    r = np.random.default_rng(3)
    draw = lambda n, at: np.column_stack([r.normal(at, 1, n), np.ones(n)])
    mixture = np.concatenate([draw(int(20_000 * prior), 2), draw(int(20_000 * (1 - prior)), -2)])
    assert quality_model.estimated_prior(draw(10_000, 2), mixture) == pytest.approx(prior, abs=0.08)


def test_statistics_cover_all_documents_whatever_the_sample(spark):
    texts = [sentence(i, 60) if i % 4 else "!!! " * (i % 50 + 3) for i in range(1200)]
    docs = frame(spark, texts)
    good = docs.filter("doc_id % 4 > 0 and doc_id % 3 = 0")
    whole, part = (quality_model.learn(docs, good, n) for n in (10_000, 200))
    x = quality_model.measures(pa.array(texts))
    for model in (whole, part):
        np.testing.assert_allclose(model.mean, x.mean(axis=0), atol=1e-9)
        np.testing.assert_allclose(model.scale, np.where(x.std(axis=0) > 1e-9, x.std(axis=0), 1), atol=1e-9)
        weights, cuts = np.linspace(-1, 1, x.shape[1] + 1), np.linspace(-9, 9, 30) + 0.01
        ranks = model.inputs(x) @ weights[:-1] + weights[-1]
        measured = spark.createDataFrame([(row,) for row in x.tolist()], "x array<double>")
        got = quality_model._ranked(measured, model)(weights, cuts)
        np.testing.assert_allclose(got, [(ranks >= cut).mean() for cut in cuts], atol=1e-12)
