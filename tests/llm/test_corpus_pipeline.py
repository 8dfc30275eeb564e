"""The stages' decisions on a corpus made for them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabreg.llm import mixing
from tests.llm.conftest import frame, sentence


def test_stages_keep_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, root).cache()
        assert docs.columns == columns
        assert 0.8 * before <= docs.count() <= before
    assert corpus_pipeline.run(spark, root).count() > 0


def test_rows_without_text_or_id(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [(1, sentence(1, 80), "en", "a", 1), (2, None, None, None, None), (None, sentence(2, 80), "en", "a", 1), (1, sentence(1, 80), "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
    assert docs.count() >= 1


def test_language_stage_rejects_what_is_in_no_known_language(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    r = random.Random(5)
    random_letters = " ".join("".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(60))
    # Made up: random letters, a script that no document uses, and digits around an unreadable word.
    odd = [(-1, random_letters), (-2, "Το γρήγορο σκυλί κοιμάται κάτω από το δέντρο"), (-3, "12 34 56 % 78 qzxkwjvq 90 11 22")]
    rows = spark.createDataFrame([(i, t, None, "a", len(t)) for i, t in odd], docs.schema)
    left = corpus_pipeline.known_language(spark, docs.unionByName(rows), root).select("doc_id")
    assert {r["doc_id"] for r in docs.select("doc_id").subtract(left).collect()} == set()
    assert left.filter("doc_id < 0").count() == 0


def test_documents_stay_if_none_names_its_language(spark, data_dir, no_docs):
    docs = frame(spark, [sentence(i, 30) for i in range(20)], dict.fromkeys(range(20)))
    assert corpus_pipeline.known_language(spark, docs, f"{data_dir}/sf0.001").count() == 20


def test_no_documents_pass_all_stages(spark, data_dir, tmp_path, no_docs):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_copy_with_some_text_added_goes(spark, data_dir):
    base = sentence(3, 200)
    docs = frame(spark, [base, f"{base} {sentence(4, 30)}", f"{base} {sentence(5, 80)}"])
    left = corpus_pipeline.one_of_each(spark, docs, f"{data_dir}/sf0.001")
    assert {r["doc_id"] for r in left.collect()} == {0, 2}


def test_mix_has_a_row_for_each_read(spark, data_dir):
    # The first source has the largest weight and few words, so it is read again.
    texts = [sentence(i, 50) for i in range(40)]
    docs = frame(spark, texts, sources={i: "b" for i in range(4, 40)})
    rows = corpus_pipeline.training_mix(spark, docs, f"{data_dir}/sf0.001").collect()
    mixed = {r["doc_id"]: r for r in mixing.mixed_documents(docs).filter("taken > 0").collect()}
    assert max(len(m["positions"]) for m in mixed.values()) > 1
    assert [r["position"] for r in rows] == sorted(p for m in mixed.values() for p in m["positions"])
    for i, m in mixed.items():
        assert sum(r["taken"] for r in rows if r["doc_id"] == i) == m["taken"]
        assert all(0 < r["taken"] <= r["size"] and r["text"] == texts[i] for r in rows if r["doc_id"] == i)


def test_different_texts_under_one_id_are_refused(spark, tmp_path):
    docs = frame(spark, [sentence(1, 80), sentence(2, 80)])
    corpus_pipeline.require_one_text_per_id(docs.union(docs))
    docs.withColumn("doc_id", F.lit(7).cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="7"):
        corpus_pipeline.run(spark, str(tmp_path))
