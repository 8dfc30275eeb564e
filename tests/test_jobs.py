"""Registered jobs on the test tables: written reports, resumed streams and hand-worked values."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.functions.parsing import is_bad, parse_number
from tabreg.operators.linear import min_norm_solve
from tabreg.plans import hourly, ingest, pairs, points, requests
from tabreg.record import RAW_HEADER
from tabreg.sources.runs import report_counts
from tabreg.streaming import jobs
from tests.conftest import as_multiset


def test_least_squares_keeps_slots_in_tiny_units():
    x = np.random.default_rng(1).normal(size=(200, 4)) * [1, 1e-6, 0, 1]
    x[:, 3] = 2 * x[:, 0]  # says nothing new
    y = x @ [1, 3e6, 0, 0]
    got = min_norm_solve(x.T @ x, x.T @ y)
    assert got == pytest.approx([0.2, 3e6, 0, 0.4], rel=1e-6)


def test_numbers_beyond_a_double_are_bad(spark):
    df = spark.createDataFrame([("1e400",), ("-1e999",), ("1e308",), ("1e-999",)], "t string")
    got = [tuple(r) for r in df.select(parse_number(df.t), is_bad(df.t)).collect()]
    assert got == [(None, True), (None, True), (1e308, False), (0.0, False)]


def test_linear_regression_equals_numpy(spark, sf0001):
    rows = [r for r in spark.read.parquet(f"{sf0001}/labeled_points.parquet").collect() if r["features"]]
    rows = [r for r in rows if r["label"] is not None and len(r["features"]) == 8 and None not in r["features"]]
    x = np.array([r["features"] + [1.0] for r in rows])
    want = np.linalg.lstsq(x - [*x[:, :8].mean(0), 0], np.array([r["label"] for r in rows]), rcond=None)[0]
    got = [v for r in points.linear_regression(spark, sf0001).collect() for v in r if isinstance(v, float)]
    for w in want[:8]:
        assert any(v == pytest.approx(w, abs=1e-6) for v in got)


def test_counts_are_written(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/rental_lines.parquet")
    result = ingest.ingest_lines(spark, lines, str(tmp_path / "run"))
    written = spark.read.parquet(f"{result.path}/counts")
    assert {"parsed", "malformed"} <= {r["kind"] for r in written.collect()}
    assert sum(r["count"] for r in written.collect()) == lines.count()
    again = report_counts(spark, written, str(tmp_path / "again"))
    assert as_multiset(again.collect()) == as_multiset(written.collect())


@pytest.mark.parametrize(
    "stream, batch",
    [
        (jobs.stream_scoring_job, requests.score_requests_batch),
        (jobs.stream_ingest_hours_job, ingest.ingest_hours_job),
        (jobs.stream_ingest_lines_job, ingest.ingest_lines_job),
        (jobs.stream_metrics_by_run, pairs.metrics_by_run),
        (jobs.stream_score_points, points.score_with_exported_weights),
    ],
)
def test_stream_jobs_resume_in_their_folder(spark, sf0001, tmp_path, stream, batch):
    out = str(tmp_path / "out")
    first = as_multiset(stream(spark, sf0001, out).collect(), 8)
    assert as_multiset(stream(spark, sf0001, out).collect(), 8) == first  # nothing lost, nothing twice
    want = batch(spark, sf0001)
    assert first == as_multiset(want.collect(), 8)


def test_preview_is_repeatable(spark, sf0001):
    assert ingest.preview_hours(spark, sf0001).collect() == ingest.preview_hours(spark, sf0001).collect()


def test_standardized_slots_have_mean_zero(spark, sf0001):
    rows = hourly.standardize(spark, sf0001).collect()
    x = np.array([r["features"].toArray() if hasattr(r["features"], "toArray") else r["features"] for r in rows])
    assert len(rows) and np.abs(x.mean(axis=0)).max() < 0.5


def test_no_exported_models_give_no_scores(spark, sf0001):
    stored = spark.read.parquet(os.path.join(sf0001, "labeled_points.parquet"))
    none = points.exported_models(spark, sf0001).where("false")
    assert points.score_points(stored, none).count() == 0


def test_ingest_counts_rows_while_writing_them(spark, tmp_path, monkeypatch):
    plans = []

    def report(session, counts, out):
        plans.append(counts._jdf.queryExecution().executedPlan().toString())
        return report_counts(session, counts, out)

    monkeypatch.setattr(ingest, "report_counts", report)
    raw = spark.createDataFrame([("1",), ("1",), ("",), (None,), ("x",)], "temp string")
    raw = raw.select(*[F.col(c) if c == "temp" else F.lit("1").alias(c) for c in RAW_HEADER])
    res = ingest.ingest_hours(spark, raw, str(tmp_path / "some"))
    assert {tuple(r) for r in res.counts.collect()} == {(False, 4), (True, 1)}
    assert res.typed.count() == 5 and [r["temp"] for r in res.quarantine.collect()] == ["x"]
    assert ingest.ingest_hours(spark, raw.where("false"), str(tmp_path / "none")).counts.count() == 0
    assert not any("Scan parquet" in p for p in plans)
