"""The hourly model against a from-scratch numpy computation, plus plan checks."""

import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabreg.plans import hourly
from tabreg.record import MODEL_NUMERICS

LITERAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def parse(v):
    if v is None:
        return np.nan
    t = v.strip(" \t\n\r\f\v")
    return float(t) if LITERAL.match(t) else np.nan


def brute_force(root, dedup=True):
    raw = pd.read_parquet(os.path.join(root, "rental_hours.parquet"))
    cols = [c.lower() for c in MODEL_NUMERICS]
    df = pd.DataFrame({c: raw[c].map(parse) for c in cols + ["cnt"]})
    df["color"] = raw["color"]
    df["split"] = raw["instant"].map(
        lambda s: "test" if int(hashlib.md5(("42:" + s.strip()).encode()).hexdigest()[:8], 16) % 10000 >= 9000 else "train"
    )
    df = df.dropna(subset=cols + ["cnt"])
    train = df[df.split == "train"]
    counts = train.color.dropna().value_counts()
    order = sorted(counts.index, key=lambda v: (-counts[v], v))
    pos = {v: i for i, v in enumerate(order)}

    def design(d):
        ind = np.zeros((len(d), len(order) + 1))
        for r, c in enumerate(d.color):
            ind[r, pos.get(c, len(order)) if c is not None else len(order)] = 1
        return np.hstack([ind, d[cols].values])

    X = design(train)
    m, s = X.mean(0), X.std(0, ddof=1)
    s[s == 0] = np.inf
    Z = (X - m) / s
    y = train.cnt.values
    # The indicators sum to one, so one direction is empty up to rounding, about 1e-14.
    w = np.linalg.pinv(Z - Z.mean(0), rcond=1e-10) @ (y - y.mean())
    df["pred"] = ((design(df) - m) / s) @ w + y.mean()
    df["instant"] = df.instant.astype("int64")
    return df.drop_duplicates("instant").set_index("instant") if dedup else df


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_hourly_model_job_matches_numpy(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = brute_force(root)
    got = hourly.hourly_model_job(spark, root).toPandas().set_index("instant")
    assert len(got) == len(want) and got.index.is_unique
    joined = want.join(got, lsuffix="_w")
    assert (joined.split_w == joined.split).all()
    assert np.allclose(joined.pred, joined.prediction, atol=1e-6, rtol=1e-9)
    assert np.allclose(joined.cnt, joined.label)


def test_scoring_is_one_projection(spark, sf0001):
    fit = hourly.fit_hourly(spark, sf0001)
    plan = fit.model.transform(fit.rows)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "BatchEval" not in plan


def test_saved_model_scores_like_the_original(spark, sf0001):
    reloaded = hourly.model_save_reload_job(spark, sf0001).toPandas().set_index("instant")
    original = hourly.hourly_model_job(spark, sf0001).toPandas().set_index("instant")
    test = original[original.split == "test"]
    assert len(reloaded) == len(test)
    assert np.allclose(reloaded.prediction.loc[test.index], test.prediction, atol=1e-12)


def test_standardized_slots_have_zero_mean_unit_variance(spark, sf0001):
    summary = hourly.scaled_feature_summary(spark, sf0001).toPandas()
    assert np.allclose(summary["mean"], 0, atol=1e-9)
    live = ~summary.constant
    assert np.allclose(summary.variance[live], 1, atol=1e-9)
    assert np.allclose(summary.variance[~live], 0)


def test_leakage_check_agrees_with_direct_fit(spark, sf0001):
    got = {r["feature_set"]: r for r in hourly.leakage_check_job(spark, sf0001).collect()}
    scored = hourly.holdout_metrics_job(spark, sf0001).collect()
    test_rmse = [r["rmse"] for r in scored if r["split"] == "test"][0]
    assert got["all"]["rmse"] == pytest.approx(test_rmse, rel=1e-9)
    assert got["no_leaks"]["rmse"] > got["all"]["rmse"]
    baseline = hourly.mean_baseline(spark, sf0001).first()
    assert got["all"]["train_mean_rmse"] == pytest.approx(baseline["rmse"], rel=1e-9)


def test_one_hot_and_assembled_widths(spark, sf0001):
    k = hourly.feature_width(spark, sf0001).first()["categories"]
    row = hourly.assemble_features(spark, sf0001).first()
    assert len(row["raw_features"]) == k + 16
    onehot = hourly.one_hot(spark, sf0001).where(F.col("instant") == row["instant"]).first()
    assert sum(onehot["color_ind_vec"]) == 1.0 and len(onehot["color_ind_vec"]) == k + 1


def test_spark_ml_pipeline_agrees_with_one_pass_fit(spark, sf0001):
    from tabreg.plans import ml_pipeline

    ml = ml_pipeline.hosted_learner_regression(spark, sf0001).toPandas().set_index("instant")
    ours = hourly.hourly_model_job(spark, sf0001).toPandas().set_index("instant")
    k = hourly.feature_width(spark, sf0001).first()["width"]
    assert (ml.feature_width == k).all()
    joined = ml.join(ours, rsuffix="_ours")
    assert np.allclose(joined.prediction, joined.prediction_ours, atol=1e-5)
    with pytest.raises(ml_pipeline.FeatureWidthMismatch):
        ml_pipeline.hosted_learner_regression(spark, sf0001, declared_width=37)


def test_run_reports_side_counts(spark, sf0001):
    run = hourly.run_hourly_model(spark, sf0001)
    counts = {r["split"]: r["count"] for r in run.counts.collect()}
    assert counts["train"] == run.fit.design.n
    split = {r["split"]: r["usable_rows"] for r in hourly.split_counts(spark, sf0001).collect()}
    assert counts == split


def test_residuals_by_hour_add_up_to_test_error(spark, sf0001):
    cells = hourly.residuals_by_hour(spark, sf0001).toPandas()
    metrics = {r["split"]: r for r in hourly.holdout_metrics_job(spark, sf0001).collect()}
    test = metrics["test"]
    assert cells.n.sum() == test["n"]
    pooled = np.sqrt((cells.n * cells.rmse ** 2).sum() / cells.n.sum())
    assert pooled == pytest.approx(test["rmse"], rel=1e-9)


def test_feature_summary_matches_assembled_vectors(spark, sf0001):
    summary = hourly.feature_summary(spark, sf0001).toPandas().sort_values("slot")
    fit = hourly.fit_hourly(spark, sf0001)
    vectors = np.array([
        r[0] for r in fit.rows.where(F.col("split") == "train").select(fit.model.raw_features()).collect()
    ])
    assert len(summary) == vectors.shape[1]
    assert np.allclose(summary["mean"], vectors.mean(axis=0), rtol=1e-9, atol=1e-12)
    assert np.allclose(summary["variance"], vectors.var(axis=0, ddof=1), rtol=1e-9, atol=1e-12)
    assert summary.name.iloc[-15:].tolist() == [c for c in MODEL_NUMERICS]
    assert summary.name.iloc[-16] == "unknown"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_color_cardinality_estimate_within_five_percent(spark, data_dir, folder):
    from tabreg.plans import ingest

    root = os.path.join(data_dir, folder)
    exact = pd.read_parquet(os.path.join(root, "rental_hours.parquet")).color.dropna().nunique()
    row = ingest.color_cardinality_approx(spark, root).first()
    assert abs(row["approx_distinct"] - exact) <= 0.05 * exact
    assert row["over_limit"] is False


def test_random_split_sizes_within_four_deviations_and_repeatable(spark, sf001):
    from tabreg.plans import ingest

    first = ingest.random_split_sizes(spark, sf001).first()
    again = ingest.random_split_sizes(spark, sf001).first()
    raw_rows = pd.read_parquet(os.path.join(sf001, "rental_hours.parquet")).shape[0]
    assert first["total"] == raw_rows
    assert abs(first["test_rows"] - 0.1 * raw_rows) <= 4 * np.sqrt(0.09 * raw_rows)
    assert first == again


def test_one_row_per_key_without_gathering_rows_before_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 2.0), (1, 2.0), (2, 3.0), (None, 4.0), (None, 4.0)], "k long, x double")
    kept = hourly.one_per_key(rows, "k")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Exchange") == 1
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, 2.0), (2, 3.0), (None, 4.0)]


@pytest.mark.parametrize("query", [hourly.standardize, hourly.assemble_features])
def test_vectors_come_once_per_instant_after_one_shuffle(spark, sf0001, query):
    got = query(spark, sf0001)
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()
    instants = [r["instant"] for r in got.select("instant").collect()]
    usable = hourly.model_rows(hourly.hours(spark, sf0001))
    assert sorted(instants) == sorted(int(r[0]) for r in usable.select("instant").distinct().collect())
