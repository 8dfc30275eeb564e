"""Jobs on stored tables against pandas and numpy computations of the same results."""

import glob
import os

import numpy as np
import pandas as pd
import pytest

from tabreg.operators.encoding import category_dictionary_table
from tabreg.plans import descent_path, hourly, ingest, points, requests
from tabreg.record import DENSE_NUMERICS, MODEL_NUMERICS, REQUEST_NUMERICS
from tabreg.sources.runs import work_root


@pytest.fixture(scope="module")
def typed(spark, data_dir):
    return hourly.hours(spark, os.path.join(data_dir, "sf0.001")).toPandas()


@pytest.fixture(scope="module")
def stored(data_dir):
    """Points with a label and a complete vector, as matrix and labels, and their ids."""
    df = pd.read_parquet(os.path.join(data_dir, "sf0.001", "labeled_points.parquet"))
    width = df.features.dropna().map(len).mode()[0]
    whole = df.features.map(lambda f: f is not None and len(f) == width and not pd.isna(f).any())
    df = df[whole & df.label.notna()]
    return np.array(df.features.tolist(), float), df.label.to_numpy(), df.point_id


def descend(x, y, step=0.1, limit=10):
    a, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    w[-1] = 1.0
    trace = []
    for t in range(1, limit + 1):
        new = w - step / np.sqrt(t) * a.T @ (a @ w - y) / len(y)
        moved, w = np.linalg.norm(new - w), new
        trace.append(w)
        if t > 1 and moved < 0.001 * max(np.linalg.norm(w), 1):
            break
    return trace


def test_dictionary_of_many_values(spark):
    df = spark.range(100_000).selectExpr("cast(id as string) as a", "if(id % 3 = 0, null, 'x') as b")
    got = category_dictionary_table(df, ["a", "b"]).toPandas()
    assert (got.width == 100_002).all()
    a = got[got.column == "a"].sort_values("index")
    assert a.value.tolist() == sorted(str(i) for i in range(100_000)) and a["index"].tolist() == list(range(100_000))
    assert got[got.column == "b"].sort_values("index").value.tolist() == [None, "x"]


def test_dense_vectors_and_their_summary(spark, sf0001, typed):
    colors = sorted(typed.color.unique(), key=lambda c: (c is not None, c or ""))
    rows = typed.dropna(subset=DENSE_NUMERICS)
    want = np.column_stack([rows.color.map(lambda c, k=k: float(c == k)) for k in colors] + [rows[DENSE_NUMERICS]])
    got = descent_path.dense_encode(spark, sf0001).toPandas().set_index("instant")
    assert len(got) == rows.instant.nunique()
    assert np.array_equal(np.array(got.features.loc[rows.instant.astype(int)].tolist()), want)
    summary = descent_path.dense_feature_summary(spark, sf0001).toPandas().sort_values("slot")
    assert np.allclose(summary["mean"], want.mean(0)) and np.allclose(summary.variance, want.var(0, ddof=1))


def test_coefficients_and_standardized_vectors_give_the_predictions(spark, sf0001):
    terms = hourly.hourly_model_coefficients(spark, sf0001).toPandas()
    vectors = hourly.standardize(spark, sf0001).toPandas().set_index("instant").features
    want = hourly.hourly_model_job(spark, sf0001).toPandas().set_index("instant").prediction
    intercept = terms[terms.term == "intercept"].weight.iloc[0]
    weights = terms[terms.term != "intercept"].weight.to_numpy()
    got = np.array(vectors.loc[want.index].tolist()) @ weights + intercept
    assert terms.term.tolist()[-15:] == MODEL_NUMERICS and np.allclose(got, want, atol=1e-6)


def test_exported_lines(spark, sf0001):
    rows = descent_path.export_labeled_points_job(spark, sf0001).toPandas()
    newest = lambda name: max(glob.glob(f"{work_root(spark).removeprefix('file:')}/{name}"), key=os.path.getmtime)
    lines = [r[0] for r in spark.read.text(newest("labeled-points-*/labeled_points")).collect()]
    read = [(float(a), *map(float, b.split(","))) for a, b in (line[1:-2].split(",[") for line in lines)]
    assert np.allclose(sorted(read), sorted((r.label, *r.features) for r in rows.itertuples()))
    pairs = descent_path.export_predictions_job(spark, sf0001).toPandas()
    lines = [r[0] for r in spark.read.text(newest("predictions-*/predictions")).collect()]
    read = sorted(tuple(map(float, line[1:-1].split(","))) for line in lines)
    assert np.allclose(read, sorted(zip(pairs.actual, pairs.predicted)))


def test_descent_on_stored_points(spark, sf0001, stored):
    x, y, _ = stored
    trace = descend(x, y)
    got = points.descent_trace(spark, sf0001).toPandas()
    assert np.allclose(got.weight.to_numpy().reshape(len(trace), -1), trace)
    last = points.gradient_descent_regression(spark, sf0001).toPandas().set_index("term").weight
    assert np.allclose(last[[f"f{j}" for j in range(x.shape[1])] + ["intercept"]], trace[-1])
    for r in points.descent_step_grid(spark, sf0001).collect():
        steps = descend(x, y, r["step_size"], r["max_iterations"])
        assert r["iterations_run"] == len(steps) and r["intercept"] == pytest.approx(steps[-1][-1], rel=1e-6)
    a = np.column_stack([x, np.ones(len(x))])
    best = np.linalg.lstsq(a, y, rcond=None)[0]
    gap = points.descent_gap_to_optimum(spark, sf0001).first()
    assert gap["mse_optimum"] == pytest.approx(np.mean((a @ best - y) ** 2))
    assert gap["mse_descent"] == pytest.approx(np.mean((a @ trace[-1] - y) ** 2))


def test_request_quality(spark, sf0001, typed):
    req = pd.read_parquet(os.path.join(sf0001, "score_requests.parquet"))
    one_each = req.drop_duplicates("request_id")
    train = typed.dropna(subset=[*MODEL_NUMERICS, "cnt"]).query("split == 'train'")
    colors = one_each.color.dropna()
    assert requests.request_quality_report(spark, sf0001).first().asDict() == {
        "requests": len(one_each),
        "redeliveries": len(req) - len(one_each),
        "late": (one_each.received_at > one_each.hour_start).sum(),
        "invalid": one_each[REQUEST_NUMERICS].isna().any(axis=1).sum(),
        "null_color": one_each.color.isna().sum(),
        "unseen_color": (~colors.isin(train.color.dropna())).sum(),
    }


def test_lines_are_scored_like_rows(spark, sf0001):
    model = hourly.fit_hourly(spark, sf0001).model
    records = ingest.parsed_lines(spark, sf0001).toPandas()
    got = ingest.score_lines_with_hourly_model(spark, sf0001).toPandas()
    assert (got.status == "ok").sum() == records[model.numeric].notna().all(axis=1).sum()
    assert got.prediction.notna().equals(got.status == "ok")
