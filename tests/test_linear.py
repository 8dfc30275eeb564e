"""Encoding, scaling, least squares and gradient descent against worked values and numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import linear
from tabreg.operators.moments import group_moments

# Label = 2x + 3 (red), 13 (green) or 23 (blue); k is constant.
SMALL = [("red", 1.0, 7.0, 5.0), ("red", 2.0, 7.0, 7.0), ("green", 3.0, 7.0, 19.0),
         ("blue", 4.0, 7.0, 31.0), ("red", 5.0, 7.0, 13.0), ("green", 6.0, 7.0, 25.0),
         ("blue", 7.0, 7.0, 37.0)]
SCHEMA = "c string, x double, k double, label double"


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, SCHEMA)


def test_frequency_encoding_scaling_and_fit(spark, small):
    model, design = linear.fit_least_squares(small, ["c"], ["x", "k"], "label")
    assert design.names == ["red", "blue", "green", "unknown", "x", "k"]
    assert np.allclose(design.mean, [3 / 7, 2 / 7, 2 / 7, 0, 4, 7])
    assert np.allclose(design.variance(), [2 / 7, 5 / 21, 5 / 21, 0, 14 / 3, 0])
    probe = spark.createDataFrame([("pink", 4.0, 7.0), (None, 4.0, 7.0), ("red", 10.0, 7.0)], "c string, x double, k double")
    rows = probe.select(
        model.slot_index(0).alias("i"), model.raw_features().alias("raw"),
        model.scaled_features().alias("z"), model.prediction().alias("p"),
    ).collect()
    assert [r["i"] for r in rows] == [3, 3, 0]
    assert rows[0]["raw"] == [0.0, 0.0, 0.0, 1.0, 4.0, 7.0]
    assert np.allclose(rows[0]["z"], [-0.801784, -0.585540, -0.585540, 0, 0, 0], atol=1e-6)
    assert rows[2]["p"] == pytest.approx(23.0, abs=1e-6)


def test_dictionary_encoding_order(spark, small):
    gm = group_moments(small, ["c"], ["x", "label"])
    blocks = linear.build_blocks(gm, ["c"], "dictionary")
    assert blocks[0].values == ["blue", "green", "red"]


@pytest.mark.parametrize("step,limit,weight,intercept,runs", [
    (0.1, 1, 0.133333333, 1.2, 1),
    (0.1, 2, 0.221328844, 1.327279221, 2),
    (0.1, 10, 0.578517873, 1.807924588, 10),
    (1.0, 100, 1.986376101, 3.0, 13),
])
def test_gradient_descent_steps(spark, step, limit, weight, intercept, runs):
    df = spark.createDataFrame([(-1.0, 1.0), (0.0, 3.0), (1.0, 5.0)], "x double, y double")
    design = linear.fit_design(df, [], ["x"], "y", standardize=False)
    r = linear.gradient_descent(design, step, limit)
    assert r.weight[0] == pytest.approx(weight, abs=1e-8)
    assert r.intercept == pytest.approx(intercept, abs=1e-8)
    assert r.iterations == runs
    last_mse = r.trace[-1][2]
    assert last_mse == pytest.approx(np.mean((np.array([1, 3, 5]) - intercept - weight * np.array([-1, 0, 1])) ** 2), abs=1e-7)


def _numpy_design(cats, xs, values):
    ind = np.array([[1.0 if c == v else 0.0 for v in values] + [0.0 if c in values else 1.0] for c in cats])
    return np.hstack([ind, xs])


def test_min_norm_matches_pseudo_inverse(spark):
    rng = np.random.default_rng(7)
    n = 400
    # Made-up rows: a skewed category (one value holds most rows), a constant column,
    # and a column with a large offset.
    cats = rng.choice(["a", "b", "c", None], size=n, p=[0.6, 0.2, 0.15, 0.05])
    xs = np.column_stack([rng.normal(size=n), np.full(n, 3.0), 1e9 + rng.normal(size=n)])
    y = 2 * xs[:, 0] + np.where(cats == "a", 1.0, 0.0) + 0.5 * (xs[:, 2] - 1e9) + rng.normal(scale=0.1, size=n)
    rows = [(None if c is None else str(c), *map(float, x), float(t)) for c, x, t in zip(cats, xs, y)]
    df = spark.createDataFrame(rows, "c string, x0 double, x1 double, x2 double, y double")
    model, design = linear.fit_least_squares(df, ["c"], ["x0", "x1", "x2"], "y")
    values = [v for v in design.blocks[0].values]
    X = _numpy_design([None if c is None else str(c) for c in cats], xs, values)
    m, s = X.mean(0), X.std(0, ddof=1)
    live = s > 1e-12
    Z = np.zeros_like(X)
    Z[:, live] = (X[:, live] - m[live]) / s[live]
    # The indicators sum to one, so one direction is empty up to rounding, about 1e-15.
    w = np.linalg.pinv(Z - Z.mean(0), rcond=1e-10) @ (y - y.mean())
    assert np.allclose(model.weight, w, atol=1e-6)
    pred = np.array([r["p"] for r in df.select(model.prediction().alias("p")).collect()])
    assert np.allclose(pred, Z @ w + y.mean(), atol=1e-6)
    assert design.constant.tolist() == [False, False, False, False, False, True, False]


def test_moments_with_large_offset(spark):
    rng = np.random.default_rng(3)
    x = 1e9 + rng.normal(size=1000)
    df = spark.createDataFrame([(float(v), float(2 * v)) for v in x], "x double, y double")
    gm = group_moments(df, [], ["x", "y"])
    assert gm.comoment[0, 0, 0] / 999 == pytest.approx(np.var(x, ddof=1), rel=1e-6)
    assert gm.mean[0, 0] == pytest.approx(x.mean(), rel=1e-12)


def test_category_limit(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("c"), F.lit(1.0).alias("x"), F.lit(1.0).alias("y"))
    with pytest.raises(Exception, match="distinct"):
        linear.fit_least_squares(df, ["c"], ["x"], "y", max_categories=10)


def test_model_save_reload(spark, small, tmp_path):
    model, _ = linear.fit_least_squares(small, ["c"], ["x", "k"], "label", target="sqrt")
    path = str(tmp_path / "model")
    model.save(spark, path)
    with pytest.raises(Exception):
        model.save(spark, path)
    again = linear.LinearModel.load(spark, path)
    a = [r[0] for r in small.select(model.prediction()).collect()]
    b = [r[0] for r in small.drop("label").select(again.prediction()).collect()]
    assert a == b


def test_moment_engines_agree(spark):
    rng = np.random.default_rng(11)
    # Made-up rows with a null category and a hot category holding most rows.
    cats = rng.choice(["hot", "b", None], size=3000, p=[0.8, 0.15, 0.05])
    xs = rng.normal(size=(3000, 3)) * [1, 10, 100] + [0, 5, 1e4]
    rows = [(None if c is None else str(c), *map(float, x)) for c, x in zip(cats, xs)]
    df = spark.createDataFrame(rows, "c string, a double, b double, y double").repartition(5)
    a = group_moments(df, ["c"], ["a", "b", "y"], engine="rows")
    b = group_moments(df, ["c"], ["a", "b", "y"], engine="batches")
    order = [a.keys.index(k) for k in b.keys]
    assert sorted(a.keys, key=str) == sorted(b.keys, key=str)
    assert (a.n[order] == b.n).all()
    assert np.allclose(a.mean[order], b.mean, rtol=1e-12)
    assert np.allclose(a.comoment[order], b.comoment, rtol=1e-9)
    assert np.allclose(a.lo[order], b.lo) and np.allclose(a.hi[order], b.hi)
