"""The dictionary-encoded descent path against a direct numpy computation."""

import math
import os

import numpy as np
import pytest

from tabreg.plans import descent_path, hourly
from tests.test_hourly import brute_force, parse

DENSE = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
         "temp", "atemp", "hum", "windspeed", "casual", "registered"]


def numpy_descent(root, step=0.1, iterations=10):
    import hashlib

    import pandas as pd

    raw = pd.read_parquet(os.path.join(root, "rental_hours.parquet"))
    df = pd.DataFrame({c: raw[c].map(parse) for c in DENSE + ["cnt"]})
    df["color"] = raw["color"]
    df["split"] = raw["instant"].map(
        lambda s: "test" if int(hashlib.md5(("42:" + s.strip()).encode()).hexdigest()[:8], 16) % 10000 >= 9000 else "train"
    )
    test_all = df[df.split == "test"]
    valid = df.dropna(subset=DENSE + ["cnt"])
    valid = valid[valid.cnt > 0]
    train = valid[valid.split == "train"]
    values = sorted(set(train.color), key=lambda v: (v is not None, v or ""))
    pos = {v: i for i, v in enumerate(values)}

    def design(d):
        ind = np.zeros((len(d), len(values)))
        for r, c in enumerate(d.color):
            ind[r, pos[c]] = 1
        return np.hstack([ind, d[DENSE].values])

    X = design(train)
    m, s = X.mean(0), X.std(0, ddof=1)
    Z = np.where(s > 0, (X - m) / np.where(s > 0, s, 1), 0.0)
    A = np.hstack([Z, np.ones((len(Z), 1))])
    y = np.log(train.cnt.values)
    w = np.zeros(A.shape[1])
    w[-1] = 1.0
    runs = 0
    for t in range(1, iterations + 1):
        new = w - step / math.sqrt(t) * A.T @ (A @ w - y) / len(y)
        runs = t
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    test = valid[(valid.split == "test") & valid.color.map(lambda c: c in pos)]
    Zt = np.where(s > 0, (design(test) - m) / np.where(s > 0, s, 1), 0.0)
    p = np.exp(Zt @ w[:-1] + w[-1])
    a = test.cnt.values
    p1 = np.where(p < 0, 1.0, p)
    return {
        "weights": w, "runs": runs, "n_test": len(test), "n_invalid": len(test_all) - len(test),
        "mse": np.mean((a - p) ** 2), "msle": np.mean((np.log1p(p1) - np.log1p(a)) ** 2),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_log_descent_matches_numpy(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = numpy_descent(root)
    got = descent_path.log_descent_job(spark, root).first()
    assert got["n_test"] == want["n_test"] and got["n_invalid"] == want["n_invalid"]
    assert got["mse"] == pytest.approx(want["mse"], rel=1e-9)
    assert got["rmsle"] == pytest.approx(math.sqrt(want["msle"]), rel=1e-9)
    coef = descent_path.log_descent_coefficients(spark, root).toPandas()
    weights = coef[coef.term != "intercept"].weight.values
    assert np.allclose(weights, want["weights"][:-1], atol=1e-10)
    assert coef[coef.term == "intercept"].weight.iloc[0] == pytest.approx(want["weights"][-1], abs=1e-10)
    assert (coef.iterations_run == want["runs"]).all()


def test_target_comparison_matches_separate_fits(spark, sf0001):
    got = {r["target"]: r for r in hourly.target_transform_comparison(spark, sf0001).collect()}
    raw = brute_force(sf0001, dedup=False)
    test = raw[(raw.split == "test") & (raw.cnt > 0)]
    assert got["raw"]["n"] == len(test)
    assert got["raw"]["rmse"] == pytest.approx(np.sqrt(np.mean((test.cnt - test.pred) ** 2)), rel=1e-9)
    for name, fn in (("log", hourly.log_target_regression), ("sqrt", hourly.sqrt_target_regression)):
        sep = fn(spark, sf0001).toPandas().set_index("instant")
        copies = test.groupby("instant").size()
        sep = sep[sep.actual > 0].join(copies.rename("copies"))
        assert got[name]["n"] == len(test) == sep.copies.sum()
        se = (sep.actual - sep.prediction) ** 2 * sep.copies
        assert got[name]["rmse"] == pytest.approx(np.sqrt(se.sum() / sep.copies.sum()), rel=1e-6)
