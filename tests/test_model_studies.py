"""Studies of the hourly model against direct numpy computations."""

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from tabreg.plans import hourly, model_studies, requests
from tabreg.record import REQUEST_NUMERICS


@pytest.fixture(scope="module")
def usable(spark, data_dir):
    rows = hourly.model_rows(hourly.hours(spark, os.path.join(data_dir, "sf0.001")))
    return rows.toPandas()


def design(train, rows, categorical, numeric):
    """Standardized slots of ``rows``, by the values and statistics of ``train``."""
    def raw(df):
        parts = []
        for c in categorical:
            values = sorted(train[c].dropna().unique())
            parts += [(df[c] == v).to_numpy(float) for v in values] + [(~df[c].isin(values)).to_numpy(float)]
        return np.column_stack(parts + [df[c].to_numpy(float) for c in numeric])
    x = raw(train)
    mean, sd = x.mean(0), x.std(0, ddof=1)
    sd[x.min(0) == x.max(0)] = np.inf
    return (raw(rows) - mean) / sd


def fit(train, categorical, numeric, penalty=0.0):
    z, y = design(train, train, categorical, numeric), train.cnt.to_numpy()
    if penalty:
        w = np.linalg.solve(z.T @ z / len(z) + penalty * np.eye(z.shape[1]), z.T @ (y - y.mean()) / len(z))
    else:
        w = np.linalg.lstsq(z, y - y.mean(), rcond=1e-8)[0]
    return lambda rows: y.mean() + design(train, rows, categorical, numeric) @ w


def test_codes_as_categories(spark, sf0001, usable):
    codes = ["season", "mnth", "hr", "weekday", "weathersit"]
    numeric = ["yr", "holiday", "workingDay", "temp", "atemp", "hum", "windspeed"]
    want = fit(usable[usable.split == "train"], ["color", *codes], numeric)(usable)
    got = model_studies.categorical_codes_job(spark, sf0001).toPandas().set_index("instant")
    assert len(got) == usable.instant.nunique()
    assert np.allclose(got.prediction.loc[usable.instant.astype(int)], want, atol=1e-6)


def test_ridge_path(spark, sf0001, usable):
    train, test = usable[usable.split == "train"], usable[usable.split == "test"]
    got = model_studies.ridge_path(spark, sf0001).toPandas().sort_values("penalty")
    assert (np.diff(got.train_rmse) >= -1e-9).all() and (got.n_test == len(test)).all()
    for r in got.itertuples():
        predict = fit(train, ["color"], REQUEST_NUMERICS, r.penalty)
        for rows, rmse in ((train, r.train_rmse), (test, r.test_rmse)):
            assert rmse == pytest.approx(np.sqrt(np.mean((rows.cnt - predict(rows)) ** 2)), rel=1e-7)


def test_monthly_backtest(spark, sf0001, usable):
    got = model_studies.monthly_backtest_job(spark, sf0001).toPandas()
    months = sorted(set(zip(usable.yr, usable.mnth)))
    assert sorted(zip(got.yr, got.mnth)) == months[1:]
    for r in got.itertuples():
        earlier = usable[(usable.yr < r.yr) | ((usable.yr == r.yr) & (usable.mnth < r.mnth))]
        month = usable[(usable.yr == r.yr) & (usable.mnth == r.mnth)]
        error = fit(earlier, ["color"], REQUEST_NUMERICS)(month) - month.cnt
        assert (r.n_train, r.n) == (len(earlier), len(month))
        assert r.bias == pytest.approx(error.mean(), rel=1e-6, abs=1e-6)
        assert r.rmse == pytest.approx(np.sqrt(np.mean(error ** 2)), rel=1e-6)
        assert r.mean_rmse == pytest.approx(np.sqrt(np.mean((month.cnt - earlier.cnt.mean()) ** 2)), rel=1e-9)


def test_coefficient_stability(spark, sf0001, usable):
    bucket = lambda i: int(hashlib.md5(f"42:{int(i)}".encode()).hexdigest()[:8], 16) % 10000
    fold = usable.instant.map(bucket) // 1000
    base = usable.color.value_counts().sort_index().sort_values(ascending=False, kind="stable").index[0]
    colors = [c for c in [*sorted(usable.color.dropna().unique()), None] if c != base]
    seen = {}
    for k in range(10):
        rows = usable[fold == k]
        present = [c for c in colors if (rows.color.isna() if c is None else rows.color == c).any()]
        x = np.column_stack(
            [(rows.color.isna() if c is None else rows.color == c).to_numpy(float) for c in present]
            + [rows[c] for c in REQUEST_NUMERICS] + [np.ones(len(rows))]
        )
        w, _, rank, _ = np.linalg.lstsq(x, rows.cnt.to_numpy(), rcond=None)
        assert rank == x.shape[1]
        for name, slope in zip([("color", c) for c in present] + [(c, None) for c in REQUEST_NUMERICS], w):
            seen.setdefault(name, []).append(slope)
    got = {(r["column"], r["value"]): r for r in model_studies.coefficient_stability(spark, sf0001).collect()}
    assert set(got) == set(seen)
    for name, slopes in seen.items():
        assert got[name]["folds"] == len(slopes)
        assert got[name]["mean_slope"] == pytest.approx(np.mean(slopes), rel=1e-5, abs=1e-5)
        assert got[name]["max_slope"] == pytest.approx(max(slopes), rel=1e-5, abs=1e-5)


def test_slopes_are_determined_only_without_equal_columns():
    x = np.random.default_rng(3).normal(size=(50, 3)) * [1, 1e-5, 1]
    x[:, 2] = x[:, 0]
    sure = model_studies.determined(x.T @ x, np.array([[1.0, 0, 0], [0, 1, 0], [1, 0, 1]]))
    assert sure.tolist() == [False, True, True]


def test_category_limits(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a ", 1.0), (None, None), ("b", 3.0)], "c string, d double")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in model_studies.category_limits(df, ["c", "d"], (1, 3)).collect()}
    assert got == {
        ("c", 1): (3, 3.0, True, 2), ("c", 3): (3, 3.0, False, 0),
        ("d", 1): (3, 3.0, True, 2), ("d", 3): (3, 3.0, False, 0),
    }
    empty = model_studies.category_limits(df.where("false"), ["c"], (1,)).collect()
    assert [tuple(r) for r in empty] == [("c", 1, 0, 0.0, False, 0)]


def test_forecasts_beside_observed_counts(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_dir, folder)
        typed = hourly.hours(spark, root).toPandas()
        first_year = hourly.model_rows(hourly.hours(spark, root)).where("yr = 0").toPandas()
        asked = pd.read_parquet(os.path.join(root, "score_requests.parquet")).drop_duplicates("request_id")
        asked = asked[asked.yr == 1].dropna(subset=REQUEST_NUMERICS)
        got = requests.forecast_outcome_job(spark, root).toPandas().set_index("request_id").loc[asked.request_id]
        assert len(got) == len(asked) == got.index.nunique()
        assert np.allclose(got.predicted, fit(first_year, ["color"], REQUEST_NUMERICS)(asked), atol=1e-6)
        seen = typed.drop_duplicates("instant").dropna(subset=["dteday", "hr", "cnt"])
        seen = seen.groupby(["dteday", "hr"]).cnt.agg(["size", "mean"])
        hour = [(t.strftime("%Y-%m-%d"), float(t.hour)) for t in asked.hour_start]
        want = seen.reindex(pd.MultiIndex.from_tuples(hour))
        assert (want["size"] > 0).any()
        assert got.records.tolist() == want["size"].fillna(0).tolist()
        assert np.allclose(got.actual, want["mean"], equal_nan=True)
