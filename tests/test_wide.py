"""Models with any number of categories against the solver that holds all slots in one matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import linear
from tabreg.operators.linear import fit_least_squares
from tabreg.operators.wide import WideModel, fit_wide
from tabreg.plans import hourly

SCHEMA = "c string, x double, z double, k double, y double"


def made_rows(n, colors, nulls=0.05, seed=1):
    r = np.random.default_rng(seed)
    level = r.normal(size=colors) * 5
    c = (r.random(n) ** 2 * colors).astype(int)
    x = r.normal(size=n) + level[c] / 9 + 1000
    z = r.normal(size=n) * 0.01
    y = 20 + level[c] + 3 * (x - 1000) - 200 * z + r.normal(size=n)
    names = [None if r.random() < nulls else f"c{i}" for i in c]
    return list(zip(names, x.tolist(), z.tolist(), [4.0] * n, y.tolist()))


@pytest.mark.parametrize("nulls, target", [(0.05, "identity"), (0.0, "identity"), (0.05, "sqrt")])
def test_predictions_equal_those_of_the_whole_matrix(spark, nulls, target):
    rows = [*made_rows(1500, 35, nulls), ("c1", None, 0.0, 4.0, 1.0), ("c1", 1000.0, 0.0, 4.0, None), ("c2", 1000.0, float("nan"), 4.0, 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    wide = fit_wide(df, "c", ["x", "z", "k"], "y", target)
    whole, _ = fit_least_squares(df, ["c"], ["x", "z", "k"], "y", target=target)
    probe = df.unionByName(spark.createDataFrame([("never seen", 999.0, 0.01, 4.0, 0.0), (None, 999.0, 0.01, 4.0, 0.0)], SCHEMA))
    both = wide.transform(whole.transform(probe, "expected")).collect()
    assert len(both) == len(rows) + 2
    for r in both:
        assert (r["prediction"] is None) == (r["expected"] is None)
        assert r["expected"] is None or r["prediction"] == pytest.approx(r["expected"], abs=1e-6)
    slots = {r["value"]: r["slot"] for r in wide.index().collect()}
    assert [v for v in sorted(slots, key=slots.get) if v is not None] == whole.blocks[0].values


def test_a_hundred_thousand_categories(spark):
    rows = spark.range(300_000).select(
        F.concat(F.lit("color "), F.col("id") % 100_000).alias("c"),
        (F.col("id") * 7919 % 1009 / 100).alias("x"),
    )
    level = F.xxhash64("c") % 50
    df = rows.withColumn("y", level + 2.5 * F.col("x"))
    model = fit_wide(df, "c", ["x"], "y")
    assert model.levels.count() == 100_000
    assert model.slopes[0] == pytest.approx(2.5, abs=1e-9)
    assert model.transform(df).agg(F.max(F.abs(F.col("prediction") - F.col("y")))).first()[0] < 1e-6


def test_one_category_and_no_numerics(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0)], "c string, y double")
    assert [r["prediction"] for r in fit_wide(df, "c", [], "y").transform(df).collect()] == [2.0, 2.0]
    with pytest.raises(ValueError, match="no training rows"):
        fit_wide(df.where("y > 9"), "c", [], "y")


def test_saved_model_predicts_alike(spark, tmp_path):
    df = spark.createDataFrame(made_rows(200, 9), SCHEMA)
    model = fit_wide(df, "c", ["x", "z"], "y", "sqrt")
    model.save(str(tmp_path / "model"))
    loaded = WideModel.load(spark, str(tmp_path / "model"))
    rows = loaded.transform(model.transform(df, "before"), "after").collect()
    assert all(r["before"] == r["after"] for r in rows)


def test_hourly_reports_are_the_same_for_either_solver(spark, sf0001, monkeypatch):
    jobs = [hourly.hourly_model_job, hourly.string_index, hourly.feature_summary, hourly.feature_width, hourly.hourly_model_coefficients]
    expected = [job(spark, sf0001).collect() for job in jobs]
    monkeypatch.setattr(linear.fit_design, "__defaults__", (*linear.fit_design.__defaults__[:-1], 3))
    monkeypatch.setattr(linear.fit_least_squares, "__defaults__", (*linear.fit_least_squares.__defaults__[:-1], 3))
    assert isinstance(hourly.fit_hourly(spark, sf0001).model, WideModel)
    name = lambda r: tuple(str(v) for v in r if not isinstance(v, float))
    for job, rows in zip(jobs, expected):
        got = job(spark, sf0001)
        assert got.columns == list(rows[0].asDict())
        for a, b in zip(sorted(got.collect(), key=name), sorted(rows, key=name), strict=True):
            for x, y in zip(a, b):
                assert x == (pytest.approx(y, abs=1e-5, rel=1e-6) if isinstance(y, float) else y), (job.__name__, a, b)
