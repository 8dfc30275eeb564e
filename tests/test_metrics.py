import math

import pytest

from tabreg.operators.metrics import error_metrics, filter_positive_predictions, replace_negative_predictions

# (actual, prediction) pairs with a negative and a zero prediction.
PAIRS = [(3.0, 3.0), (1.0, 3.0), (7.0, -2.0), (1.0, 0.0)]


@pytest.fixture(scope="module")
def pairs(spark):
    rows = [("g", a, p) for a, p in PAIRS]
    # Made-up invalid pairs: null and NaN values must be counted, not averaged.
    rows += [("g", None, 1.0), ("g", 2.0, float("nan"))]
    return spark.createDataFrame(rows, "g string, actual double, predicted double")


def test_golden_metrics(pairs):
    r = error_metrics(pairs, "actual", "predicted", ["g"], 1.0).first()
    assert r["n"] == 4 and r["n_invalid"] == 2
    assert r["mse"] == pytest.approx(21.5)
    assert r["rmse"] == pytest.approx(4.636809248)
    assert r["rmsle"] == pytest.approx(0.848928455)
    r0 = error_metrics(pairs, "actual", "predicted", ["g"], 0.0).first()
    assert r0["rmsle"] == pytest.approx(1.149454561)
    rp = error_metrics(pairs, "actual", "predicted", ["g"], None, policy="positive_only").first()
    assert rp["rmsle"] == pytest.approx(0.490129072)
    rn = error_metrics(pairs, "actual", "predicted", ["g"], None, policy="none").first()
    assert rn["n_log_invalid"] == 1
    assert rn["rmsle"] == pytest.approx(math.sqrt((0 + (math.log(4) - math.log(2)) ** 2 + (0 - math.log(2)) ** 2) / 3))


def test_positive_filter_drops_nan(pairs):
    kept = [r["predicted"] for r in filter_positive_predictions(pairs).collect()]
    assert sorted(kept) == [1.0, 3.0, 3.0]


def test_replace_negative(pairs):
    rows = replace_negative_predictions(pairs).collect()
    assert [r["replaced"] for r in rows] == [False, False, True, False, False, False]
    assert rows[2]["predicted"] == 1.0 and rows[3]["predicted"] == 0.0
