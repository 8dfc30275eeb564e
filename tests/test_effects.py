"""Effects of items within groups against least squares with a column for every group and item."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators.effects import item_effects
from tabreg.plans.hourly import hours, one_per_instant
from tabreg.plans.model_studies import color_effects_job


def by_columns(rows):
    """(rows, shared groups, effect) per item, from ``rows`` of (group, item, value)."""
    groups, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    count = {i: sum(r[1] == i for r in rows) for i in items}
    base = min(items, key=lambda i: (-count[i], i))
    within = {g: {r[1] for r in rows if r[0] == g} for g in groups}
    linked, before = {base}, 0
    while len(linked) > before:
        before = len(linked)
        linked = linked.union(*[w for w in within.values() if w & linked])
    x = np.zeros((len(rows), len(groups) + len(items)))
    for k, (g, i, _) in enumerate(rows):
        x[k, groups.index(g)] = x[k, len(groups) + items.index(i)] = 1
    w = dict(zip(items, np.linalg.lstsq(x, np.array([r[2] for r in rows]), rcond=1e-10)[0][len(groups) :]))
    shared = {i: sum(i in s and len(s) > 1 for s in within.values()) for i in items}
    return {i: (count[i], shared[i], w[i] - w[base] if i in linked else None) for i in items}


def check(found, expected):
    assert {r[0] for r in found} == set(expected)
    for name, rows, shared, effect in found:
        assert (rows, shared) == expected[name][:2]
        assert effect is None if expected[name][2] is None else effect == pytest.approx(expected[name][2], abs=1e-6)


def test_chains_and_items_without_a_link(spark):
    r = np.random.default_rng(2)
    rows = [(int(g), f"i{(g + k) % 9}", float(r.normal() * 10 + g)) for g in range(30) for k in r.integers(0, 3, 4)]
    rows += [(100, "apart", 5.0), (101, "pair", 1.0), (101, "other", 2.0), (101, "other", 4.0)]
    df = spark.createDataFrame([*rows, (None, "i1", 1.0), (1, None, 1.0), (1, "i1", None)], "g int, i string, v double")
    check(item_effects(df, ["g"], "i", "v").collect(), by_columns(rows))
    raised = df.withColumn("v", F.col("v") + F.when(F.col("g") == 3, 1000.0).otherwise(0.0))
    check(item_effects(raised, ["g"], "i", "v").collect(), by_columns(rows))


def test_no_rows_and_one_item(spark):
    none = spark.createDataFrame([], "g int, i string, v double")
    assert item_effects(none, ["g"], "i", "v").count() == 0
    one = spark.createDataFrame([(1, "a", 2.0)], none.schema)
    assert [tuple(r) for r in item_effects(one, ["g"], "i", "v").collect()] == [("a", 1, 0, 0.0)]


def test_colors_of_the_hourly_rows(spark, sf0001):
    rows = one_per_instant(hours(spark, sf0001).select("instant", "dteday", "hr", "color", "cnt")).dropna()
    rows = [((r["dteday"], r["hr"]), r["color"], r["cnt"]) for r in rows.collect()]
    check(color_effects_job(spark, sf0001).collect(), by_columns(rows))
