"""How much each item adds to a value when items are compared only within the same group.

The value is fitted by least squares as a free level per group plus a free effect per
item. Neither side may be few, so no matrix is built: the groups' levels are eliminated
and the effects follow from conjugate gradients, whose every step is one distributed sum
over the groups. The driver holds a few numbers per item and none per group or row. What
the steps pass over is one row per group with the items in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.sources.runs import work_root

TOLERANCE = 1e-11


def _sum_by_item(groups: DataFrame, items: int, part: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sums per item of what ``part`` gets from each batch of groups: item numbers and values."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(items)
        for batch in batches:
            if len(batch):
                item, value = part(batch)
                total += np.bincount(item, value, items)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"item": at, "part": total[at]})

    found = groups.mapInPandas(run, "item bigint, part double").groupBy("item").agg(F.sum("part").alias("sum")).toPandas()
    out = np.zeros(items)
    out[found["item"].to_numpy(dtype=int)] = found["sum"]
    return out


def _flat(batch: pd.DataFrame, *columns: str) -> list[np.ndarray]:
    """Each cell's group within the batch, then the list columns joined end to end."""
    return [np.repeat(np.arange(len(batch)), batch["item"].map(len)), *[np.concatenate(batch[c].to_list()) for c in columns]]


def _differences(weights: np.ndarray) -> Callable:
    """Per item, the rows' effects less their group's mean effect."""

    def part(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        group, item, n = _flat(batch, "item", "n")
        effect = weights[item]
        mean = np.bincount(group, n * effect) / np.bincount(group, n)
        return item, n * (effect - mean[group])

    return part


def _excess(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Per item, the rows' values less their group's mean value."""
    group, item, n, total = _flat(batch, "item", "n", "total")
    mean = np.bincount(group, total) / np.bincount(group, n)
    return item, total - n * mean[group]


def _neighbours(reached: np.ndarray) -> Callable:
    """Items of the groups that hold a reached one."""

    def part(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        group, item = _flat(batch, "item")
        return item, (np.bincount(group, reached[item]) > 0)[group].astype(float)

    return part


def _solve(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Conjugate gradients for ``times(x) = right``, preconditioned by ``scale``."""
    x, left = np.zeros_like(right), right.copy()
    step = left / scale
    size = first = float(left @ step)
    for _ in range(10 * len(right) + 50):
        if size <= TOLERANCE**2 * first:
            return x
        moved = times(step)
        length = size / float(step @ moved)
        x, left = x + length * step, left - length * moved
        before, size = size, float(left @ (left / scale))
        step = left / scale + size / before * step
    raise ArithmeticError("effects did not settle")


def item_effects(df: DataFrame, group: list[str], item: str, value: str) -> DataFrame:
    """Per item: rows, ``shared_groups`` (those with another item too) and ``effect``.

    The effect is the difference from the most frequent item (ties: the smallest) within
    one group. It is null where no chain of shared groups links the two. Rows with a null
    in any of the columns are left out.
    """
    work_root(df.sparkSession)
    keys = [F.col(f"`{c}`").alias(f"g{i}") for i, c in enumerate(group)]
    rows = df.select(*keys, F.col(f"`{item}`").alias("name"), F.col(f"`{value}`").cast("double").alias("value")).dropna()
    by_group = [f"g{i}" for i in range(len(group))]
    cells = rows.groupBy(*by_group, "name").agg(F.count("*").cast("double").alias("n"), F.sum("value").alias("total")).checkpoint()
    order = Window.orderBy(F.desc("rows"), "name")
    items = cells.groupBy("name").agg(F.sum("n").cast("long").alias("rows")).withColumn("item", F.row_number().over(order) - 1).checkpoint()
    count = items.count()
    groups = (
        cells.join(items.select("name", "item"), "name")
        .groupBy(*by_group)
        .agg(F.collect_list(F.struct("item", "n", "total")).alias("cells"))
        .where(F.size("cells") > 1)  # others say nothing about differences
        .select("cells.item", "cells.n", "cells.total")
        .checkpoint()
    )
    reached = np.zeros(count)
    reached[:1] = 1.0  # the most frequent item
    while True:
        more = np.maximum(reached, _sum_by_item(groups, count, _neighbours(reached)) > 0)
        if more.sum() == reached.sum():
            break
        reached = more
    shared = groups.select(F.explode("item").alias("item")).groupBy("item").agg(F.count("*").alias("shared_groups"))
    sizes = np.maximum(_sum_by_item(groups, count, lambda b: tuple(_flat(b, "item", "n")[1:])), 1.0)
    effect = _solve(lambda w: _sum_by_item(groups, count, _differences(w)), _sum_by_item(groups, count, _excess), sizes)
    known = [(i, float(effect[i] - effect[0])) for i in np.flatnonzero(reached).tolist()]
    effects = df.sparkSession.createDataFrame(known, "item int, effect double")
    return (
        items.join(shared, "item", "left")
        .join(effects, "item", "left")
        .select(F.col("name").alias(item), "rows", F.coalesce("shared_groups", F.lit(0)).cast("long").alias("shared_groups"), "effect")
    )
