"""Least squares with a categorical column of any number of values.

``linear`` solves for all slots at once, in a matrix that grows with the square of the
categories. Here they are eliminated first. Within one category its own level is the
same for all rows, so the slopes of the numeric columns follow from how rows differ
from their category's mean, summed over all categories: a matrix of numeric columns
only. A category's level is then its mean label less what the slopes explain of it.

Rows are passed over twice: once for the columns' means and ranges, once for sums per
category. What is kept per category stays in a table, as do the levels, and scoring
joins them. The driver sees nothing that grows with the categories.

Predictions equal those of ``linear`` for the same rows. There, many weights can give
the same predictions, and the ones of least norm are taken. The same rule settles here
what a category that training never saw adds: nothing, once the levels are centred by
``p * (1 - p)`` with p their share of the rows. Null is a level of its own, which unseen
values share if there is one. Where a numeric column never varies within a category, its
slope can't be told from the levels, and is 0.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions import targets
from tabreg.functions.parsing import is_finite
from tabreg.operators.linear import UNKNOWN, min_norm_solve, usable_rows
from tabreg.operators.moments import grouped_sums
from tabreg.sources.runs import work_root

# Levels that are sent to every task rather than joined by shuffle, at most.
FEW_LEVELS = 500_000


@dataclass
class WideModel:
    """A fitted model: ``levels`` has a row per category (value, n, level), null included if it occurred."""

    levels: DataFrame
    category: str
    numeric: list[str]
    slopes: np.ndarray  # per unit of each numeric column
    means: np.ndarray  # of the numeric columns over training rows
    deviations: np.ndarray  # their sample deviations
    intercept: float  # of a category without a level
    unknown: float  # level of null and unseen values
    n: int
    target: str = "identity"

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """``df`` with predictions on the label's own scale; null where a numeric column is missing."""
        known = self.levels.where("value is not null").select(F.col("value").alias("_value"), F.col("level").alias("_level"))
        if known.count() <= FEW_LEVELS:
            known = F.broadcast(known)
        fitted = F.lit(self.intercept) + F.coalesce("_level", F.lit(self.unknown))
        valid = F.lit(True)
        for name, slope in zip(self.numeric, self.slopes.tolist()):
            valid = valid & is_finite(F.col(f"`{name}`"))
            fitted = fitted + F.lit(slope) * F.col(f"`{name}`")
        prediction = F.when(valid, targets.inverse(fitted, self.target))
        return df.join(known, F.col(f"`{self.category}`") == F.col("_value"), "left").withColumn(output, prediction).drop("_value", "_level")

    def index(self) -> DataFrame:
        """value, ``slot`` and n: categories by descending count, ties in code-point order, then null for all others."""
        order = Window.orderBy(F.col("value").isNull(), F.desc("n"), "value")
        return self._with_null().select("value", (F.row_number().over(order) - 1).cast("int").alias("slot"), "n")

    def _with_null(self) -> DataFrame:
        null = self.levels.sparkSession.createDataFrame([(None, 0, 0.0)], self.levels.schema)
        return self.levels.union(null).groupBy("value").agg(F.sum("n").alias("n"), F.sum("level").alias("level"))

    def slots(self) -> DataFrame:
        """Every feature slot, categories by index and then numeric columns, as in a matrix of all slots.

        slot, name, mean, variance, ``weight`` on the standardized slot, and slope (numeric columns only).
        """
        n, share = float(self.n), F.col("n") / float(self.n)
        variance = share * (1 - share) * (n / (n - 1) if n > 1 else float("nan"))
        categories = self.index().join(self._with_null().select(F.col("value").alias("of"), "level"), F.col("value").eqNullSafe(F.col("of")))
        first = categories.select(
            "slot",
            F.coalesce("value", F.lit(UNKNOWN)).alias("name"),
            share.alias("mean"),
            variance.alias("variance"),
            (F.col("level") * F.sqrt(variance)).alias("weight"),
            F.lit(None).cast("double").alias("slope"),
        )
        width = categories.count()
        rows = [
            (width + i, name, float(m), float(d) ** 2, float(b * d), float(b) if d else None)
            for i, (name, m, d, b) in enumerate(zip(self.numeric, self.means, self.deviations, self.slopes))
        ]
        return first.union(self.levels.sparkSession.createDataFrame(rows, first.schema))

    def mean_fit(self) -> float:
        """What the model fits, before the target is transformed back, where every slot has its training mean."""
        level = self.levels.agg(F.sum(F.col("level") * F.col("n")) / self.n).first()[0]
        return self.intercept + float(self.slopes @ self.means) + level

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        meta = {k: getattr(self, k) for k in ("category", "numeric", "intercept", "unknown", "n", "target")}
        text = json.dumps(meta | {k: getattr(self, k).tolist() for k in ("slopes", "means", "deviations")})
        self.levels.write.mode("errorifexists").parquet(f"{path}/levels")
        self.levels.sparkSession.createDataFrame([(text,)], "value string").write.mode("errorifexists").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WideModel:
        meta = json.loads(spark.read.text(f"{path}/meta", wholetext=True).first()["value"])
        arrays = {k: np.array(meta.pop(k), dtype=float) for k in ("slopes", "means", "deviations")}
        return cls(levels=spark.read.parquet(f"{path}/levels"), **arrays, **meta)


def within_scatter(groups: DataFrame, q: int) -> np.ndarray:
    """Sums of products of the ``q`` value columns, each row less its group's mean.

    ``groups`` holds n, sums (of values, then of products), lo and hi of each group.
    """
    upper = np.triu_indices(q)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(upper[0]))
        for batch in batches:
            if len(batch):
                n, sums, lo, hi = (np.stack(batch[c].to_numpy()) for c in ("n", "sums", "lo", "hi"))
                varies = lo != hi  # a column without spread must not leave rounding behind
                spread = sums[:, q:] - sums[:, upper[0]] * sums[:, upper[1]] / n[:, None]
                total += (spread * (varies[:, upper[0]] & varies[:, upper[1]])).sum(axis=0)
        yield pd.DataFrame({"at": np.arange(len(total)), "part": total})

    arrays = [vector_to_array(c).alias(c) for c in ("lo", "hi")]
    parts = groups.select("n", "sums", *arrays).mapInPandas(run, "at int, part double")
    scatter = np.zeros((q, q))
    for r in parts.groupBy("at").agg(F.sum("part").alias("sum")).collect():
        i, j = upper[0][r["at"]], upper[1][r["at"]]
        scatter[i, j] = scatter[j, i] = r["sum"]
    return scatter


def _sum(values: list[Column]) -> Column:
    return sum(values, F.lit(0.0))


def fit_wide(df: DataFrame, category: str, numeric: list[str], label: str, target: str = "identity") -> WideModel:
    """Least squares of ``target(label)`` on the category and the numeric columns, over usable rows."""
    work_root(df.sparkSession)
    names = [f"x{i}" for i in range(len(numeric))] + ["y"]
    rows = usable_rows(df, numeric, label).select(
        F.col(f"`{category}`").alias("value"),
        *[F.col(f"`{c}`").cast("double").alias(x) for c, x in zip(numeric, names)],
        targets.forward(F.col(f"`{label}`").cast("double"), target).alias("y"),
    )
    rows = rows.where(F.col("y").isNotNull())
    about = rows.agg(F.count("*"), *[f(x) for x in names for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    n = about[0]
    if not n:
        raise ValueError("no training rows")
    mean, deviation, low, high = np.array(about[1:], dtype=float).reshape(-1, 4).T
    groups = grouped_sums(rows, ["value"], names, mean.tolist()).checkpoint()

    scatter = within_scatter(groups, len(names))
    scale = np.where(low[:-1] < high[:-1], deviation[:-1], 0.0)
    unit = np.divide(1.0, scale, out=np.zeros_like(scale), where=scale > 0)
    slopes = unit * min_norm_solve(scatter[:-1, :-1] * np.outer(unit, unit), scatter[:-1, -1] * unit)

    # Sums are of values less the overall means.
    explained = _sum([F.lit(s) * F.get("sums", i) for i, s in enumerate(slopes.tolist())])
    share = F.col("n") / n
    levels = groups.select("value", F.col("n").cast("long").alias("n"), ((F.get("sums", len(slopes)) - explained) / F.col("n")).alias("free"))
    weight = share * (1 - share)
    centre = levels.agg((F.sum(weight * F.col("free")) / F.nullif(F.sum(weight), F.lit(0.0))).alias("c"), F.first("free").alias("only")).first()
    centre = centre["only"] if centre["c"] is None else centre["c"]
    levels = levels.select("value", "n", (F.col("free") - F.lit(centre)).alias("level"))
    null = levels.where("value is null").first()
    intercept = float(mean[-1] + centre - slopes @ mean[:-1])
    deviations = scale * np.sqrt(n / max(n - 1, 1))
    return WideModel(levels, category, list(numeric), slopes, mean[:-1], deviations, intercept, null["level"] if null else 0.0, n, target)
