"""Sufficient statistics of a linear model in one distributed pass.

Least squares, gradient descent, standardization and feature summaries over
one-hot categories and numeric columns all depend on the data only through
per-category counts, means and centred co-moments of the numeric columns.
``group_moments`` computes those with a single ``groupBy(...).agg(...)`` of
sums (one ``Summarizer`` vector aggregate): Spark aggregates partially inside every task before the shuffle,
so a category that holds a third of all rows costs no more than any other and
only one row per category leaves each task. A column whose mean dwarfs its
spread is re-summed shifted by its mean, so the sums stay well conditioned. The result -- one row per category value,
checked against a limit before it is collected -- is combined on the driver
with the parallel-variance (Chan) formula into exact totals.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.parsing import is_finite


class CategoryLimitError(ValueError):
    """More distinct category values (or combinations) than the model allows."""


@dataclass
class GroupMoments:
    """Per-group count, mean, centred co-moment, min and max of ``value_cols``."""

    group_cols: list[str]
    value_cols: list[str]
    keys: list[tuple]
    n: np.ndarray  # (G,)
    mean: np.ndarray  # (G, q)
    comoment: np.ndarray  # (G, q, q): sum over the group of centred products
    lo: np.ndarray  # (G, q)
    hi: np.ndarray  # (G, q)

    @property
    def total(self) -> int:
        return int(self.n.sum())

    def global_range(self) -> tuple[np.ndarray, np.ndarray]:
        """Minimum and maximum of each value column over all rows."""
        live = self.n > 0
        if not live.any():
            q = len(self.value_cols)
            return np.full(q, np.nan), np.full(q, np.nan)
        return self.lo[live].min(axis=0), self.hi[live].max(axis=0)

    def pooled(self, group_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and scatter of ``[group_vectors | value_cols]`` over all rows.

        ``group_vectors`` (G, p) holds columns that are constant inside a group,
        such as one-hot indicators. The scatter is the centred sum of products
        (``n`` times the population covariance), combined exactly across groups.
        """
        n = self.n.astype(float)
        total = n.sum()
        ext = np.hstack([group_vectors, self.mean])
        p = group_vectors.shape[1]
        d = ext.shape[1]
        scatter = np.zeros((d, d))
        if total == 0:
            return np.zeros(d), scatter
        grand = (n[:, None] * ext).sum(axis=0) / total
        dev = ext - grand
        scatter += (dev * n[:, None]).T @ dev
        scatter[p:, p:] += self.comoment.sum(axis=0)
        return grand, scatter


# Above this ratio of squared mean to variance, sums of unshifted products lose
# too many digits to cancellation and the pass is repeated shifted by the means.
ILL_CONDITIONED = 1e6

# Groups whose sums a task holds at once; beyond that it passes them on and starts anew.
GROUPS_HELD = 4096


def _collect_groups(grouped: DataFrame, group_cols, q: int, max_groups: int) -> list[dict]:
    rows = grouped.limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise CategoryLimitError(
            f"more than {max_groups} distinct values of {group_cols}; raise the limit "
            "or choose a coarser categorical column"
        )
    out = []
    iu = np.triu_indices(q)
    for r in rows:
        n = int(round(r["n"]))
        if n == 0:
            continue
        total = r["sums"].toArray()
        s2 = np.zeros((q, q))
        s2[iu] = total[q:]
        s2 = s2 + np.triu(s2, 1).T
        out.append({
            "key": tuple(r[g] for g in group_cols), "n": n, "s1": total[:q], "s2": s2,
            "lo": r["lo"].toArray(), "hi": r["hi"].toArray(),
        })
    return out


def _aggregate_rows(df, group_cols, value_cols, shift, max_groups) -> list[dict]:
    """Sums per group from row vectors, entirely in the JVM (``Summarizer`` over each row)."""
    q = len(value_cols)
    vals = [F.col(f"`{c}`") - F.lit(k) if k else F.col(f"`{c}`") for c, k in zip(value_cols, shift)]
    prods = vals + [vals[i] * vals[j] for i in range(q) for j in range(i, q)]
    raw = [F.col(f"`{c}`").cast("double") for c in value_cols]
    sums = Summarizer.metrics("sum", "count").summary(array_to_vector(F.array(*prods)))
    span = Summarizer.metrics("min", "max").summary(array_to_vector(F.array(*raw)))
    complete = reduce(and_, [is_finite(c) for c in raw])
    grouped = df.where(complete).groupBy(*[F.col(f"`{g}`") for g in group_cols]).agg(
        sums.alias("s"), span.alias("m")
    ).select(
        *[F.col(f"`{g}`") for g in group_cols],
        F.col("s.count").cast("double").alias("n"), F.col("s.sum").alias("sums"),
        F.col("m.min").alias("lo"), F.col("m.max").alias("hi"),
    )
    return _collect_groups(grouped, group_cols, q, max_groups)


def _partition_sums(group_cols: list[str], value_cols: list[str], shift: np.ndarray):
    """A ``mapInPandas`` function: per partition and group, n, sums, products, min, max."""
    q = len(value_cols)
    iu = np.triu_indices(q)

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            raw = pdf[value_cols].to_numpy(dtype=float)
            complete = np.isfinite(raw).all(axis=1)
            if not complete.any():
                continue
            pdf, raw = pdf[complete], raw[complete]
            x = raw - shift
            if group_cols:
                index = pdf.groupby(group_cols, dropna=False, sort=False).indices
            else:
                index = {(): np.arange(len(pdf))}
            for key, rows in index.items():
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if isinstance(k, float) and np.isnan(k) else k for k in key)
                xs, rs = x[rows], raw[rows]
                part = acc.get(key)
                if part is None:
                    acc[key] = [len(rows), xs.sum(axis=0), xs.T @ xs, rs.min(axis=0), rs.max(axis=0)]
                else:
                    part[0] += len(rows)
                    part[1] += xs.sum(axis=0)
                    part[2] += xs.T @ xs
                    part[3] = np.minimum(part[3], rs.min(axis=0))
                    part[4] = np.maximum(part[4], rs.max(axis=0))
            if len(acc) > GROUPS_HELD:
                yield partial_rows(acc)
                acc = {}
        if acc:
            yield partial_rows(acc)

    def partial_rows(acc: dict) -> pd.DataFrame:
        records = {g: [] for g in group_cols}
        records.update({"n": [], "sums": [], "lo": [], "hi": []})
        for key, (n, s1, s2, lo, hi) in acc.items():
            for g, k in zip(group_cols, key):
                records[g].append(k)
            records["n"].append(float(n))
            records["sums"].append(np.concatenate([s1, s2[iu]]).tolist())
            records["lo"].append(lo.tolist())
            records["hi"].append(hi.tolist())
        return pd.DataFrame(records)

    return run


def _aggregate_batches(df, group_cols, value_cols, shift, max_groups) -> list[dict]:
    grouped = grouped_sums(df, group_cols, value_cols, shift)
    return _collect_groups(grouped.withColumn("sums", array_to_vector("sums")), group_cols, len(value_cols), max_groups)


def grouped_sums(df: DataFrame, group_cols: list[str], value_cols: list[str], shift: list[float]) -> DataFrame:
    """Sums per group from Arrow batches: one matrix product per batch and group in each task.

    A row per group: its columns, ``n``, ``sums`` (of the values less ``shift``, then of their
    products, upper triangle by rows), and vectors of the smallest and largest values, ``lo`` and ``hi``.

    Every task reduces its rows to one row per group (count, sums of values and
    of their products, min and max); only those partial rows are shuffled and
    added up, with ``Summarizer``, per group.
    """
    q = len(value_cols)
    key_fields = [df.schema[g] for g in group_cols]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [T.StructField("n", T.DoubleType()), T.StructField("sums", T.ArrayType(T.DoubleType())),
           T.StructField("lo", T.ArrayType(T.DoubleType())), T.StructField("hi", T.ArrayType(T.DoubleType()))]
    )
    values = df.select(*[F.col(f"`{g}`") for g in group_cols],
                       *[F.col(f"`{c}`").cast("double").alias(c) for c in value_cols])
    partial = values.mapInPandas(_partition_sums(group_cols, value_cols, np.array(shift, float)), schema)
    added = Summarizer.metrics("sum").summary(
        array_to_vector(F.concat(F.array(F.col("n")), F.col("sums")))
    )
    low = Summarizer.metrics("min").summary(array_to_vector(F.col("lo")))
    high = Summarizer.metrics("max").summary(array_to_vector(F.col("hi")))
    return partial.groupBy(*[F.col(f"`{g}`") for g in group_cols]).agg(
        added.alias("a"), low.alias("l"), high.alias("h")
    ).select(
        *[F.col(f"`{g}`") for g in group_cols],
        F.round(F.get(vector_to_array(F.col("a.sum")), 0)).alias("n"),
        F.slice(vector_to_array(F.col("a.sum")), 2, q + q * (q + 1) // 2).alias("sums"),
        F.col("l.min").alias("lo"), F.col("h.max").alias("hi"),
    )


ENGINES = {"batches": _aggregate_batches, "rows": _aggregate_rows}


def _from_sums(rows, group_cols, value_cols, shift) -> GroupMoments:
    q = len(value_cols)
    g = len(rows)
    n = np.array([r["n"] for r in rows], dtype=np.int64)
    mean = np.zeros((g, q))
    com = np.zeros((g, q, q))
    lo = np.zeros((g, q))
    hi = np.zeros((g, q))
    k = np.array(shift, dtype=float)
    for r_i, r in enumerate(rows):
        cnt = float(r["n"])
        mean[r_i] = k + r["s1"] / cnt
        c = r["s2"] - np.outer(r["s1"], r["s1"]) / cnt
        c[np.diag_indices(q)] = np.clip(np.diag(c), 0.0, None)
        com[r_i] = c
        lo[r_i] = r["lo"]
        hi[r_i] = r["hi"]
        # A column that is constant inside the group has no spread at all.
        flat = lo[r_i] == hi[r_i]
        com[r_i][flat, :] = 0.0
        com[r_i][:, flat] = 0.0
        mean[r_i][flat] = lo[r_i][flat]
    keys = [r["key"] for r in rows]
    return GroupMoments(list(group_cols), list(value_cols), keys, n, mean, com, lo, hi)


def group_moments(
    df: DataFrame,
    group_cols: list[str],
    value_cols: list[str],
    max_groups: int = 4097,
    shift: list[float] | None = None,
    engine: str = "batches",
) -> GroupMoments:
    """One aggregation pass: moments of ``value_cols`` per distinct ``group_cols``.

    ``engine`` picks how each task reduces its rows: ``batches`` (default) takes
    Arrow batches into numpy and forms each group's products with one matrix
    multiplication; ``rows`` builds a vector per row for ``Summarizer``, all in
    the JVM. Both give the same sums.

    Rows with a missing, NaN or infinite value are left out. The pass sums
    values (minus ``shift``) and their pairwise products, combined inside each
    task before the shuffle; the
    driver turns the sums into means and centred co-moments. When no shift is
    given and some column's mean is so large next to its spread that the
    subtraction would cancel too many digits, the pass is repeated once,
    shifted by the means just measured. Fails when there are more than
    ``max_groups`` groups, before anything unbounded is collected.
    """
    q = len(value_cols)
    first = [0.0] * q if shift is None else list(shift)
    aggregate = ENGINES[engine]
    gm = _from_sums(aggregate(df, group_cols, value_cols, first, max_groups), group_cols, value_cols, first)
    if shift is not None or not gm.keys:
        return gm
    grand, scatter = gm.pooled(np.zeros((len(gm.keys), 0)))
    var = np.diag(scatter) / max(gm.total, 1)
    lo, hi = gm.global_range()
    risky = (lo != hi) & (grand ** 2 > ILL_CONDITIONED * var)
    if not risky.any():
        return gm
    means = [float(m) for m in grand]
    return _from_sums(aggregate(df, group_cols, value_cols, means, max_groups), group_cols, value_cols, means)


def subset(gm: GroupMoments, key_index: int, value) -> GroupMoments:
    """Groups whose key part ``key_index`` equals ``value``, with that key part removed."""
    rows = [i for i, k in enumerate(gm.keys) if k[key_index] == value]
    keys = [tuple(x for j, x in enumerate(gm.keys[i]) if j != key_index) for i in rows]
    cols = [c for j, c in enumerate(gm.group_cols) if j != key_index]
    idx = np.array(rows, dtype=int)
    q = len(gm.value_cols)
    if not rows:
        return GroupMoments(cols, gm.value_cols, [], np.zeros(0, np.int64), np.zeros((0, q)),
                            np.zeros((0, q, q)), np.zeros((0, q)), np.zeros((0, q)))
    return GroupMoments(cols, gm.value_cols, keys, gm.n[idx], gm.mean[idx], gm.comoment[idx],
                        gm.lo[idx], gm.hi[idx])


def select_values(gm: GroupMoments, cols: list[str]) -> GroupMoments:
    """The same groups restricted to the value columns ``cols`` (in that order)."""
    idx = np.array([gm.value_cols.index(c) for c in cols], dtype=int)
    return GroupMoments(gm.group_cols, list(cols), gm.keys, gm.n, gm.mean[:, idx],
                        gm.comoment[:, idx][:, :, idx], gm.lo[:, idx], gm.hi[:, idx])


def merge_keys(parts: list[GroupMoments]) -> GroupMoments:
    """Groups of several moment sets as one set; equal keys are pooled exactly."""
    parts = [p for p in parts if p.keys]
    if not parts:
        raise ValueError("no groups to merge")
    first = parts[0]
    keys: dict = {}
    for p in parts:
        for i, k in enumerate(p.keys):
            keys.setdefault(k, []).append((p, i))
    q = len(first.value_cols)
    out_keys, n, mean, com, lo, hi = [], [], [], [], [], []
    for k, members in keys.items():
        ns = np.array([p.n[i] for p, i in members], dtype=float)
        means = np.array([p.mean[i] for p, i in members])
        total = ns.sum()
        grand = (ns[:, None] * means).sum(axis=0) / total
        dev = means - grand
        c = sum(p.comoment[i] for p, i in members) + (dev * ns[:, None]).T @ dev
        out_keys.append(k)
        n.append(int(total))
        mean.append(grand)
        com.append(c)
        lo.append(np.min([p.lo[i] for p, i in members], axis=0))
        hi.append(np.max([p.hi[i] for p, i in members], axis=0))
    return GroupMoments(first.group_cols, first.value_cols, out_keys, np.array(n, dtype=np.int64),
                        np.array(mean).reshape(-1, q), np.array(com).reshape(-1, q, q),
                        np.array(lo).reshape(-1, q), np.array(hi).reshape(-1, q))
