"""Linear models fitted from one pass of grouped moments.

A *design* lays out the feature slots: one block of indicator slots per
categorical column, then the numeric columns. Two encodings exist:

* ``frequency`` -- values seen in training, numbered by descending count with
  ties in code-point order, plus a final *unknown* slot shared by null and
  unseen values (what ``StringIndexer(handleInvalid="keep")`` followed by
  ``OneHotEncoder(dropLast=False)`` produces);
* ``dictionary`` -- every distinct training value including null, null first
  and the rest in code-point order, with no unknown slot: an unseen value
  cannot be scored.

Every slot is optionally standardized by its training mean and sample
deviation; a slot that is constant in training always contributes 0.

Fitting never touches rows again after ``group_moments``: least squares takes
the minimum-norm solution of the normal equations by eigen-decomposition, and
gradient descent iterates on the same bounded matrices. Scoring collapses the
model into ``constant + sum(slope * x) + term[category]`` -- one projection with
no join, no shuffle and no Python, inside whole-stage code generation.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions import targets
from tabreg.functions.parsing import is_finite
from tabreg.operators.moments import GroupMoments, group_moments

UNKNOWN = "unknown"
DEFAULT_MAX_CATEGORIES = 4096


@dataclass
class CategoryBlock:
    """Indicator slots of one categorical column."""

    column: str
    values: list  # slot values in order; may hold None (dictionary encoding)
    counts: list[int]  # training rows per value
    unknown_slot: bool  # a final slot for null and unseen values
    unknown_count: int = 0

    @property
    def width(self) -> int:
        return len(self.values) + (1 if self.unknown_slot else 0)

    def slot_of(self, value) -> int | None:
        try:
            return self.values.index(value)
        except ValueError:
            return len(self.values) if self.unknown_slot else None

    def slot_names(self) -> list:
        return list(self.values) + ([UNKNOWN] if self.unknown_slot else [])


def _code_point_key(v):
    return (v is not None, v if v is not None else "")


def build_blocks(gm: GroupMoments, categorical: list[str], encoding: str) -> list[CategoryBlock]:
    """Slot values of each categorical column from the per-group counts."""
    blocks = []
    for b, col in enumerate(categorical):
        counts: dict = {}
        for key, n in zip(gm.keys, gm.n):
            counts[key[b]] = counts.get(key[b], 0) + int(n)
        if encoding == "frequency":
            null_rows = counts.pop(None, 0)
            values = sorted(counts, key=lambda v: (-counts[v], v))
            blocks.append(CategoryBlock(col, values, [counts[v] for v in values], True, null_rows))
        elif encoding == "dictionary":
            values = sorted(counts, key=_code_point_key)
            blocks.append(CategoryBlock(col, values, [counts[v] for v in values], False))
        else:
            raise ValueError(f"unknown encoding {encoding!r}")
    return blocks


@dataclass
class Design:
    """Slots, their training statistics and the normal-equation matrices."""

    blocks: list[CategoryBlock]
    numeric: list[str]
    names: list
    n: int
    mean: np.ndarray  # (d,) training mean of each raw slot
    scatter: np.ndarray  # (d, d) centred sums of products of raw slots
    cross: np.ndarray  # (d,) centred sums of slot * label
    label_scatter: float
    label_mean: float
    constant: np.ndarray  # (d,) bool: slot has one value over training rows
    center: np.ndarray  # (d,) subtracted before scaling
    scale: np.ndarray  # (d,) divisor; 0 marks a slot that always contributes 0

    @property
    def width(self) -> int:
        return len(self.names)

    @property
    def std(self) -> np.ndarray:
        if self.n < 2:
            return np.zeros(self.width)
        return np.sqrt(np.clip(np.diag(self.scatter), 0, None) / (self.n - 1))

    def variance(self) -> np.ndarray:
        if self.n < 2:
            return np.full(self.width, np.nan)
        return np.clip(np.diag(self.scatter), 0, None) / (self.n - 1)

    # -- the design in the scaled space z = (x - center) / scale ---------------
    def _inv_scale(self) -> np.ndarray:
        inv = np.zeros(self.width)
        live = self.scale != 0
        inv[live] = 1.0 / self.scale[live]
        return inv

    def z_stats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean of z, centred scatter of z and centred cross-products of z with the label."""
        inv = self._inv_scale()
        zeta = (self.mean - self.center) * inv
        szz = self.scatter * np.outer(inv, inv)
        szy = self.cross * inv
        return zeta, szz, szy

    def mse(self, weight: np.ndarray, intercept: float) -> float:
        """Mean squared training error of ``intercept + z . weight``, from the moments."""
        zeta, szz, szy = self.z_stats()
        resid_mean = self.label_mean - intercept - float(zeta @ weight)
        spread = (self.label_scatter - 2 * float(weight @ szy) + float(weight @ szz @ weight)) / self.n
        return resid_mean ** 2 + max(spread, 0.0)


def build_design(
    gm: GroupMoments,
    categorical: list[str],
    numeric: list[str],
    encoding: str = "frequency",
    standardize: bool = True,
    blocks: list[CategoryBlock] | None = None,
) -> Design:
    """Lay out slots and pool the moments. The label is the last value column of ``gm``.

    ``blocks`` gives slot values learned elsewhere (a dictionary over more rows);
    by default they are learned from ``gm``'s own groups.
    """
    blocks = blocks if blocks is not None else build_blocks(gm, categorical, encoding)
    g = len(gm.keys)
    width_cat = sum(b.width for b in blocks)
    indicators = np.zeros((g, width_cat))
    offset = 0
    for b, blk in enumerate(blocks):
        for row, key in enumerate(gm.keys):
            indicators[row, offset + blk.slot_of(key[b])] = 1.0
        offset += blk.width
    grand, scatter = gm.pooled(indicators)
    d = width_cat + len(numeric)
    n = gm.total
    lo, hi = gm.global_range()
    constant = np.zeros(d, dtype=bool)
    if n:
        counts = (indicators * gm.n[:, None]).sum(axis=0)
        constant[:width_cat] = (counts == 0) | (counts == n)
        constant[width_cat:] = lo[: len(numeric)] == hi[: len(numeric)]
    else:
        constant[:] = True
    names = [v for blk in blocks for v in blk.slot_names()] + list(numeric)
    design = Design(
        blocks=blocks,
        numeric=list(numeric),
        names=names,
        n=n,
        mean=grand[:d],
        scatter=scatter[:d, :d],
        cross=scatter[:d, d],
        label_scatter=float(scatter[d, d]) if n else 0.0,
        label_mean=float(grand[d]) if n else float("nan"),
        constant=constant,
        center=np.zeros(d),
        scale=np.ones(d),
    )
    # Exact zeros for constant slots: rounding in the pooled sums must not leak.
    design.scatter[constant, :] = 0.0
    design.scatter[:, constant] = 0.0
    design.cross[constant] = 0.0
    if standardize:
        std = design.std
        std[constant] = 0.0
        design.center = design.mean.copy()
        design.scale = std
    return design


def min_norm_solve(gram: np.ndarray, rhs: np.ndarray, rtol: float = 1e-10) -> np.ndarray:
    """Minimum-norm solution of ``gram @ w = rhs`` for a symmetric positive semi-definite gram.

    Which directions carry no information is decided with every slot scaled to
    a unit diagonal, so a slot measured in tiny units counts like any other. The
    part of the solution along those directions is then removed in the original
    units, which leaves the solution of least norm there.
    """
    if gram.size == 0 or not gram.any():
        return np.zeros(len(gram))
    unit = np.sqrt(np.clip(np.diag(gram), 0.0, None))
    live = unit > 0
    # Slots of one scale, as after standardizing, are solved as they are.
    alike = np.ptp(unit[live]) <= 1e-9 * unit.max()
    unit = np.ones(len(unit)) if alike else np.where(live, unit, 1.0)
    vals, vecs = np.linalg.eigh(gram / np.outer(unit, unit))
    keep = vals > rtol * vals.max()
    w = vecs[:, keep] @ (vecs[:, keep].T @ (rhs / unit) / vals[keep]) / unit
    if not alike and not keep.all():
        loose = vecs[:, ~keep]
        loose[np.abs(loose) < 1e-9] = 0.0  # rounding noise, which tiny units would blow up
        empty, _ = np.linalg.qr(loose / unit[:, None])
        w -= empty @ (empty.T @ w)
    return w


def least_squares(design: Design) -> tuple[np.ndarray, float]:
    """Minimum-norm weights (intercept free, not penalized) in the scaled space."""
    zeta, szz, szy = design.z_stats()
    w = min_norm_solve(szz, szy)
    return w, design.label_mean - float(zeta @ w)


@dataclass
class DescentResult:
    weight: np.ndarray
    intercept: float
    iterations: int
    trace: list[tuple[int, np.ndarray, float, float]] = field(default_factory=list)


def gradient_descent(
    design: Design,
    step_size: float = 0.1,
    iterations: int = 10,
    tolerance: float = 0.001,
    initial_intercept: float = 1.0,
) -> DescentResult:
    """Full-batch descent on least squares with a step decaying as ``step / sqrt(t)``.

    ``A`` is the scaled slots plus a ones column. Weights start at 0 and the
    intercept at ``initial_intercept``. For ``t = 1..iterations``:
    ``w <- w - (step / sqrt(t)) * A'(Aw - y) / n``; from ``t = 2`` the loop stops
    after the update once ``|dw| < tolerance * max(|w|, 1)`` (intercept
    included). ``A'A`` and ``A'y`` come from the moments, so no step reads rows.
    """
    n = design.n
    d = design.width
    if n == 0:
        raise ValueError("no training rows")
    zeta, szz, szy = design.z_stats()
    ata = np.zeros((d + 1, d + 1))
    ata[:d, :d] = szz + n * np.outer(zeta, zeta)
    ata[:d, d] = ata[d, :d] = n * zeta
    ata[d, d] = n
    aty = np.append(szy + n * zeta * design.label_mean, n * design.label_mean)
    w = np.zeros(d + 1)
    w[d] = initial_intercept
    trace = []
    run = 0
    for t in range(1, iterations + 1):
        grad = (ata @ w - aty) / n
        new = w - (step_size / math.sqrt(t)) * grad
        run = t
        delta = float(np.linalg.norm(new - w))
        w = new
        trace.append((t, w.copy(), design.mse(w[:d], w[d]), delta))
        if t >= 2 and delta < tolerance * max(float(np.linalg.norm(w)), 1.0):
            break
    return DescentResult(w[:d], float(w[d]), run, trace)


def one_hot_vector(slot: Column, width: Column) -> Column:
    """``width`` zeros with a 1.0 at position ``slot``; zeros alone for a null slot."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    return F.coalesce(F.concat(zeros(slot), F.array(F.lit(1.0)), zeros(width - slot - 1)), zeros(width))


@dataclass
class LinearModel:
    """A fitted linear model over category blocks and numeric columns."""

    blocks: list[CategoryBlock]
    numeric: list[str]
    names: list
    center: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    intercept: float
    target: str = "identity"
    constant: np.ndarray | None = None

    @classmethod
    def encoder(cls, blocks: list[CategoryBlock], numeric: list[str]) -> "LinearModel":
        """A layout with no weights, used only for its encoding expressions."""
        names = [v for blk in blocks for v in blk.slot_names()] + list(numeric)
        d = len(names)
        return cls(blocks, list(numeric), names, np.zeros(d), np.ones(d), np.zeros(d), 0.0)

    @classmethod
    def from_design(cls, design: Design, weight, intercept, target="identity") -> "LinearModel":
        return cls(
            design.blocks, design.numeric, list(design.names), design.center.copy(),
            design.scale.copy(), np.asarray(weight, float), float(intercept), target,
            design.constant.copy(),
        )

    # -- slot layout ------------------------------------------------------------
    @property
    def width(self) -> int:
        return len(self.names)

    def _block_offsets(self) -> list[int]:
        out, off = [], 0
        for blk in self.blocks:
            out.append(off)
            off += blk.width
        return out

    def _coef(self) -> np.ndarray:
        """Weight per raw unit of each slot (0 for slots that always contribute 0)."""
        coef = np.zeros(self.width)
        live = self.scale != 0
        coef[live] = self.weight[live] / self.scale[live]
        return coef

    # -- column expressions -----------------------------------------------------
    def slot_index(self, b: int) -> Column:
        """Index of the slot a row's value takes in block ``b`` (null when it has none)."""
        blk = self.blocks[b]
        c = F.col(f"`{blk.column}`")
        known = [(v, i) for i, v in enumerate(blk.values) if v is not None]
        lookup = F.lit(None).cast("int")
        if known:
            lookup = F.try_element_at(
                F.create_map(*[x for v, i in known for x in (F.lit(v), F.lit(i))]), c
            )
        null_slot = blk.values.index(None) if None in blk.values else None
        if blk.unknown_slot:
            return F.coalesce(lookup, F.lit(len(blk.values)))
        return F.when(c.isNull(), F.lit(null_slot).cast("int")).otherwise(lookup)

    def valid(self) -> Column:
        """Rows the model can score: finite numerics and a category value it knows."""
        cond = F.lit(True)
        for c in self.numeric:
            cond = cond & is_finite(F.col(f"`{c}`"))
        for b, blk in enumerate(self.blocks):
            if not blk.unknown_slot:
                cond = cond & self.slot_index(b).isNotNull()
        return cond

    def fitted(self) -> Column:
        """``intercept + sum_j weight_j * z_j`` on the fitting (transformed) scale."""
        coef = self._coef()
        const = self.intercept - float(coef @ self.center)
        expr = F.lit(const)
        offsets = self._block_offsets()
        for b, blk in enumerate(self.blocks):
            terms = coef[offsets[b]: offsets[b] + blk.width]
            c = F.col(f"`{blk.column}`")
            known = [(v, float(terms[i])) for i, v in enumerate(blk.values) if v is not None]
            lookup = F.lit(None).cast("double")
            if known:
                lookup = F.try_element_at(
                    F.create_map(*[x for v, t in known for x in (F.lit(v), F.lit(t))]), c
                )
            if blk.unknown_slot:
                term = F.coalesce(lookup, F.lit(float(terms[-1])))
            else:
                null_term = float(terms[blk.values.index(None)]) if None in blk.values else None
                term = F.when(c.isNull(), F.lit(null_term)).otherwise(lookup)
            expr = expr + term
        base = sum(b.width for b in self.blocks)
        for j, name in enumerate(self.numeric):
            a = float(coef[base + j])
            if a != 0.0:
                expr = expr + F.lit(a) * F.col(f"`{name}`")
        return expr

    def prediction(self) -> Column:
        """Prediction on the label's own scale; null for rows the model cannot score."""
        return F.when(self.valid(), targets.inverse(self.fitted(), self.target))

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def encoded(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, the slot index of each block (``slot0``, ``slot1``, ...) and the numerics.

        All that the feature vectors are made of, in columns of fixed width.
        """
        slots = [self.slot_index(b).alias(f"slot{b}") for b in range(len(self.blocks))]
        numeric = [c for c in self.numeric if c not in keep]
        return df.select(*keep, *slots, *[F.col(f"`{c}`").cast("double").alias(c) for c in numeric])

    def indicator_vector(self, b: int, slot: Column | None = None) -> Column:
        """``array<double>`` one-hot vector of block ``b`` (all 0 for a value without a slot)."""
        return one_hot_vector(self.slot_index(b) if slot is None else slot, F.lit(self.blocks[b].width))

    def raw_features(self, slots: list[Column] | None = None) -> Column:
        """Unscaled feature vector: indicator blocks, then numerics, as ``array<double>``.

        ``slots`` gives each block's slot index where it is already known.
        """
        parts = [self.indicator_vector(b, slots[b] if slots else None) for b in range(len(self.blocks))]
        parts.append(F.array(*[F.col(f"`{c}`").cast("double") for c in self.numeric]))
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    def scaled_features(self, slots: list[Column] | None = None) -> Column:
        """``(x - center) / scale`` per slot, 0 for slots that always contribute 0."""
        center = F.array(*[F.lit(float(x)) for x in self.center])
        scale = F.array(*[F.lit(float(x)) for x in self.scale])
        return F.transform(
            self.raw_features(slots),
            lambda x, i: F.when(scale[i] == 0, F.lit(0.0)).otherwise((x - center[i]) / scale[i]),
        )

    # -- reports ----------------------------------------------------------------
    def terms(self) -> list[tuple]:
        """``(term, weight, slope)``: slope is weight / scale for live numeric slots."""
        rows = [("intercept", float(self.intercept), None)]
        base = sum(b.width for b in self.blocks)
        for j, name in enumerate(self.names):
            w = float(self.weight[j])
            slope = None
            if j >= base and self.scale[j] != 0:
                slope = w / float(self.scale[j])
            rows.append((name, w, slope))
        return rows

    # -- persistence ------------------------------------------------------------
    def _meta(self) -> str:
        return json.dumps({
            "target": self.target,
            "intercept": self.intercept,
            "numeric": self.numeric,
            "blocks": [
                {"column": b.column, "values": b.values, "counts": b.counts,
                 "unknown_slot": b.unknown_slot, "unknown_count": b.unknown_count}
                for b in self.blocks
            ],
        })

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a small parquet table; fails if ``path`` already exists."""
        const = self.constant if self.constant is not None else np.zeros(self.width, bool)
        rows = [
            (j, None if n is None else str(n), n is None, float(self.center[j]),
             float(self.scale[j]), float(self.weight[j]), bool(const[j]),
             self._meta() if j == 0 else None)
            for j, n in enumerate(self.names)
        ]
        if not rows:
            rows = [(0, None, False, 0.0, 0.0, 0.0, True, self._meta())]
        schema = ("slot int, name string, null_name boolean, center double, scale double, "
                  "weight double, constant boolean, meta string")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["slot"])
        meta = json.loads(next(r["meta"] for r in rows if r["meta"] is not None))
        blocks = [
            CategoryBlock(b["column"], b["values"], b["counts"], b["unknown_slot"], b["unknown_count"])
            for b in meta["blocks"]
        ]
        width = sum(b.width for b in blocks) + len(meta["numeric"])
        rows = rows[:width]
        names = [v for blk in blocks for v in blk.slot_names()] + list(meta["numeric"])
        return cls(
            blocks, meta["numeric"], names,
            np.array([r["center"] for r in rows]), np.array([r["scale"] for r in rows]),
            np.array([r["weight"] for r in rows]), meta["intercept"], meta["target"],
            np.array([r["constant"] for r in rows], dtype=bool),
        )


def usable_rows(
    df: DataFrame, numeric: list[str], label: str | None, nan_possible: bool = True
) -> DataFrame:
    """Rows whose label and numeric features are present (and not NaN when NaN can occur).

    Numbers parsed from text by the strict rule are never NaN; pass
    ``nan_possible=False`` for them to keep the filter to plain null checks.
    """
    cond = F.lit(True)
    for c in numeric + ([label] if label else []):
        col = F.col(f"`{c}`")
        cond = cond & (is_finite(col) if nan_possible else col.isNotNull())
    return df.where(cond)


def fit_design(
    df: DataFrame,
    categorical: list[str],
    numeric: list[str],
    label: str,
    encoding: str = "frequency",
    standardize: bool = True,
    target: str = "identity",
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> Design:
    """Moments of the usable rows of ``df`` laid out as a design (one pass over ``df``).

    Rows without a label, a numeric or a place in the target's domain are left out.
    ``label=None`` summarizes the features alone.
    """
    y = "__target__"
    label_col = F.lit(0.0) if label is None else F.col(f"`{label}`").cast("double")
    rows = df.select(
        *[F.col(f"`{c}`") for c in categorical],
        *[F.col(f"`{c}`").cast("double") for c in numeric],
        targets.forward(label_col, target).alias(y),
    )
    gm = group_moments(rows, categorical, numeric + [y], max_groups=max_categories + 1)
    return build_design(gm, categorical, numeric, encoding, standardize)


def fit_least_squares(
    df: DataFrame,
    categorical: list[str],
    numeric: list[str],
    label: str,
    encoding: str = "frequency",
    standardize: bool = True,
    target: str = "identity",
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> tuple[LinearModel, Design]:
    """Minimum-norm least squares with a free intercept, on ``target(label)``."""
    design = fit_design(df, categorical, numeric, label, encoding, standardize, target, max_categories)
    w, b = least_squares(design)
    return LinearModel.from_design(design, w, b, target), design


def fit_gradient_descent(
    df: DataFrame,
    categorical: list[str],
    numeric: list[str],
    label: str,
    step_size: float = 0.1,
    iterations: int = 10,
    encoding: str = "dictionary",
    standardize: bool = True,
    target: str = "identity",
    max_categories: int = DEFAULT_MAX_CATEGORIES,
) -> tuple[LinearModel, Design, DescentResult]:
    """Gradient descent (see ``gradient_descent``) on ``target(label)``."""
    design = fit_design(df, categorical, numeric, label, encoding, standardize, target, max_categories)
    result = gradient_descent(design, step_size, iterations)
    return LinearModel.from_design(design, result.weight, result.intercept, target), design, result


def moments_mse(model: LinearModel, gm: GroupMoments) -> tuple[int, float]:
    """Rows and mean squared error (see ``moments_errors``)."""
    n, _, mse = moments_errors(model, gm)
    return n, mse


def moments_errors(model: LinearModel, gm: GroupMoments) -> tuple[int, float, float]:
    """Rows, mean of prediction minus label, and mean squared error of ``model`` on the rows summarized by ``gm``.

    ``gm`` is grouped by the model's categorical columns, its value columns are
    the model's numerics followed by the (already transformed) label. The error
    is exact: within a group the prediction is linear in the numerics, so the
    residual's mean and spread follow from the group's mean and co-moment.
    """
    coef = model._coef()
    base = sum(b.width for b in model.blocks)
    a = coef[base:]
    const = model.intercept - float(coef @ model.center)
    offsets = model._block_offsets()
    total, excess, sse = 0, 0.0, 0.0
    p = len(model.numeric)
    for g, key in enumerate(gm.keys):
        n = int(gm.n[g])
        if n == 0:
            continue
        c = const
        scorable = True
        for b, blk in enumerate(model.blocks):
            slot = blk.slot_of(key[b])
            if slot is None:
                scorable = False
                break
            c += coef[offsets[b] + slot]
        if not scorable:
            continue
        mu = gm.mean[g]
        com = gm.comoment[g]
        resid_mean = mu[p] - c - float(a @ mu[:p])
        spread = com[p, p] - 2 * float(a @ com[:p, p]) + float(a @ com[:p, :p] @ a)
        total += n
        excess -= n * resid_mean
        sse += n * resid_mean ** 2 + max(spread, 0.0)
    if not total:
        return 0, float("nan"), float("nan")
    return total, float(excess / total), float(sse / total)
