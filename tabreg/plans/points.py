"""Jobs over stored labeled points (label + dense feature array) and exported models.

A point is used when its label is present and its vector is present, has the
most common length and holds no null element; other points are skipped and
counted. The vector's slots become columns ``f0 .. f{w-1}`` so that the fits
reuse the same one-pass moments as every other model (here with no category
and no scaling).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.hashing import keyed_side
from tabreg.operators import linear
from tabreg.operators.moments import group_moments, subset
from tabreg.sources.tables import read_table

POINTS = "labeled_points"
MODELS = "linear_models"
STEP_SIZE = 0.1
ITERATIONS = 10


def common_width(points: DataFrame, features: str = "features") -> int:
    """The most common length of the non-null vectors (ties go to the shorter length)."""
    rows = (
        points.where(F.col(features).isNotNull())
        .groupBy(F.size(features).alias("w")).count()
        .orderBy(F.desc("count"), F.asc("w")).limit(1).collect()
    )
    if not rows:
        raise ValueError("no feature vectors")
    return int(rows[0]["w"])


def well_formed(features: Column, width: int) -> Column:
    """Vector present, of length ``width``, with no null or NaN element."""
    return (
        features.isNotNull()
        & (F.size(features) == width)
        & F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x))
    )


def slot_names(width: int) -> list[str]:
    return [f"f{j}" for j in range(width)]


def used_points(points: DataFrame, width: int, need_label: bool = True) -> DataFrame:
    """Used points with slots as columns ``f0..``.

    Slots are read with the null-safe ``get``: the optimizer may evaluate the
    projection before the width filter, and a short vector must not fail it.
    """
    cond = well_formed(F.col("features"), width)
    if need_label:
        cond = cond & F.col("label").isNotNull() & ~F.isnan("label")
    return points.where(cond).select(
        "point_id", "label",
        *[F.get(F.col("features"), j).alias(n) for j, n in enumerate(slot_names(width))],
    )


def _points(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    pts = read_table(spark, root, POINTS)
    return pts, common_width(pts)


def _design(rows: DataFrame, width: int) -> linear.Design:
    return linear.fit_design(rows, [], slot_names(width), "label", standardize=False)


def _terms(spark: SparkSession, width: int, weight, intercept) -> DataFrame:
    rows = [("intercept", float(intercept))] + [(n, float(w)) for n, w in zip(slot_names(width), weight)]
    return spark.createDataFrame(rows, "term string, weight double")


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Minimum-norm least squares with a free intercept on the unscaled slots."""
    pts, w = _points(spark, root)
    d = _design(used_points(pts, w), w)
    weight, intercept = linear.least_squares(d)
    return _terms(spark, w, weight, intercept)


def gradient_descent_regression(spark: SparkSession, root: str) -> DataFrame:
    """Full-batch descent (step 0.1 / sqrt(t), 10 iterations, intercept from 1.0)."""
    pts, w = _points(spark, root)
    r = linear.gradient_descent(_design(used_points(pts, w), w), STEP_SIZE, ITERATIONS)
    return _terms(spark, w, r.weight, r.intercept)


def descent_trace(spark: SparkSession, root: str) -> DataFrame:
    """Weights and training MSE after every iteration actually run."""
    pts, w = _points(spark, root)
    r = linear.gradient_descent(_design(used_points(pts, w), w), STEP_SIZE, ITERATIONS)
    names = slot_names(w) + ["intercept"]
    rows = [(t, names[j], float(vec[j]), float(mse)) for t, vec, mse, _ in r.trace for j in range(len(names))]
    return spark.createDataFrame(rows, "iteration int, term string, weight double, train_mse double")


def descent_step_grid(spark: SparkSession, root: str) -> DataFrame:
    """Descent over step sizes {0.01, 0.1, 1.0} x limits {10, 100}, all from one pass."""
    pts, w = _points(spark, root)
    d = _design(used_points(pts, w), w)
    rows = []
    for step in (0.01, 0.1, 1.0):
        for limit in (10, 100):
            r = linear.gradient_descent(d, step, limit)
            rows.append((step, limit, r.iterations, r.intercept, d.mse(r.weight, r.intercept),
                         float(np.linalg.norm(r.weight))))
    return spark.createDataFrame(
        rows, "step_size double, max_iterations int, iterations_run int, intercept double, "
              "train_mse double, weight_norm double"
    )


def descent_gap_to_optimum(spark: SparkSession, root: str) -> DataFrame:
    """Training MSE of the exact fit and of 10 descent steps, and their weight distance."""
    pts, w = _points(spark, root)
    d = _design(used_points(pts, w), w)
    ow, ob = linear.least_squares(d)
    r = linear.gradient_descent(d, STEP_SIZE, ITERATIONS)
    mse_opt, mse_gd = d.mse(ow, ob), d.mse(r.weight, r.intercept)
    dist = float(np.linalg.norm(np.append(ow - r.weight, ob - r.intercept)))
    return spark.createDataFrame(
        [(mse_opt, mse_gd, max(mse_gd - mse_opt, 0.0), dist)],
        "mse_optimum double, mse_descent double, gap double, weight_distance double",
    )


def points_holdout_descent(spark: SparkSession, root: str) -> DataFrame:
    """Keyed 90/10 split of the points; descent on train; MSE on both sides from one pass."""
    pts, w = _points(spark, root)
    rows = used_points(pts, w).withColumn("split", keyed_side(F.col("point_id").cast("string")))
    names = slot_names(w)
    gm = group_moments(rows, ["split"], names + ["label"], max_groups=2)
    train = linear.build_design(subset(gm, 0, "train"), [], names, standardize=False)
    r = linear.gradient_descent(train, STEP_SIZE, ITERATIONS)
    model = linear.LinearModel.from_design(train, r.weight, r.intercept)
    out = []
    for side in ("train", "test"):
        n, mse = linear.moments_mse(model, subset(gm, 0, side))
        out.append((side, n, float(mse) if n else None, math.sqrt(mse) if n else None))
    return spark.createDataFrame(out, "split string, n bigint, mse double, rmse double")


def points_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance of each slot over well-formed vectors; skipped rows counted.

    Labels may be missing here. One aggregation computes every slot's moments
    and the skipped count together.
    """
    pts, w = _points(spark, root)
    used = well_formed(F.col("features"), w)
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(used.cast("long")).alias("n")]
    for j in range(w):
        x = F.when(used, F.get(F.col("features"), j))
        aggs += [F.avg(x).alias(f"m{j}"), F.var_samp(x).alias(f"v{j}")]
    r = pts.agg(*aggs).first()
    n = int(r["n"] or 0)
    rows = [(j, n, r[f"m{j}"], r[f"v{j}"], int(r["rows"]) - n) for j in range(w)]
    return spark.createDataFrame(rows, "slot int, n bigint, mean double, variance double, skipped bigint")


def exported_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MODELS).select("model_id", "intercept", "weights")


def score_points(points: DataFrame, models: DataFrame) -> DataFrame:
    """Every point against every model: prediction and status ('ok', 'missing', 'width').

    The result holds each (point, model), so the two tables are joined in full;
    Spark sends the models to the points as long as their table is small.
    """
    f, w = F.col("features"), F.col("weights")
    status = (
        F.when(f.isNull() | F.exists(f, lambda x: x.isNull()), F.lit("missing"))
        .when(F.size(f) != F.size(w), F.lit("width"))
        .otherwise(F.lit("ok"))
    )
    dot = F.aggregate(F.zip_with(f, w, lambda x, y: x * y), F.lit(0.0), lambda a, v: a + v)
    pairs = points.select("point_id", "label", "features").crossJoin(models)
    prediction = F.when(status == "ok", F.col("intercept") + dot)
    return pairs.select("point_id", "model_id", "label", prediction.alias("prediction"), status.alias("status"))


def score_with_exported_weights(spark: SparkSession, root: str) -> DataFrame:
    return score_points(read_table(spark, root, POINTS), exported_models(spark, root))


def model_width_check(spark: SparkSession, root: str) -> DataFrame:
    """Each model's weight count against the common vector width of the points."""
    w = common_width(read_table(spark, root, POINTS))
    models = read_table(spark, root, MODELS)
    return models.select(
        "model_id",
        F.size("weights").alias("weights_width"),
        F.lit(w).alias("expected_width"),
        (F.size("weights") == w).alias("matches"),
        F.size(F.filter("weights", lambda x: x.isNull())).alias("null_weights"),
    )


# Result SQL (DuckDB dialect; tables as views under their own names).
_MODE_WIDTH = """(SELECT len(features) FROM labeled_points WHERE features IS NOT NULL
                  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

MODEL_WIDTH_CHECK_SQL = f"""
SELECT model_id, CAST(len(weights) AS INTEGER) AS weights_width,
       CAST({_MODE_WIDTH} AS INTEGER) AS expected_width,
       len(weights) = {_MODE_WIDTH} AS matches,
       CAST(len(list_filter(weights, lambda x: x IS NULL)) AS INTEGER) AS null_weights
FROM linear_models
"""

SCORE_WITH_EXPORTED_WEIGHTS_SQL = """
SELECT p.point_id, m.model_id, p.label,
       CASE WHEN p.features IS NULL OR list_count(p.features) < len(p.features) THEN NULL
            WHEN len(p.features) <> len(m.weights) THEN NULL
            ELSE m.intercept + list_sum(list_transform(list_zip(p.features, m.weights), lambda z: z[1] * z[2])) END
         AS prediction,
       CASE WHEN p.features IS NULL OR list_count(p.features) < len(p.features) THEN 'missing'
            WHEN len(p.features) <> len(m.weights) THEN 'width' ELSE 'ok' END AS status
FROM labeled_points p, linear_models m
"""
