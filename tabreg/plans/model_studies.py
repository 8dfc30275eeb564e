"""Studies of the hourly model: other categories, penalties, and tests forward in time.

All use the typed rows, usable rows and keyed split of the hourly model. The
penalties and the monthly test need no more than one pass over the rows, since
every fit and every error follows from moments per group.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.hashing import split_bucket
from tabreg.operators import linear
from tabreg.operators.effects import item_effects
from tabreg.operators.encoding import dictionary_values, distinct_values
from tabreg.operators.linear import CategoryBlock, LinearModel
from tabreg.operators.moments import GroupMoments, group_moments, merge_keys, select_values, subset
from tabreg.plans.hourly import hours, model_rows, one_per_instant, staged_hours
from tabreg.record import CATEGORICAL, EXTRA_DATE, KEY, LABEL, MODEL_NUMERICS, REQUEST_NUMERICS
from tabreg.sources.runs import work_root

CODES = ["season", "mnth", "hr", "weekday", "weathersit"]
PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0, 10.0)
# Months times colors that the monthly test accepts.
MAX_MONTH_GROUPS = 50_000
# Categories that a feature vector of 37 slots has room for, and those that a model may have.
CATEGORY_LIMITS = (21, linear.DEFAULT_MAX_CATEGORIES)


def fit_with_categories(train: DataFrame, categorical: list[str], numeric: list[str]) -> LinearModel:
    """Least squares on one indicator per value of each categorical column, text or number.

    Combinations of several columns' values are too many to group by, so every
    indicator is summed as a column of its own.
    """
    values = dictionary_values(train, categorical)
    blocks = []
    for c in categorical:
        known = [v for v in values[c] if v is not None]
        if train.schema[c].dataType.typeName() != "string":
            known = sorted({float(v) for v in known})
        blocks.append(CategoryBlock(c, known, [0] * len(known), unknown_slot=True))
    layout = LinearModel.encoder(blocks, numeric)
    rows = layout.encoded(train, [LABEL])
    slots = [(b, i) for b, block in enumerate(blocks) for i in range(block.width)]
    indicators = {f"slot{b}_{i}": (F.col(f"slot{b}") == i).cast("double") for b, i in slots}
    columns = [*indicators, *numeric]
    wide = rows.select(*[c.alias(n) for n, c in indicators.items()], *numeric, LABEL)
    design = linear.build_design(group_moments(wide, [], [*columns, LABEL]), [], columns)
    weight, intercept = linear.least_squares(design)
    return LinearModel(blocks, numeric, layout.names, design.center, design.scale, weight, intercept,
                       constant=design.constant)


def categorical_codes_job(spark: SparkSession, root: str, codes: list[str] = CODES) -> DataFrame:
    """Predictions of the hourly model with ``codes`` as categories instead of magnitudes.

    Demand may then rise and fall over the day. Columns that give the label away are no features.
    """
    rows = model_rows(staged_hours(spark, root))
    numeric = [c for c in REQUEST_NUMERICS if c not in codes]
    model = fit_with_categories(rows.where(F.col("split") == "train"), [CATEGORICAL, *codes], numeric)
    scored = model.transform(rows)
    return one_per_instant(scored.select(KEY, "split", F.col(LABEL).alias("label"), "prediction"))


def ridge_path(spark: SparkSession, root: str, penalties: tuple[float, ...] = PENALTIES) -> DataFrame:
    """Training and test error of the hourly model for each ridge penalty.

    Weights w of the standardized slots minimize the mean squared error plus the
    penalty times the sum of squared w; the intercept is free.
    """
    both = group_moments(hours(spark, root), ["split", CATEGORICAL], [*MODEL_NUMERICS, LABEL],
                         max_groups=2 * (linear.DEFAULT_MAX_CATEGORIES + 1))
    train, test = (select_values(subset(both, 0, side), [*REQUEST_NUMERICS, LABEL]) for side in ("train", "test"))
    out = []
    if train.total:
        design = linear.build_design(train, [CATEGORICAL], REQUEST_NUMERICS)
        zeta, szz, szy = design.z_stats()
    for penalty in penalties:
        errors = (None, None)
        if train.total:
            if penalty:
                w = np.linalg.solve(szz / design.n + penalty * np.eye(design.width), szy / design.n)
            else:
                w = linear.min_norm_solve(szz, szy)
            model = LinearModel.from_design(design, w, design.label_mean - float(zeta @ w))
            errors = tuple(
                math.sqrt(linear.moments_mse(model, side)[1]) if side.total else None for side in (train, test)
            )
        out.append((float(penalty), test.total, *errors))
    return spark.createDataFrame(out, "penalty double, n_test bigint, train_rmse double, test_rmse double")


def monthly_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Error of the hourly model in each month, fitted on all earlier months alone."""
    rows = hours(spark, root).withColumns({"of_year": F.col("yr"), "of_month": F.col("mnth")})
    gm = group_moments(rows, ["of_year", "of_month", CATEGORICAL], [*MODEL_NUMERICS, LABEL],
                       max_groups=MAX_MONTH_GROUPS)
    gm = select_values(gm, [*REQUEST_NUMERICS, LABEL])
    out = []
    earlier: GroupMoments | None = None
    for yr, mnth in sorted({key[:2] for key in gm.keys}):
        month = subset(subset(gm, 0, yr), 0, mnth)
        if earlier is not None:
            design = linear.build_design(earlier, [CATEGORICAL], REQUEST_NUMERICS)
            model = LinearModel.from_design(design, *linear.least_squares(design))
            mean = LinearModel.encoder([], [])
            mean.intercept = design.label_mean
            n, bias, mse = linear.moments_errors(model, month)
            mean_mse = linear.moments_mse(mean, select_values(month, [LABEL]))[1]
            out.append((yr, mnth, design.n, n, math.sqrt(mse), bias, math.sqrt(mean_mse)))
        earlier = month if earlier is None else merge_keys([earlier, month])
    return spark.createDataFrame(
        out, "yr double, mnth double, n_train bigint, n bigint, rmse double, bias double, mean_rmse double"
    )


def determined(gram: np.ndarray, contrasts: np.ndarray) -> np.ndarray:
    """Which rows of ``contrasts`` (sums of weights) are the same in every least-squares solution."""
    unit = np.sqrt(np.diag(gram))
    unit[unit == 0] = 1.0
    values, vectors = np.linalg.eigh(gram / np.outer(unit, unit))
    loose = vectors[:, values <= 1e-10 * max(values.max(), 1e-300)]
    scaled = contrasts / unit
    return np.linalg.norm(scaled @ loose, axis=1) <= 1e-6 * np.linalg.norm(scaled, axis=1)


def coefficient_stability(spark: SparkSession, root: str) -> DataFrame:
    """Spread of every slope over ten fits, each on the rows of one keyed fold.

    A color's slope is its difference to the most frequent color. A fold counts for a
    slope only if its rows determine it.
    """
    fold = F.floor(split_bucket(F.col(KEY).cast("long").cast("string")) / 1000).cast("int")
    gm = group_moments(hours(spark, root).withColumn("fold", fold), ["fold", CATEGORICAL], [*MODEL_NUMERICS, LABEL],
                       max_groups=10 * (linear.DEFAULT_MAX_CATEGORIES + 1))
    gm = select_values(gm, [*REQUEST_NUMERICS, LABEL])
    rows: dict = {}
    for (_, color), n in zip(gm.keys, gm.n):
        rows[color] = rows.get(color, 0) + int(n)
    base = min((c for c in rows if c is not None), key=lambda c: (-rows[c], c), default=None)
    slopes: dict = {(c, None): [] for c in REQUEST_NUMERICS} if rows else {}
    slopes |= {(CATEGORICAL, c): [] for c in rows if c != base}
    for k in sorted({key[0] for key in gm.keys}):
        design = linear.build_design(subset(gm, 0, k), [CATEGORICAL], REQUEST_NUMERICS, "dictionary", standardize=False)
        weight, _ = linear.least_squares(design)
        colors = design.blocks[0].values
        found, contrasts = [], []
        for column, value in slopes:
            if column != CATEGORICAL:
                plus, minus = len(colors) + REQUEST_NUMERICS.index(column), None
            elif value in colors and base in colors:
                plus, minus = colors.index(value), colors.index(base)
            else:
                continue
            contrast = np.zeros(design.width)
            contrast[plus] = 1.0
            if minus is not None:
                contrast[minus] = -1.0
            found.append((column, value))
            contrasts.append(contrast)
        for slope, contrast, sure in zip(found, contrasts, determined(design.scatter, np.array(contrasts))):
            if sure:
                slopes[slope].append(float(contrast @ weight))
    out = []
    for (column, value), seen in slopes.items():
        spread = float(np.std(seen, ddof=1)) if len(seen) > 1 else None
        out.append((column, value, len(seen), *((float(np.mean(seen)), spread, min(seen), max(seen)) if seen else [None] * 4)))
    return spark.createDataFrame(
        out, "column string, value string, folds int, mean_slope double, sd_slope double, min_slope double, max_slope double"
    )


def category_limit_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each possible category against the limits, and the rows with values beyond them."""
    columns = [CATEGORICAL, "season", "yr", "mnth", "hr", "holiday", "weekday", "workingDay", "weathersit"]
    return category_limits(hours(spark, root), columns)


def category_limits(df: DataFrame, columns: list[str], limits: tuple[int, ...] = CATEGORY_LIMITS) -> DataFrame:
    """Per column and limit: exact and estimated distinct values, and the rows outside the most frequent ones."""
    work_root(df.sparkSession)
    counts = distinct_values(df, columns, counted=True).where("value is not null").checkpoint()
    order = Window.partitionBy("column").orderBy(F.desc("n"), "value")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max(limits))
    fitting = top.groupBy("column").agg(*[F.sum(F.when(F.col("rank") <= k, F.col("n"))).alias(f"fit{k}") for k in limits])
    totals = counts.groupBy("column").agg(
        F.count("*").alias("distinct_values"),
        F.approx_count_distinct("value", 0.01).cast("double").alias("approx_distinct"),
        F.sum("n").alias("rows"),
    )
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    found = listed.join(totals, "column", "left").join(fitting, "column", "left").fillna(0)
    per_limit = F.array(*[
        F.struct(F.lit(k).alias("category_limit"), (F.col("rows") - F.col(f"fit{k}")).alias("rare_rows")) for k in limits
    ])
    return found.select("*", F.inline(per_limit)).select(
        "column", "category_limit", "distinct_values", "approx_distinct",
        (F.col("distinct_values") > F.col("category_limit")).alias("over_limit"), "rare_rows",
    )


def color_effects_job(spark: SparkSession, root: str) -> DataFrame:
    """What each color adds to the count, compared only within the same calendar hour.

    Season, weather and time of day are the same for all rows of an hour, so they can't
    distort the comparison. Copies of a row count once.
    """
    rows = one_per_instant(hours(spark, root).select(KEY, EXTRA_DATE, "hr", CATEGORICAL, LABEL))
    return item_effects(rows, [EXTRA_DATE, "hr"], CATEGORICAL, LABEL).withColumnRenamed("shared_groups", "shared_hours")
