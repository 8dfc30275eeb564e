"""The hourly model: typed rows, a keyed 90/10 split, encoding, scaling, least squares.

Raw rows are typed by the strict number rule, split by a hash of the row
number, and fitted on training rows only: one indicator per training color
(by descending frequency), a shared indicator for null and unseen colors, then
15 numerics; every slot is standardized by its training mean and sample
deviation, and the weights are the minimum-norm least-squares solution with a
free intercept. Fitting is one grouped aggregation; scoring is one projection.
Copies of a row (same ``instant``) count in every fit and metric, and appear
once in per-row outputs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions import targets
from tabreg.functions.hashing import keyed_side
from tabreg.functions.parsing import trimmed
from tabreg.operators import linear
from tabreg.operators.linear import LinearModel, fit_least_squares, usable_rows
from tabreg.operators.metrics import error_metrics
from tabreg.operators.moments import CategoryLimitError, group_moments, merge_keys, select_values, subset
from tabreg.operators.schema import resolve_names, type_record
from tabreg.operators.wide import WideModel, fit_wide
from tabreg.record import CATEGORICAL, KEY, LABEL, LEAKY, MODEL_NUMERICS, record_schema
from tabreg.sources.runs import new_run_dir, report_counts
from tabreg.sources.tables import read_table, spread

TABLE = "rental_hours"
log = logging.getLogger(__name__)


def typed_hours(raw: DataFrame) -> DataFrame:
    """Raw text rows typed to the record, with ``bad_fields`` and the keyed ``split``."""
    key = resolve_names(raw.columns, [KEY])[KEY]
    with_split = raw.withColumn("split", keyed_side(trimmed(F.col(f"`{key}`"))))
    return type_record(with_split, record_schema())


def hours(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly rows of ``root``'s rental table (parsing is spread over every core)."""
    return typed_hours(spread(read_table(spark, root, TABLE)))


def staged_hours(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly rows written once to a fresh run folder and read back.

    Jobs that pass over the rows more than once (fit, then score) parse the
    text only here; every later pass reads typed parquet columns, with column
    pruning and predicate pushdown. The copy also cuts the lineage, so a lost
    executor never sends a pass back to the raw text.
    """
    path = new_run_dir(spark, "typed-hours")
    # bad_fields re-checks every field and no model reads it; pruning it halves the parsing.
    hours(spark, root).drop("bad_fields").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def model_rows(typed: DataFrame, numeric: list[str] = MODEL_NUMERICS, target: str = "identity") -> DataFrame:
    """Rows the model can learn from: label and numerics present, label in the target's domain."""
    rows = usable_rows(typed, numeric, LABEL, nan_possible=False)
    if target == "log":
        rows = rows.where(F.col(LABEL) > 0)
    elif target == "sqrt":
        rows = rows.where(F.col(LABEL) >= 0)
    return rows


@dataclass
class HourlyFit:
    model: LinearModel | WideModel
    design: linear.Design | None  # None for a model of more categories than one matrix takes
    rows: DataFrame  # usable rows, both sides, with ``split``


def fit_hourly(
    spark: SparkSession,
    root: str,
    numeric: list[str] = MODEL_NUMERICS,
    target: str = "identity",
    all_rows: bool = False,
    stage: bool = True,
) -> HourlyFit:
    """Fit on usable training rows (or on every usable row when ``all_rows``).

    With ``stage`` the typed rows are staged first (see ``staged_hours``), for
    jobs that score rows after fitting; jobs that only report the fit skip it.
    """
    typed = staged_hours(spark, root) if stage else hours(spark, root)
    # The fit leaves unusable rows out by itself; filtering here would parse every field twice.
    train = typed if all_rows else typed.where(F.col("split") == "train")
    try:
        model, design = fit_least_squares(train, [CATEGORICAL], numeric, LABEL, target=target)
    except CategoryLimitError:
        model, design = fit_wide(train, CATEGORICAL, numeric, LABEL, target), None
    return HourlyFit(model, design, model_rows(typed, numeric, target))


def one_per_instant(df: DataFrame) -> DataFrame:
    """One row per instant. Copies are equal rows, so any one stands for all.

    The side travels through the deduplication as a boolean: fixed-width
    values keep Spark on hash aggregation instead of a sort.
    """
    df = df.withColumn(KEY, F.col(KEY).cast("long"))
    if "split" not in df.columns:
        return df.dropDuplicates([KEY])
    cols = df.columns
    flagged = df.withColumn("split", F.col("split") == "test").dropDuplicates([KEY])
    return flagged.withColumn(
        "split", F.when(F.col("split"), F.lit("test")).otherwise(F.lit("train"))
    ).select(*cols)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, for wide rows with few copies.

    ``dropDuplicates`` would first gather each task's rows by key, before the shuffle.
    Where most keys are distinct that removes next to nothing, yet holds all of a task's
    rows in memory or spills them. Here rows are shuffled first and sorted once.
    """
    same_key = Window.partitionBy(key).orderBy(key)
    numbered = df.repartition(key).withColumn("_copy", F.row_number().over(same_key))
    return numbered.where("_copy = 1").drop("_copy")


@dataclass
class HourlyRun:
    fit: HourlyFit
    predictions: DataFrame  # one row per instant: instant, split, label, prediction
    counts: DataFrame  # usable rows per side, copies counted (computed when read)


def run_hourly_model(spark: SparkSession, root: str) -> HourlyRun:
    """Fit on training rows, score both sides, and report the rows of each side.

    The training count comes with the fit for free and is logged at once; the
    per-side counts are a small aggregation run only when they are read.
    """
    fit = fit_hourly(spark, root)
    if fit.design:
        log.info("hourly model fitted on %d training rows, %d slots", fit.design.n, fit.design.width)
    scored = fit.model.transform(fit.rows)
    predictions = one_per_instant(scored.select(KEY, "split", F.col(LABEL).alias("label"), "prediction"))
    return HourlyRun(fit, predictions, fit.rows.groupBy("split").count())


def hourly_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for every usable row, train and test: instant, split, label, prediction.

    The row counts of both sides are written to the run's folder.
    """
    run = run_hourly_model(spark, root)
    report_counts(spark, run.counts, new_run_dir(spark, "hourly-model"))
    return run.predictions


def string_index(spark: SparkSession, root: str) -> DataFrame:
    """Index of each training color by descending count; null and unseen share index k."""
    model = fit_hourly(spark, root, stage=False).model
    if isinstance(model, WideModel):
        return model.index().select(F.col("value").alias("color"), F.col("slot").cast("double").alias("color_ind"), F.col("n").alias("train_rows"))
    blk = model.blocks[0]
    rows = [(v, float(i), int(c)) for i, (v, c) in enumerate(zip(blk.values, blk.counts))]
    rows.append((None, float(len(blk.values)), int(blk.unknown_count)))
    return spark.createDataFrame(rows, "color string, color_ind double, train_rows bigint")


def _encoded_per_instant(fit: HourlyFit) -> DataFrame:
    """Slot index and numerics of every usable instant; vectors are built after removing copies."""
    key = F.col(KEY).cast("long").alias("row_number")
    return one_per_key(fit.model.encoded(fit.rows.withColumn("row_number", key), ["row_number"]), "row_number")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Each usable row's color index and its indicator vector (k + 1 slots)."""
    fit = fit_hourly(spark, root)
    return _encoded_per_instant(fit).select(
        F.col("row_number").alias(KEY),
        F.col("slot0").cast("double").alias("color_ind"),
        fit.model.indicator_vector(0, F.col("slot0")).alias("color_ind_vec"),
    )


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled feature vector per usable row: indicators, then the 15 numerics."""
    fit = fit_hourly(spark, root)
    features = fit.model.raw_features([F.col("slot0")])
    return _encoded_per_instant(fit).select(F.col("row_number").alias(KEY), features.alias("raw_features"))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Feature vector per usable row, centred and scaled by training statistics."""
    fit = fit_hourly(spark, root)
    features = fit.model.scaled_features([F.col("slot0")])
    return _encoded_per_instant(fit).select(F.col("row_number").alias(KEY), features.alias("features"))


def _slot_names(design: linear.Design) -> list:
    return [None if n is None else str(n) for n in design.names]


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Training mean and sample variance of every unscaled slot, from the fit's moments."""
    fit = fit_hourly(spark, root, stage=False)
    if isinstance(fit.model, WideModel):
        return fit.model.slots().select("slot", "name", "mean", "variance")
    d = fit.design
    var = d.variance()
    rows = [(j, name, float(d.mean[j]), float(var[j])) for j, name in enumerate(_slot_names(d))]
    return spark.createDataFrame(rows, "slot int, name string, mean double, variance double")


def scaled_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance of every standardized slot, measured again over training rows."""
    fit = fit_hourly(spark, root)
    d = fit.design
    z = array_to_vector(fit.model.scaled_features())
    train = fit.rows.where(F.col("split") == "train")
    s = train.select(Summarizer.metrics("mean", "variance").summary(z).alias("s")).first()["s"]
    rows = [
        (j, name, float(s["mean"][j]), float(s["variance"][j]), bool(d.constant[j]))
        for j, name in enumerate(_slot_names(d))
    ]
    return spark.createDataFrame(
        rows, "slot int, name string, mean double, variance double, constant boolean"
    )


def feature_width(spark: SparkSession, root: str) -> DataFrame:
    """Width of the assembled vector from the fitted index: k colors + unknown + 15 numerics."""
    m = fit_hourly(spark, root, stage=False).model
    k = m.levels.where("value is not null").count() if isinstance(m, WideModel) else len(m.blocks[0].values)
    p = len(m.numeric)
    return spark.createDataFrame([(k, p, k + 1 + p)], "categories bigint, numeric bigint, width bigint")


def hourly_model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and one named weight per slot; slopes on the original scale for numerics."""
    m = fit_hourly(spark, root, stage=False).model
    if isinstance(m, WideModel):
        intercept = spark.createDataFrame([("intercept", m.mean_fit(), None)], "term string, weight double, slope double")
        return intercept.union(m.slots().select("name", "weight", "slope"))
    rows = [(None if t is None else str(t), w, s) for t, w, s in m.terms()]
    return spark.createDataFrame(rows, "term string, weight double, slope double")


def holdout_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, MSLE and RMSLE of the hourly model on training and test rows."""
    fit = fit_hourly(spark, root)
    scored = fit.model.transform(fit.rows)
    out = error_metrics(scored, LABEL, "prediction", ["split"], replace_negatives_with=1.0)
    return out.select("split", "n", "mse", "rmse", "msle", "rmsle", "n_log_invalid")


def leakage_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE with and without the label-leaking columns, and that of the mean training label.

    One pass over the training rows gives both fits, one over the test rows all errors.
    """
    rows = model_rows(staged_hours(spark, root))
    train = group_moments(rows.where(F.col("split") == "train"), [CATEGORICAL], MODEL_NUMERICS + [LABEL],
                          max_groups=linear.DEFAULT_MAX_CATEGORIES + 1)
    rmse = lambda prediction: F.sqrt(F.avg(F.pow(F.col(LABEL) - prediction, 2)))
    errors = []
    for name, numeric in (("all", MODEL_NUMERICS), ("no_leaks", [c for c in MODEL_NUMERICS if c not in LEAKY])):
        design = linear.build_design(select_values(train, numeric + [LABEL]), [CATEGORICAL], numeric)
        model = LinearModel.from_design(design, *linear.least_squares(design))
        errors.append(rmse(model.prediction()).alias(name))
    mean = rmse(F.lit(design.label_mean)).alias("mean")
    r = rows.where(F.col("split") == "test").agg(F.count(F.lit(1)).alias("n"), mean, *errors).first()
    out = [(name, r["n"], r[name], r["mean"]) for name in ("all", "no_leaks")]
    return spark.createDataFrame(out, "feature_set string, n_test bigint, rmse double, train_mean_rmse double")


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Test RMSE of predicting the mean training label, from one aggregation by side."""
    rows = model_rows(hours(spark, root))
    sides = {
        r["split"]: r
        for r in rows.groupBy("split").agg(
            F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean"), F.var_pop(LABEL).alias("var")
        ).collect()
    }
    train, test = sides.get("train"), sides.get("test")
    mean = train["mean"] if train else None
    n_test = test["n"] if test else 0
    rmse = float(np.sqrt((test["mean"] - mean) ** 2 + test["var"])) if test and mean is not None else None
    return spark.createDataFrame([(mean, n_test, rmse)], "train_mean double, n_test bigint, rmse double")


def _transformed_test_predictions(spark: SparkSession, root: str, target: str) -> DataFrame:
    fit = fit_hourly(spark, root, target=target)
    test = fit.rows.where(F.col("split") == "test")
    return one_per_instant(
        fit.model.transform(test).select(KEY, F.col(LABEL).alias("actual"), "prediction")
    )


def log_target_regression(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions of the model fitted on ln(cnt), returned as exp(fit)."""
    return _transformed_test_predictions(spark, root, "log")


def sqrt_target_regression(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions of the model fitted on sqrt(cnt), returned squared."""
    return _transformed_test_predictions(spark, root, "sqrt")


def target_transform_comparison(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and RMSLE of the raw, log and sqrt models on the same test rows (cnt > 0).

    The three fits use different rows (a log needs cnt > 0, a square root
    cnt >= 0), so the moments are grouped by split, color and the sign of the
    count; each model's design pools the groups it may use. One pass fits all
    three, one more scores them side by side.
    """
    rows = model_rows(staged_hours(spark, root))
    sign = F.when(F.col(LABEL) > 0, "pos").when(F.col(LABEL) == 0, "zero").otherwise("neg")
    labels = {
        "identity": F.col(LABEL),
        "log": F.coalesce(targets.forward(F.col(LABEL), "log"), F.lit(0.0)),
        "sqrt": F.coalesce(targets.forward(F.col(LABEL), "sqrt"), F.lit(0.0)),
    }
    prepared = rows.select("split", sign.alias("sign"), CATEGORICAL, *MODEL_NUMERICS,
                           *[c.alias(f"y_{t}") for t, c in labels.items()])
    gm = group_moments(prepared, ["split", "sign", CATEGORICAL],
                       MODEL_NUMERICS + [f"y_{t}" for t in labels],
                       max_groups=6 * (linear.DEFAULT_MAX_CATEGORIES + 1))
    train = subset(gm, 0, "train")
    signs = {"identity": ("pos", "zero", "neg"), "log": ("pos",), "sqrt": ("pos", "zero")}
    models = {}
    for t, allowed in signs.items():
        part = merge_keys([subset(train, 0, s) for s in allowed])
        design = linear.build_design(select_values(part, MODEL_NUMERICS + [f"y_{t}"]), [CATEGORICAL], MODEL_NUMERICS)
        w, b = linear.least_squares(design)
        models[t] = LinearModel.from_design(design, w, b, t)
    test = rows.where((F.col("split") == "test") & (F.col(LABEL) > 0))
    parts = [
        F.struct(F.lit(name).alias("target"), models[t].prediction().alias("p"))
        for name, t in (("raw", "identity"), ("log", "log"), ("sqrt", "sqrt"))
    ]
    long = test.select(LABEL, F.explode(F.array(*parts)).alias("s")).select(LABEL, "s.target", "s.p")
    out = error_metrics(long, LABEL, "p", ["target"], replace_negatives_with=1.0)
    return out.select("target", "n", "rmse", "rmsle")


def unseen_color_report(spark: SparkSession, root: str) -> DataFrame:
    """Colors of usable test rows that no usable training row has (null included)."""
    rows = model_rows(hours(spark, root))
    per_color = rows.groupBy(CATEGORICAL).agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("test_rows"),
    )
    return per_color.where((F.col("train_rows") == 0) & (F.col("test_rows") > 0)).select(
        CATEGORICAL, F.col("test_rows").cast("long")
    )


def residuals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Where the linear model misses: test residuals per hour of day and working-day flag.

    Rental counts peak at commute hours on working days, a shape a model that
    is linear in ``hr`` cannot follow. One row per (hr, workingDay) over usable
    test rows, copies counted: n, mean residual (actual - prediction) and RMSE.
    """
    fit = fit_hourly(spark, root)
    test = fit.rows.where(F.col("split") == "test")
    resid = F.col(LABEL) - fit.model.prediction()
    return (
        test.select("hr", "workingDay", resid.alias("r"))
        .groupBy("hr", "workingDay")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("r").alias("mean_residual"),
            F.sqrt(F.avg(F.pow("r", 2))).alias("rmse"),
        )
    )


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """All rows and usable rows on each side of the keyed split."""
    typed = hours(spark, root)
    usable = F.lit(True)
    for c in MODEL_NUMERICS + [LABEL]:
        usable = usable & F.col(c).isNotNull()
    return typed.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(usable.cast("long")).alias("usable_rows"),
    )


def keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """Bucket and side of every distinct (trimmed) row number."""
    from tabreg.functions.hashing import split_bucket, split_side

    raw = read_table(spark, root, TABLE)
    key = resolve_names(raw.columns, [KEY])[KEY]
    keys = raw.select(trimmed(F.col(f"`{key}`")).alias("instant")).distinct()
    bucket = split_bucket(F.col("instant"))
    return keys.select("instant", bucket.alias("bucket"), split_side(bucket).alias("split"))


def model_save_reload_job(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save to a fresh folder, reload, and score the test rows without their label."""
    fit = fit_hourly(spark, root)
    path = new_run_dir(spark, "hourly-model")
    fit.model.save(spark, path)
    reloaded = LinearModel.load(spark, path)
    test = fit.rows.where(F.col("split") == "test").drop(LABEL)
    return one_per_instant(reloaded.transform(test).select(KEY, "prediction"))


def label_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Log and square-root labels and their inverses, one row per instant with a count."""
    typed = hours(spark, root).where(F.col(LABEL).isNotNull())
    log_label = targets.forward(F.col(LABEL), "log")
    sqrt_label = targets.forward(F.col(LABEL), "sqrt")
    return one_per_instant(typed.select(
        KEY, LABEL,
        log_label.alias("log_label"),
        sqrt_label.alias("sqrt_label"),
        targets.inverse(log_label, "log").alias("log_back"),
        targets.inverse(sqrt_label, "sqrt").alias("sqrt_back"),
    ))


# Result SQL (DuckDB dialect; tables as views under their own names) stating
# what the simpler reports return; the tests compare the Spark jobs with it.
_WS_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _num_sql(col: str) -> str:
    t = f"trim({col}, {_WS_SQL})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


_TYPED_HOURS_SQL = (
    "SELECT " + ", ".join(
        [_num_sql("instant") + " AS instant", "color"]
        + [_num_sql(c.lower()) + f" AS {c}" for c in MODEL_NUMERICS[1:] + [LABEL]]
    )
    + ", CASE WHEN ('0x' || substr(md5('42:' || trim(instant, " + _WS_SQL + ")), 1, 8))::BIGINT % 10000 >= 9000"
    + " THEN 'test' ELSE 'train' END AS split FROM rental_hours"
)
_USABLE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in MODEL_NUMERICS + [LABEL])

KEYED_SPLIT_SQL = f"""
SELECT instant, bucket, CASE WHEN bucket >= 9000 THEN 'test' ELSE 'train' END AS split
FROM (SELECT instant, CAST(('0x' || substr(md5('42:' || instant), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket
      FROM (SELECT DISTINCT trim(instant, {_WS_SQL}) AS instant FROM rental_hours))
"""

SPLIT_COUNTS_SQL = f"""
SELECT split, count(*) AS rows, count(*) FILTER (WHERE {_USABLE_SQL}) AS usable_rows
FROM ({_TYPED_HOURS_SQL}) GROUP BY split
"""

MEAN_BASELINE_SQL = f"""
WITH u AS (SELECT * FROM ({_TYPED_HOURS_SQL}) WHERE {_USABLE_SQL}),
m AS (SELECT avg(cnt) AS train_mean FROM u WHERE split = 'train')
SELECT train_mean, count(*) AS n_test, sqrt(avg(pow(cnt - train_mean, 2))) AS rmse
FROM u, m WHERE split = 'test' GROUP BY train_mean
"""

UNSEEN_COLOR_REPORT_SQL = f"""
WITH u AS (SELECT * FROM ({_TYPED_HOURS_SQL}) WHERE {_USABLE_SQL})
SELECT color, count(*) AS test_rows FROM u
WHERE split = 'test'
  AND NOT EXISTS (SELECT 1 FROM u t WHERE t.split = 'train' AND t.color IS NOT DISTINCT FROM u.color)
GROUP BY color
"""

STRING_INDEX_SQL = f"""
WITH u AS (SELECT * FROM ({_TYPED_HOURS_SQL}) WHERE {_USABLE_SQL} AND split = 'train'),
c AS (SELECT color, count(*) AS train_rows FROM u WHERE color IS NOT NULL GROUP BY color)
SELECT color, CAST(row_number() OVER (ORDER BY train_rows DESC, color) - 1 AS DOUBLE) AS color_ind, train_rows FROM c
UNION ALL
SELECT NULL, CAST((SELECT count(*) FROM c) AS DOUBLE), (SELECT count(*) FROM u WHERE color IS NULL)
"""

FEATURE_WIDTH_SQL = f"""
SELECT count(DISTINCT color) AS categories, 15 AS numeric, count(DISTINCT color) + 16 AS width
FROM ({_TYPED_HOURS_SQL}) WHERE {_USABLE_SQL} AND split = 'train'
"""

LABEL_TRANSFORMS_SQL = f"""
SELECT DISTINCT CAST(instant AS BIGINT) AS instant, cnt,
       CASE WHEN cnt > 0 THEN ln(cnt) END AS log_label,
       CASE WHEN cnt >= 0 THEN sqrt(cnt) END AS sqrt_label,
       CASE WHEN cnt > 0 THEN exp(ln(cnt)) END AS log_back,
       CASE WHEN cnt >= 0 THEN pow(sqrt(cnt), 2) END AS sqrt_back
FROM ({_TYPED_HOURS_SQL}) WHERE cnt IS NOT NULL
"""
