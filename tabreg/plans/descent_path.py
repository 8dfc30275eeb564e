"""The dictionary-encoded gradient-descent path.

Colors are dictionary-encoded (one slot per distinct training color, null
being a value, code-point order, no unknown slot), followed by 14 numerics
(the row number is not a feature); every slot is standardized by training
statistics. The target is ``ln(cnt)`` (or ``sqrt(cnt)``), fitted by full-batch
gradient descent with a decaying step (0.1, 10 iterations, intercept starting
at 1.0). Test rows are scored back on the count scale; a test row whose color
was never seen in training cannot be encoded and counts as invalid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.targets import replace_negative, squared_log_error
from tabreg.operators import linear
from tabreg.operators.encoding import (
    category_dictionary_table,
    dictionary_blocks,
    dictionary_values,
    indicator_columns,
)
from tabreg.operators.linear import LinearModel, fit_gradient_descent
from tabreg.operators.metrics import error_metrics
from tabreg.operators.moments import group_moments
from tabreg.plans.hourly import TABLE, hours, one_per_key, staged_hours
from tabreg.record import CATEGORICAL, DENSE_NUMERICS, KEY, LABEL
from tabreg.sources.runs import new_run_dir
from tabreg.sources.sinks import write_labeled_points, write_predictions
from tabreg.sources.tables import read_table

STEP_SIZE = 0.1
ITERATIONS = 10


def _domain(target: str) -> Column:
    return F.col(LABEL) > 0 if target == "log" else F.col(LABEL) >= 0


def valid_rows(typed: DataFrame, target: str = "log") -> DataFrame:
    """Rows the path can use: 14 numerics present and the count inside the target's domain."""
    rows = linear.usable_rows(typed, DENSE_NUMERICS, LABEL, nan_possible=False)
    return rows.where(_domain(target))


@dataclass
class DescentFit:
    model: LinearModel
    design: linear.Design
    result: linear.DescentResult
    typed: DataFrame
    target: str

    def scored_test(self) -> DataFrame:
        """Every test row with ``p`` (count scale), null where the row cannot be scored."""
        test = self.typed.where(F.col("split") == "test")
        p = F.when(_domain(self.target), self.model.prediction())
        return test.withColumn("p", p)


def fit_descent(
    spark: SparkSession,
    root: str,
    target: str = "log",
    step_size: float = STEP_SIZE,
    iterations: int = ITERATIONS,
    stage: bool = True,
) -> DescentFit:
    """Fit on training rows; ``stage`` writes the typed rows once, for jobs that go on to score them."""
    typed = staged_hours(spark, root) if stage else hours(spark, root)
    train = typed.where(F.col("split") == "train")
    model, design, result = fit_gradient_descent(
        train, [CATEGORICAL], DENSE_NUMERICS, LABEL, step_size, iterations,
        encoding="dictionary", standardize=True, target=target,
    )
    return DescentFit(model, design, result, typed, target)


def test_metrics(fit: DescentFit) -> DataFrame:
    """n_test, n_invalid, mse, rmse, msle, rmsle over the scorable test rows."""
    scored = fit.scored_test().withColumn("all", F.lit(1))
    out = error_metrics(scored, LABEL, "p", ["all"], replace_negatives_with=1.0)
    return out.select(
        F.col("n").alias("n_test"), "n_invalid", "mse", "rmse", "msle", "rmsle"
    )


def training_points(fit: DescentFit) -> DataFrame:
    """Valid training rows, copies kept: instant, label on the fitting scale, scaled slots."""
    from tabreg.functions.targets import forward

    train = valid_rows(fit.typed, fit.target).where(F.col("split") == "train")
    return train.select(
        F.col(KEY).cast("long").alias(KEY),
        forward(F.col(LABEL), fit.target).alias("label"),
        fit.model.scaled_features().alias("features"),
    )


def test_predictions(fit: DescentFit) -> DataFrame:
    """Scorable test rows, copies kept: actual, predicted and the row's squared log error."""
    scored = fit.scored_test().where(F.col("p").isNotNull())
    return scored.select(
        F.col(KEY).cast("long").alias(KEY),
        F.col(LABEL).alias("actual"),
        F.col("p").alias("predicted"),
        squared_log_error(replace_negative(F.col("p"), 1.0), F.col(LABEL)).alias("squared_log_error"),
    )


def run_descent_job(spark: SparkSession, root: str, target: str = "log") -> tuple[DataFrame, str]:
    """The whole path with its outputs: labeled points, predictions, model; returns metrics.

    Outputs go to a fresh run folder; every write fails if its path exists.
    """
    fit = fit_descent(spark, root, target)
    out = new_run_dir(spark, f"{target}-descent")
    write_labeled_points(training_points(fit), f"{out}/labeled_points")
    preds = test_predictions(fit)
    write_predictions(preds, f"{out}/predictions", ["actual", "predicted"])
    write_predictions(preds, f"{out}/prediction_errors", ["actual", "predicted", "squared_log_error"])
    fit.model.save(spark, f"{out}/model")
    return test_metrics(fit), out


def log_descent_job(spark: SparkSession, root: str) -> DataFrame:
    return run_descent_job(spark, root, "log")[0]


def sqrt_descent_job(spark: SparkSession, root: str) -> DataFrame:
    return run_descent_job(spark, root, "sqrt")[0]


def export_labeled_points_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the standardized training rows as ``(label,[f0,...])`` lines; return them as rows."""
    fit = fit_descent(spark, root, "log")
    points = training_points(fit)
    write_labeled_points(points, f"{new_run_dir(spark, 'labeled-points')}/labeled_points")
    return points


def export_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Write ``(actual,predicted)`` lines and a variant with errors; return the rows."""
    fit = fit_descent(spark, root, "log")
    preds = test_predictions(fit)
    out = new_run_dir(spark, "predictions")
    write_predictions(preds, f"{out}/predictions", ["actual", "predicted"])
    write_predictions(preds, f"{out}/prediction_errors", ["actual", "predicted", "squared_log_error"])
    return preds


def log_descent_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and one weight per slot (color values, null's slot, numerics)."""
    fit = fit_descent(spark, root, "log", stage=False)
    run = fit.result.iterations
    rows = [(None if t is None else str(t), w, run) for t, w, _ in fit.model.terms()]
    return spark.createDataFrame(rows, "term string, weight double, iterations_run int")


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Index of every distinct color over all rows, null first, and the total width."""
    return category_dictionary_table(read_table(spark, root, TABLE), [CATEGORICAL])


def dense_encode(spark: SparkSession, root: str) -> DataFrame:
    """Dense vector per encodable row: the color's dictionary slot, then 14 numerics."""
    slots = category_dictionary(spark, root).select("value", F.col("index").alias("slot"), "width")
    rows = linear.usable_rows(staged_hours(spark, root), DENSE_NUMERICS, None, nan_possible=False)
    indexed = rows.join(slots, F.col(CATEGORICAL).eqNullSafe(F.col("value")))
    key = F.col(KEY).cast("long").alias(KEY)
    # Copies go before the vectors are built, while rows are short.
    one_each = one_per_key(indexed.select(key, "slot", "width", *DENSE_NUMERICS), KEY)
    features = F.concat(linear.one_hot_vector(F.col("slot"), F.col("width")), F.array(*DENSE_NUMERICS))
    return one_each.select(KEY, features.alias("features"))


def dense_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance of every dense slot over all encodable rows, from one pass."""
    blocks = dictionary_blocks(dictionary_values(read_table(spark, root, TABLE), [CATEGORICAL]))
    rows = hours(spark, root)
    y = "__none__"
    gm = group_moments(
        rows.select(CATEGORICAL, *DENSE_NUMERICS, F.lit(0.0).alias(y)),
        [CATEGORICAL], DENSE_NUMERICS + [y],
        max_groups=linear.DEFAULT_MAX_CATEGORIES + 1,
    )
    d = linear.build_design(gm, [CATEGORICAL], DENSE_NUMERICS, blocks=blocks, standardize=False)
    var = d.variance()
    names = [None if n is None else str(n) for n in d.names]
    rows_out = [(j, names[j], float(d.mean[j]), float(var[j])) for j in range(d.width)]
    return spark.createDataFrame(rows_out, "slot int, name string, mean double, variance double")


def indicator_report(spark: SparkSession, root: str) -> DataFrame:
    """1.0/0.0 indicators for 'teal', 'amber' and 'Teal' (exact text), one row per instant."""
    typed = hours(spark, root).select(F.col(KEY).cast("long").alias(KEY), CATEGORICAL)
    out = indicator_columns(typed, CATEGORICAL, ["teal", "amber", "Teal"])
    return out.distinct()


# Result SQL (DuckDB dialect; tables as views under their own names).
CATEGORY_DICTIONARY_SQL = """
WITH v AS (SELECT DISTINCT color AS value FROM rental_hours)
SELECT 'color' AS "column", value,
       row_number() OVER (ORDER BY value NULLS FIRST) - 1 AS index,
       (SELECT count(*) FROM v) AS width
FROM v
"""

INDICATOR_COLUMNS_SQL = """
SELECT DISTINCT CAST(CAST(trim(instant) AS DOUBLE) AS BIGINT) AS instant, color,
       CASE WHEN color = 'teal' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS color_teal,
       CASE WHEN color = 'amber' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS color_amber,
       CASE WHEN color = 'Teal' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS color_Teal_2
FROM rental_hours
"""
