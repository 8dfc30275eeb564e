"""Reports over scored pairs: actual and predicted counts of several model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.targets import squared_log_error as sle_expr
from tabreg.operators import metrics
from tabreg.sources.tables import read_table

TABLE = "scored_pairs"


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def metrics_of_runs(df: DataFrame) -> DataFrame:
    """All hold-out metrics per run: mse/rmse unaltered, msle/rmsle with negatives set to 1.0."""
    out = metrics.error_metrics(df, "actual", "predicted", ["run_id"], replace_negatives_with=1.0)
    return out.select("run_id", "n", "n_invalid", "mse", "rmse", "msle", "rmsle", "n_log_invalid")


def metrics_by_run(spark: SparkSession, root: str) -> DataFrame:
    return metrics_of_runs(pairs(spark, root))


def mse_by_run(spark: SparkSession, root: str) -> DataFrame:
    return metrics_by_run(spark, root).select("run_id", "n", "n_invalid", "mse")


def rmse_by_run(spark: SparkSession, root: str) -> DataFrame:
    return metrics_by_run(spark, root).select("run_id", "n", "rmse")


def rmsle_by_run(spark: SparkSession, root: str) -> DataFrame:
    """RMSLE per run under each treatment of negative predictions, from one pass.

    The three policies are evaluated side by side on the same rows (an
    ``explode`` of three log errors per pair), so the table is read once.
    """
    df = pairs(spark, root)
    a, p = F.col("actual"), F.col("predicted")
    valid = metrics.is_finite(a) & metrics.is_finite(p)
    options = []
    for name, p_log, kept in (
        ("replace_1", metrics.replace_negative(p, 1.0), F.lit(True)),
        ("positive_only", p, metrics.strictly_positive(p)),
        ("none", p, F.lit(True)),
    ):
        e = F.when(valid & kept & (p_log > -1) & (a > -1), F.pow(F.log1p(p_log) - F.log1p(a), 2))
        options.append(F.struct(F.lit(name).alias("policy"), kept.alias("kept"), e.alias("e")))
    long = df.select("run_id", F.explode(F.array(*options)).alias("o")).select("run_id", "o.*")
    out = long.groupBy("run_id", "policy").agg(
        F.count("e").alias("n"),
        F.sum((F.col("kept") & F.col("e").isNull()).cast("long")).alias("n_invalid"),
        F.avg("e").alias("msle"),
    )
    return out.select(
        "run_id", "policy", F.col("n").cast("long"), F.col("n_invalid").cast("long"),
        "msle", F.sqrt("msle").alias("rmsle"),
    )


def squared_log_error(spark: SparkSession, root: str) -> DataFrame:
    """Per-pair squared log error with predictions unaltered; null outside the log's domain."""
    df = pairs(spark, root)
    return df.select("pair_id", "run_id", sle_expr(F.col("predicted"), F.col("actual")).alias("sle"))


def filter_positive_predictions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.filter_positive_predictions(pairs(spark, root)).select(
        "pair_id", "run_id", "actual", "predicted"
    )


def replace_negative_predictions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.replace_negative_predictions(pairs(spark, root)).select(
        "pair_id", "run_id", "actual", "predicted", "replaced"
    )


def invalid_pairs_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run, pairs that metrics must reject or alter; a pair counts in every category it meets."""
    a, p = F.col("actual"), F.col("predicted")

    def count(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    finite_p = p.isNotNull() & ~F.isnan(p)
    return pairs(spark, root).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count(a.isNull()).alias("null_actual"),
        count(p.isNull()).alias("null_predicted"),
        count(F.isnan(p)).alias("nan_predicted"),
        count(finite_p & (p < 0)).alias("negative_predicted"),
        count(finite_p & (p == 0)).alias("zero_predicted"),
        count(a.isNotNull() & ~F.isnan(a) & (a == 0)).alias("zero_actual"),
    )


# Result SQL (DuckDB dialect, tables as views under their own names) stating
# what each report returns; the tests compare the Spark jobs with it.
_VALID = "(actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL AND NOT isnan(predicted))"
_P1 = "(CASE WHEN predicted < 0 THEN 1.0 ELSE predicted END)"

METRICS_BY_RUN_SQL = f"""
SELECT run_id,
       count(*) FILTER (WHERE {_VALID}) AS n,
       count(*) FILTER (WHERE NOT {_VALID}) AS n_invalid,
       avg(pow(actual - predicted, 2)) FILTER (WHERE {_VALID}) AS mse,
       sqrt(avg(pow(actual - predicted, 2)) FILTER (WHERE {_VALID})) AS rmse,
       avg(pow(ln(1 + {_P1}) - ln(1 + actual), 2)) FILTER (WHERE {_VALID} AND actual > -1) AS msle,
       sqrt(avg(pow(ln(1 + {_P1}) - ln(1 + actual), 2)) FILTER (WHERE {_VALID} AND actual > -1)) AS rmsle,
       count(*) FILTER (WHERE {_VALID} AND actual <= -1) AS n_log_invalid
FROM scored_pairs GROUP BY run_id
"""

MSE_BY_RUN_SQL = f"SELECT run_id, n, n_invalid, mse FROM ({METRICS_BY_RUN_SQL})"

RMSE_BY_RUN_SQL = f"SELECT run_id, n, rmse FROM ({METRICS_BY_RUN_SQL})"

RMSLE_BY_RUN_SQL = f"""
WITH p AS (
  SELECT run_id, 'replace_1' AS policy, TRUE AS kept, {_VALID} AS valid, actual, {_P1} AS p FROM scored_pairs
  UNION ALL
  SELECT run_id, 'positive_only', predicted > 0 AND NOT isnan(predicted), {_VALID}, actual, predicted FROM scored_pairs
  UNION ALL
  SELECT run_id, 'none', TRUE, {_VALID}, actual, predicted FROM scored_pairs),
e AS (
  SELECT run_id, policy, coalesce(kept, FALSE) AS kept,
         CASE WHEN valid AND coalesce(kept, FALSE) AND p > -1 AND actual > -1
              THEN pow(ln(1 + p) - ln(1 + actual), 2) END AS e
  FROM p)
SELECT run_id, policy, count(e) AS n, count(*) FILTER (WHERE kept AND e IS NULL) AS n_invalid,
       avg(e) AS msle, sqrt(avg(e)) AS rmsle
FROM e GROUP BY run_id, policy
"""

SQUARED_LOG_ERROR_SQL = """
SELECT pair_id, run_id,
       CASE WHEN actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL
                 AND NOT isnan(predicted) AND predicted > -1 AND actual > -1
            THEN pow(ln(1 + predicted) - ln(1 + actual), 2) END AS sle
FROM scored_pairs
"""

FILTER_POSITIVE_PREDICTIONS_SQL = """
SELECT pair_id, run_id, actual, predicted FROM scored_pairs
WHERE predicted > 0 AND NOT isnan(predicted)
"""

REPLACE_NEGATIVE_PREDICTIONS_SQL = """
SELECT pair_id, run_id, actual,
       CASE WHEN predicted < 0 THEN 1.0 ELSE predicted END AS predicted,
       coalesce(predicted < 0, FALSE) AS replaced
FROM scored_pairs
"""

INVALID_PAIRS_REPORT_SQL = """
SELECT run_id, count(*) AS rows,
       count(*) FILTER (WHERE actual IS NULL) AS null_actual,
       count(*) FILTER (WHERE predicted IS NULL) AS null_predicted,
       count(*) FILTER (WHERE isnan(predicted)) AS nan_predicted,
       count(*) FILTER (WHERE NOT isnan(predicted) AND predicted < 0) AS negative_predicted,
       count(*) FILTER (WHERE NOT isnan(predicted) AND predicted = 0) AS zero_predicted,
       count(*) FILTER (WHERE NOT isnan(actual) AND actual = 0) AS zero_actual
FROM scored_pairs GROUP BY run_id
"""
