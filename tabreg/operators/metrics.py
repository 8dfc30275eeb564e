"""Error metrics of predictions against actual values, all in one aggregation.

A pair is *valid* when both values are present and not NaN. Squared errors use
the predictions as they are. Log errors ``(ln(1 + p) - ln(1 + a))^2`` first
apply a policy to negative predictions:

* ``replace`` -- ``p < 0`` becomes a fixed value (1.0 by default), zero is kept;
* ``positive_only`` -- only pairs with ``p > 0`` take part at all;
* ``none`` -- predictions are left as they are.

A pair outside the log's domain is counted, never silently skipped: Spark's
``ln`` returns null there, and ``avg`` would otherwise drop it unnoticed. Note
that Spark orders NaN above every number, so ``p > 0`` alone would keep NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.parsing import is_finite
from tabreg.functions.targets import replace_negative

POLICIES = ("replace", "positive_only", "none")


def strictly_positive(p: Column) -> Column:
    """``p > 0`` that is false for null and NaN."""
    return F.coalesce((p > 0) & ~F.isnan(p), F.lit(False))


def error_metrics(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: list[str],
    replace_negatives_with: float | None = 1.0,
    policy: str | None = None,
) -> DataFrame:
    """Per group: n, n_invalid, mse, rmse, msle, rmsle, n_log_invalid.

    ``n`` counts valid pairs and ``mse`` uses them unaltered. ``msle`` follows
    ``policy`` (``replace`` when a replacement value is given, else ``none``);
    ``n_log_invalid`` counts valid pairs the log error cannot use.
    """
    policy = policy or ("replace" if replace_negatives_with is not None else "none")
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    a, p = F.col(f"`{actual}`"), F.col(f"`{predicted}`")
    valid = is_finite(a) & is_finite(p)
    p_log = replace_negative(p, replace_negatives_with) if policy == "replace" else p
    log_ok = valid & (p_log > -1) & (a > -1)
    if policy == "positive_only":
        log_ok = log_ok & strictly_positive(p)
    se = F.when(valid, F.pow(a - p, 2))
    sle = F.when(log_ok, F.pow(F.log1p(p_log) - F.log1p(a), 2))
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(valid.cast("long")).alias("n"),
        F.avg(se).alias("mse"),
        F.sum(log_ok.cast("long")).alias("n_log"),
        F.avg(sle).alias("msle"),
        F.sum((valid & ~log_ok).cast("long")).alias("n_log_invalid"),
        F.sum(strictly_positive(p).cast("long")).alias("n_positive"),
    )
    return out.select(
        *by,
        "rows",
        F.col("n").cast("long").alias("n"),
        (F.col("rows") - F.col("n")).cast("long").alias("n_invalid"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.col("n_log").cast("long").alias("n_log"),
        "msle",
        F.sqrt("msle").alias("rmsle"),
        F.col("n_log_invalid").cast("long").alias("n_log_invalid"),
        F.col("n_positive").cast("long").alias("n_positive"),
    )


def filter_positive_predictions(df: DataFrame, predicted: str = "predicted") -> DataFrame:
    """Rows whose prediction is strictly positive; zero, negative, null and NaN are dropped."""
    return df.where(strictly_positive(F.col(f"`{predicted}`")))


def replace_negative_predictions(
    df: DataFrame, predicted: str = "predicted", value: float = 1.0, flag: str = "replaced"
) -> DataFrame:
    """Negative predictions become ``value``; ``flag`` marks exactly the rows changed."""
    p = F.col(f"`{predicted}`")
    changed = F.coalesce(p < 0, F.lit(False))
    return df.withColumns({predicted: replace_negative(p, value), flag: changed})
