"""Scoring requests: the request model, batch scoring and a quality profile.

The request model is the hourly model fitted on every usable rental row with
only the features a request carries: color and 12 calendar and weather codes.
A request with a missing or NaN feature is 'invalid' and gets no prediction;
a null or unseen color takes the shared unknown indicator. A redelivered
request repeats its whole row and is scored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.parsing import is_finite
from tabreg.operators.linear import LinearModel, fit_least_squares
from tabreg.plans.hourly import fit_hourly, model_rows, hours
from tabreg.record import CATEGORICAL, EXTRA_DATE, KEY, LABEL, LEAKY, REQUEST_NUMERICS
from tabreg.sources.tables import read_table

TABLE = "score_requests"
RESULT_COLUMNS = ["request_id", "hour_start", "status", "prediction"]


def request_model(spark: SparkSession, root: str) -> LinearModel:
    return fit_hourly(spark, root, numeric=REQUEST_NUMERICS, all_rows=True, stage=False).model


def score_request_rows(model: LinearModel, requests: DataFrame) -> DataFrame:
    """Status and prediction per request row (no deduplication)."""
    ok = model.valid()
    return requests.select(
        "request_id",
        F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        model.prediction().alias("prediction"),
    )


def score_requests_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request scored in one batch (a redelivery repeats its row, and so its score)."""
    return score_request_rows(request_model(spark, root), read_table(spark, root, TABLE)).distinct()


def observed_counts(typed: DataFrame) -> DataFrame:
    """Records and mean count of every hour (``day`` as text, ``hour``); copies of a record count once."""
    return (
        typed.select(KEY, EXTRA_DATE, "hr", LABEL)
        .where(f"{EXTRA_DATE} is not null and hr is not null and {LABEL} is not null")
        .distinct()
        .groupBy(F.col(EXTRA_DATE).alias("day"), F.col("hr").alias("hour"))
        .agg(F.count("*").alias("records"), F.avg(LABEL).alias("actual"))
    )


def forecast_outcome_job(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for the second year's requests beside the counts later observed in those hours.

    The model learns from the first year alone, so every prediction is a true
    forecast. Requests that no record matches stay, with 0 records.
    """
    typed = hours(spark, root)
    first_year = typed.where(F.col("yr") == 0).dropna(subset=LEAKY)
    model, _ = fit_least_squares(first_year, [CATEGORICAL], REQUEST_NUMERICS, LABEL)
    asked = read_table(spark, root, TABLE).where((F.col("yr") == 1) & model.valid())
    served = asked.select(
        "request_id",
        F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
        model.prediction().alias("predicted"),
    ).distinct()
    same_hour = (F.col("hour_start").cast("date").cast("string") == F.col("day")) & (
        F.hour("hour_start").cast("double") == F.col("hour")
    )
    return served.join(observed_counts(typed), same_hour, "left").select(
        "request_id", "hour_start", "predicted", F.coalesce("records", F.lit(0)).cast("long").alias("records"), "actual"
    )


def _invalid(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~is_finite(F.col(c))
    return cond


def request_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Redeliveries, late requests, invalid features, null and unseen colors.

    Requests are counted per color before colors are looked up among the known
    ones, so neither many colors nor a very common one is a burden.
    """
    train = model_rows(hours(spark, root)).where(F.col("split") == "train")
    known = train.select(F.col(CATEGORICAL).alias("known")).where("known is not null").distinct()
    late = F.coalesce(F.col("received_at") > F.col("hour_start"), F.lit(False))
    flags = read_table(spark, root, TABLE).select(
        "request_id", CATEGORICAL, late.alias("late"), _invalid(REQUEST_NUMERICS).alias("invalid")
    )
    one_each = flags.groupBy("request_id", CATEGORICAL, "late", "invalid").agg(F.count("*").alias("copies"))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    per_color = one_each.groupBy(CATEGORICAL).agg(
        F.count("*").alias("requests"),
        F.sum("copies").alias("rows"),
        count(F.col("late").cast("long")).alias("late"),
        count(F.col("invalid").cast("long")).alias("invalid"),
    )
    no_color = F.col(CATEGORICAL).isNull()
    return per_color.join(known, F.col(CATEGORICAL) == F.col("known"), "left").agg(
        count("requests").alias("requests"),
        count(F.col("rows") - F.col("requests")).alias("redeliveries"),
        count("late").alias("late"),
        count("invalid").alias("invalid"),
        count(F.when(no_color, F.col("requests"))).alias("null_color"),
        count(F.when(~no_color & F.col("known").isNull(), F.col("requests"))).alias("unseen_color"),
    )
