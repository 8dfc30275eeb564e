"""The hourly model as a ``pyspark.ml`` pipeline, standing in for a hosted linear learner.

Stages: ``StringIndexer`` (by descending frequency, null and unseen kept as
the last index), ``OneHotEncoder`` (no slot dropped), ``VectorAssembler``
(into ``raw_features``), ``StandardScaler`` (mean and sample deviation, into
``features``) and ``LinearRegression`` (normal equations). Every stage is
fitted on training rows only, and the fitted ``PipelineModel`` persists and
scores streams like any Spark ML model.

A hosted learner is sized by a declared feature width. Here the width is
read from the fitted assembler's metadata and, when a width is declared,
checked against it instead of trusted.

One-hot blocks that keep every slot are collinear, so the weights are not
unique; a tiny ridge term (1e-9) lets the normal solver factor the system and
lands close to (about 1e-6 relative) the minimum-norm predictions of
``tabreg.plans.hourly``. Each stage is its own pass over the rows (the
one-pass fit in ``tabreg.operators.linear`` needs one), so this path suits
interoperability with Spark ML tooling rather than the largest tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.plans.hourly import model_rows, staged_hours
from tabreg.record import CATEGORICAL, KEY, LABEL, MODEL_NUMERICS

RIDGE = 1e-9


class FeatureWidthMismatch(ValueError):
    """The declared feature width differs from the width the fitted stages produce."""


def hourly_pipeline(categorical: str = CATEGORICAL, numeric: list[str] = MODEL_NUMERICS) -> Pipeline:
    index = f"{categorical}_ind"
    return Pipeline(stages=[
        StringIndexer(inputCol=categorical, outputCol=index, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=[index], outputCols=[f"{index}_vec"], dropLast=False),
        VectorAssembler(inputCols=[f"{index}_vec", *numeric], outputCol="raw_features", handleInvalid="error"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                         regParam=RIDGE, elasticNetParam=0.0, standardization=False),
    ])


def feature_width(model: PipelineModel, scored: DataFrame) -> int:
    """Width of the assembled vector, from the fitted stages' column metadata."""
    meta = scored.schema["raw_features"].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    return int(model.stages[-1].numFeatures)


def fit_hourly_pipeline(train: DataFrame, declared_width: int | None = None) -> PipelineModel:
    model = hourly_pipeline().fit(train.withColumnRenamed(LABEL, "label"))
    if declared_width is not None and model.stages[-1].numFeatures != declared_width:
        raise FeatureWidthMismatch(
            f"declared width {declared_width}, fitted stages give {model.stages[-1].numFeatures}"
        )
    return model


def hosted_learner_regression(spark: SparkSession, root: str, declared_width: int | None = None) -> DataFrame:
    """Fit the Spark ML pipeline on training rows; score train and test rows.

    One row per distinct usable instant: split, label, prediction, and the
    feature width the learner was sized with.
    """
    rows = model_rows(staged_hours(spark, root))
    model = fit_hourly_pipeline(rows.where(F.col("split") == "train"), declared_width)
    width = model.stages[-1].numFeatures
    scored = model.transform(rows.withColumnRenamed(LABEL, "label"))
    return (
        scored.select(F.col(KEY).cast("long").alias(KEY), "split", "label", "prediction",
                      F.lit(width).alias("feature_width"))
        .dropDuplicates([KEY])
    )
