"""Streaming jobs: scoring requests, ingesting rows and lines, metrics and point scoring.

Every job takes ``out``, the folder for its results and checkpoints. Called again
with the same folder, it goes on where it stopped; without one, it starts afresh.
``max_files`` limits the files of one micro-batch, for sources that must be
worked off in small steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.operators.linear import LinearModel
from tabreg.operators.schema import type_record
from tabreg.plans import ingest, pairs, points, requests
from tabreg.record import raw_schema, record_schema
from tabreg.sources.runs import exists, new_run_dir
from tabreg.sources.tables import read_table, stream_table


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _batch_writer(out: str, prepare, split: dict):
    """A ``foreachBatch`` function writing each named part under ``<out>/<name>/batch=<id>``.

    ``prepare`` runs once per batch, whatever the number of parts: its rows are written
    to ``<out>/staged`` and every part is cut from there, reading only the columns it
    needs. Overwriting the batch's own folders makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch)
        staged = f"{out}/staged/batch={batch_id}"
        rows.write.mode("overwrite").parquet(staged)
        rows = batch.sparkSession.read.schema(rows.schema).parquet(staged)
        for name, select in split.items():
            select(rows).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All batch folders of a ``foreachBatch`` output as one table (without the batch column)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", path).parquet(f"{path}/batch=*").drop("batch")


# -- scoring requests ---------------------------------------------------------------
def stream_scores(model: LinearModel, source: DataFrame, out: str) -> None:
    """Score a request stream into ``out/results``; redeliveries are dropped.

    Every seen ``request_id`` stays in the query's state, spread by key: a
    redelivery may arrive at any time, and no first delivery is ever too late. For
    long-lived streams, let Spark keep that state on disk (its RocksDB state store).
    """
    unique = source.dropDuplicates(["request_id"])
    scored = requests.score_request_rows(model, unique)
    q = (
        scored.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out}/checkpoints/results")
        .trigger(availableNow=True).start(f"{out}/results")
    )
    run_to_end(q)


def stream_scoring_job(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Fit and save the request model, then score ``score_requests`` as a stream."""
    out = out or new_run_dir(spark, "stream-scoring")
    if not exists(spark, f"{out}/model"):
        requests.request_model(spark, root).save(spark, f"{out}/model")
    model = LinearModel.load(spark, f"{out}/model")
    schema = read_table(spark, root, requests.TABLE).schema
    stream_scores(model, stream_table(spark, root, requests.TABLE, schema, max_files), out)
    return spark.read.parquet(f"{out}/results").select(*requests.RESULT_COLUMNS)


# -- ingesting raw rows ----------------------------------------------------------------
def _typed_with_raw(batch: DataFrame) -> DataFrame:
    """Typed rows; those with bad fields keep their raw text."""
    with_raw = batch.withColumn("raw", F.struct(*[F.col(f"`{c}`") for c in batch.columns]))
    typed = type_record(with_raw, record_schema())
    return typed.withColumn("raw", F.when(F.col("bad_fields") > 0, F.col("raw")))


def stream_ingest_hours(source: DataFrame, out: str) -> None:
    """Type a stream of raw rows into ``out/typed``; rows with bad fields also to ``out/quarantine``."""
    writer = _batch_writer(out, _typed_with_raw, {
        "typed": lambda b: b.drop("raw"),
        "quarantine": lambda b: b.where(F.col("bad_fields") > 0).select("raw.*", "bad_fields"),
    })
    q = (
        source.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{out}/checkpoints/ingest")
        .trigger(availableNow=True).start()
    )
    run_to_end(q)


def stream_ingest_hours_job(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    from tabreg.plans.hourly import TABLE

    out = out or new_run_dir(spark, "stream-ingest-hours")
    stream_ingest_hours(stream_table(spark, root, TABLE, raw_schema(), max_files), out)
    typed = read_batches(spark, f"{out}/typed")
    cols = [c for c in typed.columns if c in set(ingest.TYPED_COLUMNS)]
    return typed.select(*cols, "bad_fields")


# -- ingesting raw lines ---------------------------------------------------------------
def stream_ingest_lines(source: DataFrame, out: str) -> None:
    """Parse a stream of lines into ``out/typed``; malformed lines to ``out/quarantine``."""
    writer = _batch_writer(out, ingest.parse_lines, {
        "typed": lambda b: b.where(F.col("kind") == "parsed").select(*ingest.parsed_columns()),
        "quarantine": lambda b: b.where(F.col("kind") == "malformed").select("line"),
    })
    q = (
        source.writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{out}/checkpoints/lines")
        .trigger(availableNow=True).start()
    )
    run_to_end(q)


def stream_ingest_lines_job(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    out = out or new_run_dir(spark, "stream-ingest-lines")
    schema = T.StructType([T.StructField("line", T.StringType(), True)])
    stream_ingest_lines(stream_table(spark, root, ingest.LINES, schema, max_files), out)
    return read_batches(spark, f"{out}/typed").select(*ingest.parsed_columns())


# -- running metrics per model run -----------------------------------------------------
def stream_metric_sums(source: DataFrame) -> DataFrame:
    """Running per-run sums from which every hold-out metric follows."""
    from tabreg.functions.parsing import is_finite
    from tabreg.functions.targets import replace_negative

    a, p = F.col("actual"), F.col("predicted")
    valid = is_finite(a) & is_finite(p)
    p_log = replace_negative(p, 1.0)
    log_ok = valid & (p_log > -1) & (a > -1)
    return source.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(valid.cast("long")).alias("n"),
        F.sum(F.when(valid, F.pow(a - p, 2))).alias("sse"),
        F.sum(log_ok.cast("long")).alias("n_log"),
        F.sum(F.when(log_ok, F.pow(F.log1p(p_log) - F.log1p(a), 2))).alias("ssle"),
        F.sum((valid & ~log_ok).cast("long")).alias("n_log_invalid"),
    )


def metrics_from_sums(sums: DataFrame) -> DataFrame:
    mse = F.when(F.col("n") > 0, F.col("sse") / F.col("n"))
    msle = F.when(F.col("n_log") > 0, F.col("ssle") / F.col("n_log"))
    return sums.select(
        "run_id", F.col("n").cast("long"), (F.col("rows") - F.col("n")).cast("long").alias("n_invalid"),
        mse.alias("mse"), F.sqrt(mse).alias("rmse"), msle.alias("msle"), F.sqrt(msle).alias("rmsle"),
        F.col("n_log_invalid").cast("long"),
    )


def stream_metrics(source: DataFrame, out: str) -> None:
    """Keep ``out/metrics`` equal to the metrics of everything the stream has delivered."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/metrics/batch={batch_id}")

    q = (
        stream_metric_sums(source).writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoints/metrics")
        .trigger(availableNow=True).start()
    )
    run_to_end(q)


def latest_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The sums of the last committed batch, as metrics."""
    sums = spark.read.option("basePath", f"{out}/metrics").parquet(f"{out}/metrics/batch=*")
    last = sums.agg(F.max("batch")).first()[0]
    return metrics_from_sums(sums.where(F.col("batch") == last).drop("batch"))


def stream_metrics_by_run(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    out = out or new_run_dir(spark, "stream-metrics")
    schema = read_table(spark, root, pairs.TABLE).schema
    stream_metrics(stream_table(spark, root, pairs.TABLE, schema, max_files), out)
    return latest_metrics(spark, out)


# -- scoring stored points with exported models ---------------------------------------
def stream_point_scores(source: DataFrame, models: DataFrame, out: str) -> None:
    q = (
        points.score_points(source, models).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out}/checkpoints/points")
        .trigger(availableNow=True).start(f"{out}/scores")
    )
    run_to_end(q)


def stream_score_points(
    spark: SparkSession, root: str, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    out = out or new_run_dir(spark, "stream-points")
    schema = read_table(spark, root, points.POINTS).schema
    models = points.exported_models(spark, root)
    stream_point_scores(stream_table(spark, root, points.POINTS, schema, max_files), models, out)
    return spark.read.parquet(f"{out}/scores").select("point_id", "model_id", "label", "prediction", "status")
