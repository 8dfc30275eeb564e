"""Streams stopped and restarted on a growing folder equal the batch result."""

import os
import tempfile

from pyspark.sql import functions as F

from tabreg.plans import ingest, pairs, requests
from tabreg.streaming import jobs
from tests.conftest import as_multiset


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate parquet files into ``folder``; return their paths."""
    staged = tempfile.mkdtemp(dir=folder)
    df.repartition(parts).write.parquet(os.path.join(staged, "t"))
    src = os.path.join(staged, "t")
    return sorted(os.path.join(src, f) for f in os.listdir(src) if f.endswith(".parquet"))


def _grow(files, target, upto):
    for f in files[:upto]:
        dest = os.path.join(target, os.path.basename(f))
        if not os.path.exists(dest):
            os.link(f, dest)


def test_ingest_stream_restart_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tabreg-stream-")
    raw = spark.read.parquet(os.path.join(sf0001, "rental_hours.parquet"))
    files = _split_into_files(spark, raw, work, 4)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out = os.path.join(work, "out")
    for upto in (2, 4):
        _grow(files, source, upto)
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.stream_ingest_hours(stream, out)
    got = jobs.read_batches(spark, f"{out}/typed").drop("raw")
    batch = ingest.ingest_hours_job(spark, sf0001)
    cols = batch.columns
    assert as_multiset(got.select(*cols).collect()) == as_multiset(batch.collect())
    bad = raw.count() - jobs.read_batches(spark, f"{out}/quarantine").count()
    assert bad == batch.where(F.col("bad_fields") == 0).count()


def test_scoring_stream_restart_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tabreg-stream-")
    req = spark.read.parquet(os.path.join(sf0001, "score_requests.parquet"))
    files = _split_into_files(spark, req, work, 3)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out = os.path.join(work, "out")
    model = requests.request_model(spark, sf0001)
    for upto in (1, 3):
        _grow(files, source, upto)
        stream = spark.readStream.schema(req.schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.stream_scores(model, stream, out)
    got = spark.read.parquet(f"{out}/results").select(*requests.RESULT_COLUMNS)
    assert got.count() == got.select("request_id").distinct().count()
    want = requests.score_requests_batch(spark, sf0001)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_metrics_stream_restart_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tabreg-stream-")
    src_df = spark.read.parquet(os.path.join(sf0001, "scored_pairs.parquet"))
    files = _split_into_files(spark, src_df, work, 3)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out = os.path.join(work, "out")
    for upto in (2, 3):
        _grow(files, source, upto)
        stream = spark.readStream.schema(src_df.schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.stream_metrics(stream, out)
    got = jobs.latest_metrics(spark, out)
    want = pairs.metrics_by_run(spark, sf0001)
    assert as_multiset(got.collect(), 8) == as_multiset(want.collect(), 8)


def test_lines_stream_restart_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="tabreg-stream-")
    lines = spark.read.parquet(os.path.join(sf0001, "rental_lines.parquet"))
    files = _split_into_files(spark, lines, work, 3)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out = os.path.join(work, "out")
    for upto in (1, 3):
        _grow(files, source, upto)
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.stream_ingest_lines(stream, out)
    got = jobs.read_batches(spark, f"{out}/typed")
    want = ingest.parsed_lines(spark, sf0001)
    assert as_multiset(got.select(*want.columns).collect()) == as_multiset(want.collect())


def test_point_scores_stream_equals_batch(spark, sf0001):
    from tabreg.plans import points

    work = tempfile.mkdtemp(prefix="tabreg-stream-")
    pts = spark.read.parquet(os.path.join(sf0001, "labeled_points.parquet"))
    files = _split_into_files(spark, pts, work, 2)
    source = os.path.join(work, "source")
    os.makedirs(source)
    out = os.path.join(work, "out")
    models = points.exported_models(spark, sf0001)
    for upto in (1, 2):
        _grow(files, source, upto)
        stream = spark.readStream.schema(pts.schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.stream_point_scores(stream, models, out)
    got = spark.read.parquet(f"{out}/scores").select("point_id", "model_id", "label", "prediction", "status")
    want = points.score_with_exported_weights(spark, sf0001)
    assert as_multiset(got.collect()) == as_multiset(want.collect())


def test_a_batch_is_staged_with_raw_text_of_bad_rows_only(spark, sf0001, tmp_path):
    jobs.stream_ingest_hours_job(spark, sf0001, str(tmp_path))
    staged = jobs.read_batches(spark, f"{tmp_path}/staged")
    assert staged.where("bad_fields > 0").count() > 0
    assert staged.where("(bad_fields > 0) != (raw is not null)").count() == 0
    kept = jobs.read_batches(spark, f"{tmp_path}/quarantine").drop("bad_fields")
    assert as_multiset(kept.collect()) == as_multiset(staged.where("bad_fields > 0").select("raw.*").collect())
