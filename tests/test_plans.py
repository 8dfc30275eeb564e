"""Physical plans: pruned scans, pushed filters, no Python where none is needed."""

import re

from pyspark.sql import functions as F

from tabreg.plans import descent_path, hourly, pairs, requests
from tabreg.record import RAW_HEADER


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_metrics_read_only_their_columns(spark, sf001):
    plan = _plan(pairs.metrics_by_run(spark, sf001))
    assert "ReadSchema: struct<run_id:string,actual:double,predicted:double>" in plan
    assert "pair_id" not in plan.split("ReadSchema")[1].split(">")[0]
    assert "Python" not in plan and "RoundRobinPartitioning" not in plan


def test_model_rows_push_null_filters_into_the_staged_scan(spark, sf0001):
    rows = hourly.model_rows(hourly.staged_hours(spark, sf0001)).where(F.col("split") == "train")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(rows.select("color", "cnt", "temp"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(split,train)" in pushed and "IsNotNull(cnt)" in pushed and "IsNotNull(temp)" in pushed


def test_usable_rows_are_found_by_parsing_each_field_once(spark, sf0001):
    for report in (hourly.unseen_color_report, requests.request_quality_report):
        parsed = re.findall(r"try_cast\((\w+)#\d+ as double\)", _plan(report(spark, sf0001)))
        assert sorted(parsed) == sorted(set(RAW_HEADER) - {"color", "dteday"})


def test_usable_rows_need_a_finite_number_in_every_field(spark):
    temps = ["0.5", " 7\n", "0", "0.5", "", " ", None, "NaN", "Infinity", "-1e400", "1d", "abc"]
    raw = spark.createDataFrame([(t,) for t in temps], "temp string")
    raw = raw.select(*[F.col(c) if c == "temp" else F.lit("1").alias(c) for c in RAW_HEADER])
    usable = hourly.model_rows(hourly.typed_hours(raw))
    assert sorted(r["temp"] for r in usable.collect()) == [0, 0.5, 0.5, 7]


def test_per_instant_dedup_is_a_hash_aggregate(spark, sf0001):
    plan = _plan(hourly.hourly_model_job(spark, sf0001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert "hashpartitioning(instant" in plan


def test_copies_are_removed_without_sorting(spark, sf0001):
    vectors = [hourly.one_hot, hourly.assemble_features, hourly.standardize, descent_path.dense_encode]
    for report in [*vectors, descent_path.indicator_report, requests.score_requests_batch]:
        assert "SortAggregate" not in _plan(report(spark, sf0001))


def test_reports_of_a_fit_write_no_typed_copy(spark, sf0001, monkeypatch):
    monkeypatch.setattr(hourly, "staged_hours", None)
    monkeypatch.setattr(descent_path, "staged_hours", None)
    for report in (hourly.string_index, hourly.feature_summary, hourly.feature_width,
                   hourly.hourly_model_coefficients, descent_path.log_descent_coefficients):
        assert report(spark, sf0001).count() > 0
