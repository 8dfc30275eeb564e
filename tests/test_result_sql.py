"""Each report against its result SQL, run by DuckDB over the same parquet tables."""

import os

import duckdb
import pytest

from tabreg.plans import descent_path, hourly, ingest, pairs, points
from tests.conftest import as_multiset

CASES = [
    (pairs.metrics_by_run, pairs.METRICS_BY_RUN_SQL),
    (pairs.mse_by_run, pairs.MSE_BY_RUN_SQL),
    (pairs.rmse_by_run, pairs.RMSE_BY_RUN_SQL),
    (pairs.rmsle_by_run, pairs.RMSLE_BY_RUN_SQL),
    (pairs.squared_log_error, pairs.SQUARED_LOG_ERROR_SQL),
    (pairs.filter_positive_predictions, pairs.FILTER_POSITIVE_PREDICTIONS_SQL),
    (pairs.replace_negative_predictions, pairs.REPLACE_NEGATIVE_PREDICTIONS_SQL),
    (pairs.invalid_pairs_report, pairs.INVALID_PAIRS_REPORT_SQL),
    (hourly.keyed_split, hourly.KEYED_SPLIT_SQL),
    (hourly.split_counts, hourly.SPLIT_COUNTS_SQL),
    (hourly.mean_baseline, hourly.MEAN_BASELINE_SQL),
    (hourly.unseen_color_report, hourly.UNSEEN_COLOR_REPORT_SQL),
    (hourly.string_index, hourly.STRING_INDEX_SQL),
    (hourly.feature_width, hourly.FEATURE_WIDTH_SQL),
    (hourly.label_transforms, hourly.LABEL_TRANSFORMS_SQL),
    (descent_path.category_dictionary, descent_path.CATEGORY_DICTIONARY_SQL),
    (descent_path.indicator_report, descent_path.INDICATOR_COLUMNS_SQL),
    (ingest.ingest_hours_job, ingest.INGEST_HOURS_JOB_SQL),
    (ingest.field_quality_report, ingest.FIELD_QUALITY_REPORT_SQL),
    (ingest.label_consistency_check, ingest.LABEL_CONSISTENCY_CHECK_SQL),
    (ingest.project_model_columns, ingest.PROJECT_MODEL_COLUMNS_SQL),
    (points.model_width_check, points.MODEL_WIDTH_CHECK_SQL),
    (points.score_with_exported_weights, points.SCORE_WITH_EXPORTED_WEIGHTS_SQL),
]


def duck(root: str, sql: str) -> list:
    con = duckdb.connect()
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    got = as_multiset([tuple(r) for r in query(spark, root).collect()], digits=8)
    want = as_multiset(duck(root, sql), digits=8)
    assert got == want
