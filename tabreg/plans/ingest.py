"""Loading raw hourly rows and raw text lines into the typed record.

Both jobs read their input once. Each row is typed and classified in one
projection and written once to a staging table that keeps the raw text only for
rows that need quarantine; the quarantine table is then cut from the staging
table with a pruned, filtered read. Row counts per class come from the staged
table, not from another pass over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.parsing import is_bad, is_missing, is_padded
from tabreg.operators.schema import resolve_names, roles_table, select_by_role, type_record
from tabreg.plans.hourly import TABLE, hours
from tabreg.record import (
    CATEGORICAL,
    EXTRA_DATE,
    KEY,
    LABEL,
    NUMERIC_FIELDS,
    RAW_HEADER,
    RECORD_NAMES,
    record_schema,
)
from tabreg.sources.csv import csv_scan_layouts
from tabreg.sources.lines import classify_lines, typed_fields
from tabreg.sources.runs import new_run_dir, report_counts
from tabreg.sources.tables import read_table, spread

LINES = "rental_lines"
TYPED_COLUMNS = [
    KEY, CATEGORICAL, EXTRA_DATE, *[c for c in NUMERIC_FIELDS if c != KEY],
]


@dataclass
class IngestResult:
    typed: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    path: str


def ingest_hours(spark: SparkSession, raw: DataFrame, out: str) -> IngestResult:
    """Type raw rows into ``out/typed`` and copy rows with bad fields to ``out/quarantine``."""
    with_raw = raw.withColumn("raw", F.struct(*[F.col(f"`{c}`") for c in raw.columns]))
    typed = type_record(with_raw, record_schema())
    staged = typed.withColumn("raw", F.when(F.col("bad_fields") > 0, F.col("raw")))
    written = Observation()  # counts rows while they are written
    staged.observe(
        written, F.count_if(F.col("bad_fields") == 0).alias("good"), F.count_if(F.col("bad_fields") > 0).alias("bad")
    ).write.mode("errorifexists").parquet(f"{out}/typed")
    back = spark.read.parquet(f"{out}/typed")
    back.where(F.col("bad_fields") > 0).select("raw.*", "bad_fields").write.mode(
        "errorifexists"
    ).parquet(f"{out}/quarantine")
    kinds = [(quarantined, n) for quarantined, n in ((False, written.get["good"]), (True, written.get["bad"])) if n]
    counts = report_counts(spark, spark.createDataFrame(kinds, "quarantined boolean, count bigint"), out)
    return IngestResult(back.drop("raw"), spark.read.parquet(f"{out}/quarantine"), counts, out)


def ingest_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly rows (all rows, copies kept) with their count of bad fields."""
    res = ingest_hours(spark, spread(read_table(spark, root, TABLE)), new_run_dir(spark, "ingest-hours"))
    cols = [c for c in res.typed.columns if c in set(TYPED_COLUMNS)]
    return res.typed.select(*cols, "bad_fields")


def ingest_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Typed hourly rows of the CSV files under ``path``, each with or without the date column.

    ``line_breaks`` tells that quoted fields may hold some (see ``csv_scan_layouts``). The typed table, quarantined rows and counts are written as for other raw rows.
    """
    raw = csv_scan_layouts(spark, path, RECORD_NAMES, line_breaks)
    if EXTRA_DATE not in raw.columns:
        raw = raw.withColumn(EXTRA_DATE, F.lit(None).cast("string"))
    return ingest_hours(spark, raw, new_run_dir(spark, "ingest-csv")).typed.select(*TYPED_COLUMNS, "bad_fields")


LINE_NUMERIC = {c for c in RAW_HEADER if c not in (CATEGORICAL, EXTRA_DATE)}
LINE_RENAME = {"workingday": "workingDay"}


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with ``kind`` and, for parsed lines, the typed record columns."""
    cls = classify_lines(lines, RAW_HEADER, line_col)
    return cls.select(
        "kind",
        F.when(F.col("kind") != "parsed", F.col(line_col)).alias("line"),
        *typed_fields(RAW_HEADER, LINE_NUMERIC, LINE_RENAME),
    )


def parsed_columns() -> list[str]:
    return [LINE_RENAME.get(c, c) for c in RAW_HEADER]


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str) -> IngestResult:
    """Parse lines into ``out/staged`` (by kind) and quarantine malformed lines."""
    parse_lines(lines).write.mode("errorifexists").partitionBy("kind").parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    staged.where(F.col("kind") == "malformed").select("line").write.mode("errorifexists").parquet(
        f"{out}/quarantine"
    )
    typed = staged.where(F.col("kind") == "parsed").select(*parsed_columns())
    counts = report_counts(spark, staged.groupBy("kind").count(), out)
    return IngestResult(typed, spark.read.parquet(f"{out}/quarantine"), counts, out)


def ingest_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the parsed lines; skipped and malformed lines give no row."""
    res = ingest_lines(spark, spread(read_table(spark, root, LINES)), new_run_dir(spark, "ingest-lines"))
    return res.typed


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the parsed lines, without writing anything."""
    return parse_lines(spread(read_table(spark, root, LINES))).where(F.col("kind") == "parsed").select(
        *parsed_columns()
    )


def select_by_role_report(spark: SparkSession, root: str) -> DataFrame:
    """Modelling role of every column of the typed record, from the schema alone."""
    typed = hours(spark, root).drop("bad_fields", "split")
    return roles_table(spark, typed.schema, RECORD_NAMES)


def project_model_columns(spark: SparkSession, root: str) -> DataFrame:
    """Categorical, numeric and label columns in that order; row number and extras dropped."""
    from tabreg.operators.schema import project_model_columns as project

    typed = hours(spark, root).drop("bad_fields", "split")
    roles = select_by_role(typed.schema, RECORD_NAMES, exclude=[KEY])
    return project(typed, roles)


def field_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """How each numeric raw field parses: missing, bad, padded and good counts, one pass."""
    raw = read_table(spark, root, TABLE)
    fields = [c for c in RAW_HEADER if c not in (CATEGORICAL, EXTRA_DATE)]
    names = resolve_names(raw.columns, fields)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{names[f]}`")
        aggs += [
            F.sum(is_missing(c).cast("long")).alias(f"missing{i}"),
            F.sum(is_bad(c).cast("long")).alias(f"bad{i}"),
            F.sum(is_padded(c).cast("long")).alias(f"padded{i}"),
        ]
    r = raw.agg(*aggs).first()
    rows = []
    for i, f in enumerate(fields):
        total, missing, bad = r["rows"], r[f"missing{i}"] or 0, r[f"bad{i}"] or 0
        rows.append((f, total, missing, bad, r[f"padded{i}"] or 0, total - missing - bad))
    return spark.createDataFrame(
        rows, "column string, rows bigint, missing bigint, bad bigint, padded bigint, good bigint"
    )


def label_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose label is not casual + registered, or not positive."""
    t = hours(spark, root)
    cnt, casual, reg = F.col(LABEL), F.col("casual"), F.col("registered")
    checked = cnt.isNotNull() & casual.isNotNull() & reg.isNotNull()

    def count(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    return t.agg(
        count(checked).alias("checked"),
        count(checked & (cnt != casual + reg)).alias("mismatched"),
        count(cnt.isNotNull() & (cnt <= 0)).alias("non_positive"),
        count(checked & ((casual < 0) | (reg < 0))).alias("negative_parts"),
    )


def preview_hours(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw rows by row number read as an integer (a top-n, not a sort)."""
    raw = read_table(spark, root, TABLE)
    key = resolve_names(raw.columns, [KEY])[KEY]
    return raw.orderBy(F.trim(F.col(f"`{key}`")).try_cast("long").asc_nulls_last()).limit(n)


def color_cardinality_approx(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """HyperLogLog++ estimate of distinct colors (about 1% error) against the category limit."""
    raw = read_table(spark, root, TABLE)
    est = raw.agg(F.approx_count_distinct(CATEGORICAL, rsd=0.01).cast("double").alias("approx_distinct"))
    return est.select("approx_distinct", (F.col("approx_distinct") > limit).alias("over_limit"))


def random_split_sizes(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Sizes of a seeded, keyless 90/10 split of every row, drawn in one pass."""
    raw = read_table(spark, root, TABLE)
    drawn = raw.select((F.rand(seed) < 0.1).cast("long").alias("test"))
    sizes = drawn.agg(F.count("test").alias("total"), F.coalesce(F.sum("test"), F.lit(0)).alias("test_rows"))
    return sizes.withColumn("test_fraction", F.try_divide("test_rows", "total"))


def score_lines_with_hourly_model(spark: SparkSession, root: str) -> DataFrame:
    """Score the records parsed from raw text lines with the hourly model of the rental table."""
    from tabreg.plans.hourly import fit_hourly

    model = fit_hourly(spark, root, stage=False).model
    records = parsed_lines(spark, root)
    ok = model.valid()
    return records.select(
        F.col(KEY).cast("long").alias(KEY),
        F.when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
        model.prediction().alias("prediction"),
    )


# Result SQL (DuckDB dialect; tables as views under their own names).
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_LITERAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_RAW_NUMERIC = [c for c in RAW_HEADER if c not in (CATEGORICAL, EXTRA_DATE)]


def _num(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, {_LITERAL}) THEN CAST({t} AS DOUBLE) END"


def _bad(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"CAST({c} IS NOT NULL AND {t} <> '' AND NOT regexp_full_match({t}, {_LITERAL}) AS INTEGER)"


INGEST_HOURS_JOB_SQL = (
    "SELECT " + ", ".join(
        (f"{_num(c)} AS {LINE_RENAME.get(c, c)}" if c in _RAW_NUMERIC else c) for c in RAW_HEADER
    )
    + ", CAST(" + " + ".join(_bad(c) for c in _RAW_NUMERIC) + " AS INTEGER) AS bad_fields FROM rental_hours"
)

FIELD_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) AS rows,
       count(*) FILTER (WHERE {c} IS NULL OR trim({c}, {_WS}) = '') AS missing,
       count(*) FILTER (WHERE {_bad(c)} = 1) AS bad,
       count(*) FILTER (WHERE ({_num(c)}) IS NOT NULL AND trim({c}, {_WS}) <> {c}) AS padded,
       count(*) FILTER (WHERE ({_num(c)}) IS NOT NULL) AS good
FROM rental_hours"""
    for c in _RAW_NUMERIC
)

LABEL_CONSISTENCY_CHECK_SQL = f"""
WITH t AS (SELECT {_num('cnt')} AS cnt, {_num('casual')} AS casual, {_num('registered')} AS registered
           FROM rental_hours)
SELECT count(*) FILTER (WHERE cnt IS NOT NULL AND casual IS NOT NULL AND registered IS NOT NULL) AS checked,
       count(*) FILTER (WHERE cnt IS NOT NULL AND casual IS NOT NULL AND registered IS NOT NULL
                        AND cnt <> casual + registered) AS mismatched,
       count(*) FILTER (WHERE cnt <= 0) AS non_positive,
       count(*) FILTER (WHERE cnt IS NOT NULL AND casual IS NOT NULL AND registered IS NOT NULL
                        AND (casual < 0 OR registered < 0)) AS negative_parts
FROM t
"""

PROJECT_MODEL_COLUMNS_SQL = (
    "SELECT color, "
    + ", ".join(f"{_num(c)} AS {LINE_RENAME.get(c, c)}" for c in _RAW_NUMERIC if c != KEY)
    + " FROM rental_hours"
)
