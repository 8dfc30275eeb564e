"""Removing passages that repeat across a corpus, by windows of three lines.

Three consecutive lines are hashed together, at every line. A window whose hash
was seen before, in an earlier document or further up in the same one, is a
repeat: its three lines go, and overlapping windows merge into longer cuts.
The first occurrence stays. Since any line removed also stands at the same
place of an earlier window, every distinct line of the corpus survives at least
once. The lines of a text with only one or two form a window of their own, which
repeats where an earlier text consists of the same lines.

"Earlier" means the order of doc_id, then position. Lines are compared without
white space at their ends; blank lines are skipped when windows are formed and
always stay. Null and empty texts never change. Rows without a doc_id come first in the
order and stay whole. Rows that repeat a doc_id are read as one document and
cut alike. An empty table gives an empty result. Other columns pass through,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.shared import kept
from tabreg.sources.tables import read_table

WINDOW = 3


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")


def line_windows(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """A row for each run of ``width`` non-blank lines: two 64-bit hashes, doc_id and the lines' places.

    Texts with fewer such lines have one run of all they have.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, at: F.struct(_trimmed(line).alias("line"), at.alias("at")))
    count = F.greatest(F.size("_solid") - (width - 1), F.least(F.size("_solid"), F.lit(1)), F.lit(0))
    runs = F.arrays_zip(*[F.slice("_solid", i + 1, count).alias(f"l{i}") for i in range(width)])
    parts = [F.col(f"run.l{i}.line") for i in range(width)]
    return (
        docs.select("doc_id", F.filter(lines, lambda x: x["line"] != "").alias("_solid"))
        .select("doc_id", F.explode(runs).alias("run"))
        .select(
            "doc_id",
            F.array_compact(F.array(*[F.col(f"run.l{i}.at") for i in range(width)])).alias("at"),
            F.xxhash64(*parts).alias("h1"),
            F.xxhash64(F.lit(1), *parts).alias("h2"),
        )
    )


def repeated_lines(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """doc_id and ``cut``: the places of the lines that later occurrences of a window cover."""
    windows = kept(line_windows(docs, width))
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))
        .filter("n > 1")
        .drop("n")
    )
    later = windows.join(repeated, ["h1", "h2"]).filter(
        "doc_id is not null and not (doc_id <=> first.doc_id and at = first.at)"
    )
    return later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("cut"))


def without_repeated_lines(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` with ``text`` rewritten and the number of ``lines_removed``."""
    cuts = repeated_lines(docs, width)
    # The row travels as one value, so its column names cannot clash with ours.
    rows = (
        docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
        .join(cuts.withColumnRenamed("doc_id", "cut_id"), F.col("id") == F.col("cut_id"), "left")
        .withColumn("lines", F.when(F.col("cut").isNotNull(), F.split("row.text", "\n")))
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("cut"))
    left = F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n")
    return rows.select(
        F.col("row")
        .withField("text", F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(left))
        .withField("lines_removed", F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).cast("long"))
        .alias("row")
    ).select("row.*")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text after removal of repeated passages, and the number of lines removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
