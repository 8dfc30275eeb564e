"""Text outputs of scored and encoded rows, and the checks every sink shares.

Every sink fails when its path already exists. Numbers are written with
Spark's double-to-text cast, which reads back as the same double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one file of labeled points: a compressed file is read by one task.
POINTS_PER_FILE = 1_000_000


def labeled_point_text(label: Column, features: Column) -> Column:
    """``(label,[f0,f1,...])``."""
    slots = F.array_join(F.transform(features, lambda x: x.cast("string")), ",")
    return F.concat(F.lit("("), label.cast("string"), F.lit(",["), slots, F.lit("])"))


def pair_text(*values: Column) -> Column:
    """``(v0,v1,...)``."""
    parts = []
    for i, v in enumerate(values):
        if i:
            parts.append(F.lit(","))
        parts.append(F.coalesce(v.cast("string"), F.lit("null")))
    return F.concat(F.lit("("), *parts, F.lit(")"))


def write_labeled_points(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """One text line per row, in gzip files; fails if ``path`` exists.

    A line spells out every slot, most of which repeat from row to row: plain text would
    take many times the disk of the table that the rows come from. Spark and Hadoop
    unpack the files when they read them.
    """
    lines = df.select(labeled_point_text(F.col(label), F.col(features)).alias("value"))
    lines.write.mode("errorifexists").options(compression="gzip", maxRecordsPerFile=POINTS_PER_FILE).text(path)


def write_predictions(df: DataFrame, path: str, cols: list[str]) -> None:
    """One ``(c0,c1,...)`` line per row; fails if ``path`` exists."""
    df.select(pair_text(*[F.col(c) for c in cols]).alias("value")).write.mode(
        "errorifexists"
    ).text(path)
