"""Written text files: what they hold and how much room they take."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabreg.plans.descent_path import run_descent_job
from tabreg.sources.sinks import labeled_point_text, write_labeled_points


def room(path: str) -> int:
    return sum(f.stat().st_size for f in Path(path.removeprefix("file:")).glob("part-*"))


def test_labeled_points_take_little_room_and_read_back(spark, tmp_path):
    slots = F.transform(F.sequence(F.lit(1), F.lit(50)), lambda i: F.when(i == F.col("id") % 50, 5.430807437965289).otherwise(-1 / (i + 2)))
    rows = spark.range(2000).select(F.ln(F.col("id") + 1).alias("label"), slots.alias("features"))
    write_labeled_points(rows, str(tmp_path / "points"))
    want = [r[0] for r in rows.select(labeled_point_text(F.col("label"), F.col("features"))).collect()]
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "points")).collect()) == sorted(want)
    assert room(str(tmp_path / "points")) < sum(map(len, want)) / 5


@pytest.mark.parametrize("target", ["log", "sqrt"])
def test_a_descent_job_keeps_its_points_small(spark, sf0001, target):
    out = run_descent_job(spark, sf0001, target)[1]
    text = spark.read.text(f"{out}/labeled_points").agg(F.sum(F.length("value"))).first()[0]
    assert 0 < room(f"{out}/labeled_points") < text / 5
