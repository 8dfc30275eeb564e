from pyspark.sql import functions as F

from tabreg.plans.ingest import parse_lines

HEADER = "instant,color,dteday,season,yr,mnth,hr,holiday,weekday,workingday,weathersit,temp,atemp,hum,windspeed,casual,registered,cnt"
GOOD = "7,teal,2025-01-01,1,0,1,5,0,3,1,1,0.30,0.31, 0.60 ,1e-1,4,36,40"
# Made-up raw lines covering every kind of line a CSV export can contain.
LINES = [
    "﻿" + HEADER, HEADER, "", "   ", "garbage text", HEADER.replace(",", ";"),
    GOOD, GOOD, '8,"teal, dark",2025-01-01,1,0,1,5,0,3,1,1,0.30,0.31,0.60,0.10,4,36,40',
    "9,teal,2025-01-01,1,0,1,5", GOOD + ",surplus", "10,,,1,0,1,5,0,3,1,1,abc,0.31,0.60,0.10,4,36,40",
    "11,teal,2025-01-01,1,0,1,5,0,3,1,1,1,5,0.31,0.60,0.10,4,36,40",
]


def test_line_kinds_and_fields(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    rows = parse_lines(df).collect()
    kinds = [r["kind"] for r in rows]
    assert kinds == ["skipped", "skipped", "skipped", "skipped", "malformed", "malformed", "parsed",
                     "parsed", "parsed", "malformed", "malformed", "parsed", "malformed"]
    good = rows[6]
    assert good["instant"] == 7.0 and good["hum"] == 0.6 and good["windspeed"] == 0.1 and good["workingDay"] == 1.0
    assert rows[8]["color"] == "teal, dark"
    assert rows[11]["color"] is None and rows[11]["dteday"] is None and rows[11]["temp"] is None
    assert rows[4]["line"] == "garbage text" and good["line"] is None
    assert parse_lines(df).where(F.col("kind") == "parsed").count() == 4
