import hashlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.hashing import split_bucket, split_side
from tabreg.functions.parsing import is_bad, is_missing, is_padded, parse_number
from tabreg.operators.schema import type_record

# Raw numeric fields as they occur in dirty hourly files.
CASES = [
    (" 0.5 ", 0.5, "padded"), ("5.00e-01", 0.5, "good"), ("3e0", 3.0, "good"), ("1.", 1.0, "good"),
    (".5", 0.5, "good"), ("+2", 2.0, "good"), ("-3", -3.0, "good"), ("\t7\n", 7.0, "padded"),
    ("abc", None, "bad"), ("n/a", None, "bad"), ("NaN", None, "bad"), ("Infinity", None, "bad"),
    ("?", None, "bad"), ("1,5", None, "bad"), ("null", None, "bad"), ("-", None, "bad"),
    ("#REF!", None, "bad"), ("1 5", None, "bad"), ("1e400", None, "bad"), ("-1e400", None, "bad"), ("1d", None, "bad"), ("0x10", None, "bad"), ("1e", None, "bad"),
    ("", None, "missing"), ("   ", None, "missing"), (None, None, "missing"),
]


def test_number_rule(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "x string")
    x = F.col("x")
    record = T.StructType([T.StructField("b", T.DoubleType())])
    rows = type_record(df.withColumn("B", x), record).select(
        parse_number(x).alias("a"), "b", is_bad(x).alias("bad"),
        is_missing(x).alias("missing"), is_padded(x).alias("padded"), F.col("bad_fields").alias("n"),
    ).collect()
    for (text, value, kind), r in zip(CASES, rows):
        assert r["a"] == value and r["b"] == value, text
        assert r["bad"] == (kind == "bad"), text
        assert r["n"] == (1 if kind == "bad" else 0), text
        assert r["missing"] == (kind == "missing"), text
        assert r["padded"] == (kind == "padded"), text


def test_split_bucket_matches_md5(spark):
    keys = ["1", "12032", "549755817597", "0", "999999"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", split_bucket(F.col("k")).alias("b"), split_side(split_bucket(F.col("k"))).alias("s")).collect()
    for r in rows:
        expected = int(hashlib.md5(f"42:{r['k']}".encode()).hexdigest()[:8], 16) % 10000
        assert r["b"] == expected
        assert r["s"] == ("test" if expected >= 9000 else "train")


def test_character_check_equals_literal_pattern(spark):
    """The translate-and-cast rule accepts exactly the decimal or exponent literals."""
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tabreg.functions.parsing import NUMBER_LITERAL

    alphabet = st.sampled_from(list("0123456789.eE+-dDfFxXnaIiy ,"))
    texts = []

    @settings(max_examples=400, derandomize=True)
    @given(st.text(alphabet=alphabet, min_size=1, max_size=8))
    def collect(t):
        texts.append(t)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = {r["x"]: r["v"] is not None for r in df.select("x", parse_number(F.col("x")).alias("v")).collect()}
    pattern = re.compile(NUMBER_LITERAL)
    for t in texts:
        assert got[t] == bool(pattern.match(t.strip(" \t\n\r\f\v"))), t
