"""The hourly rental record: field names, types and roles.

The record is the 17-field schema of hourly bike-rental rows. Raw files carry it
as text, usually with an extra ``dteday`` date column, and spell
``workingDay`` in lower case; names bind case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 record fields in declared order, with their types.
RECORD_FIELDS = [
    ("instant", "double"),
    ("color", "string"),
    ("season", "double"),
    ("yr", "double"),
    ("mnth", "double"),
    ("hr", "double"),
    ("holiday", "double"),
    ("weekday", "double"),
    ("workingDay", "double"),
    ("weathersit", "double"),
    ("temp", "double"),
    ("atemp", "double"),
    ("hum", "double"),
    ("windspeed", "double"),
    ("casual", "double"),
    ("registered", "double"),
    ("cnt", "double"),
]

# The header of raw hourly files, in file order (with the extra date column).
RAW_HEADER = [
    "instant", "color", "dteday", "season", "yr", "mnth", "hr", "holiday", "weekday",
    "workingday", "weathersit", "temp", "atemp", "hum", "windspeed", "casual",
    "registered", "cnt",
]

RECORD_NAMES = [n for n, _ in RECORD_FIELDS]
NUMERIC_FIELDS = [n for n, t in RECORD_FIELDS if t == "double"]
CATEGORICAL = "color"
LABEL = "cnt"
KEY = "instant"
EXTRA_DATE = "dteday"

# Features of the hourly model: the category, then 15 numerics (label excluded).
MODEL_NUMERICS = [n for n in NUMERIC_FIELDS if n != LABEL]
# Columns that leak the label (they sum to it) and the row number.
LEAKY = ["instant", "casual", "registered"]
# Numerics of the older dictionary-encoded path: the model numerics without the row number.
DENSE_NUMERICS = [n for n in MODEL_NUMERICS if n != KEY]
# Numerics a scoring request carries: calendar and weather codes, no counts.
REQUEST_NUMERICS = [n for n in DENSE_NUMERICS if n not in ("casual", "registered")]


def record_schema() -> T.StructType:
    """The typed 17-field record as a ``StructType``."""
    types = {"double": T.DoubleType(), "string": T.StringType()}
    return T.StructType([T.StructField(n, types[t], True) for n, t in RECORD_FIELDS])


def raw_schema() -> T.StructType:
    """Raw hourly rows: every header column as text."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in RAW_HEADER])
