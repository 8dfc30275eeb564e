"""Raw comma-separated text lines parsed into typed records.

Each line is classified in one projection: *skipped* (blank, or the exact
header after removing one byte-order mark), *parsed* (exactly as many fields
as the header; a field in double quotes may hold commas), or *malformed*
(any other field count). Parsed lines give typed rows; malformed lines keep
their text for quarantine. No line is ever sent to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.parsing import parse_number, trimmed

# Commas outside double quotes: those followed by an even number of quotes.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_BOM = "\ufeff"


def _unquote(c: Column) -> Column:
    inner = F.regexp_extract(c, r'^"(.*)"$', 1)
    return F.when(c.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(c)


def classify_lines(lines: DataFrame, header: list[str], line_col: str = "line") -> DataFrame:
    """Add ``kind`` ('skipped', 'parsed', 'malformed') and ``fields`` (array of text)."""
    text = F.regexp_replace(F.col(line_col), f"^{_BOM}", "")
    header_text = ",".join(header)
    # Few lines hold a quote; all others split at every comma, without looking ahead.
    fields = F.when(text.contains('"'), F.split(text, _FIELD_SEPARATOR, -1)).otherwise(F.split(text, ",", -1))
    kind = (
        F.when((trimmed(text) == "") | (text == header_text), F.lit("skipped"))
        .when(F.size(fields) == len(header), F.lit("parsed"))
        .otherwise(F.lit("malformed"))
    )
    return lines.withColumn("kind", kind).withColumn(
        "fields", F.when(kind == "parsed", F.transform(fields, _unquote))
    )


def typed_fields(header: list[str], numeric: set[str], rename: dict[str, str]) -> list[Column]:
    """Typed columns from ``fields``: numbers by the strict rule, text with empty as null."""
    cols = []
    for i, name in enumerate(header):
        raw = F.col("fields")[i]
        out = rename.get(name, name)
        if name in numeric:
            cols.append(parse_number(raw).alias(out))
        else:
            cols.append(F.when(raw != "", raw).alias(out))
    return cols
