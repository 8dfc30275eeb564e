"""Strict parsing of numbers held as text.

A field is trimmed of white space and accepted only when it is a plain decimal
or exponent literal: an optional sign, digits with an optional point, and an
optional ``e``/``E`` exponent. Anything else -- ``NaN``, ``Infinity``, ``1,5``,
``abc`` -- is *bad* and becomes null. Empty or blank text is *missing*.
Everything here is a JVM column expression, so it stays inside whole-stage code
generation.

The test is "only the characters ``0-9 . e E + -`` and white space, and Spark's cast
succeeds": the cast follows Java's double grammar and ignores white space around the
number, which restricted to those characters is exactly the literal above (``NaN``,
``Infinity``, hex and type suffixes all need other letters), and a character
translation is much cheaper per row than a regular expression. ``NUMBER_LITERAL``
states the same rule as a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent literal after trimming.
NUMBER_LITERAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# White space trimmed from both ends of a field: space, tab, newline, return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
# The same characters as a Spark SQL string literal body.
_WHITE_SPACE_SQL = " \\t\\n\\r\\u000C\\u000B"


def trimmed(c: Column) -> Column:
    """``c`` without leading or trailing white space (tabs and newlines too)."""
    return F.trim(c, F.lit(WHITE_SPACE))


# Characters a decimal or exponent literal may contain.
LITERAL_CHARS = "0123456789.eE+-"


def parse_number(c: Column) -> Column:
    """The value of a decimal or exponent literal, else null; null too if no double can hold it (``1e400``)."""
    value = F.when(F.translate(c, LITERAL_CHARS + WHITE_SPACE, "") == "", c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_missing(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | (trimmed(c) == "")


def is_bad(c: Column) -> Column:
    """True for text that is present but is not a number literal."""
    return F.coalesce(~is_missing(c) & parse_number(c).isNull(), F.lit(False))


def is_padded(c: Column) -> Column:
    """True for a parseable literal that carries leading or trailing white space."""
    return F.coalesce(parse_number(c).isNotNull() & (trimmed(c) != c), F.lit(False))


def is_finite(c: Column) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


# SQL-text forms for tables with many fields. A whole expression is sent to Spark in one
# call, which keeps building wide projections cheap. ``text_value_sql`` does all the
# parsing; the others take its column, so that no field is parsed twice.
def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_value_sql(name: str) -> str:
    """The number that the text column ``name`` holds: infinite if it is too large for a double, NaN if it is none.

    It is never null, so a filter on the parsed rows, which Spark moves down to the text, takes
    ``finite_sql`` IS NOT NULL for its comparison alone and parses the text once, not twice.
    """
    text = _ident(name)
    number = f"CASE WHEN translate({text}, '{LITERAL_CHARS}{_WHITE_SPACE_SQL}', '') = '' THEN try_cast({text} AS DOUBLE) END"
    return f"coalesce({number}, double('NaN'))"


def finite_sql(value: str) -> str:
    """The parsed column ``value`` if it is a finite number, else null."""
    v = _ident(value)
    return f"CASE WHEN abs({v}) < double('Infinity') THEN {v} END"


def bad_count_sql(fields: dict[str, str]) -> str:
    """Number of fields that hold text but no number, as an int; ``fields`` maps text columns to parsed ones."""
    bad = lambda c, v: f"abs({_ident(v)}) >= double('Infinity') AND trim(BOTH '{_WHITE_SPACE_SQL}' FROM {_ident(c)}) <> ''"
    return " + ".join(f"if({bad(c, v)}, 1, 0)" for c, v in fields.items()) or "0"
