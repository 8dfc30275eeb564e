"""Target transforms and per-row log errors.

Spark SQL returns null where the math leaves the real domain (``ln(0)``,
``ln(-1)``), so every function here makes that explicit instead of letting an
aggregate skip the row silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabreg.functions.parsing import is_finite

TARGETS = ("identity", "log", "sqrt")


def forward(c: Column, target: str) -> Column:
    """Label on the fitting scale: ``ln`` needs a positive count, ``sqrt`` a non-negative one."""
    if target == "identity":
        return c
    if target == "log":
        return F.when(c > 0, F.ln(c))
    if target == "sqrt":
        return F.when(c >= 0, F.sqrt(c))
    raise ValueError(f"unknown target transform {target!r}; expected one of {TARGETS}")


def inverse(c: Column, target: str) -> Column:
    """Back to the count scale, with no bias correction."""
    if target == "identity":
        return c
    if target == "log":
        return F.exp(c)
    if target == "sqrt":
        return F.pow(c, 2)
    raise ValueError(f"unknown target transform {target!r}; expected one of {TARGETS}")


def replace_negative(predicted: Column, value: float = 1.0) -> Column:
    """``value`` where the prediction is below zero; zero, null and NaN are kept."""
    return F.when(predicted < 0, F.lit(float(value))).otherwise(predicted)


def squared_log_error(predicted: Column, actual: Column) -> Column:
    """``(ln(1 + p) - ln(1 + a))^2``; null when either side is missing, NaN or at most -1."""
    ok = is_finite(predicted) & is_finite(actual) & (predicted > -1) & (actual > -1)
    return F.when(ok, F.pow(F.log1p(predicted) - F.log1p(actual), 2))
