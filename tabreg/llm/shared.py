"""Steps on tables that several corpus operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.sources.runs import work_root

# One word: a run of characters other than space, tab, newline, vertical tab,
# form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the session's shared checkpoint folder.

    Cuts the lineage too, so a lost executor costs a re-read and not a recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows of an id or two that may be sent to every task, some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def broadcast_if_few(ids: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``ids``, marked for broadcast if there are at most ``limit``; otherwise Spark joins them by shuffle."""
    return F.broadcast(ids) if ids.count() <= limit else ids


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
