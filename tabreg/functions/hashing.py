"""Repeatable 90/10 splits from a hash of a row key.

The bucket of a key is the first 8 hex digits of ``md5('<seed>:' || key)``,
read as an unsigned integer, modulo 10000. Rows whose bucket is at least
``9000`` are test rows. The assignment depends only on the key text, so copies
of a row share their side and the split is the same for any partitioning or
row order -- unlike ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
BUCKETS = 10000
TEST_FROM = 9000


def split_bucket(key_text: Column, seed: int = SEED, buckets: int = BUCKETS) -> Column:
    """Hash bucket in ``[0, buckets)`` of the key's text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_text.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (head % F.lit(buckets)).cast("int")


def split_side(bucket: Column, test_from: int = TEST_FROM) -> Column:
    """``'test'`` for buckets at or above ``test_from``, else ``'train'``."""
    return F.when(bucket >= test_from, F.lit("test")).otherwise(F.lit("train"))


def keyed_side(key_text: Column, seed: int = SEED, test_from: int = TEST_FROM) -> Column:
    """``'train'`` or ``'test'`` for a key, in one expression."""
    return split_side(split_bucket(key_text, seed), test_from)
