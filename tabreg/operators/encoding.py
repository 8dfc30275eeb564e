"""Category dictionaries and indicator columns.

``category_dictionary_table`` numbers every distinct value of each categorical
column from 0, null included as an ordinary value and sorted first, the rest in
code-point order (Spark compares strings by their UTF-8 bytes, which is
code-point order).
``indicator_columns`` adds one 1.0/0.0 column per chosen value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.operators.linear import DEFAULT_MAX_CATEGORIES, CategoryBlock, _code_point_key
from tabreg.operators.moments import CategoryLimitError
from tabreg.sources.runs import work_root


def distinct_values(df: DataFrame, cols: list[str], counted: bool = False) -> DataFrame:
    """Every distinct (column, value), null included; ``counted`` adds its number of rows ``n``."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols]
    long = df.select(F.explode(F.array(*pairs)).alias("cv")).select("cv.column", "cv.value")
    return long.groupBy("column", "value").agg(F.count("*").alias("n")) if counted else long.distinct()


def dictionary_values(
    df: DataFrame, cols: list[str], max_categories: int = DEFAULT_MAX_CATEGORIES
) -> dict[str, list]:
    """Distinct values of each column in dictionary order, for models, whose width is limited."""
    limit = max_categories * len(cols)
    rows = distinct_values(df, cols).limit(limit + 1).collect()
    if len(rows) > limit:
        raise CategoryLimitError(f"more than {max_categories} distinct values in {cols}")
    out: dict[str, list] = {c: [] for c in cols}
    for r in rows:
        out[r["column"]].append(r["value"])
    return {c: sorted(v, key=_code_point_key) for c, v in out.items()}


def dictionary_blocks(values: dict[str, list]) -> list[CategoryBlock]:
    return [CategoryBlock(c, list(v), [0] * len(v), unknown_slot=False) for c, v in values.items()]


def category_dictionary_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (column, value): its index and the total width of all columns.

    Works for any number of values: they are sorted over the whole cluster, and a
    value's index is its place in its part plus the sizes of the parts before.
    """
    work_root(df.sparkSession)
    values = distinct_values(df, cols).repartitionByRange("column", "value").sortWithinPartitions("column", "value")
    placed = values.select("*", F.monotonically_increasing_id().alias("place")).checkpoint()
    placed = placed.withColumn("part", F.spark_partition_id())
    parts = placed.groupBy("column", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "column", "part", "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy(F.lit(1))).alias("width"),
    )
    index = (F.col("start") + F.col("place") - F.col("first")).alias("index")
    return placed.join(starts, ["column", "part"]).select("column", "value", index, "width")


def indicator_names(column: str, values: list[str]) -> list[str]:
    """``<column>_<value>``; a name equal to an earlier one but for case gets ``_2``, ``_3``..."""
    seen: dict[str, int] = {}
    names = []
    for v in values:
        base = f"{column}_{v}"
        k = seen.get(base.lower(), 0) + 1
        seen[base.lower()] = k
        names.append(base if k == 1 else f"{base}_{k}")
    return names


def indicator_columns(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Add 1.0 where ``column`` equals each value exactly, else 0.0 (null gives 0.0)."""
    c = F.col(f"`{column}`")
    return df.withColumns({
        name: F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
        for name, v in zip(indicator_names(column, values), values)
    })
