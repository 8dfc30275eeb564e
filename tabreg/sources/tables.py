"""Reading the tables a job works on, as batches or as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``root`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(root, name))


# Inputs of fewer splits than this are small enough to redistribute.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Use every core on an input of very few splits.

    A table stored as a few row groups scans in a few tasks, and
    expensive per-row work downstream (parsing text) would run on those few
    cores only. Such an input is hash-partitioned on a row id: the id depends
    only on the scan split and the row's position in it, so a retried task
    sends every row to the same place, and unlike a round-robin repartition no
    sort is needed to make it so. An input of ``FEW_SPLITS`` or more is left alone
    and costs no shuffle, however many cores the cluster has.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(slots, FEW_SPLITS):
        return df.repartition(slots, F.monotonically_increasing_id())
    return df


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The parquet table ``name`` under ``root`` as a file stream with a declared schema.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream watches folders; a folder of part files is
    streamed directly, so new files dropped into it arrive as new micro-batches.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
