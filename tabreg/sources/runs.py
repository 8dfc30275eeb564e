"""Where jobs write their outputs and stream checkpoints.

Jobs write under the shared folder the session names as its checkpoint
directory (``spark.checkpoint.dir``), so outputs and checkpoints survive the
loss of any executor and are visible to every node. Each run takes a fresh
sub-folder; nothing is ever deleted. Only a local-mode session without a
checkpoint directory gets one made for it.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class MissingCheckpointDir(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up only for local sessions that lack one."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabreg-checkpoints-"))
        return sc.getCheckpointDir()
    raise MissingCheckpointDir(
        "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{work_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def report_counts(spark: SparkSession, counts: DataFrame, out: str) -> DataFrame:
    """Write a job's row counts to ``out/counts``, log them and return them as written."""
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    written = spark.read.parquet(f"{out}/counts")
    for row in written.limit(20).collect():
        log.info("%s: %s", out, row.asDict())
    return written


def exists(spark: SparkSession, path: str) -> bool:
    """True if there is anything at ``path``, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
