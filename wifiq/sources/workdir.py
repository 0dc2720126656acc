"""Where jobs keep checkpoints and intermediate tables.

On a cluster this is the shared folder named by `spark.checkpoint.dir`, so
that a lost executor's work can be re-read by any other.  Only a local-mode
session without that setting gets a fresh private folder, which is then
recorded as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


class NoCheckpointFolder(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use in local mode."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    master = spark.conf.get("spark.master", "")
    if not root:
        if not master.startswith("local"):
            raise NoCheckpointFolder(f"set {CHECKPOINT_KEY} to a folder all executors share")
        root = tempfile.mkdtemp(prefix="wifiq-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    context = getattr(spark, "sparkContext", None)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "wifiq", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write the rows once as Parquet under the shared checkpoint folder and read them back.

    Used where a plan would otherwise recompute an expensive subtree in
    several branches (an aggregate joined back to its own input).  The
    written table survives lost executors, cuts the lineage, and gives
    adaptive execution real sizes for its join decisions.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this library wrote earlier in the same run.

    Goes through Hadoop's FileSystem, so it works on any storage the session
    can write to.  Callers pass only folders they created themselves.
    """
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the session reads."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path exists and is a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
