"""Where jobs write, and how they tell a finished output from a partial one.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
Spark's file commit protocol writes ``_SUCCESS`` only after every task of a write
has committed, so an output is complete exactly when that marker exists.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints, taken from the session.

    Only a local session without the setting gets a fresh folder of its own,
    since there every executor shares the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="restock-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used."""
    return f"{work_root(spark)}/restock-{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed all of its tasks."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_parquet(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write a table, replacing whatever partial attempt lies at ``path``.

    ``sort_by`` gives a globally sorted output: range partitions in key order,
    sorted within each file.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.mode("overwrite").parquet(path)
