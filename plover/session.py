"""Where jobs keep their own files.

Jobs that must write something besides their result (quarantined lines,
intermediate text, streaming progress, iteration checkpoints) put it under
the session's checkpoint folder, which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder this application may write scratch data to.

    Uses the SparkContext checkpoint folder if one was set, else the
    ``spark.checkpoint.dir`` setting.  Raises if neither is set, because a
    machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the work folder for one run of job ``name``."""
    return f"{work_dir(spark)}/plover/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: set the SparkContext folder from
    ``spark.checkpoint.dir`` if only the setting is present."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_dir(spark))
    return sc.getCheckpointDir()


def finished_steps(spark: SparkSession, path: str, key: str) -> list[int]:
    """Numbers N of the folders ``<path>/<key>=N`` that were written whole.

    Spark puts a ``_SUCCESS`` marker into a folder once every file of it is in
    place; a folder without one was cut off and does not count.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith(f"{key}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.partition("=")[2]))
    return sorted(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where)
    return status.isDirectory()


def saved(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The result of ``make``, written to ``path`` unless an earlier run wrote it
    whole there.  This cuts the lineage, and a stopped job goes on from here."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
        made = make()
        made.write.mode("overwrite").parquet(path)
        return spark.read.schema(made.schema).parquet(path)
    return spark.read.parquet(path)
