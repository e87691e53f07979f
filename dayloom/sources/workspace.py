"""Scratch and staging locations for jobs that write.

Jobs write staged copies, checkpoints and outputs under the shared folder that the
session names in ``spark.checkpoint.dir``, so that every executor sees them and a
lost executor never loses a staged copy. Each call hands out a new sub-folder, so
concurrent or repeated runs never share files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    in local mode, where driver and executors share one machine, a private temporary
    folder is created when the setting is absent. The result names its file system, so
    Spark and other readers resolve it alike.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="dayloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(path).toString().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder URI under the work root, named after ``label``."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs with pandas UDFs or ``mapInPandas`` run library code on executors. The
    package is zipped once per session into the work folder and added with
    ``addPyFile``, which is how a library reaches every executor of a cluster.
    """
    import os
    import zipfile

    import dayloom

    if spark.conf.get("spark.dayloom.shipped", "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(dayloom.__file__))
    local_zip = os.path.join(tempfile.mkdtemp(prefix="dayloom-pkg-"), "dayloom.zip")
    with zipfile.ZipFile(local_zip, "w") as zf:
        for base, _, names in os.walk(pkg_dir):
            for n in names:
                if n.endswith(".py"):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(local_zip)
    spark.conf.set("spark.dayloom.shipped", "true")
