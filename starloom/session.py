"""Session settings and the shared folder jobs write their work into.

Jobs never write to a machine-local temporary folder: on a cluster every
executor must see the same path, and work written to a local disk is lost
with its executor. The shared folder is the one the cluster names in
``spark.checkpoint.dir``; only when the session names none (a laptop or a
test) is a local one created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured shuffle sizes (broadcasting
# a side that turned out small) and splits skewed partitions of hot keys.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ensure_adaptive(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew-join splitting where unset or off."""
    for key, value in ADAPTIVE_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def ensure_importable(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where it was
    imported here, whatever their working folder is. On a cluster it has to be
    installed or sent with ``--py-files``."""
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    if folder not in environment.get("PYTHONPATH", "").split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [folder, environment.get("PYTHONPATH")]))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    When a local session names none, a local folder is created and registered
    as the checkpoint folder, so later calls and ``DataFrame.checkpoint`` use
    the same place. On a cluster that is an error, since each executor would
    write to its own disk.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="starloom-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one run."""
    return f"{shared_root(spark)}/starloom/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def discard_work_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``new_work_folder`` named earlier in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
