"""Where jobs keep staged results, run state and their own output tables.

Everything lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only a local session
without one gets a fresh temporary folder; a cluster session without a
checkpoint folder is refused, since executor-local folders do not survive
the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs stage results and run state there")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="resync-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one job invocation (not yet created)."""
    return os.path.join(checkpoint_root(spark), "resync", f"{name}-{uuid.uuid4().hex[:12]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(folder, "_SUCCESS"))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text, replacing an earlier one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A text stored by :func:`write_text`; None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stored = fs.open(p)
    text = bytes(stored.readNBytes(fs.getFileStatus(p).getLen())).decode()
    stored.close()
    return text


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the immediate sub-folders of ``folder`` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
