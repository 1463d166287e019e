"""Per-run work folders under the session's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from repairlens.session import ensure_checkpoint_dir


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path for one run's intermediate files.

    It lives under ``spark.checkpoint.dir`` (the cluster's shared folder), so
    every executor can read it and it survives the loss of any one machine.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/repairlens-work/{purpose}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`run_folder` named in this run and that is no longer needed."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def file_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files at a path, to see whether they changed; empty if there are none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return ""
    files, seen = system.listFiles(folder, True), []
    while files.hasNext():
        file = files.next()
        seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest() if seen else ""
