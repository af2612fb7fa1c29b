"""Folders for written tables: the shared work folder and versioned, never-overwritten outputs.

Nothing here deletes.  A table that must be "replaced" (a re-staged snapshot, a rerun
bundle) is written to a fresh version folder, and a ``_COMPLETE`` marker is written
last; readers take the newest complete version.  A crashed write leaves an incomplete
version that readers ignore, so a retry never appends to partial output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster this is the shared storage named by ``spark.checkpoint.dir``; it must be
    set on the session (or with ``SparkContext.setCheckpointDir``).
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; written intermediate tables go there")
    return d.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (markers, manifests); fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_version(base: str) -> str:
    """A fresh folder name under ``base`` that sorts after every earlier version."""
    return f"{base.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, version_path: str, text: str = "") -> None:
    write_text(spark, f"{version_path}/{COMPLETE_MARKER}", text)


def latest_complete(spark: SparkSession, base: str) -> str | None:
    """The newest version folder under ``base`` that carries the completion marker."""
    for name in reversed(list_dirs(spark, base)):
        if name.startswith("v") and exists(spark, f"{base.rstrip('/')}/{name}/{COMPLETE_MARKER}"):
            return f"{base.rstrip('/')}/{name}"
    return None


def scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one job's intermediate tables."""
    return f"{work_root(spark)}/parity-work/{purpose}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
