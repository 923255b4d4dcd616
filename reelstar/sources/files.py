"""Small file-system helpers on the cluster's Hadoop file system.

They work for any URI the session can read (local, HDFS, object stores), and
are used only for small control files (manifests, bookmarks) and folder
listings; data always moves through DataFrame readers and writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file that appears whole or not at all; fail if ``path`` exists."""
    fs, p = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(f"{path} was written by another job, or can't be")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder this run created; never called on caller-supplied paths."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())
