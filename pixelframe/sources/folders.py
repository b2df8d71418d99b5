"""Folder listings on the cluster filesystem (through Spark's Hadoop client).

Jobs that commit work in attempt folders (training epochs, table versions)
find what is committed by listing folders and checking for a marker file
written last.  Listing goes through the session's Hadoop filesystem, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def children(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the entries directly under ``path`` that start with ``prefix``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.getPath().getName().startswith(prefix))


def committed(spark: SparkSession, root: str, marker: str) -> dict[int, str]:
    """For ``root/<key>=<n>/<attempt>`` folders: n -> first attempt holding ``marker``.

    ``marker`` is a path relative to the attempt folder (for example
    ``_SUCCESS`` or ``state/_SUCCESS``).
    """
    out = {}
    for name in children(spark, root):
        if "=" not in name:
            continue
        key = f"{root.rstrip('/')}/{name}"
        done = [a for a in children(spark, key) if exists(spark, f"{key}/{a}/{marker}")]
        if done:
            out[int(name.split("=", 1)[1])] = f"{key}/{done[0]}"
    return out
