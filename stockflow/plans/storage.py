"""Small file-system helpers over Hadoop's FileSystem API.

Going through the JVM's FileSystem keeps the same code working on local
disk, HDFS and object stores, wherever the session's paths point.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists.

    It gets its name once it is complete, so a stop never leaves half a file under ``path``.
    """
    fs, p = _fs(spark, path)
    part = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{uuid.uuid4().hex}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(part, p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def date_in_order(spark: SparkSession, paths: list[str]) -> None:
    """Give files modification times from now on, a millisecond apart, so that file streams read them in this order."""
    now = time.time_ns() // 1_000_000
    for number, path in enumerate(paths):
        fs, p = _fs(spark, path)
        fs.setTimes(p, now + number, -1)
        if fs.getFileStatus(p).getModificationTime() != now + number:
            raise OSError(f"{path}: its file system keeps no modification times")
