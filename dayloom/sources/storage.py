"""File-system operations on Hadoop URIs (local paths, HDFS, s3a, gs), through the
session's Hadoop configuration."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether anything is stored at ``uri``."""
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def list_names(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly under folder ``uri`` (empty if absent)."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(path)]


def delete_own(spark: SparkSession, uri: str) -> None:
    """Remove a staging folder that the calling job created itself."""
    fs, path = _fs_and_path(spark, uri)
    fs.delete(path, True)


def read_small_text(spark: SparkSession, uri: str) -> str | None:
    """Content of a small marker file, or None if it does not exist."""
    fs, path = _fs_and_path(spark, uri)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def write_small_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small marker file (replacing it)."""
    fs, path = _fs_and_path(spark, uri)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_small_text(spark: SparkSession, uri: str, text: str) -> bool:
    """Write a small file unless there is one already; tells whether it was written."""
    fs, path = _fs_and_path(spark, uri)
    try:
        out = fs.create(path, False)
    except Py4JJavaError:
        if fs.exists(path):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def move(spark: SparkSession, src: str, dest: str) -> None:
    """Rename ``src`` to ``dest`` (creating the parent folder), e.g. to land a fully
    written folder where a file stream will see it at once."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dest)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dest}")
