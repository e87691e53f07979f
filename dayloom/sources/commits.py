"""Datasets that change in one small step: versioned folders and a commit log.

A job writes new data to a folder of its own under ``<dataset>/versions``. The data count
from the moment an entry in ``<dataset>/log`` names that folder. A job that stops before
leaves the dataset as it was, and readers never see half a change. Folders are not moved, so
object stores copy nothing. Versions that a later one replaced stay readable until the
storage's own retention rules remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dayloom.sources import storage

REPLACE, APPEND = "replace", "append"
_END = "."  # an entry without it was cut off while it was written


class Conflict(RuntimeError):
    """Another job committed first; run the job again on the new content."""


def new_version(dataset: str) -> str:
    """A fresh folder for data that are to be committed to ``dataset``."""
    return f"{dataset.rstrip('/')}/versions/{uuid.uuid4().hex}"


def _entries(spark: SparkSession, dataset: str) -> list[tuple[int, str, str]]:
    log = f"{dataset.rstrip('/')}/log"
    entries = []
    for name in sorted(n for n in storage.list_names(spark, log) if n.isdigit()):
        how, _, rest = (storage.read_small_text(spark, f"{log}/{name}") or "").partition(" ")
        entries.append((int(name), how if rest.endswith(_END) else "", rest.removesuffix(_END)))
    return entries


def last_commit(spark: SparkSession, dataset: str) -> int:
    """Number of the latest log entry, 0 for a dataset without any."""
    return max((number for number, _, _ in _entries(spark, dataset)), default=0)


def commit(spark: SparkSession, dataset: str, version: str, how: str, after: int) -> None:
    """Make the fully written folder ``version`` part of ``dataset``.

    ``after`` is the last commit that the data rest on. If there is a newer one, nothing
    changes and ``Conflict`` is raised.
    """
    entry = f"{dataset.rstrip('/')}/log/{after + 1:012d}"
    name = version.rstrip("/").rsplit("/", 1)[-1]
    if last_commit(spark, dataset) != after or not storage.create_small_text(
            spark, entry, f"{how} {name}{_END}"):
        raise Conflict(f"{dataset} changed after commit {after}")


def committed(spark: SparkSession, dataset: str) -> list[str]:
    """The version folders that make up ``dataset`` now, oldest first."""
    valid: list[str] = []
    for _, how, name in _entries(spark, dataset):
        if how in (REPLACE, APPEND):
            valid = [*([] if how == REPLACE else valid), f"{dataset.rstrip('/')}/versions/{name}"]
    return valid


def read_committed(spark: SparkSession, dataset: str, schema: T.StructType | None = None,
                   fmt: str = "parquet", options: dict[str, str] | None = None,
                   part: str = "") -> DataFrame:
    """The rows of ``dataset``, or of the folder ``part`` in each of its versions.

    Without any commit yet, ``schema`` is needed and the result is empty.
    """
    folders = [f"{version}{part and '/' + part}" for version in committed(spark, dataset)]
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"nothing was committed to {dataset}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).options(**dict(options or {}))
    return (reader.schema(schema) if schema is not None else reader).load(folders)
