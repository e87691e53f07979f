"""Object storage checks and writes executed on the executors.

Existence checks and value writes go through ``pyarrow.fs``, which sees empty
files and ``_SUCCESS`` markers (Spark's binary-file source skips both). Each Arrow
batch of a manifest is handled in one Python worker; the manifest itself stays
distributed.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.sources.workspace import ship_package

#: The part of a URI or path that names the store: scheme and host or bucket, if any.
_STORE = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?")


def _filesystem(uri: str):
    """File system and path of a URI whose key is written plainly, not percent-encoded."""
    from pyarrow import fs

    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def _look_up(uri: str, filesystems: dict) -> tuple[bool | None, int | None, str | None]:
    """Whether a file is stored at exactly ``uri``, its size, and the error of a failed check."""
    from pyarrow import fs

    try:
        root = _STORE.match(uri)[0]
        if root not in filesystems:
            filesystems[root] = _filesystem(root + "/")
        filesystem, base = filesystems[root]
        path = base.rstrip("/") + uri[len(root):]
        if isinstance(filesystem, fs.LocalFileSystem) and os.path.normpath(path) != path:
            return False, None, None  # another spelling of a path is not the path itself
        info = filesystem.get_file_info(path)
    except Exception as exc:  # reported per row, apart from absence
        return None, None, f"{type(exc).__name__}: {exc}"
    if info.type != fs.FileType.File:
        return False, None, None
    return True, int(info.size), None


def check_objects(manifest: DataFrame, path: Column, keep: list[str],
                  at_once: int = 32) -> DataFrame:
    """Check whether an object is stored at ``path`` for every manifest row.

    Returns ``keep`` plus ``exists``, ``size_bytes`` (NULL when absent)
    and ``error`` (NULL unless the check itself failed; ``exists`` is NULL then).
    A folder is not an object, and a path counts letter by letter: ``a//b`` is not ``a/b``.
    Each task asks for its own paths alone, up to ``at_once`` at a time, so its memory does
    not grow with the folders they lie in. Rows with one path are dealt to one task, which
    asks once per batch.
    """
    spark = manifest.sparkSession
    ship_package(spark)

    @F.pandas_udf("exists boolean, size_bytes bigint, error string")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        filesystems: dict = {}
        with ThreadPoolExecutor(at_once) as pool:
            for paths in batches:
                distinct = paths.dropna().unique()
                found = dict(zip(distinct, pool.map(lambda p: _look_up(p, filesystems), distinct)))
                rows = [found.get(p, (None, None, "no path")) for p in paths]
                exists, sizes, errors = zip(*rows) if rows else ((), (), ())
                yield pd.DataFrame({"exists": pd.array(exists, dtype="boolean"),
                                    "size_bytes": pd.array(sizes, dtype="Int64"),
                                    "error": pd.Series(errors, dtype=object)})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = manifest.select(F.struct(*keep).alias("_row"), path.alias("_path"))
    checked = rows.repartition(tasks, "_path").withColumn(
        "_found", look_up.asNondeterministic()("_path"))
    return checked.select("_row.*", "_found.*")


def offload_values(df: DataFrame, value: str, root: str, limit: int) -> DataFrame:
    """Move values over ``limit`` UTF-8 bytes to objects under ``root``.

    Each such value is written, byte for byte, to an object named by the SHA-256 of
    its content (so a retried task rewrites the same object), and replaced by the
    object's URI. Adds ``offloaded``; NULL values stay NULL and are never moved.
    Only the oversized rows pass through Python.
    """
    ship_package(df.sparkSession)
    big = F.coalesce(F.octet_length(value) > limit, F.lit(False))
    base = root.rstrip("/")
    others = [c for c in df.columns if c != value]
    oversized = df.where(big).select(*others, value)
    schema = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in oversized.schema.fields
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem = None
        for batch in batches:
            uris = []
            for v in batch[value]:
                data = v.encode("utf-8")
                uri = f"{base}/{hashlib.sha256(data).hexdigest()}.txt"
                if filesystem is None:
                    filesystem, _ = _filesystem(base)
                _, path = _filesystem(uri)
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(path) as out:
                    out.write(data)
                uris.append(uri)
            batch[value] = uris
            yield batch

    moved = oversized.mapInPandas(run, schema).withColumn("offloaded", F.lit(True))
    kept = df.where(~big).withColumn("offloaded", F.lit(False))
    return kept.unionByName(moved)
