"""Parquet tables on shared storage: full replacement, appends and versioned rewrites.

A table that a job both reads and rewrites (an upsert target, the customer history) is
kept as numbered versions under one folder, ``<root>/v000001``, ``<root>/v000002``, ...
A job reads the newest complete version (one with Spark's ``_SUCCESS`` marker) and writes
the next one, so it never overwrites what it is reading, and a failed write leaves the
previous version current. Only one writer per table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, ascending."""
    out = []
    for name in list_names(spark, root):
        m = _VERSION.match(name)
        if m and _complete(spark, f"{root}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/v{number:06d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None if there is none."""
    vs = versions(spark, root)
    return spark.read.parquet(version_path(root, vs[-1])) if vs else None


def write_version(df: DataFrame, root: str, number: int | None = None) -> str:
    """Write ``df`` as version ``number`` (default: the next one) and return its path.

    Rewriting an existing number replaces that version, which makes a replayed write
    (same number, same content) idempotent.
    """
    spark = df.sparkSession
    if number is None:
        vs = versions(spark, root)
        number = (vs[-1] + 1) if vs else 1
    path = version_path(root, number)
    df.write.mode("overwrite").parquet(path)
    return path


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query under ``name`` for SQL users without storing it; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df


def replace(df: DataFrame, path: str) -> DataFrame:
    """Fully replace the table at ``path`` with ``df`` and return the table read back.

    It is stored with zstd, whatever the session's codec.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append the rows of ``df`` to the table at ``path`` (created on first write)."""
    df.write.mode("append").parquet(path)
