"""Session settings the jobs rely on, and the shared folder they write scratch tables to."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job assumes. Dates and load times carry no zone, so the
# session zone is pinned; strict casts need ANSI mode; AQE coalesces small shuffles,
# splits skewed join partitions and turns joins into broadcasts once it has measured
# the real size of a side. Tables are mostly keys in hexadecimal text, which zstd halves and
# snappy leaves as they are. Java never compiles methods of more than 8,000 bytes, so that
# steps over many text columns run much faster as several methods.
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Bytes of a file that one task reads at most. Deduplication sorts what a task has read, which
# takes some 25 times as much memory as the compressed file.
_READ_AT_ONCE = 32 << 20

# Partitions that a shuffle starts with at least. Merging rows by key takes memory for a whole
# partition; adaptive execution joins small ones but never splits one by key. Up to 200, a task
# writes them without gathering its rows first.
_SHUFFLE_PARTITIONS = 200
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def _bytes(size: str) -> int:
    """A size as Spark's settings give it, such as ``134217728b`` or ``16m``."""
    number, unit = re.fullmatch(r"(\d+)\s*([kmgt]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * " kmgt".index(unit or " ")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on and return the session."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes")) > _READ_AT_ONCE:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(_READ_AT_ONCE))
    first = spark.conf.get(_FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if int(first) < _SHUFFLE_PARTITIONS:
        spark.conf.set(_FIRST_PARTITIONS, str(_SHUFFLE_PARTITIONS))
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    Without ``spark.checkpoint.dir`` it is a folder below the warehouse, which all executors
    share as well.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
