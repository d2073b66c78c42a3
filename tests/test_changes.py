"""Silver tables that grow by runs: what a run writes, what readers see, and compaction."""

import os
import tempfile

from martflow import configure

COLUMNS = "k string, v string, sk string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_one_task_reads_a_bounded_part_of_a_file(spark):
    """Larger parts make the memory of deduplication grow with the table; smaller ones are kept."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        for size, used in (("128m", 32 << 20), ("16m", 16 << 20)):
            spark.conf.set(name, size)
            configure(spark)
            assert spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() == used
    finally:
        spark.conf.set(name, before)
