"""Time zones, odd numbers, large money, tables of several files and aborted loads."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from martflow import jobs
from martflow.functions import aggregates
from martflow.functions.columns import strict_double, strict_int, time_literal
from martflow.session import configure


def test_time_literal_ignores_the_machine_zone():
    code = ("import os, time, datetime as dt\nfrom pyspark.sql import SparkSession\n"
            "from martflow.functions.columns import time_literal\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
            ".getOrCreate()\n"
            "print('GOT', s.range(1).select(time_literal(dt.datetime(2025, 1, 15, 6))"
            ".cast('string')).first()[0])")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
                         env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": root})
    assert "GOT 2025-01-15 06:00:00" in out.stdout


@pytest.mark.parametrize("text", ["NaN", "Infinity", "12d", "0x1p3", "\t12", "12\t", "1 2", ""])
def test_text_that_is_no_number_fails(spark, text):
    df = spark.createDataFrame([(text,)], "x string")
    for cast in (strict_int, strict_double):
        with pytest.raises(Exception, match="not a"):
            df.select(cast("x")).collect()


def test_money_above_a_hundred_trillion_and_small_fractions(spark):
    df = spark.createDataFrame([(2.5e14,), (2.5e14,), (0.00001,)], "x double")
    assert df.agg(aggregates.money_sum("x")).first()[0] == 5e14
    assert df.where("x < 1").agg(aggregates.money_sum("x")).first()[0] == 0.00001


def test_streams_read_tables_of_several_files(spark, sf001, tmp_path):
    for name in ("landing_lines", "raw_orders"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        by = F.col("file_name" if name == "landing_lines" else "_source_file")
        table.repartition(3, by).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.stream_ingest_orders, jobs.stream_landing_monitor):
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(
            map(str, job(spark, sf001).collect()))


def test_shuffles_start_with_partitions_small_enough_to_merge(spark):
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for partitions, expected in (("8", "200"), ("500", None)):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        configure(session)
        assert session.conf.get(first, None) == expected
