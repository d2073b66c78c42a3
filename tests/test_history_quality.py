"""Snapshot transitions, incremental upserts, quality checks with planted faults, exports."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.operators import  quality
from martflow.plans import staging
from martflow.schemas import FCT_ORDERS_CONTRACT

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)
T3 = dt.datetime(2024, 3, 1)
SRC = ("customer_id string, full_name string, email string, city string, state string, "
       "country string, customer_segment string, signup_date date, _ingested_at timestamp_ntz")


def _src(spark, rows):
    return spark.createDataFrame(rows, SRC)


def test_quality_checks_catch_planted_faults(spark):
    df = spark.createDataFrame([("1", "a", "X"), ("1", None, "ok"), ("2", "b", "ok")],
                               "id string, v string, s string")
    parent = spark.createDataFrame([("a",)], "v string")
    assert quality.check_not_null(df, "v").count() == 1
    assert quality.check_unique(df, "id").count() == 1
    assert quality.check_accepted_values(df, "s", ["ok"]).count() == 1
    assert quality.check_relationships(df, "v", parent, "v").count() == 1
    checks = (quality.unique_not_null("t", "id") + quality.accepted("t", "s", "ok")
              + quality.relationship("t", "v", "p", "v"))
    report = quality.quality_report({"t": df, "p": parent}, checks).collect()
    assert [(r["check_name"], r["failures"], r["status"]) for r in report] == [
        ("unique", 1, "fail"), ("not_null", 0, "pass"), ("accepted_values", 1, "fail"),
        ("relationships", 1, "fail")]


def test_freshness_thresholds(spark):
    now = dt.datetime(2025, 1, 16, 12, 0)
    def table(hours):
        ts = None if hours is None else now - dt.timedelta(hours=hours)
        return spark.createDataFrame([(ts,)], "_ingested_at timestamp_ntz")
    tabs = {f"t{h}": table(h) for h in (6, 7, 24, 25)}
    tabs["empty"] = table(None)
    got = {r["tbl"]: r["status"] for r in quality.source_freshness(tabs, now).collect()}
    assert got == {"t6": "pass", "t7": "warn", "t24": "warn", "t25": "error", "empty": "error"}


def test_contract(spark):
    fields = FCT_ORDERS_CONTRACT.fields
    broken = T.StructType([f for f in fields if f.name != "region"]
                          + [T.StructField("note", T.StringType())])
    df = spark.createDataFrame([], broken)
    problems = {(p[0], p[1]) for p in quality.contract_problems(df.schema, FCT_ORDERS_CONTRACT)}
    assert problems == {("region", "missing"), ("note", "extra")}
    with pytest.raises(quality.ContractError):
        quality.enforce_contract(df, FCT_ORDERS_CONTRACT)


def test_silver_keys_are_per_stored_text(spark):
    cols = ", ".join(f"{c} string" for c in ["order_id", "customer_id", "product_id", "order_date",
                                              "ship_date", "status", "quantity", "unit_price",
                                              "discount", "region"])
    raw = spark.createDataFrame([
        ("01001", "C1", "P1", "2024-01-01", None, "completed", "1", "1", "0", "x"),
        ("1001", "C1", "P1", "2024-01-01", None, "returned", "2.5", "1", "0", "x"),
    ], cols).withColumn("_ingested_at", F.lit(T1).cast("timestamp_ntz")) \
        .withColumn("_source_file", F.lit("f"))
    stg = staging.stg_orders(raw).collect()
    assert sorted(r["order_id"] for r in stg) == [1001, 1001]
    assert {r["quantity"] for r in stg} == {1, 3}
    assert quality.duplicate_keys(staging.stg_orders(raw), "order_id").first()["n"] == 2
