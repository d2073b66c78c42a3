"""Physical plans: no Python evaluation, filters reach the scan, fixed-size sides broadcast."""

import datetime as dt

from pyspark.sql import functions as F

from martflow import jobs
from martflow.plans.gold import Warehouse, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, sf001):
    def fact(spark, folder):
        return Warehouse.from_folder(spark, folder).fct_orders

    for fn in (fact, jobs.revenue_by_segment_month, jobs.cumulative_revenue_daily,
               jobs.validate_raw_orders, jobs.customers_as_of, jobs.orphan_order_references):
        plan = _plan(fn(spark, sf001))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                     "MapInPandas"):
            assert node not in plan, (fn.__name__, node)


def test_calendar_is_broadcast(spark, sf001):
    plan = _plan(Warehouse.from_folder(spark, sf001).fct_orders)
    assert "BroadcastExchange" in plan
    assert "date_day" in plan


def test_metric_scans_are_pruned(spark, sf001):
    df = read_table(spark, sf001, "raw_orders").groupBy("status").agg(F.count(F.lit(1)))
    plan = _plan(df)
    assert "ReadSchema: struct<status:string>" in plan


def test_raw_reads_need_no_schema_inference(spark, sf001):
    raw = read_table(spark, sf001, "raw_customers")
    assert raw.schema["_ingested_at"].dataType.typeName() == "timestamp_ntz"
