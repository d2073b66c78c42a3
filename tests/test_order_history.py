"""Status changes, customer attributes at order time, load gaps and the sales calendar."""

import datetime as dt

from pyspark.sql import functions as F

from martflow import jobs
from martflow.operators import quality


def _at(text):
    return dt.datetime.fromisoformat(text)


def test_load_gaps(spark):
    times = ["2024-01-01T10:59", "2024-01-01T10:59", "2024-01-01T11:01", "2024-01-01T17:01",
             "2024-01-02T17:01", "2024-01-03T17:02", None]
    raw = spark.createDataFrame([(t and _at(t),) for t in times], "_ingested_at timestamp_ntz")
    got = quality.freshness_history({"raw_orders": raw}).orderBy("loaded_at").collect()
    assert [(r["rows"], r["hours_crossed"], r["status"]) for r in got] == [
        (2, None, None), (1, 1, "pass"), (1, 6, "pass"), (1, 24, "warn"), (1, 24, "error")]
    assert got[0]["loaded_hour"] == _at("2024-01-01T10:00")


def test_jobs_cover_their_tables(spark, sf001):
    days = jobs.sales_calendar(spark, sf001)
    fact = spark.read.parquet(f"{sf001}/gold_fct_orders.parquet")
    assert days.count() == 1827
    keys = days.select(F.col("date_key").alias("order_date_key"))
    counted = fact.join(keys, "order_date_key", "left_semi").agg(F.count("order_id")).first()[0]
    assert days.agg(F.sum("order_count")).first()[0] == counted > 0
    orders = jobs.stg_orders(spark, sf001)
    assert jobs.orders_with_customer_history(spark, sf001).count() == orders.count()
    assert jobs.order_status_changes(spark, sf001).count() > 0
    assert jobs.freshness_history(spark, sf001).count() > 3
    assert jobs.export_dim_products(spark, sf001).count() == jobs.dim_products(spark, sf001).count()
