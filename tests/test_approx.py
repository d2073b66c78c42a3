"""Approximate jobs stay within their promised error of the exact answers."""

import math

from pyspark.sql import functions as F

from martflow import jobs
from martflow.plans.gold import Warehouse


def test_distinct_customers_within_five_percent(spark, sf01):
    est = {r["metric_time"]: (r["customers_estimate"], r["order_count"])
           for r in jobs.approx_distinct_customers_by_month(spark, sf01).collect()}
    stg = Warehouse.from_folder(spark, sf01).stg_orders
    exact = {r["m"]: (r["d"], r["n"]) for r in stg.groupBy(
        F.trunc("order_date", "month").alias("m")).agg(
        F.countDistinct("customer_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, (d, n) in exact.items():
        assert est[m][1] == n
        assert abs(est[m][0] - d) <= 0.05 * d, m


def test_shipping_percentiles_within_one_percent_of_rank(spark, sf01):
    got = {r["region"]: r for r in jobs.approx_days_to_ship_percentiles(spark, sf01).collect()}
    fct = Warehouse.from_folder(spark, sf01).fct_orders.filter(F.col("days_to_ship").isNotNull())
    values = {}
    for r in fct.select("region", "days_to_ship").collect():
        values.setdefault(r["region"], []).append(r["days_to_ship"])
    assert got.keys() == values.keys()
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[region]["shipped"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            exact_rank = math.ceil(q * n)
            v = got[region][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n, (region, q)
