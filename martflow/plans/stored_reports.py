"""Reports over dimensions and facts that a build has stored, without building them again."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.aggregates import MONEY, int_sum, money_avg, money_sum, ratio
from martflow.functions.columns import month_start
from martflow.plans.gold import read_table
from martflow.session import new_work_dir
from martflow.sources import tables


def _long(report: str, df: DataFrame, groups: dict[str, str], metrics: dict[str, Column]) -> DataFrame:
    """One row per group and metric. ``groups`` gives the output column of each group column."""
    values = df.groupBy(*groups).agg(*[m.cast("double").alias(name) for name, m in metrics.items()])
    keys = {out: F.col(column) for column, out in groups.items()}
    return values.select(
        F.lit(report).alias("report"), keys.get("metric_time", F.lit(None)).cast("date").alias("metric_time"),
        keys.get("group_1", F.lit(None)).cast("string").alias("group_1"),
        keys.get("group_2", F.lit(None)).cast("string").alias("group_2"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                            for m in metrics])).alias("m")).select("*", "m.*").drop("m")


def dashboard_reports(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The dashboard's four reports as rows of ``report``, group, ``metric`` and ``value``.

    Monthly revenue trend, the same figures by the customer's state, customer segments and product
    performance. NULL is a group of its own.
    """
    trend = _long("revenue_trend", fact.withColumn("month", month_start("order_date")),
                  {"month": "metric_time"}, {
        "total_revenue": money_sum("revenue"), "order_count": F.count("order_id"),
        "return_rate": ratio(F.sum("is_returned"), F.count("order_id"))})
    # One row per customer before the join: an account with very many orders is a row like others.
    by_customer = fact.groupBy("customer_sk").agg(
        F.sum(F.col("revenue").cast(MONEY)).alias("revenue"), F.count("order_id").alias("orders"),
        F.sum("is_returned").alias("returned"))
    by_state = by_customer.join(customers.select("customer_sk", "state"), "customer_sk", "left")
    state = _long("customer_state", by_state, {"state": "group_1"}, {
        "total_revenue": F.sum("revenue"), "order_count": F.sum("orders"),
        "return_rate": ratio(F.sum("returned"), F.sum("orders"))})
    segments = _long("customer_segments", customers,
                     {"customer_segment": "group_1", "value_tier": "group_2"}, {
        "customer_count": F.count("customer_id"), "total_customer_ltv": money_sum("lifetime_value"),
        "avg_customer_ltv": money_avg("lifetime_value")})
    performance = _long("product_performance", products,
                        {"category": "group_1", "performance_tier": "group_2"}, {
        "product_count": F.count("product_id"), "units_sold": int_sum("total_units_sold"),
        "total_revenue": money_sum("total_revenue")})
    return reduce(DataFrame.unionByName, [trend, state, segments, performance])


def gold_tables_from_storage(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's reports from the folder's stored fact and dimensions."""
    return dashboard_reports(*[read_table(spark, folder, f"gold_{name}") for name in (
        "fct_orders", "dim_customers", "dim_products")])


def refresh_customer_recency(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                             root: str | None = None) -> DataFrame:
    """Bring the day counts of the stored customer dimension up to ``as_of``, by default today in UTC.

    The refreshed dimension is written under ``root``; its other columns stay as they were.
    """
    as_of = F.lit(as_of or dt.datetime.now(dt.timezone.utc).date())
    customers = read_table(spark, folder, "gold_dim_customers").withColumns({
        "days_since_signup": F.datediff(as_of, "signup_date"),
        "days_since_last_order": F.datediff(as_of, "last_order_date")})
    stored = tables.replace(customers, f"{root or new_work_dir(spark, 'recency')}/dim_customers")
    return stored.select("customer_sk", "customer_id", as_of.alias("as_of"), "signup_date",
                         "last_order_date", "days_since_signup", "days_since_last_order")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month's newcomers order again in later months, and their revenue.

    ``months_since`` runs without gaps to the month of the latest order. The number of cohorts and
    months is that of calendar months, whatever the number of orders.
    """
    orders = read_table(spark, folder, "gold_fct_orders").where(
        "customer_sk is not null and order_date is not null")
    # The busiest account counts once per month from here on.
    monthly = orders.groupBy("customer_sk", month_start("order_date").alias("month")).agg(
        F.sum(F.col("revenue").cast(MONEY)).alias("revenue"))
    first = monthly.groupBy("customer_sk").agg(F.min("month").alias("cohort_month"))
    months = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = monthly.join(first, "customer_sk").groupBy("cohort_month", months).agg(
        F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    last = monthly.agg(F.max("month").alias("last"))
    grid = sizes.join(F.broadcast(last)).withColumn("months_since", F.explode(F.sequence(
        F.lit(0), F.months_between("last", "cohort_month").cast("int")))).drop("last")
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active_customers"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention_rate"),
        F.round("revenue", 2).cast("double").alias("total_revenue"))


#: What ``gold_tables_from_storage`` returns, as SQL over the stored tables.
DASHBOARD_REPORTS_SQL = """
WITH orders AS (
  SELECT o.*, c.state FROM gold_fct_orders o LEFT JOIN gold_dim_customers c USING (customer_sk)),
figures AS (
  SELECT 'revenue_trend' AS report, CAST(date_trunc('month', order_date) AS DATE) AS metric_time,
         NULL AS group_1, NULL AS group_2, 'total_revenue' AS m1, SUM(revenue) AS v1,
         'order_count' AS m2, COUNT(order_id) AS v2, 'return_rate' AS m3,
         SUM(is_returned) / NULLIF(COUNT(order_id), 0) AS v3
  FROM orders GROUP BY ALL
  UNION ALL
  SELECT 'customer_state', NULL, state, NULL, 'total_revenue', SUM(revenue), 'order_count',
         COUNT(order_id), 'return_rate', SUM(is_returned) / NULLIF(COUNT(order_id), 0)
  FROM orders GROUP BY ALL
  UNION ALL
  SELECT 'customer_segments', NULL, customer_segment, value_tier, 'customer_count',
         COUNT(customer_id), 'total_customer_ltv', SUM(lifetime_value), 'avg_customer_ltv',
         AVG(lifetime_value)
  FROM gold_dim_customers GROUP BY ALL
  UNION ALL
  SELECT 'product_performance', NULL, category, performance_tier, 'product_count', COUNT(product_id),
         'units_sold', SUM(total_units_sold), 'total_revenue', SUM(total_revenue)
  FROM gold_dim_products GROUP BY ALL)
SELECT report, metric_time, group_1, group_2, unnest([m1, m2, m3]) AS metric,
       unnest([CAST(v1 AS DOUBLE), CAST(v2 AS DOUBLE), CAST(v3 AS DOUBLE)]) AS value
FROM figures
"""

#: What ``customer_retention`` returns, as SQL over the stored fact.
CUSTOMER_RETENTION_SQL = """
WITH orders AS (
  SELECT customer_sk, CAST(date_trunc('month', order_date) AS DATE) AS month, revenue
  FROM gold_fct_orders WHERE customer_sk IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_sk, MIN(month) AS cohort_month FROM orders GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1),
grid AS (
  SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT MAX(month) FROM orders)) + 1)) AS n
  FROM sizes),
active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS n,
         COUNT(DISTINCT customer_sk) AS customers, SUM(revenue) AS revenue
  FROM orders JOIN cohorts USING (customer_sk) GROUP BY ALL)
SELECT cohort_month, CAST(n AS INT) AS months_since, cohort_size,
       COALESCE(customers, 0) AS active_customers, COALESCE(customers, 0) / cohort_size AS retention_rate,
       ROUND(CAST(revenue AS DECIMAL(28, 8)), 2) AS total_revenue
FROM grid LEFT JOIN active USING (cohort_month, n)
"""
