"""Metric reports and dashboard data over the star schema.

Each report is a named request to ``query_metrics`` (or a direct aggregate over a
dimension) over the tables of one folder. They take ``(spark, folder)`` and return a lazy
DataFrame; only the executive report also writes its export.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.aggregates import int_sum, money_sum
from martflow.functions.columns import date_diff, date_floor, fiscal_year, month_start
from martflow.plans.gold import Warehouse
from martflow.plans.marts import spine_end
from martflow.plans.metrics import ORDERS, query_metrics

ORDER_METRICS = [
    "total_revenue", "completed_revenue", "avg_order_value", "total_discount_given",
    "total_net_amount", "order_count", "units_sold", "return_count", "return_rate",
    "avg_days_to_ship",
]
CUSTOMER_METRICS = ["customer_count", "total_customer_ltv", "avg_customer_ltv",
                    "avg_days_since_last_order"]


def _tables(spark: SparkSession, folder: str):
    return Warehouse.from_folder(spark, folder).metric_tables


def order_metrics_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The ten order metrics over all orders, in one row."""
    return query_metrics(_tables(spark, folder), ORDER_METRICS)


def customer_metrics_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Customer count, total and mean lifetime value and mean recency, in one row."""
    return query_metrics(_tables(spark, folder), CUSTOMER_METRICS)


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and order count by the order's region."""
    return query_metrics(_tables(spark, folder), ["total_revenue", "order_count"], by=["region"])


def order_metrics_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, returns and return rate by month of order date."""
    return query_metrics(_tables(spark, folder),
                         ["total_revenue", "order_count", "return_count", "return_rate"],
                         grain="month")


def completed_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of completed orders by month; months without completed orders are NULL."""
    return query_metrics(_tables(spark, folder), ["completed_revenue"], grain="month")


def revenue_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Order revenue by the ordering customer's state, reached through the customer key."""
    out = query_metrics(_tables(spark, folder), ["total_revenue", "order_count"],
                        by=["customer__state"])
    return out.withColumnRenamed("customer__state", "customer_state")


def metrics_across_models_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly order metrics beside monthly customer metrics, each on its own time axis."""
    return query_metrics(_tables(spark, folder),
                         ["total_revenue", "order_count", "customer_count", "avg_customer_ltv"],
                         grain="month")


def cumulative_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """All-time running revenue on every spine day from the first order day."""
    return query_metrics(_tables(spark, folder), ["cumulative_revenue"], grain="day")


def cumulative_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per region on every spine day from the region's first order day."""
    out = query_metrics(_tables(spark, folder), ["cumulative_revenue"], by=["region"],
                        grain="day")
    return out.select("region", "metric_time", "cumulative_revenue")


def order_metrics_filtered(spark: SparkSession, folder: str, region: str = "NORTH",
                           start=dt.date(2024, 1, 1), end=dt.date(2024, 6, 30)) -> DataFrame:
    """Order metrics for one region and an inclusive date range, by customer segment."""
    return query_metrics(_tables(spark, folder),
                         ["total_revenue", "order_count", "return_rate"],
                         by=["customer_segment"], where=F.col("region") == region,
                         where_columns=["region"], start=start, end=end)


def revenue_by_segment_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, returns and return rate by month and customer segment."""
    return query_metrics(_tables(spark, folder),
                         ["total_revenue", "order_count", "return_count", "return_rate"],
                         by=["customer_segment"], grain="month")


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, returns and return rate by product category."""
    return query_metrics(_tables(spark, folder), ["order_count", "return_count", "return_rate"],
                         by=["product_category"])


def shipping_time_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean shipping days and order count by region."""
    return query_metrics(_tables(spark, folder), ["avg_days_to_ship", "order_count"],
                         by=["region"])


def discount_by_price_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Discount given, net amount and units by product price tier."""
    return query_metrics(_tables(spark, folder),
                         ["total_discount_given", "total_net_amount", "units_sold"],
                         by=["product_price_tier"])


def customer_metrics_by_signup_month(spark: SparkSession, folder: str) -> DataFrame:
    """Customer count and lifetime value by month of signup."""
    return query_metrics(_tables(spark, folder),
                         ["customer_count", "total_customer_ltv", "avg_customer_ltv"],
                         grain="month")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard data: customer count and lifetime value by segment and value tier."""
    return query_metrics(_tables(spark, folder),
                         ["customer_count", "total_customer_ltv", "avg_customer_ltv"],
                         by=["customer_segment", "value_tier"])


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard data: products, units and revenue (returns positive) by category and tier."""
    dim = Warehouse.from_folder(spark, folder).dim_products
    return (dim.groupBy("category", "performance_tier")
            .agg(F.count("product_id").alias("product_count"),
                 int_sum("total_units_sold").alias("units_sold"),
                 money_sum("total_revenue").alias("total_revenue")))


def revenue_trend(tables, grain: str = "month") -> DataFrame:
    """Revenue per period beside all-time running revenue at each period's last spine day.

    Periods run from the first order's period through the one holding the spine's last day.
    """
    out = query_metrics(tables, ["total_revenue", "cumulative_revenue"], grain=grain,
                        where=F.col("order_date").isNotNull(), where_columns=["order_date"],
                        period_agg="last")
    return out.filter(F.col("metric_time") <= date_floor(grain, F.lit(spine_end(tables.as_of))))


def revenue_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard trend: monthly revenue beside running revenue at each month's last spine day."""
    return revenue_trend(Warehouse.from_folder(spark, folder).metric_tables, "month")


def executive_weekly_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue, orders and return rate by order week beside lifetime value by signup week."""
    return query_metrics(_tables(spark, folder),
                         ["total_revenue", "order_count", "return_rate", "avg_customer_ltv"],
                         grain="week")


def fiscal_year_revenue(spark: SparkSession, folder: str, start_month: int = 2) -> DataFrame:
    """Revenue and order count by fiscal year (the calendar year in which it starts)."""
    fct = Warehouse.from_folder(spark, folder).order_facts(())
    return (fct.groupBy(fiscal_year("order_date", start_month).alias("fiscal_year"))
            .agg(ORDERS.measures["total_revenue"]().alias("total_revenue"),
                 ORDERS.measures["order_count"]().alias("order_count")))


def months_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months from signup to first order, per customer with both dates."""
    dim = Warehouse.from_folder(spark, folder).dim_customers
    return (dim.filter(F.col("signup_date").isNotNull() & F.col("first_order_date").isNotNull())
            .select("customer_sk", "customer_id",
                    date_diff("month", "signup_date", "first_order_date")
                    .cast("int").alias("months_to_first_order")))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++), with exact order counts."""
    stg = Warehouse.from_folder(spark, folder).stg_orders
    return (stg.groupBy(month_start("order_date").alias("metric_time"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"),
                 F.count(F.lit(1)).alias("order_count")))


def approx_days_to_ship_percentiles(spark: SparkSession, folder: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of shipping days per region, with exact counts."""
    fct = Warehouse.from_folder(spark, folder).order_facts(())
    pct = F.percentile_approx("days_to_ship", [0.5, 0.9], accuracy)
    return (fct.filter(F.col("days_to_ship").isNotNull())
            .groupBy("region")
            .agg(pct.alias("_p"), F.count(F.lit(1)).alias("shipped"))
            .select("region", F.col("_p")[0].cast("int").alias("p50_days"),
                    F.col("_p")[1].cast("int").alias("p90_days"), "shipped"))


