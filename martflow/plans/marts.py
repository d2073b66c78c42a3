"""Gold: calendar, time spine, customer and product dimensions, and the order fact.

Statistics are aggregated per key before they are joined, so joins never fan out. The
fact keeps every silver order (left joins), with NULL keys and attributes for orphans.
Only the calendar, whose size is fixed by its parameters, is broadcast explicitly; the
customer and product dimensions grow with the business, so their join strategy is left
to adaptive execution, which broadcasts them only once their measured size is small
and otherwise splits skewed partitions of the fact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.aggregates import int_sum, money_avg, money_sum
from martflow.functions.columns import (
    date_key,
    day_of_week0,
    order_flags,
    performance_tier,
    price_tier,
    signed_revenue,
    surrogate_key,
    value_tier,
    week_start,
)
from martflow.schemas import FCT_ORDERS_CONTRACT

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_DAYS = 1827
SPINE_START = dt.date(2020, 1, 1)
SPINE_DAYS = 3653

DIM_CUSTOMERS_COLUMNS = [
    "customer_sk", "customer_id", "first_name", "last_name", "full_name", "email",
    "phone", "city", "state", "country", "signup_date", "customer_segment",
    "total_orders", "lifetime_value", "first_order_date", "last_order_date",
    "avg_order_value", "days_since_signup", "days_since_last_order", "value_tier",
    "_ingested_at",
]
DIM_PRODUCTS_COLUMNS = [
    "product_sk", "product_id", "product_name", "category", "subcategory", "brand",
    "cost_price", "list_price", "margin_pct", "is_active", "created_date",
    "total_orders", "total_units_sold", "total_revenue", "avg_selling_price",
    "first_sold_date", "last_sold_date", "performance_tier", "price_tier",
    "_ingested_at",
]
FCT_ORDERS_COLUMNS = [f.name for f in FCT_ORDERS_CONTRACT.fields]


def as_date(d) -> dt.date:
    """A date from a date, a datetime or ISO text."""
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, str):
        return dt.date.fromisoformat(d)
    return d


def date_series(spark: SparkSession, start, n: int, name: str = "date_day") -> DataFrame:
    """``n`` consecutive days from ``start``, generated on the executors."""
    start = as_date(start)
    return spark.range(n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )


def dim_date(spark: SparkSession, as_of, start=CALENDAR_START, n: int = CALENDAR_DAYS) -> DataFrame:
    """The 24-column calendar: parts, labels, week and month edges and flags relative to ``as_of``."""
    as_of = F.lit(as_date(as_of))
    d = F.col("date_day")
    dow = day_of_week0(d)
    return date_series(spark, start, n).select(
        d,
        date_key(d).alias("date_key"),
        F.year(d).alias("year_num"),
        F.quarter(d).alias("quarter_num"),
        F.concat(F.lit("Q"), F.quarter(d)).alias("quarter_name"),
        F.concat(F.year(d), F.lit("-Q"), F.quarter(d)).alias("year_quarter"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.date_format(d, "MMMM").alias("month_long_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).alias("week_of_year"),
        week_start(d).alias("week_start_date"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week_num"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short_name"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        (d == F.trunc(d, "month")).alias("is_first_day_of_month"),
        (d == F.last_day(d)).alias("is_last_day_of_month"),
        (d == as_of).alias("is_today"),
        d.between(F.trunc(as_of, "month"), as_of).alias("is_current_month"),
        (F.year(d) == F.year(as_of)).alias("is_current_year"),
    )


def spine_end(as_of) -> dt.date:
    """Last day of the time spine: ``as_of`` plus one year, and never after the generated range."""
    a = as_date(as_of)
    try:
        end = a.replace(year=a.year + 1)
    except ValueError:
        end = a.replace(year=a.year + 1, day=28)
    last = SPINE_START + dt.timedelta(days=SPINE_DAYS - 1)
    return min(end, last)


def time_spine(spark: SparkSession, as_of, start=SPINE_START, n: int = SPINE_DAYS) -> DataFrame:
    """Daily spine for metrics over time: days up to ``as_of`` plus one year, ascending."""
    end = F.add_months(F.lit(as_date(as_of)), 12)
    return (date_series(spark, start, n)
            .filter(F.col("date_day") <= end)
            .orderBy("date_day"))


# ---- statistics ---------------------------------------------------------------------------

def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per customer id, over all statuses: order rows, net sum and mean, first and last order date."""
    return (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 money_sum("net_amount").alias("lifetime_value"),
                 money_avg("net_amount").alias("avg_order_value"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def product_sales_stats(orders: DataFrame) -> DataFrame:
    """Per product id, over all statuses: rows, units, net sum, unweighted mean price, first and last sale date."""
    return (orders.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 int_sum("quantity").alias("total_units_sold"),
                 money_sum("net_amount").alias("total_revenue"),
                 money_avg("unit_price").alias("avg_selling_price"),
                 F.min("order_date").alias("first_sold_date"),
                 F.max("order_date").alias("last_sold_date")))


# ---- dimensions and fact ------------------------------------------------------------------

def dim_customers(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Current customers with lifetime order statistics, recency and value tier."""
    as_of = F.lit(as_date(as_of))
    stats = customer_order_stats(orders)
    joined = customers.join(stats, "customer_id", "left")
    ltv = F.coalesce(F.col("lifetime_value"), F.lit(0.0))
    return joined.select(
        "customer_sk", "customer_id", "first_name", "last_name", "full_name", "email",
        "phone", "city", "state", "country", "signup_date", "customer_segment",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        ltv.alias("lifetime_value"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("avg_order_value"), F.lit(0.0)).alias("avg_order_value"),
        F.datediff(as_of, F.col("signup_date")).alias("days_since_signup"),
        F.datediff(as_of, F.col("last_order_date")).alias("days_since_last_order"),
        value_tier(ltv).alias("value_tier"),
        "_ingested_at",
    )


def dim_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Current products with sales statistics, performance tier and price tier."""
    stats = product_sales_stats(orders)
    joined = products.join(stats, "product_id", "left")
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    return joined.select(
        "product_sk", "product_id", "product_name", "category", "subcategory", "brand",
        "cost_price", "list_price", "margin_pct", "is_active", "created_date",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_units_sold"), F.lit(0)).cast("bigint").alias("total_units_sold"),
        revenue.alias("total_revenue"),
        F.coalesce(F.col("avg_selling_price"), F.lit(0.0)).alias("avg_selling_price"),
        "first_sold_date",
        "last_sold_date",
        performance_tier(revenue).alias("performance_tier"),
        price_tier("list_price").alias("price_tier"),
        "_ingested_at",
    )


#: Fact columns that come from a customer, a product or the calendar.
FACT_FROM = {
    "customer": ("customer_sk", "customer_segment", "customer_value_tier"),
    "product": ("product_sk", "product_category", "product_subcategory", "product_price_tier"),
    "calendar": ("order_date_key", "order_year", "order_quarter", "order_month", "ordered_on_weekend"),
}


def fct_orders(orders: DataFrame, customers_dim: DataFrame, products_dim: DataFrame,
               calendar: DataFrame, joined: Collection[str] | None = None) -> DataFrame:
    """One row per silver order with dimension keys, copied attributes, signed revenue and flags.

    Joins match natural keys exactly; unmatched attributes stay NULL. ``joined`` names the columns of
    ``FACT_FROM`` that are wanted, by default all: sources of none of them are not read, and need no
    columns but these.
    """
    wanted = set().union(*FACT_FROM.values()) if joined is None else set(joined)
    sources = {
        "customer": (customers_dim, "customer_id", {"customer_value_tier": "value_tier"}),
        "product": (products_dim, "product_id", {
            "product_category": "category", "product_subcategory": "subcategory",
            "product_price_tier": "price_tier"}),
        "calendar": (calendar, "date_day", {
            "order_date_key": "date_key", "order_year": "year_num", "order_quarter": "quarter_name",
            "order_month": "month_short_name", "ordered_on_weekend": "is_weekend"}),
    }
    rows = orders
    for name, (source, key, stored_as) in sources.items():
        columns = [c for c in FACT_FROM[name] if c in wanted]
        if not columns:
            continue
        side = source.filter(F.col(key).isNotNull()).select(
            F.col(key).alias("_key"), *[F.col(stored_as.get(c, c)).alias(c) for c in columns])
        if name == "calendar":
            side, key = F.broadcast(side), "order_date"
        rows = rows.join(side, F.col(key) == F.col("_key"), "left").drop("_key")
    status = F.col("status")
    out = rows.select(
        *[c for c in set().union(*FACT_FROM.values()) if c in wanted],
        surrogate_key("order_id").alias("order_sk"),
        "order_id",
        status.alias("order_status"),
        "region", "order_date", "ship_date",
        F.datediff(F.col("ship_date"), F.col("order_date")).alias("days_to_ship"),
        "quantity", "unit_price", "discount", "net_amount",
        signed_revenue(status, "net_amount").alias("revenue"),
        *order_flags(status, "discount"),
        "_ingested_at", "_source_file",
    )
    return out.select(*[f.name for f in FCT_ORDERS_CONTRACT if f.name in out.columns])
