"""Reports on revenue over time that need earlier versions of the raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.aggregates import MONEY
from martflow.functions.columns import month_start, parse_date, signed_revenue, strict_double
from martflow.operators.dedup import latest_per_key
from martflow.plans import reference_sql, staging
from martflow.plans.gold import Warehouse
from martflow.schemas import RAW_FIELDS


def _total(amount: Column) -> Column:
    """Exact sum of an amount, 0 if there is none."""
    return F.coalesce(F.sum(amount.cast(MONEY)), F.lit(0))


def _cents(amount: Column) -> Column:
    return F.round(amount, 2).cast("double")


def _versions(raw: DataFrame, feed: str) -> DataFrame:
    """One raw row per key and load, with ``_next``: the time of the key's next load."""
    key = staging.KEYS[feed]
    stamped = staging.bronze(raw, feed).where(F.col(key).isNotNull() & F.col("_ingested_at").isNotNull())
    rows = latest_per_key(stamped, key, RAW_FIELDS[feed], [F.col("_ingested_at").alias("_load")])
    return rows.withColumn("_next", F.lead("_ingested_at").over(
        Window.partitionBy(key).orderBy("_ingested_at")))


def product_costs(raw_products: DataFrame) -> DataFrame:
    """``unit_cost`` of every product from ``valid_from`` until before ``valid_to``.

    The first cost also holds for all time before it, the last one has no end.
    """
    earlier = F.lag("_ingested_at").over(Window.partitionBy("product_id").orderBy("_ingested_at"))
    return _versions(raw_products, "products").select(
        "product_id", F.when(earlier.isNotNull(), F.col("_ingested_at")).alias("valid_from"),
        F.col("_next").alias("valid_to"), strict_double("cost_price").alias("unit_cost"))


def gross_profit(orders: DataFrame, products: DataFrame, costs: DataFrame) -> DataFrame:
    """Revenue, cost and gross profit by month and category; returned orders count negative.

    An order is costed at the cost that held at the start of its date, one without a date at the
    product's first cost. Orders are added up by product and day before they meet the costs, so that
    the best-selling product is a row a day.
    """
    sign = F.when(F.col("status") == "RETURNED", -1).otherwise(1)
    daily = orders.where("net_amount is not null").groupBy("product_id", "order_date").agg(
        _total(signed_revenue("status", "net_amount")).alias("revenue"),
        F.sum(sign * F.col("quantity")).alias("units"))
    day = F.coalesce("order_date", F.lit("0001-01-01").cast("date")).cast("timestamp_ntz")
    held = ((F.col("cost_of") == F.col("product_id"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= day))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    categories = products.where("product_id is not null").select(
        "product_id", F.col("category").alias("product_category"))
    costed = (daily.join(costs.withColumnRenamed("product_id", "cost_of"), held, "left")
              .join(categories, "product_id", "left"))
    sums = costed.groupBy(month_start("order_date").alias("metric_time"), "product_category").agg(
        _total(F.col("revenue")).alias("revenue"),
        _total(F.when(F.col("unit_cost").isNull(), F.col("revenue"))).alias("uncosted"),
        _total(F.col("unit_cost").cast("decimal(18,6)") * F.col("units")).alias("cost"))
    return sums.select(
        "metric_time", "product_category", _cents(F.col("revenue")).alias("total_revenue"),
        _cents(F.col("uncosted")).alias("uncosted_revenue"), _cents(F.col("cost")).alias("total_cost"),
        _cents(F.col("revenue") - F.col("uncosted") - F.col("cost")).alias("gross_profit"))


def gross_profit_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit by month and category, each order at the cost price that held when it was placed."""
    wh = Warehouse.from_folder(spark, folder)
    return gross_profit(wh.stg_orders, wh.stg_products, product_costs(wh.raw_products))


def restatements(raw_orders: DataFrame, close_day: int = 5) -> DataFrame:
    """Each closed month's revenue when it was closed and now, and what late orders added.

    A month closes at the start of day ``close_day`` of the next one. A version of an order belongs to
    one month only, that of its order date, so one pass over all versions tells which of them held when
    their month closed: no month is built on its own.
    """
    versions = _versions(raw_orders, "orders").withColumn("month", month_start(parse_date("order_date")))
    closed_at = F.date_add(F.add_months("month", 1), close_day - 1).cast("timestamp_ntz")
    closed = (F.col("_ingested_at") < closed_at) & (F.col("_next").isNull() | (F.col("_next") >= closed_at))
    rows = versions.where("month is not null").withColumns({
        "closed_at": closed_at, "closed": closed, "current": F.col("_next").isNull()})
    # An order that left the month and came back has two versions there.
    rows = rows.withColumn("known", F.max("closed").over(Window.partitionBy("order_id", "month")))
    kept = ("month", "closed_at", "closed", "current", "known")
    typed = staging.type_orders(rows.where("closed or current"), keep=kept)
    revenue, late = signed_revenue("status", "net_amount"), F.col("current") & ~F.col("known")
    sums = typed.groupBy("month", "closed_at").agg(
        _total(F.when(F.col("closed"), revenue)).alias("before"),
        _total(F.when(F.col("current"), revenue)).alias("now"),
        F.count_if(late).alias("late_orders"), _total(F.when(late, revenue)).alias("late"))
    last_load = raw_orders.where("order_id is not null").agg(F.max("_ingested_at").alias("last_load"))
    return sums.join(F.broadcast(last_load), F.col("closed_at") <= F.col("last_load")).select(
        F.col("month").alias("metric_time"), "closed_at", _cents(F.col("before")).alias("closed_revenue"),
        _cents(F.col("now")).alias("current_revenue"), "late_orders",
        _cents(F.col("late")).alias("late_revenue"),
        _cents(F.col("now") - F.col("before") - F.col("late")).alias("revised_revenue"))


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's revenue has moved since it was closed, and how much late orders added."""
    return restatements(Warehouse.from_folder(spark, folder).raw_orders)


#: What ``gross_profit_by_category_month`` returns, as SQL over the raw tables: ranks costs by order.
GROSS_PROFIT_SQL = reference_sql.with_tables(f"""
WITH costs AS (
  SELECT product_id, _ingested_at AS since, CAST(trim(cost_price) AS DOUBLE) AS unit_cost
  FROM ({reference_sql.dedup_sql("raw_products", "product_id", RAW_FIELDS["products"],
                                 "product_id, _ingested_at", "_ingested_at IS NOT NULL")})),
costed AS (
  SELECT o.*, unit_cost, CASE WHEN status = 'RETURNED' THEN -1 ELSE 1 END AS sign
  FROM stg_orders o LEFT JOIN costs c ON o.product_id = c.product_id
  WHERE net_amount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_sk ORDER BY coalesce(since <= order_date, false) DESC,
    CASE WHEN since <= order_date THEN since END DESC, since) = 1),
sums AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS metric_time, category,
         SUM(sign * net_amount) AS revenue,
         COALESCE(SUM(sign * net_amount) FILTER (unit_cost IS NULL), 0) AS uncosted,
         COALESCE(SUM(sign * quantity * unit_cost), 0) AS cost
  FROM costed o LEFT JOIN stg_products p ON o.product_id = p.product_id GROUP BY 1, 2)
SELECT metric_time, category AS product_category, round(revenue, 2) AS total_revenue,
       round(uncosted, 2) AS uncosted_revenue, round(cost, 2) AS total_cost,
       round(revenue - uncosted - cost, 2) AS gross_profit
FROM sums
""")

#: What ``revenue_restatements`` returns, as SQL over the raw tables: builds every month on its own.
RESTATEMENTS_SQL = f"""
WITH loaded AS (SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND _ingested_at IS NOT NULL),
months AS (
  SELECT metric_time, CAST(metric_time + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS closed_at
  FROM (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS metric_time
        FROM (SELECT {reference_sql.date_sql("order_date")} AS d FROM loaded) WHERE d IS NOT NULL)),
closes AS (SELECT * FROM months WHERE closed_at <= (SELECT MAX(_ingested_at) FROM loaded)),
known AS (SELECT * FROM loaded JOIN closes ON _ingested_at < closed_at),
before AS ({reference_sql.orders_select(reference_sql.dedup_sql(
    "known", "order_id", RAW_FIELDS["orders"], "order_id, metric_time"), "metric_time")}),
now AS ({reference_sql.orders_select(reference_sql.dedup_sql("loaded", "order_id", RAW_FIELDS["orders"]))}),
held AS (SELECT *, CASE WHEN status = 'RETURNED' THEN -net_amount ELSE net_amount END AS revenue
         FROM before WHERE date_trunc('month', order_date) = metric_time),
current AS (SELECT n.*, CASE WHEN n.status = 'RETURNED' THEN -n.net_amount ELSE n.net_amount END AS revenue,
                   CAST(date_trunc('month', n.order_date) AS DATE) AS metric_time FROM now n),
figures AS (
  SELECT metric_time, revenue AS a, 0 AS b, 0 AS n, 0 AS c FROM held
  UNION ALL
  SELECT metric_time, 0, revenue, CAST(late AS INT), CASE WHEN late THEN revenue ELSE 0 END
  FROM (SELECT *, NOT EXISTS (SELECT 1 FROM held h WHERE h.order_sk = current.order_sk
                              AND h.metric_time = current.metric_time) AS late FROM current))
SELECT metric_time, closed_at, round(COALESCE(SUM(a), 0), 2) AS closed_revenue,
       round(COALESCE(SUM(b), 0), 2) AS current_revenue, CAST(SUM(n) AS BIGINT) AS late_orders,
       round(COALESCE(SUM(c), 0), 2) AS late_revenue,
       round(COALESCE(SUM(b), 0) - COALESCE(SUM(a), 0) - COALESCE(SUM(c), 0), 2) AS revised_revenue
FROM figures JOIN closes USING (metric_time) GROUP BY 1, 2
"""
