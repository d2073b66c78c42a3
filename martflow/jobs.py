"""Named jobs over a folder of raw tables, each a function of ``(spark, folder)``.

These are the entry points a scheduler or notebook calls. Each one reads the raw tables
stored under ``folder`` and returns a DataFrame; jobs whose purpose is to write (silver
tables, history, exports, loads, streams) write under the session's shared scratch folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.aggregates import money_sum
from martflow.functions.columns import time_literal, trim_spaces
from martflow.operators import history, quality
from martflow.operators.dedup import latest_per_key
from martflow.plans import build, cycle, silver, staging
from martflow.plans import metrics as metric_layer
from martflow.plans.gold import Warehouse, read_table
from martflow.plans.reports import executive_weekly_report_table
from martflow.schemas import RAW_FIELDS, raw_schema
from martflow.session import new_work_dir
from martflow.sources import files, landing, tables
from martflow.streaming import feeds
from martflow.plans.reports import (
    approx_days_to_ship_percentiles,
    approx_distinct_customers_by_month,
    completed_revenue_by_month,
    cumulative_revenue_by_region,
    cumulative_revenue_daily,
    customer_metrics_by_signup_month,
    customer_metrics_overall,
    customer_segments,
    discount_by_price_tier,
    fiscal_year_revenue,
    metrics_across_models_by_month,
    months_to_first_order,
    order_metrics_by_month,
    order_metrics_filtered,
    order_metrics_overall,
    product_performance,
    return_rate_by_category,
    revenue_by_customer_state,
    revenue_by_region,
    revenue_by_segment_month,
    revenue_trend_monthly,
    shipping_time_by_region,
)

REPORTS = [
    approx_days_to_ship_percentiles, approx_distinct_customers_by_month,
    completed_revenue_by_month, cumulative_revenue_by_region, cumulative_revenue_daily,
    customer_metrics_by_signup_month, customer_metrics_overall, customer_segments,
    discount_by_price_tier, fiscal_year_revenue, metrics_across_models_by_month,
    months_to_first_order, order_metrics_by_month, order_metrics_filtered,
    order_metrics_overall, product_performance, return_rate_by_category,
    revenue_by_customer_state, revenue_by_region, revenue_by_segment_month,
    revenue_trend_monthly, shipping_time_by_region,
]


def _store_silver(spark: SparkSession, df: DataFrame, name: str, root: str | None) -> DataFrame:
    return tables.replace(df, f"{root or new_work_dir(spark, 'silver')}/{name}")


def stg_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Silver orders built from all raw orders (full refresh), written under ``root``."""
    return _store_silver(spark, Warehouse.from_folder(spark, folder).stg_orders, "stg_orders", root)


def stg_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Silver customers built from all raw customers (full refresh), written under ``root``."""
    return _store_silver(spark, Warehouse.from_folder(spark, folder).stg_customers,
                         "stg_customers", root)


def stg_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Silver products built from all raw products (full refresh), written under ``root``."""
    return _store_silver(spark, Warehouse.from_folder(spark, folder).stg_products,
                         "stg_products", root)


def _publish(wh: Warehouse, name: str, root: str | None, sort_by=None) -> DataFrame:
    """Write a gold table, its audit row and its export under ``root``; return the table."""
    root = root or new_work_dir(wh.spark, "warehouse")
    lay = build.Layout(f"{root}/tables")
    ctx = build.RunContext(run_id=f"{name}-{BUILD_NOW:%Y%m%d}", as_of=wh.as_of, now=BUILD_NOW)
    stored, audit = build.write_gold(getattr(wh, name), name, lay, ctx)
    files.append_audit(audit, lay.audit)
    files.export_csv(stored, f"{root}/exports", name, wh.as_of, sort_by=sort_by)
    return stored


def dim_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The customer dimension: written, audited and exported under ``root``."""
    return _publish(Warehouse.from_folder(spark, folder), "dim_customers", root)


def dim_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The product dimension: written, audited and exported under ``root``."""
    return _publish(Warehouse.from_folder(spark, folder), "dim_products", root)


def fct_orders(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The order fact: checked against its contract, written, audited and exported under ``root``."""
    return _publish(Warehouse.from_folder(spark, folder), "fct_orders", root,
                    sort_by=["order_date", "order_sk"])


# ---- quality and load bookkeeping ------------------------------------------------------------

RAW_TABLES = ("raw_customers", "raw_orders", "raw_products")

# When the freshness job looks at the feeds, unless the caller passes another time.
FRESHNESS_NOW = dt.datetime(2025, 1, 16, 8, 0, 0)


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    wh = Warehouse.from_folder(spark, folder)
    return {"raw_customers": wh.raw_customers, "raw_orders": wh.raw_orders,
            "raw_products": wh.raw_products}


def raw_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows held by each raw table, copies and NULL rows included."""
    return quality.row_counts(_raw(spark, folder))


def load_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw table's latest load time: the mark incremental builds filter on."""
    return quality.high_water_marks(_raw(spark, folder))


def source_freshness(spark: SparkSession, folder: str, now=FRESHNESS_NOW) -> DataFrame:
    """How stale each raw feed is, and whether it passes, warns or errors."""
    return quality.source_freshness(_raw(spark, folder), now)


def freshness_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every load of each raw feed, with the gap before it and how stale the feed had become."""
    return quality.freshness_history(_raw(spark, folder))


def validate_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order fields that silver typing would reject or silently turn into NULL."""
    return quality.validate_raw_orders(Warehouse.from_folder(spark, folder).raw_orders)


def invalid_order_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status values outside the accepted list, with their row counts."""
    raw = Warehouse.from_folder(spark, folder).raw_orders
    return quality.invalid_values(raw, "status", ["completed", "pending", "returned"])


def bronze_duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids delivered more than once in raw customers (the bronze uniqueness test)."""
    return quality.duplicate_keys(Warehouse.from_folder(spark, folder).raw_customers,
                                  "customer_id")


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order ids held by more than one silver order row ('01001' and '1001')."""
    return quality.duplicate_keys(Warehouse.from_folder(spark, folder).stg_orders, "order_id")


def orphan_order_references(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders whose customer or product id has no silver customer or product."""
    wh = Warehouse.from_folder(spark, folder)
    return quality.orphan_references(wh.stg_orders, wh.stg_customers, wh.stg_products)


def load_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded orders file: rows, distinct order ids and load time."""
    return quality.load_file_summary(Warehouse.from_folder(spark, folder).raw_orders)


def quality_report_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """The nine declared checks on the bronze layer."""
    wh = Warehouse.from_folder(spark, folder)
    tables = {"raw_orders": staging.bronze_orders(wh.raw_orders),
              "raw_customers": staging.bronze_customers(wh.raw_customers),
              "raw_products": staging.bronze_products(wh.raw_products)}
    return quality.quality_report(tables, quality.BRONZE_CHECKS)


def quality_report_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 declared checks on the silver tables (built once, written, then checked)."""
    wh = Warehouse.from_folder(spark, folder)
    tables = wh.stored(new_work_dir(spark, "silver"),
                       ("stg_orders", "stg_customers", "stg_products"))
    return quality.quality_report(tables, quality.SILVER_CHECKS)


def quality_report_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 declared checks on the calendar, dimensions and fact (built once, written, then checked)."""
    wh = Warehouse.from_folder(spark, folder)
    tables = wh.stored(new_work_dir(spark, "gold"),
                       ("dim_date", "dim_customers", "dim_products", "fct_orders"))
    return quality.quality_report(tables, quality.GOLD_CHECKS)


# ---- incremental silver and customer history -------------------------------------------------

def _last_two_loads(raw: DataFrame) -> list:
    """The latest two distinct load times (at most two values reach the driver)."""
    rows = (raw.select("_ingested_at").filter(F.col("_ingested_at").isNotNull())
            .distinct().orderBy(F.col("_ingested_at").desc()).limit(2).collect())
    return [r[0] for r in rows]


def replay_incremental(spark: SparkSession, raw: DataFrame, feed: str) -> DataFrame:
    """Silver ``feed`` after one incremental run per load.

    The state after all runs but the last is computed in one pass and stored; the last load then goes
    through an actual incremental run.
    """
    loads = _last_two_loads(raw)
    root = new_work_dir(spark, f"silver-{feed}")
    if len(loads) == 2:
        silver.replay_state(spark, raw, feed, root, loads[1])
    return silver.run_incremental(spark, raw, feed, root)


def incremental_stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders maintained by incremental runs over every raw load, upserting by order id."""
    return replay_incremental(spark, Warehouse.from_folder(spark, folder).raw_orders, "orders")


def incremental_stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers maintained by incremental runs over every raw load."""
    return replay_incremental(spark, Warehouse.from_folder(spark, folder).raw_customers,
                              "customers")


def incremental_stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products maintained by incremental runs over every raw load."""
    return replay_incremental(spark, Warehouse.from_folder(spark, folder).raw_products,
                              "products")


def customer_history(spark: SparkSession, raw_customers: DataFrame) -> DataFrame:
    """Customer history after one snapshot run per customer load, stored as a table version.

    History up to the second-to-last load is computed in one pass; the last load then goes
    through an actual snapshot run against it.
    """
    loads = _last_two_loads(raw_customers)
    root = new_work_dir(spark, "snap-customers")
    if not loads:
        hist = history.empty_history(spark, staging.stg_customers(raw_customers).schema)
    elif len(loads) == 1:
        hist = history.replay_customer_history(raw_customers)
    else:
        before = raw_customers.filter(F.col("_ingested_at") <= time_literal(loads[1]))
        stored = spark.read.parquet(
            tables.write_version(history.replay_customer_history(before), root))
        source = staging.stg_customers(
            raw_customers.filter(F.col("_ingested_at") <= time_literal(loads[0])))
        hist = history.scd2_snapshot(stored, source, loads[0])
    return spark.read.parquet(tables.write_version(hist, root))


def snapshot_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of segment, city, state and email, replaying every customer load."""
    return customer_history(spark, Warehouse.from_folder(spark, folder).raw_customers)


# The point in time the customer lookup reports, unless the caller passes another.
AS_OF_TIME = dt.datetime(2024, 6, 30)


def customers_as_of(spark: SparkSession, folder: str, t=AS_OF_TIME) -> DataFrame:
    """Each customer's tracked attributes as they stood at time ``t``."""
    raw = Warehouse.from_folder(spark, folder).raw_customers
    return history.as_of(history.replay_customer_history(raw), t)


def orders_with_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver order with the customer's attributes as they stood on the order date."""
    wh = Warehouse.from_folder(spark, folder)
    return history.with_customer_at_order(wh.stg_orders, customer_history(spark, wh.raw_customers))


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How orders moved between statuses over all delivered versions, and after how many days."""
    raw = Warehouse.from_folder(spark, folder).raw_orders.where(
        F.col("order_id").isNotNull() & F.col("_ingested_at").isNotNull())
    versions = latest_per_key(raw, "order_id", RAW_FIELDS["orders"], [F.col("_ingested_at")])
    return history.status_changes(versions.select(
        "order_id", "_ingested_at", F.upper(trim_spaces("status")).alias("status")))


# ---- loading, exports and the whole build ----------------------------------------------------

# When the waiting landing files are loaded, unless the caller passes another time.
LOAD_NOW = dt.datetime(2025, 1, 23, 6, 0, 0)
# When the build runs, unless the caller passes another time.
BUILD_NOW = dt.datetime(2025, 1, 15, 12, 0, 0)


def load_feed_files(spark: SparkSession, folder: str, feed: str, now=LOAD_NOW,
                    root: str | None = None) -> DataFrame:
    """Load the waiting ``feed`` landing files into a raw table; return the rows appended.

    Raw table and ledger lie under ``root``: a later load there skips every file it has seen.
    """
    root = root or new_work_dir(spark, f"load-{feed}")
    lines = read_table(spark, folder, "landing_lines")
    return files.load_raw(spark, lines, feed, now, f"{root}/raw_{feed}", f"{root}/ledger_{feed}")


def load_order_files(spark: SparkSession, folder: str, now=LOAD_NOW, root: str | None = None) -> DataFrame:
    """Raw orders rows from the waiting orders files, once per file name, bad files rejected."""
    return load_feed_files(spark, folder, "orders", now, root)


def load_customer_files(spark: SparkSession, folder: str, now=LOAD_NOW,
                        root: str | None = None) -> DataFrame:
    """Raw customers rows from the waiting customers files, once per file name."""
    return load_feed_files(spark, folder, "customers", now, root)


def load_product_files(spark: SparkSession, folder: str, now=LOAD_NOW,
                       root: str | None = None) -> DataFrame:
    """Raw products rows from the waiting products files, once per file name."""
    return load_feed_files(spark, folder, "products", now, root)


def daily_orders_increment(spark: SparkSession, folder: str, now=LOAD_NOW,
                           root: str | None = None) -> DataFrame:
    """The daily cycle: load waiting orders files into raw orders, then upsert them into silver.

    Silver, the loaded rows and the ledger lie under ``root``. The upsert writes only the new rows.
    """
    raw = Warehouse.from_folder(spark, folder).raw_orders
    root = root or new_work_dir(spark, "daily-orders")
    silver.run_incremental(spark, raw, "orders", f"{root}/stg_orders")
    load_order_files(spark, folder, now, root)
    raw = raw.unionByName(files.read_loads(spark, f"{root}/raw_orders"))
    return silver.run_incremental(spark, raw, "orders", f"{root}/stg_orders")


def _export(spark: SparkSession, df: DataFrame, name: str, as_of, sort_by=None) -> DataFrame:
    root = new_work_dir(spark, "exports")
    written = files.export_csv(df, root, name, as_of, sort_by=sort_by)
    return files.read_export(spark, written, df.schema)


def export_fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact as dated gzip CSV sorted by order date; return this run's files read back."""
    wh = Warehouse.from_folder(spark, folder)
    return _export(spark, wh.fct_orders, "fct_orders", wh.as_of, sort_by=["order_date", "order_sk"])


def export_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Export the customer dimension as dated gzip CSV; return this run's files read back."""
    wh = Warehouse.from_folder(spark, folder)
    return _export(spark, wh.dim_customers, "dim_customers", wh.as_of)


def export_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Export the product dimension as dated gzip CSV; return this run's files read back."""
    wh = Warehouse.from_folder(spark, folder)
    return _export(spark, wh.dim_products, "dim_products", wh.as_of)


def executive_weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly executive figures, exported as dated gzip CSV; returns the exported rows read back."""
    report = executive_weekly_report_table(spark, folder)
    root = new_work_dir(spark, "exports")
    written = files.export_csv(report, root, "executive_weekly_report",
                               Warehouse.from_folder(spark, folder).as_of)
    return files.read_export(spark, written, report.schema)


def build_star_schema(spark: SparkSession, folder: str, now=BUILD_NOW, run_id: str = "run-0001",
                      root: str | None = None) -> DataFrame:
    """Run the whole build from the raw tables; return the audit rows of this run.

    Tables and exports lie under ``root``. Where an earlier build has left silver tables, only rows
    loaded since are added to them.
    """
    wh = Warehouse.from_folder(spark, folder)
    work = root or new_work_dir(spark, "warehouse")
    ctx = build.RunContext(run_id=run_id, as_of=wh.as_of, now=now)
    return build.run_build(spark, wh.raw_orders, wh.raw_customers, wh.raw_products,
                           f"{work}/tables", f"{work}/exports", ctx)


def daily_warehouse_cycle(spark: SparkSession, folder: str, first=BUILD_NOW, days: int = 7,
                          root: str | None = None) -> DataFrame:
    """Build the warehouse at ``first``, then run it at 06:00 on each of the next ``days``.

    Every run loads the files that have arrived, updates silver and history and rebuilds gold under
    ``root``. Returns one row per run.
    """
    wh = Warehouse.from_folder(spark, folder)
    raw = {"orders": wh.raw_orders, "customers": wh.raw_customers, "products": wh.raw_products}
    root = root or new_work_dir(spark, "cycle")
    runs = cycle.run_warehouse(spark, raw, root, first)
    lines = read_table(spark, folder, "landing_lines")
    for day in range(1, days + 1):
        at = dt.datetime.combine(first.date() + dt.timedelta(days=day), dt.time(6))
        runs = runs.unionByName(cycle.run_warehouse(spark, raw, root, at, lines))
    return runs


def compact_silver_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the silver tables after one incremental run per load; report rows kept and given up."""
    wh = Warehouse.from_folder(spark, folder)
    root = new_work_dir(spark, "compacted")
    roots = {}
    for feed, raw in (("orders", wh.raw_orders), ("customers", wh.raw_customers),
                      ("products", wh.raw_products)):
        roots[feed] = f"{root}/{feed}"
        silver.replay_runs(spark, raw, feed, roots[feed])
    return cycle.compact_silver(spark, roots)


# ---- streaming ----------------------------------------------------------------------------------

def _landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_table_stream(spark, f"{folder}/landing_lines.parquet", feeds.LANDING_SCHEMA)


def _raw_stream(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return feeds.read_table_stream(spark, f"{folder}/raw_{feed}.parquet", raw_schema(feed))


def stream_ingest(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Stream the landing files of ``feed`` into a raw table; return the raw rows loaded.

    The stream is started twice on the same checkpoint: the restart finds nothing new.
    """
    work = new_work_dir(spark, f"stream-ingest-{feed}")
    for _ in range(2):
        feeds.ingest_files(spark, _landing_stream(spark, folder), feed, f"{work}/raw",
                           f"{work}/ledger", f"{work}/checkpoint")
    return feeds.ingested_rows(spark, feed, f"{work}/raw", f"{work}/ledger")


def stream_ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Newly arrived orders files appended to raw orders exactly once, across restarts."""
    return stream_ingest(spark, folder, "orders")


def stream_ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Newly arrived customers files appended to raw customers exactly once, across restarts."""
    return stream_ingest(spark, folder, "customers")


def stream_upsert(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Raw rows of ``feed`` read as a stream and upserted into silver per micro-batch."""
    work = new_work_dir(spark, f"stream-upsert-{feed}")
    for _ in range(2):
        feeds.upsert_stream(spark, _raw_stream(spark, folder, feed), feed, f"{work}/silver",
                            f"{work}/checkpoint")
    return feeds.current_silver(spark, f"{work}/silver", feed)


def stream_upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders maintained from a stream of raw orders."""
    return stream_upsert(spark, folder, "orders")


def stream_upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers maintained from a stream of raw customers."""
    return stream_upsert(spark, folder, "customers")


def stream_revenue_by_order_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and order counts kept current while raw orders stream in."""
    work = new_work_dir(spark, "stream-daily-revenue")
    for _ in range(2):
        feeds.daily_revenue_stream(spark, _raw_stream(spark, folder, "orders"),
                                   f"{work}/orders", f"{work}/daily", f"{work}/checkpoint")
    return feeds.daily_revenue(spark, f"{work}/daily")


def stream_landing_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: deliveries, files, redeliveries, data lines and last arrival of landing files."""
    work = new_work_dir(spark, "stream-landing-monitor")
    for _ in range(2):
        feeds.monitor_landing(spark, _landing_stream(spark, folder), f"{work}/deliveries",
                              f"{work}/checkpoint")
    return feeds.landing_summary(spark, f"{work}/deliveries")


# ---- open metric requests ----------------------------------------------------------------------

def query_metrics(spark: SparkSession, folder: str,
                  metrics=("total_revenue", "order_count", "return_rate", "cumulative_revenue"),
                  by=("customer__customer_segment",), grain="quarter", where=None,
                  start=None, end=None) -> DataFrame:
    """Any request of named metrics by dimensions, time grain, filter and date range.

    The default asks for revenue, orders, return rate and running revenue per quarter, by the
    ordering customer's current segment (reached through the customer key).
    """
    return metric_layer.query_metrics(Warehouse.from_folder(spark, folder).metric_tables,
                                      list(metrics), by=list(by), grain=grain, where=where,
                                      start=start, end=end)


def sales_calendar(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The calendar, written as ``dim_date`` under ``root``, with each day's orders and revenue
    from the stored order fact."""
    calendar = Warehouse.from_folder(spark, folder).dim_date
    calendar = tables.replace(calendar, f"{root or new_work_dir(spark, 'calendar')}/dim_date")
    sales = read_table(spark, folder, "gold_fct_orders").groupBy("order_date_key").agg(
        F.count("order_id").alias("order_count"), money_sum("revenue").alias("total_revenue"))
    return calendar.join(sales, F.col("date_key") == F.col("order_date_key"), "left").select(
        *calendar.columns, F.coalesce("order_count", F.lit(0)).alias("order_count"),
        "total_revenue")


# ---- further reports ---------------------------------------------------------------------------

def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and return rate by product category and month of order date."""
    return metric_layer.query_metrics(Warehouse.from_folder(spark, folder).metric_tables,
                                      ["total_revenue", "units_sold", "return_rate"],
                                      by=["product_category"], grain="month")


def load_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Per rejected landing file (earliest delivery): its feed, first malformed line and field count."""
    lines = read_table(spark, folder, "landing_lines")
    parts = []
    for feed in ("orders", "customers", "products"):
        parsed = landing.parse_feed_lines(
            landing.pending_files(lines, feed, None), feed)
        bad = parsed.filter(~F.col("_ok"))
        parts.append(bad.groupBy("file_name", "arrived_at").agg(
            F.lit(feed).alias("feed"),
            F.min_by(F.struct("line_no", F.coalesce(F.size("_parts"), F.lit(-1)).alias("n")),
                     F.col("line_no")).alias("first")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "file_name", "arrived_at",
                      F.col("first.line_no").alias("first_bad_line"),
                      F.col("first.n").cast("int").alias("fields"))


def customer_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: tracked-attribute changes in the replayed history and when the latest began."""
    raw = Warehouse.from_folder(spark, folder).raw_customers
    hist = history.replay_customer_history(raw)
    return (hist.groupBy("customer_id")
            .agg((F.count(F.lit(1)) - 1).alias("changes"),
                 F.max("valid_from").alias("current_since")))
