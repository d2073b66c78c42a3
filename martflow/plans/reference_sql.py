"""Independent SQL statements of what the jobs return.

They are written for DuckDB over the raw and landing tables registered as views under their
table names, and serve as a second formulation that the tests compare the Spark jobs
against: silver, gold, metrics, history and incremental replays, loads, quality reports,
bookkeeping and stream results. The silver, gold and history tables are common table
expressions; ``statement(name)`` puts them in front of a result's final SELECT.
"""

from __future__ import annotations

AS_OF = "DATE '2025-01-15'"
SPINE_END = "DATE '2026-01-15'"


def dedup_sql(table: str, key: str, fields: list[str], partition: str | None = None,
              where: str = "TRUE") -> str:
    """The most recently loaded row per ``partition`` (default ``key``) of ``table``."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in ["_source_file", *fields])
    part = partition or key
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY "
        f"(_ingested_at IS NULL) DESC, _ingested_at DESC NULLS LAST, {ties}) AS _rn "
        f"FROM {table} WHERE {where}) WHERE _rn = 1"
    )


def _int(c: str) -> str:
    return f"CAST(round(CAST(trim({c}) AS DECIMAL(38,10)), 0) AS BIGINT)"


def date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
            f"try_cast(split_part({c}, '-', 1) || '-' || lpad(split_part({c}, '-', 2), 2, '0') "
            f"|| '-' || lpad(split_part({c}, '-', 3), 2, '0') AS DATE) END")


def _title(c: str) -> str:
    s = f"trim({c})"
    return (f"array_to_string(list_transform(range(1, length({s}) + 1), lambda i: CASE WHEN "
            f"i = 1 OR substr({s}, i - 1, 1) IN (' ', '-', '&') THEN upper(substr({s}, i, 1)) "
            f"ELSE lower(substr({s}, i, 1)) END), '')")


def _sk(c: str) -> str:
    return f"md5(coalesce(CAST({c} AS VARCHAR), '_dbt_utils_surrogate_key_null_'))"


def _money_sum(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,4))) AS DOUBLE)"


def _money_avg(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,4))) AS DOUBLE) / nullif(count({c}), 0)"


ORDER_FIELDS = ["order_id", "customer_id", "product_id", "order_date", "ship_date", "status",
                 "quantity", "unit_price", "discount", "region"]
_CUSTOMER_FIELDS = ["customer_id", "first_name", "last_name", "email", "phone", "city", "state",
                    "country", "signup_date", "customer_segment"]
_PRODUCT_FIELDS = ["product_id", "product_name", "category", "subcategory", "brand",
                   "cost_price", "list_price", "is_active", "created_date"]

def orders_select(src: str, *keep: str) -> str:
    return f"""
SELECT {"".join(f"{c}, " for c in keep)}{_int('order_id')} AS order_id, customer_id, product_id,
       {date_sql('order_date')} AS order_date, {date_sql('ship_date')} AS ship_date,
       {_int('quantity')} AS quantity,
       CAST(trim(unit_price) AS DOUBLE) AS unit_price,
       CAST(trim(discount) AS DOUBLE) AS discount,
       CAST(round(CAST((CAST(trim(unit_price) AS DOUBLE) - CAST(trim(discount) AS DOUBLE))
             * {_int('quantity')} AS DECIMAL(28,10)), 2) AS DOUBLE) AS net_amount,
       upper(trim(status)) AS status, upper(trim(region)) AS region,
       _ingested_at, _source_file, {_sk('order_id')} AS order_sk
FROM ({src})
"""

def _customers_select(src: str) -> str:
    return f"""
SELECT customer_id, trim(first_name) AS first_name, trim(last_name) AS last_name,
       trim(first_name) || ' ' || trim(last_name) AS full_name,
       lower(trim(email)) AS email, trim(phone) AS phone, {_title('city')} AS city,
       upper(trim(state)) AS state, upper(trim(country)) AS country,
       {date_sql('signup_date')} AS signup_date,
       CASE upper(trim(customer_segment)) WHEN 'PREMIUM' THEN 'Premium'
            WHEN 'STANDARD' THEN 'Standard' ELSE 'Unknown' END AS customer_segment,
       _ingested_at, _source_file, {_sk('customer_id')} AS customer_sk
FROM ({src})
"""

def _products_select(src: str) -> str:
    return f"""
SELECT product_id, trim(product_name) AS product_name, {_title('category')} AS category,
       {_title('subcategory')} AS subcategory, trim(brand) AS brand,
       CAST(trim(cost_price) AS DOUBLE) AS cost_price,
       CAST(trim(list_price) AS DOUBLE) AS list_price,
       CAST(round(CAST((CAST(trim(list_price) AS DOUBLE) - CAST(trim(cost_price) AS DOUBLE))
             / nullif(CAST(trim(list_price) AS DOUBLE), 0) * 100 AS DECIMAL(28,10)), 2)
            AS DOUBLE) AS margin_pct,
       CASE lower(trim(is_active)) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
       {date_sql('created_date')} AS created_date,
       _ingested_at, _source_file, {_sk('product_id')} AS product_sk
FROM ({src})
"""


STG_ORDERS_SQL = orders_select(dedup_sql("raw_orders", "order_id", ORDER_FIELDS))
STG_CUSTOMERS_SQL = _customers_select(dedup_sql("raw_customers", "customer_id", _CUSTOMER_FIELDS))
STG_PRODUCTS_SQL = _products_select(dedup_sql("raw_products", "product_id", _PRODUCT_FIELDS))

# Replayed incremental builds: stamped rows only, NULL keys kept once per load time.
INCREMENTAL_STG_ORDERS_SQL = orders_select(dedup_sql(
    "raw_orders", "order_id", ORDER_FIELDS,
    "order_id, CASE WHEN order_id IS NULL THEN _ingested_at END", "_ingested_at IS NOT NULL"))
INCREMENTAL_STG_CUSTOMERS_SQL = _customers_select(dedup_sql(
    "raw_customers", "customer_id", _CUSTOMER_FIELDS,
    "customer_id, CASE WHEN customer_id IS NULL THEN _ingested_at END",
    "_ingested_at IS NOT NULL"))
INCREMENTAL_STG_PRODUCTS_SQL = _products_select(dedup_sql(
    "raw_products", "product_id", _PRODUCT_FIELDS,
    "product_id, CASE WHEN product_id IS NULL THEN _ingested_at END",
    "_ingested_at IS NOT NULL"))

# Customer history: the winner of each customer's every load, kept when a checked column
# changed from the previous load's winner; each version is closed by the next.
SNAPSHOT_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name, email, city, state, country, customer_segment, signup_date,
       _ingested_at, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS valid_to
FROM (
  SELECT *, lag(customer_segment) OVER w AS p_seg, lag(city) OVER w AS p_city,
         lag(state) OVER w AS p_state, lag(email) OVER w AS p_email,
         row_number() OVER w AS k
  FROM ({_customers_select(dedup_sql(
      "raw_customers", "customer_id", _CUSTOMER_FIELDS, "customer_id, _ingested_at",
      "_ingested_at IS NOT NULL AND customer_id IS NOT NULL"))})
  WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at))
WHERE k = 1 OR customer_segment IS DISTINCT FROM p_seg OR city IS DISTINCT FROM p_city
   OR state IS DISTINCT FROM p_state OR email IS DISTINCT FROM p_email
"""

DIM_DATE_SQL = f"""
SELECT d AS date_day, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(d) AS INTEGER) AS year_num, CAST(quarter(d) AS INTEGER) AS quarter_num,
       'Q' || quarter(d) AS quarter_name, year(d) || '-Q' || quarter(d) AS year_quarter,
       CAST(month(d) AS INTEGER) AS month_num, strftime(d, '%b') AS month_short_name,
       strftime(d, '%B') AS month_long_name, strftime(d, '%Y-%m') AS year_month,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(date_trunc('week', d) AS DATE) AS week_start_date,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) AS INTEGER) AS day_of_week_num,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year, strftime(d, '%A') AS day_name,
       strftime(d, '%a') AS day_short_name,
       dayofweek(d) IN (0, 6) AS is_weekend, dayofweek(d) NOT IN (0, 6) AS is_weekday,
       d = date_trunc('month', d) AS is_first_day_of_month, d = last_day(d) AS is_last_day_of_month,
       d = {AS_OF} AS is_today,
       d BETWEEN date_trunc('month', {AS_OF}) AND {AS_OF} AS is_current_month,
       year(d) = year({AS_OF}) AS is_current_year
FROM (SELECT CAST(DATE '2023-01-01' + i * INTERVAL 1 DAY AS DATE) AS d
      FROM range(1827) t(i))
"""

DIM_CUSTOMERS_SQL = f"""
SELECT c.customer_sk, c.customer_id, c.first_name, c.last_name, c.full_name, c.email, c.phone,
       c.city, c.state, c.country, c.signup_date, c.customer_segment,
       CAST(coalesce(s.total_orders, 0) AS BIGINT) AS total_orders,
       coalesce(s.lifetime_value, 0.0) AS lifetime_value,
       s.first_order_date, s.last_order_date,
       coalesce(s.avg_order_value, 0.0) AS avg_order_value,
       CAST({AS_OF} - c.signup_date AS INTEGER) AS days_since_signup,
       CAST({AS_OF} - s.last_order_date AS INTEGER) AS days_since_last_order,
       CASE WHEN coalesce(s.lifetime_value, 0) >= 500 THEN 'High Value'
            WHEN coalesce(s.lifetime_value, 0) >= 100 THEN 'Mid Value'
            WHEN coalesce(s.lifetime_value, 0) > 0 THEN 'Low Value' ELSE 'No Orders' END AS value_tier,
       c._ingested_at
FROM stg_customers c LEFT JOIN (
    SELECT customer_id, count(*) AS total_orders, {_money_sum('net_amount')} AS lifetime_value,
           {_money_avg('net_amount')} AS avg_order_value,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM stg_orders GROUP BY customer_id) s ON c.customer_id = s.customer_id
"""

DIM_PRODUCTS_SQL = f"""
SELECT p.product_sk, p.product_id, p.product_name, p.category, p.subcategory, p.brand,
       p.cost_price, p.list_price, p.margin_pct, p.is_active, p.created_date,
       CAST(coalesce(s.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(s.total_units_sold, 0) AS BIGINT) AS total_units_sold,
       coalesce(s.total_revenue, 0.0) AS total_revenue,
       coalesce(s.avg_selling_price, 0.0) AS avg_selling_price,
       s.first_sold_date, s.last_sold_date,
       CASE WHEN coalesce(s.total_revenue, 0) >= 1000 THEN 'Top Seller'
            WHEN coalesce(s.total_revenue, 0) >= 200 THEN 'Mid Seller'
            WHEN coalesce(s.total_revenue, 0) > 0 THEN 'Low Seller' ELSE 'Never Sold' END
            AS performance_tier,
       CASE WHEN p.list_price >= 200 THEN 'Premium' WHEN p.list_price >= 50 THEN 'Mid Range'
            ELSE 'Budget' END AS price_tier,
       p._ingested_at
FROM stg_products p LEFT JOIN (
    SELECT product_id, count(*) AS total_orders, sum(quantity) AS total_units_sold,
           {_money_sum('net_amount')} AS total_revenue,
           {_money_avg('unit_price')} AS avg_selling_price,
           min(order_date) AS first_sold_date, max(order_date) AS last_sold_date
    FROM stg_orders GROUP BY product_id) s ON p.product_id = s.product_id
"""

FCT_ORDERS_SQL = f"""
SELECT {_sk('o.order_id')} AS order_sk, o.order_id, c.customer_sk, p.product_sk,
       d.date_key AS order_date_key, o.status AS order_status, o.region, o.order_date,
       o.ship_date, CAST(o.ship_date - o.order_date AS INTEGER) AS days_to_ship,
       c.customer_segment, c.value_tier AS customer_value_tier,
       p.category AS product_category, p.subcategory AS product_subcategory,
       p.price_tier AS product_price_tier, d.year_num AS order_year,
       d.quarter_name AS order_quarter, d.month_short_name AS order_month,
       d.is_weekend AS ordered_on_weekend, o.quantity, o.unit_price, o.discount, o.net_amount,
       CASE WHEN o.status = 'RETURNED' THEN -o.net_amount ELSE o.net_amount END + 0.0 AS revenue,
       CASE WHEN o.status = 'RETURNED' THEN 1 ELSE 0 END AS is_returned,
       CASE WHEN o.discount > 0 THEN 1 ELSE 0 END AS has_discount,
       o._ingested_at, o._source_file
FROM stg_orders o
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
LEFT JOIN dim_products p ON o.product_id = p.product_id
LEFT JOIN dim_date d ON o.order_date = d.date_day
"""

_CHAIN = [
    ("stg_orders", STG_ORDERS_SQL),
    ("stg_customers", STG_CUSTOMERS_SQL),
    ("stg_products", STG_PRODUCTS_SQL),
    ("dim_date", DIM_DATE_SQL),
    ("dim_customers", DIM_CUSTOMERS_SQL),
    ("dim_products", DIM_PRODUCTS_SQL),
    ("fct_orders", FCT_ORDERS_SQL),
    ("snap_customers", SNAPSHOT_CUSTOMERS_SQL),
]

_ORDER_METRICS_SELECT = f"""
{_money_sum('revenue')} AS total_revenue,
CAST(sum(CASE WHEN order_status = 'COMPLETED' THEN CAST(revenue AS DECIMAL(18,4)) END) AS DOUBLE)
    AS completed_revenue,
{_money_avg('revenue')} AS avg_order_value,
{_money_sum('discount')} AS total_discount_given,
{_money_sum('net_amount')} AS total_net_amount,
count(order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
CAST(sum(is_returned) AS BIGINT) AS return_count,
CAST(sum(is_returned) AS DOUBLE) / nullif(count(order_id), 0) AS return_rate,
avg(days_to_ship) AS avg_days_to_ship
"""

# Final SELECTs of each result, over the chain above.
FINAL_SQL = {
    "stg_orders": "SELECT * FROM stg_orders",
    "stg_customers": "SELECT * FROM stg_customers",
    "stg_products": "SELECT * FROM stg_products",
    "dim_customers": "SELECT * FROM dim_customers",
    "dim_products": "SELECT * FROM dim_products",
    "fct_orders": "SELECT * FROM fct_orders",
    "order_metrics_overall": f"SELECT {_ORDER_METRICS_SELECT} FROM fct_orders",
    "customer_metrics_overall": f"""
        SELECT count(customer_id) AS customer_count,
               {_money_sum('lifetime_value')} AS total_customer_ltv,
               {_money_avg('lifetime_value')} AS avg_customer_ltv,
               avg(days_since_last_order) AS avg_days_since_last_order
        FROM dim_customers""",
    "revenue_by_region": f"""
        SELECT region, {_money_sum('revenue')} AS total_revenue, count(order_id) AS order_count
        FROM fct_orders GROUP BY region""",
    "order_metrics_by_month": f"""
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS metric_time,
               {_money_sum('revenue')} AS total_revenue, count(order_id) AS order_count,
               CAST(sum(is_returned) AS BIGINT) AS return_count,
               CAST(sum(is_returned) AS DOUBLE) / nullif(count(order_id), 0) AS return_rate
        FROM fct_orders GROUP BY 1""",
    "revenue_by_segment_month": f"""
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS metric_time, customer_segment,
               {_money_sum('revenue')} AS total_revenue, count(order_id) AS order_count,
               CAST(sum(is_returned) AS BIGINT) AS return_count,
               CAST(sum(is_returned) AS DOUBLE) / nullif(count(order_id), 0) AS return_rate
        FROM fct_orders GROUP BY 1, 2""",
    "revenue_by_customer_state": f"""
        SELECT c.state AS customer_state, {_money_sum('f.revenue')} AS total_revenue,
               count(f.order_id) AS order_count
        FROM fct_orders f LEFT JOIN dim_customers c ON f.customer_sk = c.customer_sk
        GROUP BY 1""",
    "cumulative_revenue_daily": f"""
        SELECT d AS metric_time, CAST(sum(CAST(o.rev AS DECIMAL(18,4))) AS DOUBLE) AS cumulative_revenue
        FROM (SELECT CAST(x AS DATE) AS d FROM generate_series(
                 (SELECT greatest(min(order_date), DATE '2020-01-01') FROM fct_orders),
                 {SPINE_END}, INTERVAL 1 DAY) g(x)) s
        JOIN (SELECT order_date, sum(revenue) AS rev FROM fct_orders
              WHERE order_date IS NOT NULL GROUP BY 1) o ON o.order_date <= s.d
        GROUP BY 1""",
    "return_rate_by_category": """
        SELECT product_category, count(order_id) AS order_count,
               CAST(sum(is_returned) AS BIGINT) AS return_count,
               CAST(sum(is_returned) AS DOUBLE) / nullif(count(order_id), 0) AS return_rate
        FROM fct_orders GROUP BY 1""",
    "shipping_time_by_region": """
        SELECT region, avg(days_to_ship) AS avg_days_to_ship, count(order_id) AS order_count
        FROM fct_orders GROUP BY 1""",
    "discount_by_price_tier": f"""
        SELECT product_price_tier, {_money_sum('discount')} AS total_discount_given,
               {_money_sum('net_amount')} AS total_net_amount,
               CAST(sum(quantity) AS BIGINT) AS units_sold
        FROM fct_orders GROUP BY 1""",
    "customer_segments": f"""
        SELECT customer_segment, value_tier, count(customer_id) AS customer_count,
               {_money_sum('lifetime_value')} AS total_customer_ltv,
               {_money_avg('lifetime_value')} AS avg_customer_ltv
        FROM dim_customers GROUP BY 1, 2""",
    "product_performance": f"""
        SELECT category, performance_tier, count(product_id) AS product_count,
               CAST(sum(total_units_sold) AS BIGINT) AS units_sold,
               {_money_sum('total_revenue')} AS total_revenue
        FROM dim_products GROUP BY 1, 2""",
    "customer_metrics_by_signup_month": f"""
        SELECT CAST(date_trunc('month', signup_date) AS DATE) AS metric_time,
               count(customer_id) AS customer_count,
               {_money_sum('lifetime_value')} AS total_customer_ltv,
               {_money_avg('lifetime_value')} AS avg_customer_ltv
        FROM dim_customers GROUP BY 1""",
    "fiscal_year_revenue": f"""
        SELECT CAST(CASE WHEN month(order_date) >= 2 THEN year(order_date)
                         ELSE year(order_date) - 1 END AS INTEGER) AS fiscal_year,
               {_money_sum('revenue')} AS total_revenue, count(order_id) AS order_count
        FROM fct_orders GROUP BY 1""",
    "months_to_first_order": """
        SELECT customer_sk, customer_id,
               CAST((year(first_order_date) * 12 + month(first_order_date))
                    - (year(signup_date) * 12 + month(signup_date)) AS INTEGER)
                   AS months_to_first_order
        FROM dim_customers WHERE signup_date IS NOT NULL AND first_order_date IS NOT NULL""",
    "completed_revenue_by_month": """
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS metric_time,
               CAST(sum(CASE WHEN order_status = 'COMPLETED'
                             THEN CAST(revenue AS DECIMAL(18,4)) END) AS DOUBLE) AS completed_revenue
        FROM fct_orders GROUP BY 1""",
    "order_metrics_filtered": f"""
        SELECT customer_segment, {_money_sum('revenue')} AS total_revenue,
               count(order_id) AS order_count,
               CAST(sum(is_returned) AS DOUBLE) / nullif(count(order_id), 0) AS return_rate
        FROM fct_orders WHERE region = 'NORTH'
          AND order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
        GROUP BY 1""",
    "metrics_across_models_by_month": f"""
        SELECT coalesce(o.m, c.m) AS metric_time, o.total_revenue, o.order_count,
               c.customer_count, c.avg_customer_ltv
        FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m,
                     {_money_sum('revenue')} AS total_revenue, count(order_id) AS order_count
              FROM fct_orders GROUP BY 1) o
        FULL JOIN (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS m,
                          count(customer_id) AS customer_count,
                          {_money_avg('lifetime_value')} AS avg_customer_ltv
                   FROM dim_customers GROUP BY 1) c ON o.m IS NOT DISTINCT FROM c.m""",
}


_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _bad_number(field: str) -> str:
    return (f"SELECT order_id, _source_file, _ingested_at, '{field}' AS field, {field} AS value, "
            f"'not_number' AS reason FROM raw_orders WHERE {field} IS NOT NULL "
            f"AND NOT regexp_matches({field}, '{_NUMBER}')")


def _bad_date(field: str) -> str:
    return (f"SELECT order_id, _source_file, _ingested_at, '{field}' AS field, {field} AS value, "
            f"'bad_date' AS reason FROM raw_orders WHERE {field} IS NOT NULL "
            f"AND ({date_sql(field)}) IS NULL")


def _per_raw(expr: str) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS tbl, {expr} FROM {t}"
                              for t in ("raw_customers", "raw_orders", "raw_products"))


def _order_week_month(unit: str, metrics: str) -> str:
    return (f"SELECT CAST(date_trunc('{unit}', order_date) AS DATE) AS m, {metrics} "
            f"FROM fct_orders GROUP BY 1")


FINAL_SQL.update({
    "incremental_stg_orders": INCREMENTAL_STG_ORDERS_SQL,
    "incremental_stg_customers": INCREMENTAL_STG_CUSTOMERS_SQL,
    "incremental_stg_products": INCREMENTAL_STG_PRODUCTS_SQL,
    "snapshot_customers": "SELECT * FROM snap_customers",
    "customers_as_of": """
        SELECT * FROM snap_customers WHERE valid_from <= TIMESTAMP '2024-06-30 00:00:00'
          AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-06-30 00:00:00')""",
    "raw_row_counts": _per_raw("count(*) AS rows"),
    "load_high_water_marks": _per_raw(
        "coalesce(max(_ingested_at), TIMESTAMP '1900-01-01 00:00:00') AS high_water_mark"),
    "source_freshness": """
        SELECT tbl, m AS max_loaded_at, age AS age_hours,
               CASE WHEN m IS NULL OR age > 24 THEN 'error' WHEN age > 6 THEN 'warn'
                    ELSE 'pass' END AS status
        FROM (SELECT tbl, m, date_diff('microsecond', m, TIMESTAMP '2025-01-16 08:00:00')
                             / 3600000000.0 AS age
              FROM (""" + _per_raw("max(_ingested_at) AS m") + "))",
    "invalid_order_statuses": """
        SELECT status, count(*) AS n FROM raw_orders WHERE status IS NOT NULL
          AND status NOT IN ('completed', 'pending', 'returned') GROUP BY 1""",
    "bronze_duplicate_customer_ids": """
        SELECT customer_id, count(*) AS n FROM raw_customers WHERE customer_id IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1""",
    "duplicate_order_ids": """
        SELECT order_id, count(*) AS n FROM stg_orders WHERE order_id IS NOT NULL
        GROUP BY 1 HAVING count(*) > 1""",
    "orphan_order_references": """
        SELECT order_sk, order_id, 'customer' AS ref, customer_id AS ref_id FROM stg_orders o
        WHERE customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)
        UNION ALL
        SELECT order_sk, order_id, 'product', product_id FROM stg_orders o
        WHERE product_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = o.product_id)""",
    "load_file_summary": """
        SELECT _source_file, count(*) AS rows, count(DISTINCT order_id) AS distinct_order_ids,
               max(_ingested_at) AS loaded_at FROM raw_orders GROUP BY 1""",
    "validate_raw_orders": " UNION ALL ".join(
        [_bad_number(f) for f in ("order_id", "quantity", "unit_price", "discount")]
        + [_bad_date(f) for f in ("order_date", "ship_date")]),
    "revenue_trend_monthly": f"""
        WITH months AS (
          SELECT CAST(x AS DATE) AS m FROM generate_series(
            (SELECT CAST(date_trunc('month', min(order_date)) AS DATE) FROM fct_orders),
            DATE '2026-01-01', INTERVAL 1 MONTH) g(x)),
        daily AS (SELECT order_date, sum(CAST(revenue AS DECIMAL(18,4))) AS rev
                  FROM fct_orders WHERE order_date IS NOT NULL GROUP BY 1)
        SELECT m AS metric_time,
               (SELECT CAST(sum(rev) AS DOUBLE) FROM daily
                 WHERE date_trunc('month', order_date) = m) AS total_revenue,
               (SELECT CAST(coalesce(sum(rev), 0) AS DOUBLE) FROM daily
                 WHERE order_date <= least(last_day(m), {SPINE_END})) AS cumulative_revenue
        FROM months""",
    "cumulative_revenue_by_region": f"""
        WITH daily AS (SELECT region, order_date, sum(CAST(revenue AS DECIMAL(18,4))) AS rev
                       FROM fct_orders WHERE order_date IS NOT NULL GROUP BY 1, 2),
        firsts AS (SELECT region, min(order_date) AS f FROM daily GROUP BY 1),
        days AS (SELECT r.region, CAST(x AS DATE) AS d FROM firsts r,
                 generate_series(greatest(r.f, DATE '2020-01-01'), {SPINE_END},
                                 INTERVAL 1 DAY) g(x))
        SELECT days.region, days.d AS metric_time,
               CAST(sum(daily.rev) AS DOUBLE) AS cumulative_revenue
        FROM days JOIN daily ON daily.region IS NOT DISTINCT FROM days.region
                             AND daily.order_date <= days.d
        GROUP BY 1, 2""",
    "executive_weekly_report": f"""
        SELECT coalesce(o.m, c.m) AS metric_time, o.total_revenue, o.order_count, o.return_rate,
               c.avg_customer_ltv
        FROM ({_order_week_month('week', _money_sum('revenue') + " AS total_revenue, "
              "count(order_id) AS order_count, CAST(sum(is_returned) AS DOUBLE) / "
              "nullif(count(order_id), 0) AS return_rate")}) o
        FULL JOIN (SELECT CAST(date_trunc('week', signup_date) AS DATE) AS m,
                          {_money_avg('lifetime_value')} AS avg_customer_ltv
                   FROM dim_customers GROUP BY 1) c ON o.m IS NOT DISTINCT FROM c.m""",
    "stream_revenue_by_order_day": """
        SELECT order_date,
               CAST(sum(CAST(CASE WHEN status = 'RETURNED' THEN -net_amount ELSE net_amount END
                             AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
               count(*) AS order_count
        FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1""",
    "stream_landing_monitor": """
        WITH d AS (SELECT file_name, arrived_at, count(*) FILTER (WHERE line_no > 1) AS lines
                   FROM landing_lines GROUP BY 1, 2),
        f AS (SELECT split_part(file_name, '_', 1) AS feed, file_name, count(*) AS n,
                     arg_min(lines, arrived_at) AS first_lines, max(arrived_at) AS last
              FROM d GROUP BY 1, 2)
        SELECT feed, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS files,
               count(*) FILTER (WHERE n > 1) AS redelivered_files,
               CAST(sum(first_lines) AS BIGINT) AS data_lines, max(last) AS last_arrived_at
        FROM f GROUP BY 1""",
    "export_fct_orders": "SELECT * FROM fct_orders",
    "export_dim_customers": "SELECT * FROM dim_customers",
})


def _check_sql(ch) -> str:
    t, c = ch.table, ch.column
    if ch.kind == "not_null":
        n = f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"
    elif ch.kind == "unique":
        n = (f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
             f"GROUP BY {c} HAVING count(*) > 1))")
    elif ch.kind == "accepted_values":
        vals = ", ".join("'" + v.replace("'", "''") + "'" for v in ch.values)
        n = f"(SELECT count(DISTINCT {c}) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}))"
    else:
        n = (f"(SELECT count(*) FROM {t} x WHERE {c} IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM {ch.parent} p WHERE p.{ch.parent_field} = x.{c}))")
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ch.kind}' AS check_name, "
            f"CAST({n} AS BIGINT) AS failures, CASE WHEN {n} = 0 THEN 'pass' ELSE 'fail' END "
            f"AS status")


def _report_sql(checks) -> str:
    return " UNION ALL ".join(_check_sql(ch) for ch in checks)


def _audit_sql() -> str:
    rows = []
    for model in ("dim_customers", "dim_products", "fct_orders"):
        rows.append(
            f"SELECT 'run-0001' AS run_id, '{model}' AS model_name, 'GOLD' AS schema_name, "
            f"'RETAIL' AS database_name, 'table' AS materialization, "
            f"TIMESTAMP '2025-01-15 12:00:00' AS run_started_at, "
            f"TIMESTAMP '2025-01-15 12:00:00' AS run_completed_at, "
            f"(SELECT count(*) FROM {model}) AS row_count, 'success' AS status, "
            f"'martflow-0.1' AS engine_version, 'dev' AS target_name")
    return " UNION ALL ".join(rows)


def _quality_statements() -> dict[str, str]:
    from martflow.operators import quality
    return {"quality_report_bronze": _report_sql(quality.BRONZE_CHECKS),
            "quality_report_silver": _report_sql(quality.SILVER_CHECKS),
            "quality_report_gold": _report_sql(quality.GOLD_CHECKS)}


FINAL_SQL["build_star_schema"] = _audit_sql()

# One CSV field: double-quoted chunks (a quote inside written twice) and other characters.
_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^,"])*'
_FEED_FIELDS = {"orders": ORDER_FIELDS, "customers": _CUSTOMER_FIELDS, "products": _PRODUCT_FIELDS}


def _csv_value(part: str) -> str:
    text = f"""replace(regexp_replace({part}, '"((?:[^"]|"")*)"', '\\1', 'g'), '""', '"')"""
    return f"CASE WHEN {part} = 'NULL' OR {text} = '' THEN NULL ELSE {text} END"


def load_sql(feed: str, stamp: str) -> str:
    """Rows loaded from the waiting ``feed`` files, stamped with the SQL expression ``stamp``
    (which may use ``first_arrival``)."""
    fields = _FEED_FIELDS[feed]
    cols = ", ".join(f"{_csv_value(f'parts[{i + 1}]')} AS {c}" for i, c in enumerate(fields))
    return f"""
SELECT {cols}, CAST({stamp} AS TIMESTAMP) AS _ingested_at, file_name AS _source_file
FROM (
  SELECT l.file_name, f.first_arrival,
         CASE WHEN regexp_full_match(l.line, '{_CSV_FIELD}(?:,{_CSV_FIELD})*')
              THEN regexp_extract_all(',' || l.line, ',({_CSV_FIELD})', 1) END AS parts
  FROM landing_lines l
  JOIN (SELECT file_name, min(arrived_at) AS first_arrival FROM landing_lines
        WHERE starts_with(file_name, '{feed}_') GROUP BY 1) f
    ON l.file_name = f.file_name AND l.arrived_at = f.first_arrival
  WHERE l.line_no > 1) p
WHERE file_name NOT IN (
  SELECT l.file_name FROM landing_lines l
  JOIN (SELECT file_name, min(arrived_at) AS first_arrival FROM landing_lines
        WHERE starts_with(file_name, '{feed}_') GROUP BY 1) f
    ON l.file_name = f.file_name AND l.arrived_at = f.first_arrival
  WHERE l.line_no > 1 AND (NOT regexp_full_match(l.line, '{_CSV_FIELD}(?:,{_CSV_FIELD})*')
        OR len(regexp_extract_all(',' || l.line, ',({_CSV_FIELD})', 1)) <> {len(fields)}))
"""


_LOAD_NOW = "TIMESTAMP '2025-01-23 06:00:00'"

FINAL_SQL.update({
    "load_order_files": load_sql("orders", _LOAD_NOW),
    "load_customer_files": load_sql("customers", _LOAD_NOW),
    "load_product_files": load_sql("products", _LOAD_NOW),
    "stream_ingest_orders": load_sql("orders", "first_arrival"),
    "stream_ingest_customers": load_sql("customers", "first_arrival"),
    "daily_orders_increment": f"""
        WITH loaded AS ({load_sql("orders", _LOAD_NOW)}),
        target AS ({orders_select(dedup_sql("raw_orders", "order_id", ORDER_FIELDS,
                                            where="_ingested_at IS NOT NULL"))}),
        delta AS ({orders_select(dedup_sql("loaded", "order_id", ORDER_FIELDS))})
        SELECT * FROM target WHERE order_id IS NULL
           OR order_sk NOT IN (SELECT order_sk FROM delta WHERE order_id IS NOT NULL)
        UNION ALL SELECT * FROM delta""",
})


def _rejections_sql(feed: str) -> str:
    width = len(_FEED_FIELDS[feed])
    return f"""
SELECT '{feed}' AS feed, file_name, arrived_at, min(line_no) AS first_bad_line,
       CAST(arg_min(n, line_no) AS INTEGER) AS fields
FROM (
  SELECT l.file_name, l.arrived_at, l.line_no,
         CASE WHEN regexp_full_match(l.line, '{_CSV_FIELD}(?:,{_CSV_FIELD})*')
              THEN len(regexp_extract_all(',' || l.line, ',({_CSV_FIELD})', 1)) ELSE -1 END AS n
  FROM landing_lines l
  JOIN (SELECT file_name, min(arrived_at) AS first_arrival FROM landing_lines
        WHERE starts_with(file_name, '{feed}_') GROUP BY 1) f
    ON l.file_name = f.file_name AND l.arrived_at = f.first_arrival
  WHERE l.line_no > 1)
WHERE n <> {width}
GROUP BY 1, 2, 3"""


FINAL_SQL.update({
    "revenue_by_category_month": f"""
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS metric_time, product_category,
               {_money_sum('revenue')} AS total_revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
               CAST(sum(is_returned) AS DOUBLE) / nullif(count(order_id), 0) AS return_rate
        FROM fct_orders GROUP BY 1, 2""",
    "load_rejections": " UNION ALL ".join(_rejections_sql(f) for f in _FEED_FIELDS),
    "customer_history_changes": """
        SELECT customer_id, count(*) - 1 AS changes, max(valid_from) AS current_since
        FROM snap_customers GROUP BY 1""",
})


def with_tables(final: str) -> str:
    """``final`` preceded by the silver, gold and history tables as common table expressions."""
    ctes = ",\n".join(f"{n} AS ({body})" for n, body in _CHAIN)
    final = final.strip()
    if final.upper().startswith("WITH "):
        return f"WITH {ctes},\n{final[5:]}"
    return f"WITH {ctes}\n{final}"


def statement(name: str) -> str:
    """The full DuckDB statement for result ``name``, over the raw tables as views."""
    return with_tables({**FINAL_SQL, **_quality_statements()}[name])


def names() -> list[str]:
    return list(FINAL_SQL) + list(_quality_statements())
