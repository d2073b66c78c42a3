"""The ten-order sample worked out by hand: silver, dimensions, fact and every metric."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.plans import marts, metrics, staging
from martflow.plans.metrics import MetricTables, query_metrics
from martflow.schemas import raw_defaults

LOADED = dt.datetime(2024, 1, 6, 8, 0)
AS_OF = dt.date(2025, 1, 15)

# Made-up sample orders for the test, with the expected results worked out by hand.
# (order, customer, product, order date, days to ship, status, qty, price, discount, region)
ORDERS = [
    ("1001", "C001", "P101", "2024-01-01", 2, "completed", "2", "29.99", "0", "North"),
    ("1002", "C002", "P102", "2024-01-01", 3, "completed", "1", "149.99", "10", "South"),
    ("1003", "C003", "P103", "2024-01-02", 3, "completed", "3", "9.99", "0", "East"),
    ("1004", "C001", "P104", "2024-01-02", 4, "returned", "1", "79.99", "5", "North"),
    ("1005", "C004", "P101", "2024-01-03", 4, "completed", "4", "29.99", "0", "West"),
    ("1006", "C005", "P105", "2024-01-03", 5, "completed", "2", "199.99", "20", "South"),
    ("1007", "C002", "P102", "2024-01-04", 5, "completed", "1", "149.99", "0", "South"),
    ("1008", "C006", "P103", "2024-01-04", 6, "pending", "5", "9.99", "0", "East"),
    ("1009", "C007", "P106", "2024-01-05", 6, "completed", "1", "299.99", "15", "West"),
    ("1010", "C003", "P101", "2024-01-05", 7, "completed", "2", "29.99", "0", "East"),
]
SEGMENTS = {"C001": "Premium", "C002": "Standard", "C003": "Standard", "C004": "Premium",
            "C005": "Standard", "C006": "Premium", "C007": "Standard"}
PRODUCTS = [("P101", "12", "29.99"), ("P102", "65", "149.99"), ("P103", "2", "9.99"),
            ("P104", "25", "79.99"), ("P105", "85", "199.99"), ("P106", "90", "299.99")]


@pytest.fixture(scope="module")
def star(spark):
    rows = []
    for o, c, p, d, ship, st, q, price, disc, reg in ORDERS:
        sd = (dt.date.fromisoformat(d) + dt.timedelta(days=ship)).isoformat()
        rows.append((o, c, p, d, sd, st, q, price, disc, reg))
    cols = "order_id customer_id product_id order_date ship_date status quantity unit_price " \
           "discount region"
    schema = ", ".join(f"{c} string" for c in cols.split())
    raw_o = raw_defaults(spark.createDataFrame(rows, schema), "orders", LOADED)
    cust = [(k, f"First{k}", f"Last{k}", f"{k.lower()}@example.test", "555-0100", "city",
             "st", "us", "2023-06-01", seg) for k, seg in SEGMENTS.items()]
    raw_c = raw_defaults(spark.createDataFrame(
        cust, "customer_id string, first_name string, last_name string, email string, "
              "phone string, city string, state string, country string, signup_date string, "
              "customer_segment string"), "customers", LOADED)
    prod = [(p, f"Name {p}", "cat", "sub", "brand", cost, lp, "true", "2023-01-01")
            for p, cost, lp in PRODUCTS]
    raw_p = raw_defaults(spark.createDataFrame(
        prod, "product_id string, product_name string, category string, subcategory string, "
              "brand string, cost_price string, list_price string, is_active string, "
              "created_date string"), "products", LOADED)
    so, sc, sp = staging.stg_orders(raw_o), staging.stg_customers(raw_c), staging.stg_products(raw_p)
    dc = marts.dim_customers(sc, so, AS_OF)
    dp = marts.dim_products(sp, so)
    fct = marts.fct_orders(so, dc, dp, marts.dim_date(spark, AS_OF))
    return MetricTables(fct, dc, AS_OF), dc, dp, fct


def test_fact_rows(star):
    _, _, _, fct = star
    got = {r["order_id"]: (r["days_to_ship"], r["net_amount"], r["revenue"])
           for r in fct.collect()}
    assert got[1001] == (2, 59.98, 59.98)
    assert got[1004] == (4, 74.99, -74.99)
    assert got[1009] == (6, 284.99, 284.99)
    assert fct.filter(F.col("order_sk") == "b8c37e33defde51cf91e1e03e51657da").count() == 1


def test_dimensions(star):
    _, dc, dp, _ = star
    c = {r["customer_id"]: (r["total_orders"], r["lifetime_value"], r["value_tier"])
         for r in dc.collect()}
    assert c["C001"] == (2, 134.97, "Mid Value")
    assert c["C003"] == (2, 89.95, "Low Value")
    p = {r["product_id"]: (r["margin_pct"], r["total_orders"], r["total_units_sold"],
                           r["total_revenue"], r["performance_tier"], r["price_tier"])
         for r in dp.collect()}
    assert p["P101"] == (59.99, 3, 8, 239.92, "Mid Seller", "Budget")
    assert p["P103"] == (79.98, 2, 8, 79.92, "Low Seller", "Budget")
    assert p["P106"] == (70.0, 1, 1, 284.99, "Mid Seller", "Premium")


def test_overall_metrics(star):
    t = star[0]
    r = query_metrics(t, ["total_revenue", "completed_revenue", "avg_order_value",
                          "total_discount_given", "total_net_amount", "order_count",
                          "units_sold", "return_count", "return_rate", "avg_days_to_ship",
                          "customer_count", "avg_customer_ltv", "total_customer_ltv"]).first()
    assert r["total_revenue"] == pytest.approx(1179.80)
    assert r["completed_revenue"] == pytest.approx(1204.84)
    assert r["avg_order_value"] == pytest.approx(117.98)
    assert r["total_discount_given"] == pytest.approx(50.0)
    assert r["total_net_amount"] == pytest.approx(1329.78)
    assert (r["order_count"], r["units_sold"], r["return_count"]) == (10, 22, 1)
    assert r["return_rate"] == pytest.approx(0.1)
    assert r["avg_days_to_ship"] == pytest.approx(4.5)
    assert r["customer_count"] == 7
    assert r["avg_customer_ltv"] == pytest.approx(189.968571, abs=1e-6)
    assert r["total_customer_ltv"] == pytest.approx(1329.78)


def test_sliced_and_cumulative(star):
    t = star[0]
    by_region = {r["region"]: r["total_revenue"]
                 for r in query_metrics(t, ["total_revenue"], by=["region"]).collect()}
    assert by_region == pytest.approx({"EAST": 139.90, "NORTH": -15.01, "SOUTH": 649.96,
                                       "WEST": 404.95})
    by_seg = {r["customer_segment"]: r["total_revenue"]
              for r in query_metrics(t, ["total_revenue"], by=["customer_segment"]).collect()}
    assert by_seg == pytest.approx({"Premium": 154.90, "Standard": 1024.90})
    cum = query_metrics(t, ["cumulative_revenue"], grain="day").orderBy("metric_time")
    first5 = [r["cumulative_revenue"] for r in cum.limit(5).collect()]
    assert first5 == pytest.approx([199.97, 154.95, 634.89, 834.83, 1179.80])
    last = cum.orderBy(F.col("metric_time").desc()).first()
    assert last["metric_time"] == dt.date(2026, 1, 15)
    assert last["cumulative_revenue"] == pytest.approx(1179.80)
    # The start date trims the output only after the running sum.
    trimmed = query_metrics(t, ["cumulative_revenue"], grain="day", start="2024-01-03")
    assert trimmed.orderBy("metric_time").first()["cumulative_revenue"] == pytest.approx(634.89)


def test_rules(star):
    t = star[0]
    with pytest.raises(ValueError):
        query_metrics(t, ["customer_count"], by=["region"])
    both = query_metrics(t, ["order_count", "customer_count"], grain="month").collect()
    months = {r["metric_time"]: (r["order_count"], r["customer_count"]) for r in both}
    assert months[dt.date(2024, 1, 1)] == (10, None)
    assert months[dt.date(2023, 6, 1)] == (None, 7)
    assert metrics.ALL_METRICS
