"""The warehouse over several days, reports over stored tables, and large files read in parts."""

import datetime as dt
import tempfile

import duckdb
import pytest
from compare import duckdb_rows, mismatches, register_tables

from martflow import jobs
from martflow.functions.columns import date_diff, date_floor
from martflow.plans import  stored_reports
from martflow.plans.gold import read_table


@pytest.mark.parametrize("report, sql", [
    (stored_reports.gold_tables_from_storage, stored_reports.DASHBOARD_REPORTS_SQL),
    (stored_reports.customer_retention, stored_reports.CUSTOMER_RETENTION_SQL)])
def test_stored_reports_equal_sql(spark, sf01, report, sql):
    con = duckdb.connect()
    register_tables(con, sf01, ["gold_fct_orders", "gold_dim_customers", "gold_dim_products"])
    assert not mismatches(report(spark, sf01).collect(), duckdb_rows(con, sql))


def test_recency_moves_with_the_day(spark, sf001):
    day = dt.date(2025, 3, 1)
    one, two = ({r["customer_sk"]: r for r in stored_reports.refresh_customer_recency(
        spark, sf001, day + dt.timedelta(days=i)).collect()} for i in (0, 1))
    assert len(one) == read_table(spark, sf001, "gold_dim_customers").count()
    for key, r in one.items():
        for days, since in (("days_since_signup", "signup_date"), ("days_since_last_order", "last_order_date")):
            assert r[days] == (None if r[since] is None else (day - r[since]).days)
            assert two[key][days] == (None if r[days] is None else r[days] + 1)


def test_units_below_a_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 3, 1, 1, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(*[date_diff(p, "a", "b").alias(p) for p in ("hour", "minute", "second")],
                  date_diff("hour", "b", "a").alias("back"), date_floor("hour", "a").alias("floor")).first()
    assert tuple(r) == (2, 61, 3602, -2, dt.datetime(2024, 2, 29, 23))


def test_report_by_region_reads_orders_only(spark, sf001):
    report = jobs.revenue_by_region(spark, sf001)
    assert [f.rsplit("/", 1)[1] for f in report.inputFiles()] == ["raw_orders.parquet"]
