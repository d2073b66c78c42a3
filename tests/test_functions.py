import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import mismatches
from martflow.functions import columns as C
from martflow.plans import marts, reference_sql


def _one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_segment_and_flag(spark):
    assert [_one(spark, C.normalize_segment, v) for v in [" PREMIUM ", "gold", None, "standard"]] \
        == ["Premium", "Unknown", "Unknown", "Standard"]
    assert [_one(spark, C.parse_flag, v) for v in [" TRUE ", "false", "yes", "1", None]] \
        == [True, False, None, None, None]


def test_title_case(spark):
    assert _one(spark, C.title_case, " winston-salem ") == "Winston-Salem"
    assert _one(spark, C.title_case, "mercorpe & merkamo") == "Mercorpe & Merkamo"
    assert _one(spark, C.title_case, "HEALTH-BEAUTY") == "Health-Beauty"


def test_strict_casts(spark):
    assert _one(spark, C.strict_int, "2.5") == 3
    assert _one(spark, C.strict_int, " -2.5 ") == -3
    assert _one(spark, C.strict_int, "01001") == 1001
    assert _one(spark, C.strict_int, None) is None
    with pytest.raises(Exception, match="not an integer"):
        _one(spark, C.strict_int, "abc")
    with pytest.raises(Exception, match="not a number"):
        _one(spark, C.strict_double, "12,5")


def test_parse_date(spark):
    assert _one(spark, C.parse_date, "2024-6-7") == dt.date(2024, 6, 7)
    assert _one(spark, C.parse_date, "2024-02-30") is None
    assert _one(spark, C.parse_date, "05/06/2024") is None
    assert _one(spark, C.parse_date, "TBD") is None


def test_money_and_margin(spark):
    df = spark.createDataFrame([(29.99, 0.0, 2, 29.99, 12.0), (10.0, 0.0, 1, 0.0, 1.0)],
                               "p double, d double, q long, lp double, cp double")
    rows = df.select(C.net_amount("p", "d", "q").alias("n"),
                     C.margin_pct("lp", "cp").alias("m")).collect()
    assert rows[0]["n"] == 59.98 and rows[0]["m"] == 59.99
    assert rows[1]["m"] is None


def test_tiers(spark):
    vals = [500.0, 499.99, 100.0, 99.99, 0.0, None]
    assert [_one(spark, C.value_tier, v, "double") for v in vals] == [
        "High Value", "Mid Value", "Mid Value", "Low Value", "No Orders", "No Orders"]
    assert [_one(spark, C.performance_tier, v, "double") for v in [1000.0, 999.99, 200.0, 199.99, 0.0]] \
        == ["Top Seller", "Mid Seller", "Mid Seller", "Low Seller", "Never Sold"]
    assert [_one(spark, C.price_tier, v, "double") for v in [200.0, 199.99, 50.0, 49.99, None]] \
        == ["Premium", "Mid Range", "Mid Range", "Budget", "Budget"]


def test_signed_revenue_has_no_negative_zero(spark):
    df = spark.createDataFrame([("RETURNED", 0.0)], "s string, n double")
    v = df.select(C.signed_revenue("s", "n").alias("r")).first()["r"]
    assert v == 0.0 and str(v) == "0.0"


def test_surrogate_key(spark):
    assert _one(spark, C.surrogate_key, "1001") == "b8c37e33defde51cf91e1e03e51657da"
    assert _one(spark, C.surrogate_key, None) == _one(spark, lambda c: F.md5(c),
                                                      C.NULL_KEY_TOKEN)


def test_date_helpers(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1)),
                                (dt.date(2024, 3, 31), dt.date(2024, 4, 1))], "a date, b date")
    r = df.select(C.date_diff("month", "a", "b").alias("m"),
                  C.fiscal_year("a", 4).alias("fa"), C.fiscal_year("b", 4).alias("fb"),
                  C.date_floor("week", "b").alias("w")).collect()
    assert r[0]["m"] == 1
    assert (r[1]["fa"], r[1]["fb"]) == (2023, 2024)
    assert r[0]["w"] == dt.date(2024, 1, 29)


def test_calendar_and_spine(spark):
    cal = marts.dim_date(spark, dt.date(2025, 1, 15))
    assert cal.count() == 1827
    first = cal.orderBy("date_day").first()
    assert first["date_day"] == dt.date(2023, 1, 1)
    assert (first["day_of_week_num"], first["week_of_year"]) == (0, 52)
    assert first["week_start_date"] == dt.date(2022, 12, 26)
    assert first["day_name"] == "Sunday" and first["is_weekend"]
    last = cal.orderBy(F.col("date_day").desc()).first()
    assert last["date_day"] == dt.date(2028, 1, 1)
    spine = marts.time_spine(spark, dt.date(2025, 1, 15))
    assert spine.agg(F.max("date_day")).first()[0] == dt.date(2026, 1, 15)
    assert marts.spine_end(dt.date(2025, 1, 15)) == dt.date(2026, 1, 15)


def test_safe_cast_and_clock(spark):
    assert _one(spark, lambda c: C.safe_cast(c, "int"), "7") == 7
    assert _one(spark, lambda c: C.safe_cast(c, "int"), "seven") is None
    assert [_one(spark, lambda c: C.safe_cast(c, "int", 0), v) for v in ("seven", None)] == [0, 0]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert abs(spark.range(1).select(C.utc_now()).first()[0] - now) < dt.timedelta(minutes=1)


def test_every_calendar_column(spark):
    con = duckdb.connect()
    expected = con.execute(reference_sql.DIM_DATE_SQL)
    names = [d[0] for d in expected.description]
    days = marts.dim_date(spark, dt.date(2025, 1, 15))
    assert sorted(days.columns) == sorted(names)
    assert mismatches(days.select(*names).collect(), expected.fetchall()) == []
