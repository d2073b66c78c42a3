"""Column and aggregate expressions shared by the jobs."""

from martflow.functions.aggregates import int_sum, money_avg, money_sum, ratio
from martflow.functions.columns import (
    date_diff,
    date_floor,
    date_key,
    fiscal_year,
    margin_pct,
    net_amount,
    normalize_segment,
    parse_date,
    parse_flag,
    performance_tier,
    price_tier,
    safe_cast,
    signed_revenue,
    strict_double,
    strict_int,
    surrogate_key,
    title_case,
    utc_now,
    value_tier,
)

__all__ = [
    "date_diff", "date_floor", "date_key", "fiscal_year", "int_sum", "margin_pct",
    "money_avg", "money_sum", "net_amount", "normalize_segment", "parse_date",
    "parse_flag", "performance_tier", "price_tier", "ratio", "safe_cast",
    "signed_revenue", "strict_double", "strict_int", "surrogate_key", "title_case",
    "utc_now", "value_tier",
]
