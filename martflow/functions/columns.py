"""Column expressions used by the cleaning, dimension and fact jobs.

Every function returns a native Spark ``Column``; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Text hashed in place of a NULL key value, so NULL keys still get a stable surrogate.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"

# Characters after which title casing starts a new word.
TITLE_DELIMITERS = " -&"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnLike) -> Column:
    """Strip leading and trailing spaces (only the space character; tabs stay)."""
    return F.trim(_col(c))


def title_case(c: ColumnLike, delimiters: str = TITLE_DELIMITERS) -> Column:
    """Trim, then upper-case each letter that starts the text or follows a delimiter; lower-case the rest."""
    cls = "".join("\\" + ch if ch in "-]\\^" else ch for ch in delimiters)
    parts = F.split(trim_spaces(c), f"(?<=[{cls}])")
    return F.array_join(F.transform(parts, lambda p: F.initcap(p)), "")


def surrogate_key(*cols: ColumnLike) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-', NULL written as a fixed token."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def _fail_unless_parsed(text: Column, parsed: Column, what: str) -> Column:
    """``parsed``, but raise when ``text`` is present and did not parse."""
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit(f"not {what}: '"), text, F.lit("'"))
    )).otherwise(parsed)


def time_literal(value) -> Column:
    """A date and time without a zone, from a ``datetime``, ISO text or a column.

    It goes through text: Spark reads a ``datetime`` in the time zone of the driver's machine.
    """
    column = value if isinstance(value, Column) else F.lit(str(value))
    return column.cast("timestamp_ntz")


#: Text of a decimal number, with spaces around it at most.
NUMBER_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _number_text(c: ColumnLike) -> Column:
    """The text where it spells a number, else NULL; ``NaN``, ``12d`` and hex forms are none."""
    return F.when(_col(c).rlike(NUMBER_TEXT), trim_spaces(c))


def strict_int(c: ColumnLike) -> Column:
    """Text to a 64-bit integer, rounding fractions half away from zero ('2.5' is 3).

    Text that is not a number, or does not fit, fails the job instead of becoming NULL.
    """
    parsed = _number_text(c).try_cast("decimal(38,0)").try_cast("bigint")
    return _fail_unless_parsed(_col(c), parsed, "an integer")


def strict_double(c: ColumnLike) -> Column:
    """Text to a double; text that is not a number fails the job."""
    parsed = _number_text(c).try_cast("double")
    return _fail_unless_parsed(_col(c), parsed, "a number")


def safe_cast(c: ColumnLike, data_type: str, default=None) -> Column:
    """Cast that yields ``default`` (NULL if not given) for NULL input or a failed cast."""
    out = _col(c).try_cast(data_type)
    return out if default is None else F.coalesce(out, F.lit(default).cast(data_type))


def parse_date(c: ColumnLike) -> Column:
    """'YYYY-M-D' text (one- or two-digit month and day) to a date; anything else, or an impossible date, is NULL."""
    text = _col(c)
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def net_amount(price: ColumnLike, discount: ColumnLike, quantity: ColumnLike) -> Column:
    """(price - per-unit discount) x quantity, rounded half away from zero to cents."""
    return F.round((_col(price) - _col(discount)) * _col(quantity), 2)


def margin_pct(list_price: ColumnLike, cost_price: ColumnLike) -> Column:
    """Margin as a percentage of list price, to 2 places; NULL for a zero list price."""
    lp = _col(list_price)
    return F.round(F.try_divide(lp - _col(cost_price), F.nullif(lp, F.lit(0.0))) * 100, 2)


def normalize_segment(c: ColumnLike) -> Column:
    """'Premium' or 'Standard' (case and outer spaces ignored); anything else is 'Unknown'."""
    u = F.upper(trim_spaces(c))
    return (F.when(u == "PREMIUM", "Premium")
            .when(u == "STANDARD", "Standard")
            .otherwise("Unknown"))


def parse_flag(c: ColumnLike) -> Column:
    """True or false (case and outer spaces ignored); any other text, 'yes' and '1' included, is NULL."""
    u = F.lower(trim_spaces(c))
    return F.when(u == "true", F.lit(True)).when(u == "false", F.lit(False))


def value_tier(ltv: ColumnLike) -> Column:
    """Customer value band from lifetime value."""
    v = _col(ltv)
    return (F.when(v >= 500, "High Value").when(v >= 100, "Mid Value")
            .when(v > 0, "Low Value").otherwise("No Orders"))


def performance_tier(revenue: ColumnLike) -> Column:
    """Product sales band from total revenue."""
    v = _col(revenue)
    return (F.when(v >= 1000, "Top Seller").when(v >= 200, "Mid Seller")
            .when(v > 0, "Low Seller").otherwise("Never Sold"))


def price_tier(list_price: ColumnLike) -> Column:
    """Product price band; a NULL price is 'Budget'."""
    v = _col(list_price)
    return F.when(v >= 200, "Premium").when(v >= 50, "Mid Range").otherwise("Budget")


def signed_revenue(status: ColumnLike, net: ColumnLike) -> Column:
    """Net amount, negated for returned orders (never -0.0)."""
    n = _col(net)
    return F.when(_col(status) == "RETURNED", -n).otherwise(n) + F.lit(0.0)


def flag01(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def order_flags(status: ColumnLike, discount: ColumnLike) -> tuple[Column, Column]:
    """``is_returned`` and ``has_discount`` as 0/1 integers; NULL input gives 0."""
    return (flag01(_col(status) == "RETURNED").alias("is_returned"),
            flag01(_col(discount) > 0).alias("has_discount"))


# ---- calendar parts -------------------------------------------------------------------

def date_key(d: ColumnLike) -> Column:
    """Integer YYYYMMDD."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def day_of_week0(d: ColumnLike) -> Column:
    """Day number from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(_col(d)) - 1


def week_start(d: ColumnLike) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", _col(d)).cast("date")


def month_start(d: ColumnLike) -> Column:
    return F.trunc(_col(d), "month")


_SECONDS = {"hour": 3600, "minute": 60, "second": 1}


def date_floor(part: str, d: ColumnLike) -> Column:
    """Truncate to day, week (Monday), month, quarter or year, as a date, or to hour, minute or second,
    as a time without zone."""
    part = part.lower()
    if part in _SECONDS:
        return F.date_trunc(part, _col(d)).cast("timestamp_ntz")
    if part == "day":
        return _col(d).cast("date")
    if part == "week":
        return week_start(d)
    if part in ("month", "quarter", "year"):
        return F.trunc(_col(d), part)
    raise ValueError(f"unknown date part: {part}")


def date_diff(part: str, start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar boundaries of ``part`` crossed from start to end (may be negative).

    January 31 to February 1 is one month; the same pair is 0 in quarters if both fall
    in the same quarter. 10:59 to 11:00 is one hour.
    """
    s, e = _col(start), _col(end)
    part = part.lower()
    if part in _SECONDS:
        at = [F.floor(F.unix_seconds(x.cast("timestamp")) / _SECONDS[part]) for x in (s, e)]
        return at[1] - at[0]
    if part == "day":
        return F.datediff(e, s)
    if part == "week":
        return (F.datediff(week_start(e), week_start(s)) / 7).cast("int")
    if part == "month":
        return (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))
    if part == "quarter":
        return (F.year(e) * 4 + F.quarter(e)) - (F.year(s) * 4 + F.quarter(s))
    if part == "year":
        return F.year(e) - F.year(s)
    raise ValueError(f"unknown date part: {part}")


def fiscal_year(d: ColumnLike, start_month: int = 1) -> Column:
    """The calendar year in which the date's fiscal year starts."""
    x = _col(d)
    if start_month == 1:
        return F.year(x)
    return F.when(F.month(x) >= start_month, F.year(x)).otherwise(F.year(x) - 1)


def utc_now() -> Column:
    """Current time in UTC without a zone (the session zone is UTC)."""
    return F.localtimestamp()
