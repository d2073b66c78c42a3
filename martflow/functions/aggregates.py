"""Aggregate expressions with order-independent results.

Money is summed as a fixed-point decimal, so a total does not depend on how rows are
split across tasks; only the final value is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,8)"  # sums hold up to 30 digits before the point


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def money_sum(c) -> Column:
    """Exact sum of a money column, NULL when no value is present."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def money_avg(c) -> Column:
    """Mean of the non-NULL values of a money column, from the exact sum."""
    x = _col(c)
    n = F.count(x)
    return F.when(n > 0, F.sum(x.cast(MONEY)).cast("double") / n)


def int_sum(c) -> Column:
    """Sum of an integer column as a 64-bit integer."""
    return F.sum(_col(c).cast("bigint"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))
