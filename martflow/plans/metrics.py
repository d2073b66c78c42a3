"""Named metrics over the order fact and the customer dimension.

Two semantic models carry the measures:

* ``orders`` over ``fct_orders``, time axis ``order_date``; its ``customer`` entity reaches
  customer attributes (``customer__state``) through ``customer_sk``.
* ``customers`` over ``dim_customers``, time axis ``signup_date``.

``query_metrics`` takes metric names, dimensions, a time grain, a filter ``Column`` and an
inclusive date range, and returns one lazy DataFrame. Each model is aggregated on its own
before the two are joined, so nothing fans out. Rules:

* NULL is a group of its own; a metric with no contributing value in a group is NULL.
* A customer metric cannot be grouped by an order dimension (it would count a customer once
  per order); that raises ``ValueError``.
* ``cumulative_revenue`` without a grain equals ``total_revenue``. With a grain, each group
  runs from its first order day to the end of the time spine, days without orders carry the
  total forward, and ``start`` trims the output only after the running sum. Above day grain
  a period takes the value of its first or last spine day (``period_agg``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.aggregates import MONEY, int_sum, money_avg, money_sum, ratio
from martflow.functions.columns import date_floor
from martflow.plans.marts import FACT_FROM, SPINE_START, as_date, spine_end

GRAINS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class SemanticModel:
    """A table with a time axis, categorical dimensions and named aggregate measures."""

    name: str
    time_axis: str
    dimensions: tuple[str, ...]
    measures: dict[str, Callable[[], Column]] = field(hash=False)


ORDERS = SemanticModel(
    name="orders",
    time_axis="order_date",
    dimensions=(
        "order_status", "region", "customer_segment", "customer_value_tier",
        "product_category", "product_subcategory", "product_price_tier", "order_year",
        "order_quarter", "order_month", "ordered_on_weekend", "has_discount",
        "is_returned", "customer_sk", "product_sk", "order_id",
    ),
    measures={
        "order_count": lambda: F.count("order_id"),
        "total_revenue": lambda: money_sum("revenue"),
        "total_net_amount": lambda: money_sum("net_amount"),
        "total_quantity": lambda: int_sum("quantity"),
        "total_discount": lambda: money_sum("discount"),
        "avg_order_value": lambda: money_avg("revenue"),
        "days_to_ship_avg": lambda: F.avg("days_to_ship"),
        "return_count": lambda: int_sum("is_returned"),
        "completed_revenue": lambda: F.sum(
            F.when(F.col("order_status") == "COMPLETED", F.col("revenue").cast(MONEY))
        ).cast("double"),
    },
)

CUSTOMERS = SemanticModel(
    name="customers",
    time_axis="signup_date",
    dimensions=("customer_segment", "value_tier", "city", "state", "country", "customer_sk"),
    measures={
        "customer_count": lambda: F.count("customer_id"),
        "total_lifetime_value": lambda: money_sum("lifetime_value"),
        "avg_lifetime_value": lambda: money_avg("lifetime_value"),
        "avg_days_since_last_order": lambda: F.avg("days_since_last_order"),
    },
)

# Metric name -> (model, measure it reads). Ratio and cumulative metrics are derived below.
SIMPLE_METRICS = {
    "total_revenue": (ORDERS, "total_revenue"),
    "completed_revenue": (ORDERS, "completed_revenue"),
    "avg_order_value": (ORDERS, "avg_order_value"),
    "total_discount_given": (ORDERS, "total_discount"),
    "total_net_amount": (ORDERS, "total_net_amount"),
    "order_count": (ORDERS, "order_count"),
    "units_sold": (ORDERS, "total_quantity"),
    "return_count": (ORDERS, "return_count"),
    "avg_days_to_ship": (ORDERS, "days_to_ship_avg"),
    "customer_count": (CUSTOMERS, "customer_count"),
    "avg_customer_ltv": (CUSTOMERS, "avg_lifetime_value"),
    "total_customer_ltv": (CUSTOMERS, "total_lifetime_value"),
    "avg_days_since_last_order": (CUSTOMERS, "avg_days_since_last_order"),
}
RATIO_METRICS = {"return_rate": ("return_count", "order_count")}
CUMULATIVE_METRICS = {"cumulative_revenue": "total_revenue"}
ALL_METRICS = tuple(SIMPLE_METRICS) + tuple(RATIO_METRICS) + tuple(CUMULATIVE_METRICS)

ENTITY_PREFIX = "customer__"
#: Order dimensions that are joined from other tables.
JOINED = frozenset(c for columns in FACT_FROM.values() for c in columns)


def _measures(df: DataFrame, model: SemanticModel, by: Sequence) -> DataFrame:
    return df.groupBy(*by).agg(*[make().alias(name) for name, make in model.measures.items()])


def order_measures(fact: DataFrame, by: Sequence = ()) -> DataFrame:
    """Every order measure (count, revenue, net, quantity, discount, averages, returns) by ``by``."""
    return _measures(fact, ORDERS, by)


def customer_measures(dim: DataFrame, by: Sequence = ()) -> DataFrame:
    """Every customer measure (count, total and mean lifetime value, mean recency) by ``by``."""
    return _measures(dim, CUSTOMERS, by)


def _model_of(metric: str) -> SemanticModel:
    if metric in SIMPLE_METRICS:
        return SIMPLE_METRICS[metric][0]
    if metric in RATIO_METRICS or metric in CUMULATIVE_METRICS:
        return ORDERS
    raise ValueError(f"unknown metric: {metric}")


def _check_dims(model: SemanticModel, by: Sequence[str]) -> None:
    for d in by:
        if model is ORDERS and d.startswith(ENTITY_PREFIX):
            if d[len(ENTITY_PREFIX):] not in CUSTOMERS.dimensions:
                raise ValueError(f"unknown customer dimension: {d}")
            continue
        if d not in model.dimensions:
            raise ValueError(f"dimension {d!r} is not available to the {model.name} model")


def with_customer_attributes(fact: DataFrame, dim_customers: DataFrame,
                             attributes: Sequence[str]) -> DataFrame:
    """Add ``customer__<attr>`` columns to the fact through its ``customer_sk`` (many-to-one)."""
    if not attributes:
        return fact
    dim = (dim_customers.filter(F.col("customer_sk").isNotNull())
           .select(F.col("customer_sk").alias("_c_sk"),
                   *[F.col(a[len(ENTITY_PREFIX):]).alias(a) for a in attributes]))
    return (fact.join(dim, fact["customer_sk"] == dim["_c_sk"], "left").drop("_c_sk"))


def _date_range(df: DataFrame, axis: str, start, end) -> DataFrame:
    if start is not None:
        df = df.filter(F.col(axis) >= F.lit(as_date(start)))
    if end is not None:
        df = df.filter(F.col(axis) <= F.lit(as_date(end)))
    return df


@dataclass
class MetricTables:
    """The gold tables metric queries read, plus the ``as_of`` date that ends the spine.

    Where the tables are not stored but built by the query, ``order_facts`` and
    ``customer_attributes`` give them with no more columns than those named, to save joins.
    """

    fct_orders: DataFrame
    dim_customers: DataFrame
    as_of: dt.date
    order_facts: Callable[[Collection[str]], DataFrame] | None = None
    customer_attributes: Callable[[Collection[str]], DataFrame] | None = None

    def facts_for(self, columns: Collection[str]) -> DataFrame:
        """The order fact with at least ``columns``, of which some are the customer's (see ``by``)."""
        attributes = {c[len(ENTITY_PREFIX):] for c in columns if c.startswith(ENTITY_PREFIX)}
        wanted = {c for c in columns if c in JOINED} | ({"customer_sk"} if attributes else set())
        fact = self.order_facts(wanted) if self.order_facts else self.fct_orders
        customers = self.dim_customers
        if attributes and self.customer_attributes:
            customers = self.customer_attributes({"customer_sk", *attributes})
        return with_customer_attributes(fact, customers, [ENTITY_PREFIX + a for a in sorted(attributes)])


def running_total(daily: DataFrame, keys: Sequence[str], value: str, day: str,
                  last_day: dt.date, spine_start: dt.date = SPINE_START) -> DataFrame:
    """All-time running sum of ``value`` per group, on every spine day of the group.

    ``daily`` holds one row per (keys, day) with an exact decimal ``value``. Each group gets
    every spine day from its first day with data (or the spine start, if later) through
    ``last_day``; days without data carry the total forward. Values dated before the spine
    still count. The window runs per group over at most the spine's length plus the group's
    data days, so it never gathers a whole table into one task.
    """
    k = [F.col(c) for c in keys]
    firsts = daily.groupBy(*k).agg(F.min(day).alias("_first"))
    lo = F.greatest(F.col("_first"), F.lit(spine_start))
    hi = F.lit(last_day)
    days = firsts.select(
        *k,
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(
            F.array().cast("array<date>"))).alias(day),
        F.lit(True).alias("_on_spine"),
        F.lit(None).cast(MONEY).alias(value),
    )
    data = daily.select(*k, F.col(day), F.lit(False).alias("_on_spine"), F.col(value))
    merged = (days.unionByName(data)
              .groupBy(*k, F.col(day))
              .agg(F.max("_on_spine").alias("_on_spine"), F.sum(value).alias(value)))
    w = (Window.partitionBy(*k).orderBy(day)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (merged
            .withColumn("_running", F.sum(F.coalesce(F.col(value), F.lit(0).cast(MONEY))).over(w))
            .filter(F.col("_on_spine"))
            .select(*k, F.col(day), F.col("_running").alias(value)))


def _order_side(t: MetricTables, metrics: Sequence[str], by: Sequence[str], grain,
                where: Column | None, where_cols: Sequence[str] | None, start, end,
                period_agg: str) -> DataFrame:
    if where is not None and where_cols is None:
        where_cols = JOINED
    fact = t.facts_for({*by, *(where_cols or ())})
    if where is not None:
        fact = fact.filter(where)
    keys = list(by)
    simple = [m for m in metrics if m in SIMPLE_METRICS]
    needed = set(simple)
    for m in metrics:
        if m in RATIO_METRICS:
            needed.update(RATIO_METRICS[m])
    cumulative = [m for m in metrics if m in CUMULATIVE_METRICS]

    ranged = _date_range(fact, ORDERS.time_axis, start, end)
    group = ([date_floor(grain, ORDERS.time_axis).alias("metric_time")] if grain else [])
    group += [F.col(c) for c in keys]
    aggs = [ORDERS.measures[SIMPLE_METRICS[m][1]]().alias(m) for m in sorted(needed)]
    gkeys = (["metric_time"] if grain else []) + keys
    out = None
    if aggs or not cumulative:
        out = ranged.groupBy(*group).agg(*(aggs or [F.count(F.lit(1)).alias("_rows")]))
        for m in metrics:
            if m in RATIO_METRICS:
                num, den = RATIO_METRICS[m]
                out = out.withColumn(m, ratio(F.col(num), F.col(den)))
    if cumulative:
        if grain is None:
            cum = ranged.groupBy(*[F.col(c) for c in keys]).agg(
                money_sum("revenue").alias("cumulative_revenue"))
        else:
            cum = _cumulative_by_grain(fact, keys, grain, t.as_of, start, end, period_agg)
        out = cum if out is None else full_join_on_keys(out, cum, gkeys)
    return out.select(*gkeys, *metrics)


def _cumulative_by_grain(fact: DataFrame, keys: Sequence[str], grain: str, as_of, start, end,
                         period_agg: str) -> DataFrame:
    daily = (fact.filter(F.col("order_date").isNotNull())
             .groupBy(*[F.col(c) for c in keys], F.col("order_date").alias("_day"))
             .agg(F.sum(F.col("revenue").cast(MONEY)).alias("_rev")))
    run = running_total(daily, keys, "_rev", "_day", spine_end(as_of))
    run = _date_range(run, "_day", start, end)
    if grain == "day":
        return run.select(*keys, F.col("_day").alias("metric_time"),
                          F.col("_rev").cast("double").alias("cumulative_revenue"))
    pick = F.max_by if period_agg == "last" else F.min_by
    return (run.groupBy(date_floor(grain, "_day").alias("metric_time"), *[F.col(c) for c in keys])
            .agg(pick("_rev", "_day").cast("double").alias("cumulative_revenue")))


def _customer_side(t: MetricTables, metrics: Sequence[str], by: Sequence[str], grain,
                   where: Column | None, start, end) -> DataFrame:
    dim = t.dim_customers
    if where is not None:
        dim = dim.filter(where)
    dim = _date_range(dim, CUSTOMERS.time_axis, start, end)
    group = ([date_floor(grain, CUSTOMERS.time_axis).alias("metric_time")] if grain else [])
    group += [F.col(c) for c in by]
    aggs = [CUSTOMERS.measures[SIMPLE_METRICS[m][1]]().alias(m) for m in metrics]
    return dim.groupBy(*group).agg(*aggs)


def full_join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two aggregates on their group keys, NULL matching NULL.

    Both sides are already one row per key, so the join cannot fan out. Without keys the
    two single-row aggregates are placed side by side.
    """
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    if not keys:
        return (left.withColumn("_one", F.lit(1))
                .join(right.withColumn("_one", F.lit(1)), "_one", "full")
                .select(*lcols, *rcols))
    l_ = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *lcols)
    r_ = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *rcols)
    cond = None
    for k in keys:
        c = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = l_.join(r_, cond, "full")
    out_keys = [F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys]
    return joined.select(*out_keys, *lcols, *rcols)


def query_metrics(tables: MetricTables, metrics: Sequence[str], by: Sequence[str] = (),
                  grain: str | None = None, where: Column | None = None,
                  where_columns: Sequence[str] | None = None, start=None, end=None,
                  period_agg: str = "first", customer_where: Column | None = None) -> DataFrame:
    """Answer a metric request as one lazy DataFrame.

    ``metrics``: names from ``ALL_METRICS``. ``by``: dimensions of the metrics' model; order
    metrics may also use ``customer__<attr>``. ``grain``: ``day`` .. ``year`` or None.
    ``where``: a filter Column applied to the orders model before aggregating, and
    ``where_columns`` the columns it reads (without them, any but ``customer__`` names, at the price
    of joining all attributes); ``customer_where`` filters the customers model. ``start``/``end``: inclusive range on each model's own
    time axis. Output columns: ``metric_time`` (with a grain), the ``by`` columns, then the
    metrics in the order requested.
    """
    if grain is not None and grain not in GRAINS:
        raise ValueError(f"unknown grain: {grain}")
    if period_agg not in ("first", "last"):
        raise ValueError("period_agg must be 'first' or 'last'")
    metrics = list(metrics)
    if not metrics:
        raise ValueError("no metrics requested")
    by = list(by)
    order_m = [m for m in metrics if _model_of(m) is ORDERS]
    cust_m = [m for m in metrics if _model_of(m) is CUSTOMERS]
    if order_m:
        _check_dims(ORDERS, by)
    if cust_m:
        _check_dims(CUSTOMERS, by)
    gkeys = (["metric_time"] if grain else []) + by
    sides = []
    if order_m:
        sides.append(_order_side(tables, order_m, by, grain, where, where_columns, start, end,
                                 period_agg))
    if cust_m:
        sides.append(_customer_side(tables, cust_m, by, grain, customer_where, start, end))
    out = sides[0] if len(sides) == 1 else full_join_on_keys(sides[0], sides[1], gkeys)
    return out.select(*gkeys, *metrics)
