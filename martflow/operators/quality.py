"""Data-quality checks, freshness and load bookkeeping.

The four check kinds return the offending rows or values (an empty result passes):

* ``not_null``: rows where the column is NULL;
* ``unique``: non-NULL values occurring more than once;
* ``accepted_values``: non-NULL values outside a list (exact, case-sensitive);
* ``relationships``: child rows whose non-NULL value has no parent.

``quality_report`` runs a list of declared checks and returns one row per check with its
failure count and status. All NULL checks of a table are counted in one pass; each
uniqueness check is one aggregation; relationships are anti joins against the distinct
parent keys. The report is a union of small aggregates, computed on the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions.columns import NUMBER_TEXT, parse_date, time_literal

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "status"]


# ---- single checks -------------------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts ``n``."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with their row counts ``n``."""
    c = F.col(column)
    return (df.filter(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` value is absent from ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(
        F.col("_parent_key").isNotNull()).distinct()
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


# ---- declared checks and the report --------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One declared test: a kind on a table column, with its list or parent where needed."""

    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None


def not_null(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, "not_null") for c in columns]


def unique_not_null(table: str, *columns: str) -> list[Check]:
    out = []
    for c in columns:
        out += [Check(table, c, "unique"), Check(table, c, "not_null")]
    return out


def accepted(table: str, column: str, *values: str) -> list[Check]:
    return [Check(table, column, "accepted_values", tuple(values))]


def relationship(table: str, column: str, parent: str, field: str) -> list[Check]:
    return [Check(table, column, "relationships", parent=parent, parent_field=field)]


BRONZE_CHECKS = (
    not_null("raw_orders", "order_id", "customer_id", "status")
    + accepted("raw_orders", "status", "completed", "pending", "returned")
    + unique_not_null("raw_customers", "customer_id")
    + not_null("raw_customers", "email")
    + unique_not_null("raw_products", "product_id")
)

SILVER_CHECKS = (
    unique_not_null("stg_orders", "order_id", "order_sk")
    + not_null("stg_orders", "customer_id", "product_id", "order_date", "net_amount")
    + accepted("stg_orders", "status", "COMPLETED", "PENDING", "RETURNED")
    + relationship("stg_orders", "customer_id", "stg_customers", "customer_id")
    + relationship("stg_orders", "product_id", "stg_products", "product_id")
    + unique_not_null("stg_customers", "customer_id", "customer_sk", "email")
    + not_null("stg_customers", "signup_date")
    + accepted("stg_customers", "customer_segment", "Premium", "Standard", "Unknown")
    + unique_not_null("stg_products", "product_id", "product_sk")
    + not_null("stg_products", "list_price", "margin_pct")
)

GOLD_CHECKS = (
    unique_not_null("dim_date", "date_day", "date_key")
    + unique_not_null("dim_customers", "customer_sk", "customer_id", "email")
    + accepted("dim_customers", "value_tier", "High Value", "Mid Value", "Low Value", "No Orders")
    + unique_not_null("dim_products", "product_sk", "product_id")
    + accepted("dim_products", "performance_tier",
               "Top Seller", "Mid Seller", "Low Seller", "Never Sold")
    + unique_not_null("fct_orders", "order_sk", "order_id")
    + not_null("fct_orders", "customer_sk", "product_sk", "order_date_key", "order_status",
               "order_date", "quantity", "revenue")
    + relationship("fct_orders", "customer_sk", "dim_customers", "customer_sk")
    + relationship("fct_orders", "product_sk", "dim_products", "product_sk")
    + relationship("fct_orders", "order_date_key", "dim_date", "date_key")
)


def _failure_row(check: Check, failures: Column) -> list[Column]:
    return [F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_name"), failures.cast("bigint").alias("failures")]


def _count_rows(df: DataFrame, check: Check) -> DataFrame:
    return df.agg(*_failure_row(check, F.count(F.lit(1))))


def _value_checks(df: DataFrame, table: str, group: list[Check]) -> DataFrame:
    """Failure counts of a table's unique and accepted-value checks in one aggregation.

    Each row contributes one ``(check, value)`` pair per check it is relevant to (non-NULL
    value; for accepted values, a value outside the list); one shuffle then counts the
    rows per pair and the offending distinct values per check.
    """
    pairs = []
    for i, ch in enumerate(group):
        c = F.col(ch.column)
        relevant = c.isNotNull() if ch.kind == "unique" else (
            c.isNotNull() & ~c.isin(list(ch.values)))
        pairs.append(F.when(relevant, F.struct(F.lit(i).alias("check"),
                                               c.cast("string").alias("value"))))
    exploded = df.select(F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p"))
    per_value = exploded.groupBy("p.check", "p.value").agg(F.count(F.lit(1)).alias("n"))
    unique_ids = [i for i, ch in enumerate(group) if ch.kind == "unique"]
    offending = F.when(F.col("check").isin(unique_ids) if unique_ids else F.lit(False),
                       F.col("n") > 1).otherwise(F.lit(True))
    counted = (per_value.groupBy("check").agg(F.count_if(offending).alias("failures")))
    ids = df.sparkSession.range(len(group)).select(F.col("id").cast("int").alias("check"))
    names = F.array(*[F.lit(ch.column) for ch in group])
    kinds = F.array(*[F.lit(ch.kind) for ch in group])
    return (ids.join(counted, "check", "left")
            .select(F.lit(table).alias("table_name"),
                    names[F.col("check")].alias("column_name"),
                    kinds[F.col("check")].alias("check_name"),
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")))


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check, in declared order: table, column, check, failures, status.

    Per table, all NULL checks are counted in one pass and all uniqueness and accepted-value
    checks in one aggregation; each relationship check is one anti join.
    """
    parts: list[DataFrame] = []
    order: list[tuple[str, str, str]] = []
    null_checks: dict[str, list[Check]] = {}
    value_checks: dict[str, list[Check]] = {}
    for ch in checks:
        order.append((ch.table, ch.column, ch.kind))
        if ch.kind == "not_null":
            null_checks.setdefault(ch.table, []).append(ch)
        elif ch.kind in ("unique", "accepted_values"):
            value_checks.setdefault(ch.table, []).append(ch)
        elif ch.kind == "relationships":
            bad = check_relationships(tables[ch.table], ch.column, tables[ch.parent],
                                      ch.parent_field)
            parts.append(_count_rows(bad, ch))
        else:
            raise ValueError(f"unknown check kind: {ch.kind}")
    for table, group in null_checks.items():
        counts = tables[table].agg(*[F.count_if(F.col(ch.column).isNull()).alias(f"c{i}")
                                     for i, ch in enumerate(group)])
        parts += [counts.select(*_failure_row(ch, F.col(f"c{i}"))) for i, ch in enumerate(group)]
    for table, group in value_checks.items():
        parts.append(_value_checks(tables[table], table, group))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    rank = F.create_map(*[x for i, k in enumerate(order)
                          for x in (F.lit("|".join(k)), F.lit(i))])
    key = F.concat_ws("|", "table_name", "column_name", "check_name")
    return (report
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
            .withColumn("_ord", rank[key])
            .orderBy("_ord").drop("_ord")
            .select(*REPORT_COLUMNS))


# ---- load bookkeeping ------------------------------------------------------------------------

EPOCH_MARK = dt.datetime(1900, 1, 1)


def _per_table(tables: Mapping[str, DataFrame], *aggs_of) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("tbl"), *[a() for a in aggs_of])
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(tbl, rows)`` row per table, counting every row."""
    return _per_table(tables, lambda: F.count(F.lit(1)).alias("rows"))


def high_water_mark(column: str = "_ingested_at") -> Column:
    """Aggregate: the latest load time, or 1900-01-01 when there is none."""
    return F.coalesce(F.max(column), time_literal(EPOCH_MARK))


def high_water_marks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One ``(tbl, high_water_mark)`` row per table."""
    return _per_table(tables, lambda: high_water_mark().alias("high_water_mark"))


WARN_AFTER_HOURS = 6
ERROR_AFTER_HOURS = 24


def source_freshness(tables: Mapping[str, DataFrame], now,
                     warn_after: float = WARN_AFTER_HOURS,
                     error_after: float = ERROR_AFTER_HOURS) -> DataFrame:
    """Age of each table's newest load in hours, and pass / warn / error.

    An empty or never stamped table is an error. Exactly ``warn_after`` hours passes and
    exactly ``error_after`` hours warns.
    """
    now_c = time_literal(now)
    base = _per_table(tables, lambda: F.max("_ingested_at").alias("max_loaded_at"))
    micros = (F.unix_micros(now_c.cast("timestamp"))
              - F.unix_micros(F.col("max_loaded_at").cast("timestamp")))
    age = micros.cast("double") / 3.6e9
    return (base.withColumn("age_hours", age)
            .withColumn("status",
                        F.when(F.col("max_loaded_at").isNull() | (F.col("age_hours") > error_after),
                               "error")
                        .when(F.col("age_hours") > warn_after, "warn")
                        .otherwise("pass"))
            .select("tbl", "max_loaded_at", "age_hours", "status"))


def freshness_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every load of each table (``loaded_at``): its rows, the load before it, the full hours that
    struck in between, and pass / warn / error by the exact gap. A first load has no gap."""
    loads = None
    for name, df in tables.items():
        rows = (df.where(F.col("_ingested_at").isNotNull())
                .groupBy(F.lit(name).alias("tbl"), F.col("_ingested_at").alias("loaded_at"))
                .agg(F.count(F.lit(1)).alias("rows")))
        loads = rows if loads is None else loads.unionByName(rows)
    # One row per load, so a table's window stays small.
    before = F.lag("loaded_at").over(Window.partitionBy("tbl").orderBy("loaded_at"))
    now, last = (F.unix_micros(F.col(c).cast("timestamp"))
                 for c in ("loaded_at", "previous_loaded_at"))
    hour = 3_600_000_000
    return loads.withColumn("previous_loaded_at", before).select(
        "tbl", "loaded_at", "rows",
        F.date_trunc("hour", "loaded_at").cast("timestamp_ntz").alias("loaded_hour"),
        "previous_loaded_at",
        (F.floor(now / hour) - F.floor(last / hour)).cast("long").alias("hours_crossed"),
        F.when(now - last > ERROR_AFTER_HOURS * hour, "error")
         .when(now - last > WARN_AFTER_HOURS * hour, "warn")
         .when(last.isNotNull(), "pass").alias("status"))


def load_file_summary(raw: DataFrame, key: str = "order_id") -> DataFrame:
    """Per source file: rows (copies included), distinct non-NULL keys and its load time."""
    return (raw.groupBy("_source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(key).alias(f"distinct_{key}s"),
                 F.max("_ingested_at").alias("loaded_at")))


# ---- raw-field validation --------------------------------------------------------------------

ORDER_NUMBER_FIELDS = ("order_id", "quantity", "unit_price", "discount")
ORDER_DATE_FIELDS = ("order_date", "ship_date")


def validate_raw_orders(raw: DataFrame) -> DataFrame:
    """One row per raw order row and field that silver would reject or turn into NULL.

    Numbers that do not parse fail the silver build ('not_number'); dates that are not a
    real 'YYYY-M-D' date become NULL there ('bad_date'). NULL values are not reported.
    """
    problems = []
    for f in ORDER_NUMBER_FIELDS:
        c = F.col(f)
        problems.append(F.when(c.isNotNull() & ~c.rlike(NUMBER_TEXT), F.struct(
            F.lit(f).alias("field"), c.alias("value"), F.lit("not_number").alias("reason"))))
    for f in ORDER_DATE_FIELDS:
        c = F.col(f)
        problems.append(F.when(c.isNotNull() & parse_date(c).isNull(), F.struct(
            F.lit(f).alias("field"), c.alias("value"), F.lit("bad_date").alias("reason"))))
    found = F.filter(F.array(*problems), lambda p: p.isNotNull())
    return (raw.select("order_id", "_source_file", "_ingested_at", F.explode(found).alias("p"))
            .select("order_id", "_source_file", "_ingested_at", "p.field", "p.value", "p.reason"))


def invalid_values(df: DataFrame, column: str, accepted_values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list with their row counts ``n``."""
    return check_accepted_values(df, column, accepted_values)


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL key values held by more than one row, with the number of rows ``n``."""
    return check_unique(df, column)


def orphan_references(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver orders whose customer or product id (exact text) has no silver row."""
    cols = ["order_sk", "order_id"]
    cust = check_relationships(orders, "customer_id", customers, "customer_id").select(
        *cols, F.lit("customer").alias("ref"), F.col("customer_id").alias("ref_id"))
    prod = check_relationships(orders, "product_id", products, "product_id").select(
        *cols, F.lit("product").alias("ref"), F.col("product_id").alias("ref_id"))
    return cust.unionByName(prod)


# ---- schema contract -------------------------------------------------------------------------

class ContractError(ValueError):
    """Raised instead of writing a table whose columns break its declared contract."""


def contract_problems(schema: T.StructType, declared: T.StructType) -> list[tuple]:
    """Missing, extra and mistyped columns of ``schema`` against ``declared`` (nullability ignored)."""
    actual = {f.name: f.dataType for f in schema.fields}
    expected = {f.name: f.dataType for f in declared.fields}
    out = []
    for name, typ in expected.items():
        if name not in actual:
            out.append((name, "missing", typ.simpleString(), None))
        elif actual[name] != typ:
            out.append((name, "wrong_type", typ.simpleString(), actual[name].simpleString()))
    for name, typ in actual.items():
        if name not in expected:
            out.append((name, "extra", None, typ.simpleString()))
    return out


CONTRACT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("problem", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
])


def check_contract(spark: SparkSession, df: DataFrame, declared: T.StructType) -> DataFrame:
    """The contract problems of ``df`` as a small DataFrame (schema metadata, not data)."""
    return spark.createDataFrame(contract_problems(df.schema, declared), CONTRACT_SCHEMA)


def enforce_contract(df: DataFrame, declared: T.StructType) -> DataFrame:
    """``df`` with columns in declared order, or ``ContractError`` if any column breaks it."""
    problems = contract_problems(df.schema, declared)
    if problems:
        raise ContractError(f"table breaks its column contract: {problems}")
    return df.select(*[f.name for f in declared.fields])
