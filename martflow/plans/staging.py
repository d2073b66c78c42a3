"""Bronze and silver: publish the raw feeds, then clean, type and deduplicate them.

Bronze is a pass-through projection of each raw table. Silver keeps one row per stored
natural key text (``'01001'`` and ``'1001'`` are two keys), chosen by load recency
before any cast, then types and cleans the surviving rows. Strict numeric casts fail
the whole job on bad text; bad dates quietly become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.columns import (
    margin_pct,
    net_amount,
    normalize_segment,
    parse_date,
    parse_flag,
    strict_double,
    strict_int,
    surrogate_key,
    title_case,
    trim_spaces,
)
from martflow.operators.dedup import latest_per_key, recency_order
from martflow.schemas import LINEAGE, RAW_FIELDS

STG_ORDERS_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "ship_date", "quantity",
    "unit_price", "discount", "net_amount", "status", "region", "_ingested_at",
    "_source_file", "order_sk",
]
STG_CUSTOMERS_COLUMNS = [
    "customer_id", "first_name", "last_name", "full_name", "email", "phone", "city",
    "state", "country", "signup_date", "customer_segment", "_ingested_at",
    "_source_file", "customer_sk",
]
STG_PRODUCTS_COLUMNS = [
    "product_id", "product_name", "category", "subcategory", "brand", "cost_price",
    "list_price", "margin_pct", "is_active", "created_date", "_ingested_at",
    "_source_file", "product_sk",
]


def bronze(raw: DataFrame, feed: str) -> DataFrame:
    """The raw table as published to bronze: its feed fields and lineage, unchanged."""
    return raw.select(*RAW_FIELDS[feed], *LINEAGE)


def bronze_orders(raw: DataFrame) -> DataFrame:
    return bronze(raw, "orders")


def bronze_customers(raw: DataFrame) -> DataFrame:
    return bronze(raw, "customers")


def bronze_products(raw: DataFrame) -> DataFrame:
    return bronze(raw, "products")


# ---- typing of deduplicated rows ---------------------------------------------------------

def type_orders(dedup: DataFrame, keep=()) -> DataFrame:
    """Type and clean raw order rows that are already one per key (``keep``: extra columns kept)."""
    typed = dedup.select(
        strict_int("order_id").alias("order_id"),
        "customer_id",
        "product_id",
        parse_date("order_date").alias("order_date"),
        parse_date("ship_date").alias("ship_date"),
        strict_int("quantity").alias("quantity"),
        strict_double("unit_price").alias("unit_price"),
        strict_double("discount").alias("discount"),
        F.upper(trim_spaces("status")).alias("status"),
        F.upper(trim_spaces("region")).alias("region"),
        "_ingested_at",
        "_source_file",
        surrogate_key("order_id").alias("order_sk"),
        *keep,
    )
    return typed.withColumn(
        "net_amount", net_amount("unit_price", "discount", "quantity")
    ).select(*STG_ORDERS_COLUMNS, *keep)


def type_customers(dedup: DataFrame, keep=()) -> DataFrame:
    """Clean raw customer rows that are already one per key (``keep``: extra columns kept)."""
    first = trim_spaces("first_name")
    last = trim_spaces("last_name")
    return dedup.select(
        "customer_id",
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(first, F.lit(" "), last).alias("full_name"),
        F.lower(trim_spaces("email")).alias("email"),
        trim_spaces("phone").alias("phone"),
        title_case("city").alias("city"),
        F.upper(trim_spaces("state")).alias("state"),
        F.upper(trim_spaces("country")).alias("country"),
        parse_date("signup_date").alias("signup_date"),
        normalize_segment("customer_segment").alias("customer_segment"),
        "_ingested_at",
        "_source_file",
        surrogate_key("customer_id").alias("customer_sk"),
        *keep,
    )


def type_products(dedup: DataFrame, keep=()) -> DataFrame:
    """Type and clean raw product rows that are already one per key (``keep``: extra columns kept)."""
    typed = dedup.select(
        "product_id",
        trim_spaces("product_name").alias("product_name"),
        title_case("category").alias("category"),
        title_case("subcategory").alias("subcategory"),
        trim_spaces("brand").alias("brand"),
        strict_double("cost_price").alias("cost_price"),
        strict_double("list_price").alias("list_price"),
        parse_flag("is_active").alias("is_active"),
        parse_date("created_date").alias("created_date"),
        "_ingested_at",
        "_source_file",
        surrogate_key("product_id").alias("product_sk"),
        *keep,
    )
    return typed.withColumn(
        "margin_pct", margin_pct("list_price", "cost_price")
    ).select(*STG_PRODUCTS_COLUMNS, *keep)


TYPERS = {"orders": type_orders, "customers": type_customers, "products": type_products}
KEYS = {"orders": "order_id", "customers": "customer_id", "products": "product_id"}
# Silver rows are merged on the hash of the stored key text: the typed order id cannot tell
# '01001' from '1001', the hash can. Rows whose natural key is NULL never match.
MERGE_KEYS = {"orders": "order_sk", "customers": "customer_sk", "products": "product_sk"}


def stage(raw: DataFrame, feed: str, extra_group=(), with_recency: bool = False) -> DataFrame:
    """Silver rows of ``feed``: deduplicate raw rows per stored key, then type and clean them.

    ``with_recency`` adds ``_recency``, the dedup order of each row's raw source, so that a
    later merge can decide between a stored and an incoming row the same way.
    """
    dedup = latest_per_key(bronze(raw, feed), KEYS[feed], RAW_FIELDS[feed], extra_group)
    if not with_recency:
        return TYPERS[feed](dedup)
    dedup = dedup.withColumn("_recency", recency_order(dedup, RAW_FIELDS[feed]))
    return TYPERS[feed](dedup, keep=("_recency",))


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Silver orders: one typed row per stored order id text (full refresh)."""
    return stage(raw_orders, "orders")


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Silver customers: one cleaned row per stored customer id (full refresh)."""
    return stage(raw_customers, "customers")


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Silver products: one typed row per stored product id (full refresh)."""
    return stage(raw_products, "products")
