"""Table layouts: the three raw feeds, and the typed contract of the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, types as T
from pyspark.sql import functions as F

from martflow.functions.columns import time_literal

# Feed columns in file order. Every field arrives as nullable text.
RAW_FIELDS = {
    "customers": [
        "customer_id", "first_name", "last_name", "email", "phone",
        "city", "state", "country", "signup_date", "customer_segment",
    ],
    "orders": [
        "order_id", "customer_id", "product_id", "order_date", "ship_date",
        "status", "quantity", "unit_price", "discount", "region",
    ],
    "products": [
        "product_id", "product_name", "category", "subcategory", "brand",
        "cost_price", "list_price", "is_active", "created_date",
    ],
}

FEEDS = tuple(RAW_FIELDS)

# Natural key of each feed.
NATURAL_KEY = {"customers": "customer_id", "orders": "order_id", "products": "product_id"}

# Lineage columns every load adds.
LINEAGE = ["_ingested_at", "_source_file"]

# Source file name given to rows inserted by hand rather than loaded from a file.
MANUAL_SOURCE = "manual_seed"


def feed_text_schema(feed: str) -> T.StructType:
    """The positional CSV schema of a feed: its fields, all strings."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_FIELDS[feed]])


def raw_schema(feed: str) -> T.StructType:
    """The raw table schema: the feed's strings plus load time and source file."""
    return T.StructType(
        feed_text_schema(feed).fields
        + [
            T.StructField("_ingested_at", T.TimestampNTZType(), True),
            T.StructField("_source_file", T.StringType(), True),
        ]
    )


def raw_defaults(df: DataFrame, feed: str, now) -> DataFrame:
    """Shape rows to a raw table of ``feed``.

    Missing feed fields become NULL text, a missing load time becomes ``now`` and a
    missing source file becomes ``manual_seed``; columns come out in table order.
    """
    cols = set(df.columns)
    out = []
    for field in raw_schema(feed).fields:
        if field.name in cols:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "_ingested_at":
            out.append(time_literal(now).alias(field.name))
        elif field.name == "_source_file":
            out.append(F.lit(MANUAL_SOURCE).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def schema_from_spec(spec: str) -> T.StructType:
    """Build a schema from ``"name type, name type, ..."`` using the simple type names above."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# The declared columns of the order fact, in order. A fact that differs is not written.
FCT_ORDERS_CONTRACT = schema_from_spec(
    "order_sk string, order_id bigint, customer_sk string, product_sk string, "
    "order_date_key int, order_status string, region string, order_date date, "
    "ship_date date, days_to_ship int, customer_segment string, "
    "customer_value_tier string, product_category string, product_subcategory string, "
    "product_price_tier string, order_year int, order_quarter string, "
    "order_month string, ordered_on_weekend boolean, quantity bigint, "
    "unit_price double, discount double, net_amount double, revenue double, "
    "is_returned int, has_discount int, _ingested_at timestamp_ntz, _source_file string"
)
