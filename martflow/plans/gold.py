"""Lazy builders that chain raw tables to silver, dimensions and the fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.columns import price_tier
from martflow.plans import marts, staging
from martflow.plans.metrics import MetricTables
from martflow.session import configure

# The business date the reports are computed for, unless the caller passes another.
DEFAULT_AS_OF = dt.date(2025, 1, 15)


def _known_schemas():
    from martflow.schemas import raw_schema
    from martflow.streaming.feeds import LANDING_SCHEMA
    return {"raw_orders": raw_schema("orders"), "raw_customers": raw_schema("customers"),
            "raw_products": raw_schema("products"), "landing_lines": LANDING_SCHEMA}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``.

    Tables with a fixed layout are read with their declared schema, which also spares the
    footer-reading job that schema inference would start.
    """
    configure(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = _known_schemas().get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


@dataclass
class Warehouse:
    """Raw tables of one folder and the silver and gold tables derived from them (lazily)."""

    spark: SparkSession
    raw_orders: DataFrame
    raw_customers: DataFrame
    raw_products: DataFrame
    as_of: dt.date = DEFAULT_AS_OF

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> "Warehouse":
        configure(spark)
        return cls(spark,
                   read_table(spark, folder, "raw_orders"),
                   read_table(spark, folder, "raw_customers"),
                   read_table(spark, folder, "raw_products"),
                   as_of)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, self.as_of)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.stg_orders, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.stg_orders)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.dim_customers, self.dim_products,
                                self.dim_date)

    def order_facts(self, joined: Collection[str]) -> DataFrame:
        """The order fact without the joined columns that aren't named: their tables aren't read.

        Value tiers need every customer's orders; all other attributes come from silver.
        """
        customers = self.dim_customers if "customer_value_tier" in joined else self.stg_customers
        products = self.stg_products.withColumn("price_tier", price_tier("list_price"))
        return marts.fct_orders(self.stg_orders, customers, products, self.dim_date, joined)

    def customer_attributes(self, names: Collection[str]) -> DataFrame:
        """Customers with at least the columns ``names``, from silver if it has them all."""
        return self.stg_customers if set(names) <= set(self.stg_customers.columns) else self.dim_customers

    @property
    def metric_tables(self) -> MetricTables:
        return MetricTables(self.fct_orders, self.dim_customers, self.as_of, self.order_facts,
                            self.customer_attributes)

    def stored(self, root: str, names=("stg_orders", "stg_customers", "stg_products",
                                       "dim_date", "dim_customers", "dim_products",
                                       "fct_orders")) -> dict[str, DataFrame]:
        """Write the named tables under ``root``, each layer built from the layer written before it.

        Silver is written first, the dimensions are built from the written silver, and the
        fact from the written silver and dimensions, so no table's lineage is computed twice.
        Jobs that query the same tables many times (the quality reports) then read storage.
        Returns the requested tables read back.
        """
        needs = set(names)
        if "fct_orders" in needs:
            needs |= {"stg_orders", "dim_date", "dim_customers", "dim_products"}
        if "dim_customers" in needs:
            needs |= {"stg_orders", "stg_customers"}
        if "dim_products" in needs:
            needs |= {"stg_orders", "stg_products"}
        built: dict[str, DataFrame] = {}

        def put(name: str, make) -> None:
            if name in needs:
                path = f"{root.rstrip('/')}/{name}"
                make().write.mode("overwrite").parquet(path)
                built[name] = self.spark.read.parquet(path)

        put("stg_orders", lambda: self.stg_orders)
        put("stg_customers", lambda: self.stg_customers)
        put("stg_products", lambda: self.stg_products)
        put("dim_date", lambda: self.dim_date)
        put("dim_customers", lambda: marts.dim_customers(
            built["stg_customers"], built["stg_orders"], self.as_of))
        put("dim_products", lambda: marts.dim_products(built["stg_products"], built["stg_orders"]))
        put("fct_orders", lambda: marts.fct_orders(
            built["stg_orders"], built["dim_customers"], built["dim_products"],
            built["dim_date"]))
        return {n: built[n] for n in names}
