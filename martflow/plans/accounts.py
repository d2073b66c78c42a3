"""Customers as persons: accounts that belong together, valued as one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.aggregates import MONEY
from martflow.functions.columns import trim_spaces, value_tier
from martflow.operators.linking import linked_groups
from martflow.plans.gold import Warehouse


def unify_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with the person it belongs to, and that person's orders and lifetime value.

    Accounts belong to one person if they share an email of any delivered row, directly or through
    other accounts. A person is named by the smallest of their customer ids.
    """
    wh = Warehouse.from_folder(spark, folder)
    email = F.nullif(F.lower(trim_spaces("email")), F.lit(""))
    accounts = linked_groups(wh.raw_customers.select("customer_id", email.alias("email")),
                             "customer_id", "email").withColumnRenamed("group", "person_id")
    values = wh.dim_customers.select("customer_id", "total_orders", "lifetime_value")
    value = F.round(F.coalesce(F.sum(F.col("lifetime_value").cast(MONEY)), F.lit(0)), 2).cast("double")
    persons = accounts.join(values, "customer_id", "left").groupBy("person_id").agg(
        F.count("customer_id").alias("accounts"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("person_orders"),
        value.alias("person_lifetime_value"))
    return accounts.join(persons, "person_id").select(
        "customer_id", "person_id", "accounts", "person_orders", "person_lifetime_value",
        value_tier("person_lifetime_value").alias("person_value_tier"))
