"""Groups members that share a value, directly or through other members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import new_work_dir
from martflow.sources import tables


def linked_groups(members: DataFrame, member: str, value: str) -> DataFrame:
    """Each member's ``group``: the smallest member that it reaches through shared values.

    ``members`` holds pairs of ``member`` and ``value``. A NULL value links nothing; rows without a
    member are left out. Every round merges groups that meet at a value and goes on with the values
    that still join several groups. Smallest members are found by aggregation, so that a value shared
    by very many members isn't gathered. Rounds are stored: a lost one starts from the one before.
    """
    root = new_work_dir(members.sparkSession, "linked-groups")
    named = members.where(F.col(member).isNotNull())
    groups = tables.replace(named.select(member, F.col(member).alias("group")).distinct(),
                            f"{root}/groups-0")
    pairs = tables.replace(named.where(F.col(value).isNotNull()).select(
        F.col(member).alias("group"), F.col(value).alias("value")).distinct(), f"{root}/pairs-0")
    step = 0
    while True:
        step += 1
        shared = pairs.groupBy("value").agg(F.min("group").alias("least"), F.max("group").alias("most"))
        pairs = tables.replace(pairs.join(shared.where("least < most"), "value"), f"{root}/shared-{step}")
        if pairs.isEmpty():
            return groups
        merged = _followed(pairs.groupBy("group").agg(F.min("least").alias("into")), f"{root}/merged-{step}")
        pairs = tables.replace(pairs.join(merged, "group").select(
            F.col("into").alias("group"), "value").distinct(), f"{root}/pairs-{step}")
        groups = tables.replace(groups.join(merged, "group", "left").select(
            member, F.coalesce("into", "group").alias("group")), f"{root}/groups-{step}")


def _followed(merged: DataFrame, path: str) -> DataFrame:
    """``merged`` (``group``, ``into``) with every chain of merges followed to its end.

    Each pass doubles the length of the way that is followed.
    """
    merged, step = tables.replace(merged, f"{path}-0"), 0
    while True:
        ahead = merged.where("into < group").select(F.col("group").alias("into"), F.col("into").alias("next"))
        if merged.join(ahead, "into", "left_semi").isEmpty():
            return merged
        step += 1
        merged = tables.replace(merged.join(ahead, "into", "left").select(
            "group", F.coalesce("next", "into").alias("into")), f"{path}-{step}")
