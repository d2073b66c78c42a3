"""Running totals within groups of any size.

A window over a whole group would put it into one task. Here a group is cut into buckets of its
order key first: bucket totals give each bucket's start, and only rows of one bucket are sorted
together. A group with a third of all rows is spread like the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_start(rows: DataFrame, group: str, order: str, value: str, out: str,
                       bucket_bits: int = 10) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its ``group``.

    ``order`` is a column of evenly spread 64-bit hashes that tells rows apart; rows with equal
    hashes and values are alike. ``rows`` is read twice, so pass a stored table. NULL is a group.
    """
    rows = rows.withColumn("bucket", F.shiftright(order, 64 - bucket_bits))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "bucket").agg(F.sum(value).alias("bucket_sum"))
              .select(F.col(group).alias("start_group"), F.col("bucket").alias("start_bucket"),
                      F.coalesce(F.sum("bucket_sum").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy(group, "bucket").orderBy(order, value).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = rows.withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (ranked.join(starts, ranked[group].eqNullSafe(F.col("start_group"))
                        & (F.col("bucket") == F.col("start_bucket")))
            .withColumn(out, F.col(out) + F.col("first"))
            .drop("bucket", "start_group", "start_bucket", "first"))
