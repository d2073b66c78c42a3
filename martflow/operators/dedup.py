"""Keep the most recently loaded row per natural key.

The winner per key is the row with the greatest load time (an unstamped row counts as
newest), ties broken by source file and then by the raw fields in column order, all
descending with NULLs last. The winner is therefore the same under any partitioning.

It is computed as ``max(struct(ordering fields...))`` per key rather than a
``row_number()`` window. The aggregate is combined map-side before the shuffle, so a
key that holds a large share of all rows reaches the reducer as one row per map task
instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"
UNSTAMPED_FLAG = "_unstamped"


def recency_order(df: DataFrame, fields: Sequence[str]) -> Column:
    """The dedup order of a raw row as one comparable struct (greater wins).

    Struct comparison puts NULL below any value, which gives "descending, NULLs last" for
    every field; the leading flag makes an unstamped row beat any stamped one.
    """
    return F.struct(
        F.col("_ingested_at").isNull().alias(UNSTAMPED_FLAG),
        F.col("_ingested_at"),
        F.col("_source_file"),
        *[F.col(c) for c in fields],
    )


def latest_per_key(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    extra_group: Sequence[Column] = (),
) -> DataFrame:
    """One row per value of ``key`` (NULL is one group): the most recently loaded one.

    ``df`` holds raw rows: the feed ``fields`` (in file order, the final tie-breakers) and
    the two lineage columns. ``extra_group`` adds grouping expressions, e.g. to keep one
    NULL-key row per load. Returns the winning rows unchanged, in the columns of ``df``.
    """
    order = recency_order(df, fields)
    unknown = set(df.columns) - set(fields) - {"_ingested_at", "_source_file"}
    if unknown:
        raise ValueError(f"unexpected columns for deduplication: {sorted(unknown)}")
    grouped = df.groupBy(F.col(key).alias("_k"), *extra_group).agg(F.max(order).alias(_WINNER))
    return grouped.select(*[F.col(f"{_WINNER}.{c}").alias(c) for c in df.columns])
