"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.session import new_work_dir
from martflow.sources import tables


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node`` and ``component``, for nodes with edges.

    ``edges`` has the columns ``a`` and ``b``. Alternating star steps hang every node below smaller
    neighbours until all hang below the smallest of their component. That takes a number of steps
    that grows with the logarithm of the longest path; each step is stored before the next.
    """
    root = new_work_dir(edges.sparkSession, "components")
    edges = tables.replace(_ordered(edges), f"{root}/0")
    seen, step = None, 0
    while seen != (now := edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()):
        seen, step = now, step + 1
        edges = tables.replace(_small_star(_large_star(edges)), f"{root}/{step}")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller; no loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                        F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of every node to its smallest neighbour or itself."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
        edges.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _ordered(both.join(least, "u").where("v > u").select(F.col("v").alias("a"),
                                                                F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _ordered(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                    .unionAll(least))
