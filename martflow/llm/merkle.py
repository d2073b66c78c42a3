"""Merkle manifest of a table: digests that prove every row, and proofs for many rows at once.

Every row is a leaf of its group's binary tree; the groups' roots are the leaves of one more tree.
Trees are built in rounds of eight levels, each task joining 256 neighbouring nodes at most, so a
group may hold any share of the rows. The manifest is the table of all nodes.

Proofs follow the Octopus multiproof. A task that holds some leaves of a tree lists the smallest set
of nodes that it cannot derive from them, for all of its leaves together. These nodes are fetched
once, the task derives the shared inner nodes and then reads every single proof off its own copy.

Digests are lower-case hexadecimal SHA-256; a node's digest is that of its children's digests, joined
as text. A node without a neighbour is hashed alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.ordering import stored_in_order
from martflow.session import new_work_dir
from martflow.sources import tables

#: Levels of a tree that one task builds, and that one leaf partition spans.
LEVELS = 8
#: Leaf partitions (as a power of two) that one copy of a fetched node serves.
_SERVED = 10
#: Rows of a few short columns that a join may send to every executor.
_SMALL = 500_000


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the given rows with ``tree``, ``position`` and ``n_leaves`` of that tree.
    ``nodes``: ``tree``, ``level``, ``position`` and ``digest`` of every node, leaves included."""

    leaves: DataFrame
    nodes: DataFrame

    def roots(self) -> DataFrame:
        """``tree`` and ``digest`` of every tree's root."""
        return self.nodes.where("level = height").select("tree", "digest")


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: each as ``<bytes>:<text>``, NULL as ``-``, so that no two rows of
    different values give the same text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf and its proof give: ``left`` and ``right`` hold the neighbour of each
    level on that side, or an empty text."""
    levels = F.zip_with(left, right, lambda a, b: F.struct(a.alias("l"), b.alias("r")))
    return F.aggregate(levels, leaf, lambda node, at: F.sha2(F.concat(at["l"], node, at["r"]), 256))


def proof_digest(left: Column, right: Column) -> Column:
    """Digest of a proof's neighbours, from the leaf to the root."""
    return F.sha2(F.array_join(F.zip_with(left, right, lambda a, b: F.concat(a, b)), ""), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _parents(digests: list[str]) -> list[str]:
    return [_hash("".join(digests[i:i + 2])) for i in range(0, len(digests), 2)]


def _height(leaves: int) -> int:
    return (int(leaves) - 1).bit_length()


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position`` in its ``tree`` by ``order``, ``n_leaves`` and the tree's ``height``."""
    stored = stored_in_order(rows, ["tree", *order]).withColumn("task", F.shiftright("slot", 33))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored.groupBy("tree", "task").agg(F.min("slot").alias("first"), F.count("*").alias("n"))
    runs = runs.select(
        "tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("n_leaves"))
    runs = tables.replace(runs, new_work_dir(rows.sparkSession, "tree-runs"))
    runs = F.broadcast(runs) if runs.count() <= _SMALL else runs
    height = F.when(F.col("n_leaves") > 1, F.length(F.bin(F.col("n_leaves") - 1))).otherwise(0)
    return (stored.join(runs, ["tree", "task"])
            .withColumn("position", F.col("slot") + F.col("shift"))
            .withColumn("height", height).drop("slot", "task", "shift"))


def build(rows: DataFrame, order: list[str]) -> Manifest:
    """The manifest of ``rows``, which have a ``tree`` (not NULL) and a ``digest``.

    Leaves of a tree ascend by ``order``; give columns that tell rows apart. Rows that are equal in
    them may change places. No rows give a manifest without nodes.
    """
    root = new_work_dir(rows.sparkSession, "merkle")
    leaves = tables.replace(_placed(rows, order), f"{root}/leaves")
    node = ["tree", "n_leaves", "height", "position", "digest"]
    level = leaves.select(*node, F.lit(0).alias("level"))
    nodes, first = [level], 0
    highest = leaves.agg(F.max("height")).first()[0] or 0

    def climb(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tree, n_leaves, height, at, low = key
        digests = group.sort_values("position")["digest"].tolist()
        made = []
        for up in range(low + 1, min(low + LEVELS, height) + 1):
            digests = _parents(digests)
            start = at << (LEVELS - (up - low))
            made.append(pd.DataFrame({"position": range(start, start + len(digests)),
                                      "digest": digests, "level": up}))
        return pd.concat(made).assign(tree=tree, n_leaves=n_leaves, height=height)

    while first < highest:
        level = tables.replace(
            level.where((F.col("level") == first) & (F.col("height") > first))
            .groupBy("tree", "n_leaves", "height", F.shiftright("position", LEVELS).alias("at"), "level")
            .applyInPandas(climb, "tree string, n_leaves long, height int, position long, "
                                  "digest string, level int"), f"{root}/above-{first}")
        nodes.append(level)
        first += LEVELS
    return Manifest(leaves, reduce(DataFrame.unionByName, nodes))


def missing_nodes(positions: np.ndarray, n_leaves: int) -> list[tuple[int, int]]:
    """(level, position) of the fewest nodes that prove all leaves at ``positions`` together."""
    out, known = [], np.unique(positions)
    for level in range(_height(n_leaves)):
        beside = np.setdiff1d(known ^ 1, known)
        last = (n_leaves - 1) >> level
        out += [(level, int(p)) for p in beside[beside <= last]]
        known = np.unique(known >> 1)
    return out


def expanded(positions: np.ndarray, digests: np.ndarray, n_leaves: int,
             fetched: dict[tuple[int, int], str]) -> tuple[list, list]:
    """The proof of every leaf, as its left and right neighbours by level, from the leaves at
    ``positions`` and the ``fetched`` missing nodes."""
    known = dict(zip(positions.tolist(), digests.tolist(), strict=True))
    left, right = [], []
    for level in range(_height(n_leaves)):
        known |= {p: d for (at, p), d in fetched.items() if at == level}
        own = positions >> level
        beside = [known.get(p, "") for p in (own ^ 1).tolist()]
        left.append(np.where(own & 1, beside, ""))
        right.append(np.where(own & 1, "", beside))
        known = {p: _hash(known[2 * p] + known.get(2 * p + 1, ""))
                 for p in np.unique(own >> 1).tolist()}
    if not left:
        return [[]] * len(positions), [[]] * len(positions)
    return np.stack(left, axis=1).tolist(), np.stack(right, axis=1).tolist()


def prove(wanted: DataFrame, nodes: DataFrame) -> DataFrame:
    """``wanted``, any of a manifest's ``leaves``, with the arrays ``left`` and ``right``: the
    neighbours on the way up to the root of the leaf's tree (see ``folded``)."""
    spark = wanted.sparkSession
    part = F.shiftright("position", LEVELS).alias("part")

    def list_missing(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tree, n_leaves, at = key
        found = missing_nodes(group["position"].to_numpy(), n_leaves)
        return pd.DataFrame(found, columns=["level", "position"]).assign(tree=tree, part=at)

    missing = tables.replace(
        wanted.select("tree", "n_leaves", "position").groupBy("tree", "n_leaves", part)
        .applyInPandas(list_missing, "tree string, part long, level int, position long"),
        new_work_dir(spark, "missing-nodes"))
    lowest = missing.agg(F.min("level")).first()[0]
    # Nodes near a root are wanted by very many partitions: each copy of one serves a region.
    region = LEVELS + _SERVED
    served = F.col("position").bitwiseXOR(F.lit(1).cast("long"))
    up_to = F.least(F.expr(f"shiftright(shiftleft(served + 1, level) - 1, {region})"),
                    F.shiftright(F.col("n_leaves") - 1, region))
    copies = (nodes.where(F.col("level") >= (0 if lowest is None else lowest))
              .withColumn("served", served)
              .withColumn("from", F.expr(f"shiftright(shiftleft(served, level), {region})"))
              .where(F.col("from") <= F.shiftright(F.col("n_leaves") - 1, region))
              .select("tree", "level", "position", "digest",
                      F.explode(F.sequence("from", up_to)).alias("region")))
    fetched = tables.replace(
        missing.withColumn("region", F.shiftright("part", _SERVED))
        .join(copies, ["tree", "level", "position", "region"]).drop("region"),
        new_work_dir(spark, "fetched-nodes"))

    def expand(group: pa.Table, got: pa.Table) -> pa.Table:
        left, right = [], []
        if len(group):
            nodes_here = {(r["level"], r["position"]): r["digest"] for r in got.to_pylist()}
            left, right = expanded(group["position"].to_numpy(), np.array(group["digest"].to_pylist()),
                                   group["n_leaves"][0].as_py(), nodes_here)
        texts = pa.list_(pa.string())
        return (group.drop_columns("part").append_column("left", pa.array(left, texts))
                .append_column("right", pa.array(right, texts)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema)
    return (wanted.withColumn("part", part).groupBy("tree", "part")
            .cogroup(fetched.groupBy("tree", "part"))
            .applyInArrow(expand, f"{schema}, left array<string>, right array<string>"))


def grouped_proofs(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` (with a ``digest``) with a proof against one root over all groups.

    Each ``group`` has its own tree, ordered by ``order`` and then ``digest``; the groups' roots, by
    ``group`` in UTF-8 order with NULL first, are the leaves of the tree above. Adds ``subroot``,
    ``root``, ``left`` and ``right``, the last two from the leaf up to ``root``. ``rows`` needs
    other columns than these and those of a manifest. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    below = build(rows.withColumn("tree", tree), [*order, "digest"])
    above = build(below.roots().select(F.lit("").alias("tree"), F.col("tree").alias("below"),
                                       "digest"), ["below"])
    tops = prove(above.leaves, above.nodes).select(
        F.col("below").alias("tree"), F.col("digest").alias("subroot"), F.col("left").alias("left_up"),
        F.col("right").alias("right_up"), folded(F.col("digest"), F.col("left"), F.col("right")).alias("root"))
    tops = tables.replace(tops, new_work_dir(rows.sparkSession, "group-proofs"))
    tops = F.broadcast(tops) if tops.count() <= _SMALL // 100 else tops
    return prove(below.leaves, below.nodes).join(tops, "tree").select(
        *rows.columns, "subroot", "root", F.concat("left", "left_up").alias("left"),
        F.concat("right", "right_up").alias("right"))
