"""Groups documents whose SimHash fingerprints differ in a few bits, by searching BK-trees.

Documents of one fingerprint are one node. Fingerprints are dealt to shards by some of their bits,
several times with other bits, so that two fingerprints within the radius share a shard at least
once; the more there are, the more bits decide, and shards keep their size. Every shard is a BK-tree.
Trees are sent to all tasks while they are small together, else to the tasks that search them. Each
search returns links that suffice to connect what it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import bk_tree
from martflow.llm.components import components
from martflow.session import new_work_dir
from martflow.sources import tables

SHINGLE = 4
RADIUS = 4
#: Fingerprints that a shard has on average, and that one tree holds at most.
SHARD = 500
_TREE = 4096
#: Fingerprints whose trees go to every executor: up to some 30 MB. Rows that a join may send: 50 MB.
_SENT = 250_000
_SMALL = 1_000_000


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of all four-word shingles,
    repeats included. A-Z count as a-z, words end at ASCII white space and shingles are joined by
    blanks. A text of fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    length = min(SHINGLE, len(words))
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - length + 1].tolist()
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(
        starts, (ends[length - 1:] - 1).tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 50_000 + 1):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``print`` of every document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = [fingerprint(t.as_py()) for t in rows.column("text")]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, print long")


def shard_masks(n: int, radius: int) -> list[int]:
    """Sets of bits to deal ``n`` fingerprints by. Two that differ in up to ``radius`` bits agree in
    one of the sets at least, and each set has enough bits for shards of ``SHARD``.

    The 64 bits are cut into blocks. Differences touch ``radius`` blocks at most, so that one choice of
    all other blocks is untouched.
    """
    needed = max(0, (n // SHARD).bit_length())
    for blocks in count(radius + 1):
        of_block = [range(i, 64, blocks) for i in range(blocks)]
        choices = list(combinations(of_block, blocks - radius))
        if needed <= min(sum(map(len, choice)) for choice in choices) or blocks == 2 * radius:
            break
    picked = [sorted(bit for block in choice for bit in block)[:needed] for choice in choices]
    return sorted({sum(1 << bit for bit in bits) for bits in picked})


def _trees(prints: DataFrame, n: int, radius: int) -> DataFrame:
    """BK-trees by ``mask``, ``shard`` and ``part``; only shards of over ``_TREE`` have several parts."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long")
                      for m in shard_masks(n, radius)])
    dealt = prints.select("print", F.explode(masks).alias("mask")).withColumn(
        "shard", F.col("print").bitwiseAND(F.col("mask")))
    large = tables.replace(
        dealt.groupBy("mask", "shard").agg(F.count("*").alias("n")).where(F.col("n") > _TREE),
        new_work_dir(prints.sparkSession, "large-shards"))
    part = F.pmod(F.xxhash64("print"), F.coalesce(F.ceil(F.col("n") / _TREE), F.lit(1)))
    large = F.broadcast(large) if large.count() <= _SMALL else large
    filled = (dealt.join(large, ["mask", "shard"], "left")
              .groupBy("mask", "shard", part.cast("int").alias("part"))
              .agg(F.collect_list("print").alias("prints")))

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            grown = [bk_tree.grow(np.sort(p)) for p in rows["prints"]]
            yield rows[["mask", "shard", "part"]].assign(
                prints=[v.view(np.int64) for v, _ in grown], edges=[e for _, e in grown])

    return filled.mapInPandas(
        plant, "mask long, shard long, part int, prints array<long>, edges array<long>")


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``prints`` at most ``radius`` bits apart.

    ``prints`` is read several times, so pass a stored table.
    """
    n = prints.count()
    trees = tables.replace(_trees(prints, n, radius), new_work_dir(prints.sparkSession, "bk-trees"))
    wanted = trees.select("mask", "shard", F.col("part").alias("own"), F.col("prints").alias("wanted"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for tree, edges, queries in zip(rows["prints"], rows["edges"], rows["wanted"], strict=True):
                both = np.concatenate((tree, queries))
                labels = np.arange(len(both))
                for query, node in bk_tree.search(tree.view(np.uint64), edges,
                                                  queries.view(np.uint64), radius):
                    labels = bk_tree.joined(labels, query + len(tree), node)
                yield pd.DataFrame({"a": both, "b": both[labels]}).query("a != b")

    trees = F.broadcast(trees) if n <= _SENT else trees
    return (wanted.join(trees, ["mask", "shard"]).where("own >= part")
            .select("prints", "edges", "wanted").mapInPandas(link, "a long, b long"))


def group_by_fingerprint(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and ``component_id`` is
    the smallest ``doc_id`` that links lead to. NULL texts and texts without words all have the
    fingerprint 0 and are linked like others. Rows without an id take part; ``component_id`` is NULL
    if no row of the group has one. No rows give no rows.
    """
    spark = documents.sparkSession
    printed = tables.replace(fingerprints(documents), new_work_dir(spark, "fingerprints"))
    distinct = tables.replace(printed.groupBy("print").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")), new_work_dir(spark, "prints"))
    found = components(near_links(distinct.select("print"), radius))
    found = distinct.join(found, F.col("print") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "print"))
    least = found.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("n").alias("rows"))
    # Documents that stand alone are their own component: only the others are looked up.
    found = tables.replace(found.join(least.where(F.col("rows") > 1), "component")
                           .select("print", "component_id"), new_work_dir(spark, "alike"))
    found = F.broadcast(found) if found.count() <= _SMALL else found
    return printed.join(found, "print", "left").select(
        "doc_id", "print", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and group of every document of the folder."""
    groups = group_by_fingerprint(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         "component_id")
