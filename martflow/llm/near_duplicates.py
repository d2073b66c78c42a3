"""Groups near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

Documents of equal shingle sets are one class with one representative. Representatives whose
sketches agree in a band of registers may be alike; where their estimated similarity says so too,
they are drawn into one cluster. Only clustered documents are read again: their full sets decide
on every link inside the cluster. Within a bucket or cluster, tasks return links that suffice to
connect what is linked, never all pairs. In large ones, blocks are connected by a few documents that
all of them hold; only what is then outside of the largest component meets all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import shingles
from martflow.llm.components import components
from martflow.session import new_work_dir
from martflow.sources import tables

#: Documents of a group that one task compares with each other or with as many others.
_BLOCK = 1000
#: Documents of a large group that all of its blocks hold, about, so that most blocks connect by them.
_SHARED = 20
#: Rows of ids and short columns, up to some 50 MB, that a join may send to every executor.
_SMALL = 1_000_000


def _small(stored: DataFrame) -> DataFrame:
    """A stored table for a join: sent to every executor if it is small, else left to shuffle."""
    return F.broadcast(stored) if stored.count() <= _SMALL else stored


def _sketches(documents: DataFrame, percent: int) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for first in range(0, len(rows), 500):
                part = rows.iloc[first:first + 500]
                sets = [shingles.shingle_set(t) for t in part["text"]]
                made = [shingles.sketch(s) if len(s) else None for s in sets]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "print": [shingles.fingerprint(s) if len(s) else None for s in sets],
                    "registers": [None if m is None else m.tobytes() for m in made],
                    "bands": [None if m is None else shingles.band_keys(m, len(s), percent)
                              for m, s in zip(made, sets, strict=True)]})

    return documents.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, print binary, registers binary, bands array<long>")


def _forest(ids: np.ndarray, other: np.ndarray, registers: np.ndarray, sizes: np.ndarray,
            percent: int, linked: Callable[[int, int], bool]) -> pd.DataFrame:
    """Links that connect what ``linked`` connects, of rows in the two blocks of ``other``.

    With one block all its rows are compared, with two only rows of different blocks. Pairs whose
    estimate lies 4.5 standard errors below the wanted similarity are not looked at.
    """
    wanted = percent / 100
    error = np.sqrt(wanted * (1 - wanted) / shingles.filled_buckets(sizes))
    crossed = other.any() and not other.all()
    label = np.arange(len(ids))
    for i in range(len(ids)):
        near = shingles.estimated_similarity(registers[i + 1:], registers[i])
        close = near >= wanted - 4.5 * np.maximum(error[i], error[i + 1:])
        close &= (np.minimum(sizes[i], sizes[i + 1:]) * 100
                  >= np.maximum(sizes[i], sizes[i + 1:]) * percent)
        if crossed:
            close &= other[i + 1:] != other[i]
        at = np.flatnonzero(close)
        for j in i + 1 + at[np.argsort(-near[at], kind="stable")]:
            if label[i] != label[j] and linked(i, j):
                label[label == label[j]] = label[i]
    least = pd.Series(ids).groupby(label).transform("min").to_numpy()
    return pd.DataFrame({"a": ids[ids != least], "b": least[ids != least]})


def _dealt(members: DataFrame, group: str) -> DataFrame:
    """``members`` in blocks of about ``_BLOCK`` rows of a ``group``, each with a few rows that are in all
    blocks of the group: rows ``other`` = false of block (``i``, ``j``)."""
    count = members.groupBy(group).agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int")
    shared = (F.col("n") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n") * _BLOCK) < _SHARED)
    blocks = F.when(shared, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array(own))
    return members.join(count, group).select(
        "doc_id", group, F.explode(blocks).alias("i"), F.lit(0).alias("j"), F.lit(False).alias("other"))


def _unsettled(members: DataFrame, group: str, links: DataFrame) -> DataFrame:
    """What is left to compare in groups of several blocks, after ``links`` within blocks were found.

    Most members of a large group are connected by then. Only those outside of its largest component
    (``other``) meet all members again, so that work grows with the group and not with its square.
    """
    count = members.groupBy(group).agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("n")).where("n > 1")
    found = components(links).select(F.col("node").alias("doc_id"), "component")
    labelled = members.join(count, group).join(found, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    labelled = tables.replace(labelled, new_work_dir(members.sparkSession, "labelled"))
    largest = labelled.groupBy(group, "component").agg(F.count("*").alias("size")).groupBy(group).agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"))
    outside = labelled.join(largest, group).where("component <> largest").select("doc_id", group, "n")
    parts = outside.groupBy(group).agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("parts"))
    outside = outside.join(parts, group).select(
        "doc_id", group, F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"),
        F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("j"), F.lit(True).alias("other"))
    return labelled.join(parts, group).select(
        "doc_id", group, F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("j"),
        F.lit(False).alias("other")).unionAll(outside)


def _connected(members: DataFrame, group: str, documents: DataFrame,
               link: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Links found by ``link`` between ``documents`` of the same ``group``; ``members`` is stored."""
    spark = members.sparkSession

    def compare(dealt: DataFrame) -> DataFrame:
        dealt = tables.replace(dealt, new_work_dir(spark, "blocks"))
        links = documents.join(_small(dealt), "doc_id").groupBy(group, "i", "j").applyInPandas(
            link, "a long, b long")
        return tables.replace(links, new_work_dir(spark, "block-links"))

    links = compare(_dealt(members, group))
    if members.groupBy(group).count().where(F.col("count") > _BLOCK).isEmpty():
        return links
    return links.unionAll(compare(_unsettled(members, group, links)))


def _clusters(sketched: DataFrame, percent: int) -> DataFrame:
    """Edges between representatives that may be alike by their sketches."""
    spark = sketched.sparkSession
    bands = sketched.select("doc_id", F.explode("bands").alias("band"))
    # Bands with the same members would give the same links: one of them is enough. Four sums of 40-bit
    # hashes tell bands apart, however many there are.
    sums = [F.sum(F.xxhash64("doc_id", F.lit(i)) % (1 << 40)).alias(f"sum_{i}") for i in range(4)]
    shared = (bands.groupBy("band").agg(F.count("*").alias("n"), *sums).where("n > 1")
              .groupBy("n", *[f"sum_{i}" for i in range(4)]).agg(F.min("band").alias("band")))
    shared = tables.replace(shared.select("band"), new_work_dir(spark, "shared-bands"))
    members = tables.replace(bands.join(_small(shared), "band").distinct(),  # repeated rows once
                             new_work_dir(spark, "members"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        registers = np.stack([np.frombuffer(r, np.uint16) for r in rows["registers"]])
        return _forest(rows["doc_id"].to_numpy(), rows["other"].to_numpy(), registers,
                       rows["n_shingles"].to_numpy(), percent, lambda i, j: True)

    return _connected(members, "band", sketched.select("doc_id", "n_shingles", "registers"), link)


def _links(documents: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Edges between clustered documents that are linked by their full sets."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingles.shingle_set(t) for t in rows["text"]]

        def linked(i: int, j: int) -> bool:
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

        return _forest(rows["doc_id"].to_numpy(), rows["other"].to_numpy(),
                       np.stack([shingles.sketch(s) for s in sets]),
                       np.array([len(s) for s in sets]), percent, linked)

    members = tables.replace(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias(
        "cluster")), new_work_dir(documents.sparkSession, "clusters"))
    return _connected(members, "cluster", documents.select("doc_id", "text"), link)


def group_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of
    ``percent`` or more. ``component_id`` is the smallest ``doc_id`` that links lead to, and only
    that document is kept. NULL texts and texts without words are linked with nothing. Rows of one
    ``doc_id`` are one document and share its fate. Rows without an id are kept; if a document has
    the same set, ``component_id`` names it, else it is NULL.
    """
    spark = documents.sparkSession
    sketched = tables.replace(_sketches(documents, percent), new_work_dir(spark, "sketches"))
    repeated = (sketched.where("print is not null").groupBy("print")
                .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")).where("n > 1"))
    repeated = tables.replace(repeated.drop("n"), new_work_dir(spark, "repeated-sets"))
    sketched = sketched.join(_small(repeated), "print", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id"))
    clusters = components(_clusters(sketched.where("class_id = doc_id"), percent))
    found = tables.replace(components(_links(documents, clusters, percent)),
                           new_work_dir(spark, "near-duplicates"))
    component = F.coalesce("component", "class_id")
    return sketched.join(_small(found), F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, that of the smallest id.

    Rows without an id all stay."""
    extra = group_near_duplicates(documents, percent).where("not kept").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document of the folder's ``documents``."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
