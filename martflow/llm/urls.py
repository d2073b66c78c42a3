"""Judges page addresses by a list of blocked and allowed sites, directories and pages.

An entry of the list is a canonical address: host and path, without scheme, query or fragment.
It covers its host and all subdomains; one that ends in ``/`` covers everything below that
directory, any other only itself. Each page address has a few such entries that could cover it.
A blocked Bloom filter of the listed entries, small enough for every task, passes the possible
ones on, and an exact join with the list removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import new_work_dir
from martflow.sources import tables

#: Sites and directories with a decided verdict: (entry, verdict).
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
#: Names of trackers, link farms, shops and betting sites, whose pages hold no prose.
BLOCKED_NAMES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    cut = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, cut, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed_pages(pages: DataFrame) -> DataFrame:
    """``entry`` of every page on a site that has one of ``BLOCKED_NAMES`` in its host."""
    host, path = host_and_path(F.col("url"))
    named = F.arrays_overlap(F.split(host, r"\."), F.array(*map(F.lit, BLOCKED_NAMES)))
    return pages.where(named).select(F.concat(host, path).alias("entry")).distinct()


def covering_entries(host: Column, path: Column, labels: int, levels: int) -> Column:
    """All list entries that would cover an address: each parent domain with each directory, and
    with the whole path. Entries have at most ``labels`` parts of a host and ``levels`` slashes, so
    that long addresses have no more candidates than short ones."""
    parts, steps = F.split(host, r"\.", -1), F.split(path, "/", levels + 2)
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                        lambda i: F.array_join(F.slice(parts, -i, i), "."))
    inner = F.least(F.size(steps) - 1, F.lit(levels))
    directories = F.when(inner > 0, F.transform(F.sequence(F.lit(1), F.greatest(inner, F.lit(1))),
                         lambda i: F.concat(F.array_join(F.slice(steps, F.lit(1), i), "/"), F.lit("/"))))
    whole = F.when(F.size(steps) <= levels + 1, F.array(path))
    none = F.array().cast("array<string>")
    paths = F.array_distinct(F.concat(F.coalesce(directories, none), F.coalesce(whole, none)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(hashed, F.lit(blocks))


def _bits(hashed: Column) -> Column:
    """Four of a block's 64 bits, taken from the upper half of the hash."""
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(h, {s}) & 63 as int))")
            for s in (32, 38, 44, 50)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of ``listed.entry``: at most ``blocks`` rows of (block, bits)."""
    return (listed.select(F.xxhash64("entry").alias("h"))
            .select(_block(F.col("h"), blocks).alias("block"), _bits(F.col("h")).alias("bits"))
            .groupBy("block").agg(F.bit_or("bits").alias("bits")))


def judge_urls(pages: DataFrame, listed: DataFrame, blocks: int = 1 << 17) -> DataFrame:
    """Host, path, and the deciding entry of ``listed`` for each page's ``url``.

    ``listed`` has ``entry``, ``verdict`` and ``level``. Of the entries that cover an address, the
    highest level decides, then the longest entry, then the longest host; of one entry with two
    verdicts at its highest level, ``block``. Without one, ``entry``, ``verdict`` and ``level``
    are NULL. The filter has a fixed number of ``blocks``, so a longer list only passes more false
    positives on to the join. NULL addresses have an empty host and path. Every row is judged,
    repeated ones too. ``listed`` is read several times, so pass a stored table.
    """
    host, path = host_and_path(F.col("url"))
    labels, levels = listed.agg(F.max(F.size(F.split(F.substring_index("entry", "/", 1), r"\."))),
                                F.max(F.length("entry") - F.length(F.replace("entry", F.lit("/"))))).first()
    keyed = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .select("page_id", "host", "path", F.posexplode_outer(
                 covering_entries(F.col("host"), F.col("path"), labels or 1, levels or 0)).alias("at", "entry"))
             .withColumn("h", F.xxhash64("entry")))
    keyed = keyed.select("*", _block(F.col("h"), blocks).alias("in_block"),
                         _bits(F.col("h")).alias("own_bits"))
    probed = keyed.join(F.broadcast(bloom_filter(listed, blocks)),
                        F.col("in_block") == F.col("block"), "left")
    possible = F.coalesce(F.col("bits").bitwiseAND(F.col("own_bits")) == F.col("own_bits"),
                          F.lit(False))
    # The first entry stays without a hit too, so that every page has a row.
    passed = probed.where(possible | (F.coalesce("at", F.lit(0)) == 0)).select(
        "page_id", "host", "path", "at", F.when(possible, F.col("entry")).alias("candidate"))
    exact = listed.groupBy("entry").agg(F.max(F.struct("level", "verdict")).alias("decided"))
    found = passed.join(exact, F.col("candidate") == F.col("entry"), "left")
    best = F.max(F.when(F.col("entry").isNotNull(), F.struct(
        "decided.level", F.length("entry").alias("n"), F.instr("entry", "/").alias("host_n"),
        "entry", "decided.verdict")))
    rows = F.count_if(F.coalesce("at", F.lit(0)) == 0).cast("int")
    return (found.groupBy("page_id", "host", "path").agg(best.alias("best"), rows.alias("rows"))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("page_id", "host", "path", F.col("best.entry").alias("entry"),
                    F.col("best.verdict").alias("verdict"), F.col("best.level").alias("level")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address: the deciding rule's, else block for the pages of blocked
    sites, else allow."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rules = spark.createDataFrame([(e, v, 2) for e, v in RULES], "entry string, verdict string, level int")
    listed = tables.replace(
        listed_pages(pages).select("entry", F.lit("block").alias("verdict"), F.lit(1).alias("level"))
        .unionByName(rules), new_work_dir(spark, "listed-pages"))
    judged = judge_urls(pages, listed)
    return judged.select("page_id", "host", "path",
                         F.when(F.col("level") == 2, F.col("entry")).alias("rule"),
                         F.coalesce("verdict", F.lit("allow")).alias("verdict"))
