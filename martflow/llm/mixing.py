"""Mixes sources of documents to target weights.

The words of a source stand in a line, documents in seeded order, and are cut into blocks of
equal length. Sainte-Laguë apportionment gives the blocks of the mix to the sources by highest
quotients: shard by shard, so that every shard of the mix has the same proportions. The blocks to
take are spread evenly along the line from a seeded start and numbered; each shard picks as many
of them as its quota says, where the shard before it stopped. Everything after the source totals is
arithmetic on a document's place in the line; blocks are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.running import with_running_start
from martflow.llm.words import SPACED_WORD
from martflow.session import new_work_dir
from martflow.sources import tables

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: int = 2) -> DataFrame:
    """Words that each source gives to a mix of ``share`` times all words, by weight.

    ``totals`` has one row per source (``source``, ``source_size``). No source gives more than
    ``most`` times its words; what it can't give is shared by the others, by weight again. Sources
    are ordered by code point, NULL last. The windows run over one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   (F.row_number().over(by_name) - 1) % len(weights))
    rows = totals.withColumn("weight", weight).withColumn(
        "cap", most * F.col("source_size").cast("double")).withColumn(
        "full_at", F.col("cap") / F.col("weight"))
    # Sources fill up in the order of full_at. The level is what a unit of weight gets once the
    # full ones are left out: the highest level that its own source does not reach.
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumn("own_level", left / rest)
    level = F.max(F.when(F.col("full_at") > F.col("own_level"), F.col("own_level"))).over(everything)
    return rows.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def block_quotas(targets: DataFrame, block_words: int, shards: int = 1) -> DataFrame:
    """Blocks per ``shard`` and ``source`` by Sainte-Laguë apportionment of the ``target`` words.

    A mix cut after any number of blocks is itself apportioned, so the quota of a shard is what
    the sources have after its last block less what they had before its first. Most blocks follow
    from a divisor that is surely a little too large; at most one per source is then given by the
    highest quotients left.
    """
    everything = Window.partitionBy()
    n, votes = F.count(F.lit(1)).over(everything), F.sum("target").over(everything)
    seats = F.floor(F.round(F.col("votes") / block_words) * F.col("shard") / shards)
    rows = (targets.where("target > 0").withColumn("n", n).withColumn("votes", votes)
            .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
            .withColumn("seats", seats))
    scale = F.greatest(F.lit(0.0), (F.col("seats") - F.col("n") / 2) / F.col("votes"))
    rows = rows.withColumn("sure", F.floor(F.col("target") * scale + 0.5))
    more = F.ceil(2 * F.col("n") * F.col("target") / F.col("votes")).cast("int") + 2
    nexts = rows.withColumn("k", F.explode(F.sequence(F.lit(0), more - 1)))
    highest = Window.partitionBy("shard").orderBy(
        (F.col("target") / (2 * (F.col("sure") + F.col("k")) + 1)).desc(),
        F.col("source").asc_nulls_last(), "k")
    given = F.sum(F.when(F.col("k") == 0, F.col("sure"))).over(Window.partitionBy("shard"))
    won = (nexts.withColumn("left", F.col("seats") - given)
           .withColumn("place", F.row_number().over(highest))
           .groupBy("source", "shard").agg((F.first("sure") + F.count_if(
               F.col("place") <= F.col("left"))).alias("so_far")))
    earlier = F.lag("so_far", 1, 0).over(Window.partitionBy("source").orderBy("shard"))
    return won.select("shard", "source", (F.col("so_far") - earlier).alias("blocks"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                block_words: int = 16, shards: int = 16, seed: int = 7) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``; ``shard_words``, the part
    of ``taken`` that each shard of the mix gets; and ``copies``: how often the mix takes the
    document's first word, for a mix of whole documents. A source's taken words differ from its target
    by a few blocks at most, in every shard. NULL is a source of its own, a NULL text has no words,
    repeated rows count each, and the same table and seed give the same mix.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long")
    sizes = tables.replace(documents.select(
        "doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("place")),
        new_work_dir(spark, "mix-sizes"))
    targets = tables.replace(source_targets(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")), weights, share), new_work_dir(spark, "mix-targets"))
    placed = with_running_start(sizes, "source", "place", "size", "start").join(
        _picks(targets, block_words, shards, seed), F.col("source").eqNullSafe(F.col("plan_source")))
    points = placed.withColumns({name: F.expr(_point(place, block_words)) for name, place in (
        ("from_start", "start"), ("from_second", "(start + 1)"), ("from_end", "(start + size)"))})
    upto = F.transform("quotas", lambda q: _taken("from_end", q, block_words)
                       - _taken("from_start", q, block_words))
    points = points.withColumn("upto", upto)
    first = (_taken("from_second", F.element_at("quotas", -1), block_words)
             - _taken("from_start", F.element_at("quotas", -1), block_words))
    return points.select(
        "doc_id", "size", "source_size", "target", F.element_at("upto", -1).alias("taken"),
        F.transform("upto", lambda w, i: w - F.coalesce(F.get(F.col("upto"), i - 1), F.lit(0))).alias(
            "shard_words"),
        F.when(F.col("size") > 0, first).otherwise(0).alias("copies"))


def _picks(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """How each source's blocks are picked: one row per source.

    ``extra`` blocks spread along the line come first, then the whole line as often as needed.
    ``quotas`` has the number of picks up to the end of each shard.
    """
    so_far = F.sum("blocks").over(Window.partitionBy("source").orderBy("shard"))
    quotas = (block_quotas(targets, block_words, shards).withColumn("so_far", so_far)
              .groupBy(F.col("source").alias("quota_source"))
              .agg(F.array_sort(F.collect_list("so_far")).alias("quotas")))
    none = F.array_repeat(F.lit(0).cast("long"), shards)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    return (targets.join(quotas, F.col("source").eqNullSafe(F.col("quota_source")), "left")
            .withColumn("blocks", blocks)
            .withColumn("quotas", F.transform(F.coalesce("quotas", none),
                                              lambda q: F.least(q, 2 * F.col("blocks"))))
            .select(F.col("source").alias("plan_source"), "source_size", "target", "blocks", "quotas",
                    (F.element_at("quotas", -1) % F.col("blocks")).alias("extra"),
                    F.pmod(F.xxhash64("source", F.lit(seed)), F.col("blocks")).alias("phase")))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix as whole documents: each row of ``documents`` as often as ``mix_sources``, called
    with ``options``, takes its first word: not at all, once or twice. Rows that share a ``doc_id``,
    or have none, are taken equally often: their average, rounded."""
    times = (mix_sources(documents, **options).groupBy(F.col("doc_id").alias("mix_id"))
             .agg(F.round(F.avg("copies")).cast("int").alias("mix_times")).where("mix_times > 0"))
    rows = documents.select(F.struct("*").alias("document"))  # keeps all names apart from ours
    return (rows.join(times, F.col("document.doc_id").eqNullSafe(F.col("mix_id")))
            .select("document", F.explode(F.sequence(F.lit(1), F.col("mix_times"))))
            .select("document.*"))


def _point(place: str, block_words: int) -> str:
    """SQL for a place in a source's line: how many of the spread picks lie before its block, and how
    many up to the end of it. Of the first b blocks, (b * extra + phase) div blocks are picked."""
    picked = "((cast({b} as decimal(19,0)) * cast(extra as decimal(18,0)) + phase) div blocks)"
    block = f"({place} div {block_words})"
    return (f"struct({place} as place, {place} % {block_words} as part, {picked.format(b=block)} as before, "
            f"{picked.format(b=f'({block} + 1)')} as after)")


def _taken(point: str, picks: Column, block_words: int) -> Column:
    """Words before ``point`` that the first ``picks`` picks of its source take."""
    before, after = (F.least(F.col(f"{point}.{n}"), picks) for n in ("before", "after"))
    spread = block_words * before + (after - before) * F.col(f"{point}.part")
    whole = [F.least(F.col(f"{point}.place"), block_words * F.greatest(F.lit(0), picks - skipped))
             for skipped in (F.col("extra"), F.col("extra") + F.col("blocks"))]
    return spread + whole[0] + whole[1]


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 150% of all words takes of every document of the folder's ``documents``."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
