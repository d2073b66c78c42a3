"""Cuts a corpus into shards of near equal bytes that hold alike documents.

Documents are points in a space of metadata: source, language and length. A k-d tree halves the
space again and again at weighted medians along its widest side until each leaf is one shard.
Every dimension is stretched so that a stretch of it holds its share of the bytes; a value that
many documents share becomes an interval, in which they are spread by hash and can be cut apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.running import with_running_start
from martflow.session import new_work_dir
from martflow.sources import tables

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16
_DIMENSIONS = ("source", "lang", "length")
_BINS = 1024


def _size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _points(stored: DataFrame) -> DataFrame:
    """Sizes and positions (``at``, an array of numbers from 0 to 1) by ``row``."""
    size = _size("document.text")
    # Rows that share an id differ by their text, and those without one by their number.
    place = F.xxhash64("document.doc_id", "document.text", F.when(F.col("document.doc_id").isNull(), F.col("row")))
    rows = tables.replace(stored.select(
        "row", size.alias("size"), place.alias("place"),
        "document.source", "document.lang", F.floor(2 * F.log2(size)).alias("length")),
        new_work_dir(stored.sparkSession, "shard-sizes"))
    for i, name in enumerate(_DIMENSIONS):
        values = rows.groupBy(name).agg(F.sum("size").alias("bytes"))
        share = F.col("bytes") / F.sum("bytes").over(Window.partitionBy())
        values = values.select(
            F.col(name).alias("value"), share.alias("share"), F.coalesce(
                F.sum("bytes").over(Window.orderBy(F.col(name).asc_nulls_last()).rowsBetween(
                    Window.unboundedPreceding, -1)) / F.sum("bytes").over(Window.partitionBy()),
                F.lit(0.0)).alias("first"))
        spread = F.pmod(F.xxhash64("place", F.lit(i)), F.lit(1 << 40)) / float(1 << 40)
        rows = (rows.join(values, rows[name].eqNullSafe(F.col("value")))
                .withColumn(f"at_{i}", F.col("first") + F.col("share") * spread)
                .drop("value", "share", "first"))
    return rows.select("row", "size", "place",
                       F.array(*[f"at_{i}" for i in range(len(_DIMENSIONS))]).alias("at"))


def _medians(rows: DataFrame, nodes: list[dict]) -> None:
    """Set each node's ``cut``: where its wanted share of the bytes lies below along ``dim``.

    Two passes over the rows, each counting bytes in bins of what is still in question; what
    comes back is one row per node.
    """
    for node in nodes:
        node |= {"from": node["box"][node["dim"]][0], "to": node["box"][node["dim"]][1],
                 "goal": None}
    for _ in range(2):
        asked = F.broadcast(rows.sparkSession.createDataFrame(
            [(n["node"], n["dim"], n["from"], n["to"], n["goal"], n["left"] / n["shards"])
             for n in nodes], "node long, dim int, low double, high double, goal double, part double"))
        value = F.get("at", F.col("dim"))
        bins = (rows.join(asked, "node").where((value >= F.col("low")) & (value < F.col("high")))
                .groupBy("node", "low", "high", "goal", "part", F.least(F.lit(_BINS - 1), F.floor(
                    (value - F.col("low")) / (F.col("high") - F.col("low")) * _BINS)).alias("bin"))
                .agg(F.sum("size").alias("bytes")))
        whole = Window.partitionBy("node")
        goal = F.coalesce("goal", F.col("part") * F.sum("bytes").over(whole))
        upto = F.sum("bytes").over(whole.orderBy("bin"))
        found = (bins.select("node", "bin", "bytes", goal.alias("goal"), upto.alias("upto"))
                 .where(F.col("upto") >= F.col("goal")).groupBy("node")
                 .agg(F.min(F.struct("bin", "bytes", "upto", "goal")).alias("x")))
        found = {r["node"]: r["x"] for r in found.collect()}
        for node in nodes:
            if (x := found.get(node["node"])) is not None:
                step = (node["to"] - node["from"]) / _BINS
                node |= {"goal": x["goal"] - (x["upto"] - x["bytes"]),
                         "from": node["from"] + x["bin"] * step,
                         "to": node["from"] + (x["bin"] + 1) * step}
    for node in nodes:
        node["cut"] = node["to"]


def _next_node() -> Column:
    goes_right = F.get("at", F.col("dim")) >= F.col("cut")
    return 2 * F.col("node") + F.when(goes_right, 1).otherwise(0)


def shard_documents(documents: DataFrame, shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """``documents`` with all their columns, ``shard`` (from 0) and ``slot``, the document's place in
    its shard (from 0, without gaps). Columns of these names that ``documents`` has are replaced.

    Give the number of ``shards``, or ``target_bytes`` for a shard. Sizes are UTF-8 bytes of the
    text plus ``ROW_BYTES``; NULL texts are empty ones. Shards differ by about a document, where
    documents are small against a shard. NULL metadata is a value like others; repeated rows each
    get a slot; no documents, no rows.
    """
    spark = documents.sparkSession
    # Stored with the documents, the row id leads back to each of them, also to repeated ones.
    stored = tables.replace(documents.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")),
        new_work_dir(spark, "shard-documents"))
    points = tables.replace(_points(stored), new_work_dir(spark, "shard-points"))
    if shards is None:
        total = points.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    rows = points.withColumn("node", F.lit(1).cast("long"))
    open_nodes = [{"node": 1, "first": 0, "shards": shards,
                   "box": [(0.0, 1.0 + 1e-9)] * len(_DIMENSIONS)}]
    leaves = []
    while open_nodes:
        leaves += [n for n in open_nodes if n["shards"] == 1]
        split = [n for n in open_nodes if n["shards"] > 1]
        if not split:
            break
        for n in split:
            n["left"] = n["shards"] // 2
            n["dim"] = max(range(len(_DIMENSIONS)), key=lambda i: n["box"][i][1] - n["box"][i][0])
        _medians(rows, split)
        cuts = F.broadcast(spark.createDataFrame([(n["node"], n["dim"], n["cut"]) for n in split],
                                                 "node long, dim int, cut double"))
        moved = F.when(F.col("dim").isNull(), F.col("node")).otherwise(_next_node())
        rows = rows.join(cuts, "node", "left").withColumn("node", moved).drop("dim", "cut")
        open_nodes = []
        for n in split:
            low, high = n["box"][n["dim"]]
            for right, side, first, count in (
                    (0, (low, n["cut"]), n["first"], n["left"]),
                    (1, (n["cut"], high), n["first"] + n["left"], n["shards"] - n["left"])):
                box = [side if i == n["dim"] else b for i, b in enumerate(n["box"])]
                open_nodes.append({"node": 2 * n["node"] + right, "first": first,
                                   "shards": count, "box": box})
    numbers = F.broadcast(spark.createDataFrame([(n["node"], n["first"]) for n in leaves],
                                                "node long, shard int"))
    placed = rows.join(numbers, "node").withColumn("one", F.lit(1).cast("long"))
    slots = with_running_start(placed, "shard", "place", "one", "slot")
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c.lower() not in ("shard", "slot")]
    return stored.join(slots.select("row", "shard", "slot"), "row").select(*kept, "shard", "slot")


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document of the folder's ``documents``."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), shards)
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return placed.select("doc_id", _size("text").alias("size"), checksum.alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
