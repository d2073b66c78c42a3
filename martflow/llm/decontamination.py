"""Finds and removes benchmark text in training documents.

The benchmark's word windows go to every task as a broadcast hash table. Documents are scanned
in place: each of their windows looks up its hash, a hit is confirmed on the words themselves,
and only hits are shuffled. A benchmark with more windows than one table may hold is split into
parts by hash and scanned part by part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import PLAIN_WORD, lower_ascii, with_window_hashes, word_list
from martflow.session import new_work_dir
from martflow.sources import tables

#: The words of PLAIN_WORD in text that is not lower-cased, each with what follows it.
_WORD_WITH_GAP = (r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
                  r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*")


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Distinct windows (``hash``, ``length``, ``window``) with the ids of their items.

    An item of fewer than ``window`` words is one window of its own length.
    """
    items = benchmark.select("item_id", word_list(lower_ascii(F.col("text")), PLAIN_WORD)
                             .alias("item_words")).where(F.size("item_words") > 0)
    length = F.least(F.lit(window), F.size("item_words"))
    starts = F.sequence(F.lit(1), F.size("item_words") - length + 1)
    return (items.select("item_id", length.alias("length"), F.explode(F.transform(
                starts, lambda i: F.slice("item_words", i, length))).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                       broadcast_windows: int = 250_000) -> DataFrame:
    """One row per document: its number of words, the ``hit_words`` (0-based positions inside a
    benchmark window) and the distinct ``items`` (ids) whose windows occur.

    NULL texts have no words. Repeated rows of one ``doc_id`` and text (``text_hash``) count as one
    document; a NULL id is an id like others.
    Items without an id mark words but are not listed. Further columns are ignored.
    """
    spark = documents.sparkSession
    listed = tables.replace(benchmark_windows(benchmark, window),
                            new_work_dir(spark, "benchmark-windows"))
    lengths = {r[0]: r[1] for r in listed.groupBy("length").count().collect()}  # window at most
    parts = max(1, -(-sum(lengths.values()) // broadcast_windows))
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), word_list(
        lower_ascii(F.col("text")), PLAIN_WORD).alias("words"))
    sizes = sorted(lengths, reverse=True) or [window]
    hashed = listed.withColumnRenamed("window", "words")
    hashed = reduce(lambda df, n: with_window_hashes(df, "words", n, f"h{n}"), sizes, hashed)
    # Stored, so that the part's filter below reads the hash and does not compute it again.
    hashed = tables.replace(hashed.select(
        "length", F.col("words").alias("window"), "items",
        F.coalesce(*[F.when(F.col("length") == n, F.get(f"h{n}", F.lit(0))) for n in sizes],
                   F.lit(0)).alias("hash")), new_work_dir(spark, "hashed-windows"))
    # One list holds the hashes of all lengths, each length with an entry per word.
    docs = reduce(lambda df, n: with_window_hashes(df, "words", n, f"h{n}"), sizes, docs)
    docs = docs.select("doc_id", "text_hash", "words", F.size("words").alias("n_words"),
                       F.posexplode_outer(F.concat(*[F.col(f"h{n}") for n in sizes])
                                          if len(sizes) > 1 else F.col(f"h{sizes[0]}"))
                       .alias("at", "hash"))
    start = F.when(F.col("n_words") > 0, F.col("at") % F.greatest("n_words", F.lit(1)))
    found = []
    for part in range(parts):
        table = F.broadcast(hashed.where(F.pmod("hash", F.lit(parts)) == part)
                            .withColumnRenamed("hash", "listed_hash"))
        hits = docs.join(table, (F.col("hash") == F.col("listed_hash")) & (
            F.slice("words", start + 1, F.col("length")) == F.col("window")), "left")
        # The first position stays without a hit too, so that every document has a row.
        found.append(hits.where(F.col("length").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
                     .select("doc_id", "text_hash", "n_words", start.alias("start"), "length",
                             "items"))
    spans = F.when(F.col("length").isNotNull(), F.struct("start", "length"))
    grouped = reduce(DataFrame.unionAll, found).groupBy("doc_id", "text_hash", "n_words").agg(
        F.collect_set(spans).alias("spans"), F.collect_set("items").alias("items"))
    hit = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return grouped.select("doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"),
                          hit.alias("hit_words"),
                          F.array_distinct(F.flatten("items")).alias("items"))


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                         drop_above: float = 0.5) -> DataFrame:
    """``documents`` without benchmark text: hit words are cut out, and a document goes as a
    whole when more than ``drop_above`` of its words are hit. Untouched rows stay as they are;
    ``n_chars``, if there is one, follows the text."""
    hits = (find_contamination(documents, benchmark, window).where(F.size("hit_words") > 0)
            .select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text"),
                    "hit_words", F.col("n_words").alias("hit_n")))
    rows = documents.select(F.struct("*").alias("document"))  # keeps all names apart from ours
    old = F.col("document.text")
    joined = rows.join(hits, F.col("document.doc_id").eqNullSafe(F.col("hit_id"))
                       & (F.xxhash64(old) == F.col("hit_text")), "left")
    pieces = F.regexp_extract_all(old, F.lit(_WORD_WITH_GAP), F.lit(0))
    stay = F.array_except(F.sequence(F.lit(0), F.col("hit_n").cast("int") - 1), "hit_words")
    clean = F.col("hit_n").isNull()
    cut = joined.where(clean | (F.size("hit_words") <= drop_above * F.col("hit_n")))
    # The generator splits a text once. A plain column would move into the function below and split
    # the text again for every word.
    cut = cut.select("*", F.explode_outer(F.array(F.when(~clean, pieces))).alias("pieces"))
    text = F.when(clean, old).otherwise(F.array_join(F.transform(stay, lambda i: F.get("pieces", i)), ""))
    cut = cut.select("document", "hit_n", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(clean, F.col("document")["n_chars"]).otherwise(
        F.length("text").cast("long")) if "n_chars" in documents.columns else None}
    return cut.select(*[new.get(c, F.col("document")[c]).alias(c) for c in documents.columns])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and from which items."""
    hits = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    n_hit = F.size("hit_words").cast("long")
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"),
                       F.size("items").cast("long").alias("n_items"),
                       F.sha2(ids, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
