"""Rule-based quality filter for documents, evaluated as a short-circuit cascade.

A sample of the documents tells what each rule costs and how much it rejects. The cascade then
asks the rules in the order of rejections per cost, so that most bad documents leave before the
dear rules run. The order changes the work, never the verdict: a document is kept if no rule
rejects it.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import covered, with_window_hashes, word_list

_REPEAT_WINDOW = 8


def text_statistics(documents: DataFrame) -> DataFrame:
    """Each row as the struct ``document``, its ``text``, and counts of the text's words, word
    characters, symbols, repeated lines and words in eight-word windows that occur more than once."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"),
                     lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = documents.select(F.struct(*documents.columns).alias("document"), "text",
                          word_list(F.col("text")).alias("words"), lines.alias("lines"))
    df = with_window_hashes(df, "words", _REPEAT_WINDOW, "hashes")
    df = df.withColumn("hashes", F.slice("hashes", F.lit(1), F.greatest(
        F.lit(0), F.size("hashes") - (_REPEAT_WINDOW - 1))))
    # Only texts that repeat a window at all pay for sorting: equal hashes then are neighbours.
    df = df.withColumn("ranked", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    again = F.filter("ranked", lambda x, i:
                     F.coalesce(x["h"] == F.get("ranked", i - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("ranked", i + 1)["h"], F.lit(False)))
    repeated = F.size(covered(F.transform(again, lambda x: x["at"]), F.lit(_REPEAT_WINDOW)))
    statistics = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")
         .alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("ranked").isNull(), F.lit(0)).otherwise(repeated).cast("long")
         .alias("n_repeat_words"))
    # The generator keeps later filters on these columns above it. Pushed down, they would compute
    # every array again wherever an expression uses it.
    return df.select("document", "text", F.explode_outer(F.array(statistics)).alias("s")).select(
        "document", "text", "s.*")


def base_failed() -> Column:
    """Too short to judge, or over 30% of the words stand in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rejection_rules() -> dict[str, Column]:
    """What makes a document unfit, over the columns of ``text_statistics``; true rejects."""
    letters = F.regexp_count("text", F.lit(r"\p{L}"))
    return {
        "symbols": 10 * F.col("n_symbols") > 2 * F.col("n_words"),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words"))
        | (F.col("word_chars") > 15 * F.col("n_words")),
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
        "shouting": 100 * F.regexp_count("text", F.lit(r"\p{Lu}")) > 40 * letters,
        "few_letters": 100 * letters < 50 * F.col("word_chars"),
    }


def cascade_order(documents: DataFrame, rules: dict[str, Column],
                  sample_rows: int = 2000) -> list[str]:
    """Rule names by rejections per second of work, measured on the first ``sample_rows`` ids.

    Without rows, the rules keep their given order.
    """
    ids = [r[0] for r in documents.select("doc_id").take(sample_rows)]
    sample = text_statistics(documents.where(F.col("doc_id").isin(ids))).cache()
    try:
        rows = sample.count()
        worth = {}
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule)).first()[0]
            worth[name] = (rejected + 1) / (rows + 1) / (time.perf_counter() - began)
        return sorted(rules, key=worth.get, reverse=True) if rows else list(rules)
    finally:
        sample.unpersist()


def _judged(documents: DataFrame, rules: dict[str, Column] | None, sample_rows: int) -> DataFrame:
    rules = rejection_rules() if rules is None else rules
    statistics = text_statistics(documents)
    order = cascade_order(documents, rules, sample_rows) if rules else []
    passes = reduce(lambda rest, name: F.when(rules[name], F.lit(False)).otherwise(rest),
                    reversed(order), F.lit(True))
    return statistics.withColumn("base_failed", base_failed()).withColumn(
        "kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes))


def judge_quality(documents: DataFrame, rules: dict[str, Column] | None = None,
                  sample_rows: int = 2000) -> DataFrame:
    """One row per document: its statistics, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and so fail the base rule. Repeated rows are judged
    alike and stay; other columns of ``documents`` are ignored; no documents, no rows.
    """
    return _judged(documents.select("doc_id", "text"), rules, sample_rows).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def keep_good_documents(documents: DataFrame, rules: dict[str, Column] | None = None,
                        sample_rows: int = 2000) -> DataFrame:
    """The rows of ``documents`` that ``judge_quality`` keeps, with all their columns."""
    return _judged(documents, rules, sample_rows).where("kept").select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict for every document of the folder's ``documents``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
