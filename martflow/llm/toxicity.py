"""Scores documents for toxic passages.

Labelled documents give words, and beginnings of words that inflected forms share, a log-odds
weight: how much more often toxic documents use them, with a Dirichlet prior that pulls rare ones
towards the whole corpus. In a text, runs of words
with the largest possible sums of weights are its suspicious passages. How high such a sum gets by
chance follows an extreme-value law of the text's length, fitted to clean documents; a document's
score tells how far its passages are beyond that.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.language import fold

_WORD = re.compile(r"[^\W\d_]+")
#: Weight of the Dirichlet prior, the word's share of the whole sample, against the counts.
_PRIOR = 0.1
#: Standard errors by which a word's log-odds must be above zero.
_SURE = 4.0
#: Weight of a word that is not listed: below zero, so that passages end.
_OTHER_WORD = -0.02
#: Lengths of the beginnings of words that are weighed besides whole words.
_STEMS = (4, 5, 6, 7)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int = 5000) -> DataFrame:
    """``text`` and ``toxic`` of about ``per_label`` labelled documents of either kind, or all of a
    kind with fewer, picked by a hash of ``doc_id``."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for kind, n in counts.items():
        share = F.when(F.col("toxic") == kind, F.lit(per_label / n)).otherwise(share)
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < share)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "text", "toxic")


def _forms(word: str) -> list[str]:
    """A word and its beginnings, these with a hyphen."""
    return [word, *(word[:n] + "-" for n in _STEMS if n < len(word))]


def word_weights(sample: DataFrame, most_words: int = 50_000) -> tuple[dict[str, float], float]:
    """Weights of the words and beginnings that surely mark toxic text, and that of other words.

    What counts is the number of documents with a word, but no more than the number of words it
    follows, so that a passage copied into many documents weighs like one. The words before it are
    hashed to the 64 bits of a number; where most bits are set, the limit is off. A weight is the
    log-odds less four standard errors. At most ``most_words``, those with the largest weights, are
    returned.
    """
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits: defaultdict[tuple[str, int], int] = defaultdict(int)
        times: Counter[tuple[str, int]] = Counter()
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
                own, bit = set(), 1
                for word in _words(text):
                    for form in _forms(word):
                        own.add((form, toxic))
                        bits[form, toxic] |= bit
                    bit = 1 << (zlib.crc32(word.encode("utf-8", "surrogatepass")) & 63)
                times.update(own)
                if len(bits) > 300_000:
                    yield table(bits, times)
                    bits.clear()
                    times.clear()
        if bits:
            yield table(bits, times)

    def table(bits: dict[tuple[str, int], int], times: dict[tuple[str, int], int]) -> pd.DataFrame:
        return pd.DataFrame({"word": [w for w, _ in bits], "toxic": [t for _, t in bits],
                             "bits": np.array(list(bits.values()), np.uint64).view(np.int64),
                             "n": [times[k] for k in bits]})

    def documents(toxic: int) -> Column:
        own = F.col("toxic") == toxic
        contexts = F.bit_count(F.coalesce(F.bit_or(F.when(own, F.col("bits"))),
                                          F.lit(0).cast("long")))
        n = F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0))
        return F.when(contexts < 48, F.least(n, -64 * F.log(1 - contexts / 64))).otherwise(n)

    n = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return {}, 0.0
    counted = (sample.mapInPandas(mark, "word string, toxic int, bits long, n long")
               .groupBy("word").agg(documents(1).alias("bad"), documents(0).alias("good")))
    prior = _PRIOR * (F.col("bad") + F.col("good"))
    bad, good = F.col("bad") + prior, F.col("good") + prior
    n_bad, n_good = (x + _PRIOR * (n[0] + n[1]) for x in (n[1], n[0]))
    weight = F.log(bad / n_bad) - F.log(good / n_good) - _SURE * F.sqrt(1 / bad + 1 / good)
    rows = (counted.select("word", weight.alias("weight")).where("weight > 0")
            .orderBy(F.desc("weight"), "word").limit(most_words).collect())
    weights = {r["word"]: r["weight"] for r in rows}
    # A word is looked up by its shortest beginning first: list those of the longer ones.
    for word in list(weights):
        weights.setdefault(word.rstrip("-")[:_STEMS[0]] + "-", 0.0)
    return weights, _OTHER_WORD


def passages(text: str | None, weights: dict[str, float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as (first word, word after the last, sum of weights).

    No passage can be made larger by growing or shrinking it. One scan over the words that have a
    weight; the others between them only add up.
    """
    words = _words(text)
    found: list[list[float]] = []  # start, end, sum before the start, sum up to the end
    total, at = 0.0, 0
    for i, word in enumerate(words):
        if word[:_STEMS[0]] + "-" not in weights and word not in weights:
            continue
        weight = max(weights.get(form, 0.0) for form in _forms(word))
        if weight <= 0:
            continue
        before = total + other * (i - at)
        total, at = before + weight, i + 1
        new = [i, i + 1, before, total]
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= new[2]:
                k -= 1
            if k < 0 or found[k][3] >= new[3]:
                found.append(new)
                break
            new = [found[k][0], new[1], found[k][2], new[3]]
            del found[k:]
    return [(int(a), int(b), high - low) for a, b, low, high in found]


@dataclass
class Calibration:
    """From passage sums to a probability.

    In a clean text of n characters, the highest passage sum stays below s with the probability
    exp(-often * n * exp(-rate * s)). ``slope`` and ``offset`` are those of the logistic curve from a
    document's evidence to the probability of label 1.
    """

    often: float
    rate: float
    slope: float = 0.0
    offset: float = 0.0

    def evidence(self, length: int, sums: Iterable[float]) -> float:
        """Sum over the passages of what chance does not explain: minus the logarithm of how many
        passages as high a clean text of this length has, given that it has this one."""
        chance = np.log1p(self.often * length)
        return float(sum(max(0.0, self.rate * s - chance) for s in sums))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence + self.offset)))


def _sums(text: str | None, weights: dict[str, float], other: float) -> list[float]:
    return [s for *_, s in passages(text, weights, other)]


def fit_chance(lengths: Iterable[int], sums: Iterable[Iterable[float]]) -> Calibration:
    """The extreme-value law of clean texts, from their lengths and passage sums.

    Sums of chance passages fall off exponentially: their mean gives the rate, their number the
    frequency. One passage of sum 1 is added, so that texts without any give a law as well.
    """
    found = [s for own in sums for s in own]
    return Calibration(often=(len(found) + 1) / (sum(lengths) + 1), rate=(len(found) + 1) / (sum(found) + 1))


def calibrate(sample: DataFrame, weights: dict[str, float], other: float) -> Calibration:
    """The extreme-value law of the sample's clean documents, and the curve that tells its toxic ones
    from them. Only lengths and passage sums of the bounded sample reach the driver."""
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"length": [len(t or "") for t in rows["text"]],
                                "sums": [_sums(t, weights, other) for t in rows["text"]],
                                "y": rows["toxic"].astype(float)})

    rows = sample.mapInPandas(weigh, "length long, sums array<double>, y double").toPandas()
    clean = rows[rows["y"] == 0]
    fitted = fit_chance(clean["length"], clean["sums"])
    if rows["y"].nunique() < 2:
        fitted.offset = -5.0 if not len(rows) or rows["y"].iloc[0] == 0 else 5.0
        return fitted
    x = np.array([fitted.evidence(n, s) for n, s in zip(rows["length"], rows["sums"], strict=True)])
    y = rows["y"].to_numpy()
    at, w = np.stack([x, np.ones_like(x)]), np.zeros(2)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(25):
        p = 1 / (1 + np.exp(-w @ at))
        slope = at @ (weight * (y - p)) - 0.01 * w
        w = w + np.linalg.solve((at * (weight * p * (1 - p))) @ at.T + 0.01 * np.eye(2), slope)
    fitted.slope, fitted.offset = map(float, w)
    return fitted


def score_toxicity(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every document, learned from ``sample`` (``text``,
    ``toxic``). NULL and empty texts get the score of a text without any suspicious word; without
    labels of both kinds, all documents get the same score. Repeated rows score alike."""
    weights, other = word_weights(sample)
    fitted = calibrate(sample, weights, other)
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = [fitted.evidence(len(t or ""), _sums(t, shared.value, other)) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": fitted.score(np.array(x))})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder's ``documents``, learned from the ``labels`` of
    four fifths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(5) != 0)
    scored = score_toxicity(documents, labelled_sample(documents, labels))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
