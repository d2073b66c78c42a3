"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A letter triple is bound into one vector: the
product of its letters' vectors, turned by their place in the triple. The triples of a text are
bundled by adding them up, and so are the texts of a language. A document has the language whose
bundle is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZE = 1024


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=4096)
def _letter(code: int) -> np.ndarray:
    """The vector of a letter, or of a gap between words (0)."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), SIZE)


def _triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter triples, packed into integers, and how often each occurs. Whatever stands
    between words is one gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.int64)
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    if len(codes) < 3:
        return codes[:0], codes[:0]
    return np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)


def _bound(triples: np.ndarray) -> np.ndarray:
    """One vector per triple."""
    out = np.ones((len(triples), SIZE), np.int8)
    for turn, shift in ((2, 42), (1, 21), (0, 0)):
        letters, which = np.unique((triples >> shift) & 0x1FFFFF, return_inverse=True)
        out *= np.stack([np.roll(_letter(int(x)), turn) for x in letters])[which]
    return out


def bundle(texts: list[str | None], at_once: int = 256) -> np.ndarray:
    """A unit vector per text; zeros without a letter."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for first in range(0, len(texts), at_once):
        parts = [_triples(t or "") for t in texts[first:first + at_once]]
        known = np.unique(np.concatenate([p[0] for p in parts]))
        if not len(known):
            continue
        vectors = _bound(known)
        for i, (triples, counts) in enumerate(parts, first):
            if len(triples):
                v = np.sqrt(counts, dtype=np.float32) @ vectors[
                    np.searchsorted(known, triples)].astype(np.float32)
                out[i] = v / max(np.linalg.norm(v), 1e-9)
    return out


def language_bundles(labelled: DataFrame, per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Languages and their centred unit bundles, learned from ``text`` and ``lang``.

    Of a language with more than ``per_language`` rows, about that many are used, picked by a
    hash of ``doc_id``.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((0, SIZE), np.float32)
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(per_language / n))
                         for k, n in counts.items()])
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < share

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in batches:
            vectors = bundle(list(rows["text"]))
            for k, at in rows.groupby("lang").indices.items():
                sums[k] = sums.get(k, 0) + vectors[at].sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "v": [v.tolist() for v in sums.values()]})

    parts = labelled.where(picked).select("text", "lang").mapInPandas(add, "lang string, v array<double>")
    added = (parts.select("lang", F.posexplode("v").alias("at", "x")).groupBy("lang", "at")
             .agg(F.sum("x").alias("x")).groupBy("lang").agg(F.sort_array(F.collect_list(
                 F.struct("at", "x"))).alias("v")).orderBy("lang").collect())
    bundles = np.array([[p["x"] for p in r["v"]] for r in added])
    bundles /= np.maximum(np.linalg.norm(bundles, axis=1, keepdims=True), 1e-9)
    return [r["lang"] for r in added], bundles.astype(np.float32)


def identify_language(documents: DataFrame, languages: list[str], bundles: np.ndarray) -> DataFrame:
    """``doc_id``, the nearest language ``lang_pred`` and ``score``, its cosine (0 at least).

    What all languages share is taken off before comparing. ``und`` with score 0 is for texts that
    are NULL or have no letter, and for all texts if no language was learned. Repeated rows are
    judged alike.
    """
    shared = bundles.mean(axis=0) if len(languages) > 1 else np.zeros(SIZE, np.float32)
    centred = bundles - shared
    centred = centred / np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            vectors = bundle(list(rows["text"]))
            lettered = vectors.any(axis=1) & bool(len(languages))
            vectors = vectors - shared
            near = vectors @ centred.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
            best = near.argmax(axis=1) if len(languages) else np.zeros(len(rows), int)
            names = np.array([*languages, "und"], object)
            score = near.max(axis=1, initial=0).clip(0, 1)
            yield pd.DataFrame({"doc_id": rows["doc_id"],
                                "lang_pred": names[np.where(lettered, best, len(languages))],
                                "score": np.where(lettered, score, 0.0)})

    return documents.select("doc_id", "text").mapInPandas(
        compare, "doc_id long, lang_pred string, score double")


def fold(folds: int) -> Column:
    """A document's fold, from 0 to ``folds`` - 1, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the folder's ``documents``, learned from three quarters."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = language_bundles(documents.where(fold(4) != 2))
    return identify_language(documents, *model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
