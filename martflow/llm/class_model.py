"""A class-based bigram language model and its score for every document.

Exchange clustering puts words into classes that follow each other predictably. A word's
probability is that of its class after the class before, times the word's share of its class.
Every training word has a class. Frequent words are numbered and shared with every task; counts and
classes of the rare ones stay in a table and are joined to the few places where they occur. All
counts cover all training documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.language import fold
from martflow.session import new_work_dir
from martflow.sources import tables

_LONGEST = 100  # bytes of a word that is shared with every task


@dataclass
class Sizes:
    """Numbers of words: clustered against each other, given a class in one pass over the texts,
    numbered; and of classes."""

    core: int = 1000
    classed: int = 30_000
    numbered: int = 100_000
    classes: int = 32


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _pack(ids: np.ndarray) -> bytes:
    """Numbers of one text, compressed byte by byte of their width: most are small."""
    return zlib.compress(ids.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (UTF-8 bytes) and its count ``n`` over all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for rows in batches:
            for text in rows["text"]:
                seen.update(_words(text))
                if len(seen) > 300_000:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return (documents.select("text").mapInPandas(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The words above the lowest count that leaves at most ``most`` of them, most frequent first."""
    counts = counts.where(F.octet_length("word") <= _LONGEST)
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = (counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("upto", upto)
             .where(F.col("upto") <= most).agg(F.min("n")).first()[0])
    if least is None:
        return []
    rows = counts.where(F.col("n") >= least).toPandas()
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    return list(zip(map(bytes, rows["word"]), map(int, rows["n"]), strict=True))


def _numbered(documents: DataFrame, words: list[bytes]) -> DataFrame:
    """Texts as word numbers (``ids``, packed) and the ``rare`` words without one. Numbers count from 1
    on; -1 stands for the first word of ``rare``, -2 for the second and so on."""
    shared = documents.sparkSession.sparkContext.broadcast(
        {w: i for i, w in enumerate(words, 1)})

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for rows in batches:
            ids, rare = [], []
            for text in rows["text"]:
                left: dict[bytes, int] = {}
                found = [known.get(w) or left.setdefault(w, -1 - len(left)) for w in _words(text)]
                ids.append(_pack(np.array(found, np.int32)))
                rare.append(list(left))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "row": rows["row"],
                                "training": rows["training"], "ids": ids, "rare": rare})

    # Stored with the numbers, the row id tells repeated rows apart from then on.
    return documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text",
                            "training").mapInPandas(
        number, "doc_id long, row long, training boolean, ids binary, rare array<binary>")


def _pair_counts(training: DataFrame, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How often a word of ``left`` class i stands before one of ``right`` class j.

    Both arrays give a class by word number, below 0 for words to leave out; number 0 stands for
    rare words and the last one for the end of a text, which is also before its start.
    """
    rows_n, columns = int(left.max()) + 1, int(right.max()) + 1
    shared = training.sparkSession.sparkContext.broadcast((left, right))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, after = shared.value
        total = np.zeros(rows_n * columns, np.int64)
        for rows in batches:
            texts = [_unpack(x) for x in rows["ids"]]
            end = np.array([len(before) - 1], np.int32)
            ids = np.maximum(np.concatenate([end, *(part for x in texts for part in (x, end))]), 0)
            a, b = before[ids[:-1]], after[ids[1:]]
            fits = (a >= 0) & (b >= 0)
            total += np.bincount(a[fits].astype(np.int64) * columns + b[fits],
                                 minlength=len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    rows = (training.select("ids").mapInPandas(count, "at long, n long").groupBy("at")
            .agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(rows_n * columns)
    out[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    return out.reshape(rows_n, columns)


def exchange(pairs: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """Classes of words by their table of neighbour counts.

    Each word in turn moves to the class that makes the text likeliest, until none moves.
    """
    n = len(pairs)
    label = np.arange(n) % classes
    member = np.eye(classes)[label]
    to_class, from_class = pairs @ member, pairs.T @ member
    own = np.diag(pairs)

    def gain(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1))

    between = member.T @ to_class
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            old, self_n = label[w], own[w]
            out, into = to_class[w].copy(), from_class[w].copy()
            out[old] -= self_n
            into[old] -= self_n
            between[old] -= out
            between[:, old] -= into
            between[old, old] -= self_n
            rows, columns = between.sum(axis=1) + into, between.sum(axis=0) + out
            # Only the row and the column of the class that takes the word change.
            better = (gain(between + out) - gain(between)).sum(axis=1)
            better += (gain(between + into[:, None]) - gain(between)).sum(axis=0)
            corner = np.diag(between)
            better += (gain(corner + out + into + self_n) - gain(corner + out)
                       - gain(corner + into) + gain(corner))
            better -= gain(rows + out.sum() + self_n) - gain(rows)
            better -= gain(columns + into.sum() + self_n) - gain(columns)
            new = int(better.argmax())
            between[new] += out
            between[:, new] += into
            between[new, new] += self_n
            if new != old:
                moved += 1
                label[w] = new
                to_class[:, old] -= pairs[:, w]
                to_class[:, new] += pairs[:, w]
                from_class[:, old] -= pairs[w]
                from_class[:, new] += pairs[w]
        if not moved:
            break
    return label


def word_classes(training: DataFrame, counts: np.ndarray, sizes: Sizes) -> tuple[np.ndarray, ...]:
    """A class for each word number, the class that each counts as before other words, and ``fit``.

    Core words are clustered by exchange. Every other word joins the class that best fits the classes
    before it: the one of the greatest sum of ``fit``, the log share of each class before, by class. Of
    the words before, those outside of the core count as one class. Last come the classes of words that
    aren't numbered, and of the end of a text.
    """
    n, c = len(counts), sizes.classes
    core = min(sizes.core, n)
    classes = np.full(n + 2, c, np.int32)
    classes[-1] = c + 1
    if not core:
        return classes, classes, np.zeros((c + 2, c))
    only_core = np.full(n + 2, -1, np.int32)
    only_core[1:core + 1] = np.arange(core)
    classes[1:core + 1] = exchange(_pair_counts(training, only_core, only_core), c)
    before, fit = classes.copy(), None
    step = max(sizes.classed, core)
    for first in range(0, n, step):
        last = min(first + step, n)
        number = np.full(n + 2, -1, np.int32)
        number[first + 1:last + 1] = np.arange(last - first)
        after = _pair_counts(training, before, number)  # classes by words
        if fit is None:
            follow = after[:, :core] @ np.eye(c)[classes[1:core + 1]] + 0.5
            fit = np.log(follow / follow.sum(axis=0))
            after, first = after[:, core:], core
        classes[first + 1:last + 1] = (after.T @ fit).argmax(axis=1)
    return classes, before, fit


def rare_word_classes(training: DataFrame, before: np.ndarray, fit: np.ndarray) -> DataFrame:
    """``word``, count ``n`` and ``class`` of every training word without a number, by the rule of
    ``word_classes``. At most one row for each class before is gathered for a word."""
    shared = training.sparkSession.sparkContext.broadcast((before, fit))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word = shared.value[0]
        for rows in batches:
            seen: Counter[tuple[bytes, int]] = Counter()
            for packed, rare in zip(rows["ids"], rows["rare"], strict=True):
                if len(rare):
                    ids = _unpack(packed)
                    at = np.flatnonzero(ids < 0)
                    own = of_word[np.concatenate(([len(of_word) - 1], np.maximum(ids[:-1], 0)))[at]]
                    seen.update(zip((rare[-1 - i] for i in ids[at].tolist()), own.tolist(), strict=True))
            yield pd.DataFrame([(w, b, n) for (w, b), n in seen.items()], columns=["word", "before", "n"])

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_class = shared.value[1]
        for rows in batches:
            if len(rows):
                starts = np.concatenate(([0], np.cumsum(rows["before"].str.len())[:-1])).astype(np.int64)
                times = np.concatenate(rows["times"].to_list())
                fits = np.add.reduceat(
                    of_class[np.concatenate(rows["before"].to_list())] * times[:, None], starts)
                yield pd.DataFrame({"word": rows["word"], "n": np.add.reduceat(times, starts),
                                    "class": fits.argmax(axis=1)})

    return (training.select("ids", "rare").mapInPandas(count, "word binary, before int, n long")
            .repartition("word").groupBy("word", "before").agg(F.sum("n").alias("n"))
            .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("before", "n"))).alias("seen"))
            .select("word", F.col("seen.before").alias("before"), F.col("seen.n").alias("times"))
            .mapInPandas(choose, "word binary, n long, class int"))


def _classed_texts(numbered: DataFrame, rare_words: DataFrame, classes: np.ndarray,
                   share: np.ndarray) -> DataFrame:
    """Texts as classes (``ids``, packed), with ``n_tokens``, ``n_known`` and the sum ``share`` of their
    words' and end's log counts. Words unknown to the training have the class of number 0."""
    shared = numbered.sparkSession.sparkContext.broadcast((classes, share))
    found = numbered.select("row", F.posexplode("rare").alias("at", "word")).join(rare_words, "word").groupBy(
        "row").agg(F.collect_list(F.struct("at", "class", "n")).alias("found"))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_word, word_share = shared.value
        for rows in batches:
            out = []
            for packed, at, of_rare, n in zip(rows["ids"], rows["at"], rows["class"], rows["n"], strict=True):
                ids = _unpack(packed)
                numbers, rare = np.maximum(ids, 0), -1 - ids[ids < 0]
                own, times = of_word[numbers], np.zeros(rare.max(initial=-1) + 1)
                if at is not None:
                    times[at] = n
                    rare_class = np.full(len(times), of_word[0])
                    rare_class[at] = of_rare
                    own[ids < 0] = rare_class[rare]
                known = len(ids) - len(rare) + int(np.count_nonzero(times[rare]))
                out.append((_pack(own), len(ids) + 1, known, word_share[numbers].sum()
                            + np.log10(times[rare] + 0.5).sum() + word_share[-1]))
            made = pd.DataFrame(out, columns=["ids", "n_tokens", "n_known", "share"])
            yield rows[["doc_id", "training"]].reset_index(drop=True).join(made)

    texts = numbered.select("doc_id", "row", "training", "ids").join(found, "row", "left").select(
        "doc_id", "training", "ids", *[F.col(f"found.{c}").alias(c) for c in ("at", "class", "n")])
    return texts.mapInPandas(fill, "doc_id long, training boolean, ids binary, n_tokens long, n_known long, "
                                   "share double")


def score_texts(documents: DataFrame, sizes: Sizes | None = None) -> DataFrame:
    """Log10 probabilities of every text under a unigram model and the class model.

    ``documents`` has ``doc_id``, ``text`` and ``training``; counts are those of the training rows.
    Returns ``doc_id``, ``training``, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` and ``score``. NULL texts are empty: only their end
    is scored. Every row has a result, with or without an id of its own. Without training rows every
    word is unseen.
    """
    spark, sizes = documents.sparkSession, sizes or Sizes()
    counts = tables.replace(word_counts(documents.where("training")),
                            new_work_dir(spark, "word-counts"))
    ends = documents.where("training").count()
    seen = counts.agg(F.sum("n"), F.count("*")).first()
    tokens, distinct = (seen[0] or 0) + ends, seen[1] + (ends > 0)
    frequent = frequent_words(counts, sizes.numbered)
    numbered = tables.replace(_numbered(documents, [w for w, _ in frequent]),
                              new_work_dir(spark, "numbered-texts"))
    training = numbered.where("training")
    word_n = np.array([n for _, n in frequent], np.float64)
    classes, before, fit = word_classes(training, word_n, sizes)
    rare_words = tables.replace(rare_word_classes(training, before, fit),
                                new_work_dir(spark, "rare-words"))

    # Counts by word number: rare words have none here, the end of a text comes last.
    n = np.concatenate(([0], word_n, [ends]))
    share = np.log10(n + 0.5)
    share[0] = 0.0  # added from the table of rare words
    texts = tables.replace(_classed_texts(numbered, rare_words, classes, share),
                           new_work_dir(spark, "classed-texts"))
    every, unseen = np.arange(sizes.classes + 2), sizes.classes
    follow = _pair_counts(texts.where("training"), every, every) + 0.1
    follow[unseen] = follow.sum(axis=0)  # what comes after unseen words is what comes after any
    follow = np.log10(follow / follow.sum(axis=1, keepdims=True))
    class_words = np.bincount(classes[1:], minlength=len(every)).astype(float)
    class_n = np.bincount(classes[1:], n[1:], minlength=len(every))
    for row in rare_words.groupBy("class").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        class_words[row["class"]] += row["words"]
        class_n[row["class"]] += row["n"]
    room = float(np.log10(tokens + 0.5 * (distinct + 1)))
    shared = spark.sparkContext.broadcast((follow, np.log10(class_n + 0.5 * (class_words + 1))))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        follows, class_room = shared.value
        end = np.array([len(follows) - 1], np.int32)
        for rows in batches:
            own = [np.concatenate((end, _unpack(packed), end)) for packed in rows["ids"]]
            rows["score"] = rows["share"] + [
                follows[ids[:-1], ids[1:]].sum() - class_room[ids[1:]].sum() for ids in own]
            yield rows.drop(columns="ids")

    scored = texts.mapInPandas(score, "doc_id long, training boolean, n_tokens long, n_known long, "
                                      "share double, score double")
    return scored.select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("share") - F.col("n_tokens") * room).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model scores of every document of the folder's ``documents``, learned from four fifths."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_texts(documents.withColumn("training", fold(5) != 1))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
