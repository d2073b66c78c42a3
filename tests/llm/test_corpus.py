"""Near duplicates, language model, toxicity, languages, shards and the whole pipeline."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martflow.llm import class_model, language, near_duplicates, sharding, shingles, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Odd texts made up for the tests.
ODD = [None, "", " \n ", "one", "One", "one two three", "a b c d e f g h " * 3, "É é x\x1fy",
       "x " * 30_000, " ".join(f"w{i}" for i in range(300)), "漢字 かな 😀"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark, sf001):
    rows = [(50_000 + i, t, None, None, None) for i, t in enumerate(ODD)]
    long = [f"w{i}" for i in range(300)]
    for i in range(60):  # copies of one text, each with other words changed
        own = list(long)
        for k in range(i % 7):
            own[(i * 37 + k * 41) % 300] = f"z{i}"
        rows.append((60_000 + i, " ".join(own), "en", "src1", 1))
    return spark.read.parquet(f"{sf001}/documents.parquet").unionByName(
        spark.createDataFrame(rows, SCHEMA))


def _components(texts):
    sets, having = {}, defaultdict(list)
    for d, t in texts:
        w = WORD.findall((t or "").translate(LOWER))
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    label = {d: d for d in sets}
    for d in sorted(sets):
        common = Counter(e for s in sets[d] for e in having[s])
        for s in sets[d]:
            having[s].append(d)
        for e, n in common.items():
            if 100 * n >= 85 * (len(sets[d]) + len(sets[e]) - n) and label[d] != label[e]:
                old, new = max(label[d], label[e]), min(label[d], label[e])
                label = {k: new if v == old else v for k, v in label.items()}
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


def test_large_group_is_not_compared_with_itself(spark):
    members = spark.range(1, 20_001).selectExpr("id as doc_id", "7 as band")
    links = members.where("doc_id % 5000 <> 0").selectExpr("doc_id as a", "1L as b").where("a > 1")
    left = near_duplicates._unsettled(members, "band", links)
    assert left.where("other").select("doc_id").distinct().count() == 4
    assert left.count() == 20_000 + 4 * 20  # once for all four, and they in each of 20 blocks
    whole = members.selectExpr("doc_id as a", "1L as b").where("a > 1")
    assert near_duplicates._unsettled(members, "band", whole).count() == 0


def test_near_duplicates(documents, monkeypatch):
    wanted = _components([tuple(r) for r in documents.select("doc_id", "text").collect()])
    for block in (1000, 20):  # groups within one block and over several
        monkeypatch.setattr(near_duplicates, "_BLOCK", block)
        got = near_duplicates.group_near_duplicates(documents).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == wanted and len(got) == len(wanted)


def test_bands_find_the_wanted_similarity():
    random = np.random.default_rng(1)
    missed = 0
    for _ in range(3000):  # sets of 450 with 400 in common: a similarity of 0.8
        values = random.integers(0, 1 << 64, 500, np.uint64)
        a, b = (shingles.band_keys(shingles.sketch(np.sort(s)), 450, 80)
                for s in (values[:450], values[50:]))
        missed += not np.intersect1d(a, b).size
    assert missed <= 1


def test_pipeline_drops_copies_from_80_percent_on(spark, sf001):
    words = [f"w{i}" for i in range(304)]  # 300 shingles
    copy = [f"z{i}" if i in range(20, 300, 47) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))],
                                 "doc_id long, text string")
    kept = corpus_pipeline.near_duplicate_removal(spark, docs, sf001)  # 270 of 330 in common
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.group_near_duplicates(none).count() == 0
    assert sharding.shard_documents(none, 4).count() == 0
    assert class_model.score_texts(none.withColumn("training", F.lit(True))).count() == 0
    assert language.identify_language(none, *language.language_bundles(none)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.labelled_sample(none, labels)).count() == 0


def test_sketches_estimate_similarity():
    text = [f"w{i}" for i in range(2000)]
    a = shingles.shingle_set(" ".join(text))
    for changed in (0, 20, 60, 200):
        own = list(text)
        own[:changed] = [f"v{i}" for i in range(changed)]
        b = shingles.shingle_set(" ".join(own))
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs(shingles.estimated_similarity(shingles.sketch(a), shingles.sketch(b)) - true) < .1


def test_unigram_scores_and_held_out_gain(documents):
    docs = documents.withColumn("training", language.fold(5) != 1)
    sizes = class_model.Sizes(core=50, classed=500, numbered=900, classes=6)
    got = {r["doc_id"]: r for r in class_model.score_texts(docs, sizes).collect()}
    texts = {d: [*(t or "").encode().lower().split(), None]
             for d, t in documents.select("doc_id", "text").collect()}
    held_out = {d for d in texts if zlib.crc32(str(d).encode()) % 5 == 1}
    count = Counter(w for d in texts if d not in held_out for w in texts[d])
    total = sum(count.values())
    for d, words in texts.items():
        r = got[d]
        base = sum(math.log10((count[w] + .5) / (total + .5 * (len(count) + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["training"]) == (
            len(words), sum(count[w] > 0 for w in words), total, d not in held_out)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    assert sum(got[d]["score"] for d in held_out) > sum(got[d]["base_score"] for d in held_out)


def test_every_word_has_the_class_that_fits_its_neighbours(spark):
    # Made up for the test: a1 to a9 follow "x" and b1 to b9 follow "y", each of them twice.
    texts = [f"x a{i} y b{i} x a0 y b0" for i in range(1, 10)] * 2 + ["x a0 y b0"] * 20
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)],
                                 "doc_id long, text string, training boolean")
    for numbered in (4, 22):  # with the rare words in a table, and with a number for each
        sizes = class_model.Sizes(core=4, classed=6, numbered=numbered, classes=4)
        counts = class_model.word_counts(docs)
        words = [w for w, _ in class_model.frequent_words(counts, numbered)]
        rows = class_model._numbered(docs, words)
        classes, before, fit = class_model.word_classes(rows, np.ones(len(words)), sizes)
        of = {w.decode(): int(c) for w, c in zip(words, classes[1:-1], strict=True)}
        of |= {bytes(r["word"]).decode(): r["class"]
               for r in class_model.rare_word_classes(rows, before, fit).collect()}
        assert len(of) == 22 and max(of.values()) < 4
        assert {of[f"a{i}"] for i in range(10)} == {of["a0"]} != {of["b0"]}
        assert {of[f"b{i}"] for i in range(10)} == {of["b0"]}


def test_texts_hold_each_rare_word_once(spark):
    docs = spark.createDataFrame([(1, "a x b X a y x", True), (2, None, False)],
                                 "doc_id long, text string, training boolean")
    row, empty = class_model._numbered(docs, [b"a", b"b"]).orderBy("doc_id").collect()
    assert class_model._unpack(row["ids"]).tolist() == [1, -1, 2, -1, 1, -2, -1]
    assert [bytes(w) for w in row["rare"]] == [b"x", b"y"]
    assert (len(class_model._unpack(empty["ids"])), empty["rare"]) == (0, [])
    assert set(row.asDict()) == {"doc_id", "row", "training", "ids", "rare"}


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((10, 10))
    pairs[np.ix_(range(0, 10, 2), range(1, 10, 2))] = 5
    pairs[np.ix_(range(1, 10, 2), range(0, 10, 2))] = 5
    start = np.array([0, 2, 4, 1, 3, 6, 5, 8, 7, 9])
    label = class_model.exchange(pairs[np.ix_(start, start)], 2)
    assert len({(int(w) % 2, int(c)) for w, c in zip(start, label, strict=True)}) == 2


def test_languages(spark, sf01, documents):
    got = language.document_languages(spark, sf01).join(
        spark.read.parquet(f"{sf01}/documents.parquet"), "doc_id").where("held_out")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    model = language.language_bundles(documents)
    odd = {r[0]: r for r in language.identify_language(documents, *model)
           .where("doc_id between 50000 and 59999").collect()}
    assert [odd[50_000 + i][1] for i in range(3)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in odd.values())


def test_chance_law_is_that_of_clean_texts():
    rng = np.random.default_rng(5)
    lengths = rng.integers(100, 20_000, 3000)
    sums = [rng.exponential(1 / 2.5, rng.poisson(0.0004 * n)) for n in lengths]
    law = toxicity.fit_chance(lengths, sums)
    assert abs(law.often / 0.0004 - 1) < 0.05 and abs(law.rate / 2.5 - 1) < 0.05
    # As a text grows, the same passage says less; one that is high enough always counts.
    assert law.evidence(100, [1.0]) > law.evidence(100_000, [1.0]) == 0 < law.evidence(100_000, [9.0])
    assert law.evidence(0, []) == 0
    assert toxicity.fit_chance([], []).rate == 1


def test_toxicity(spark, sf01, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = toxicity.document_toxicity(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rate = {r[0]: r[1] for r in got.groupBy("toxic").agg(F.avg("predicted")).collect()}
    assert rate[1] > 0.85 and rate[0] < 0.05


def test_passages_are_maximal():
    weights = {"bad": 3.0, "bad-": 0.0, "mild": 1.0, "mild-": 0.0}
    text = "x mild x x x x x bad x bad x x x x x x x x x mild"
    assert toxicity.passages(text, weights, -0.5) == [
        (1, 2, 1.0), (7, 10, 5.5), (19, 20, 1.0)]


def test_shards(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.document_shards(spark, str(tmp_path), 7).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    texts = dict(documents.select("doc_id", "text").collect())
    assert len(rows) == len(texts) and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    largest = max(r["size"] for r in rows)
    assert max(size.values()) - min(size.values()) < 2 * largest


def test_shards_hold_whole_documents(documents):
    twice = documents.unionByName(documents.withColumn("text", F.upper("text")))
    placed = sharding.shard_documents(twice, 7)
    assert placed.columns == [*documents.columns, "shard", "slot"]
    assert Counter(map(tuple, placed.drop("shard", "slot").collect())) == Counter(
        map(tuple, twice.collect()))


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.5 * docs.count(), name
    done = corpus_pipeline.run(spark, sf001)
    assert done.count() == kept.count() and done.columns == [*docs.columns, "shard", "slot"]
