"""Corpus operators on rows that repeat, share an id or have none, with columns of clashing names."""

import pytest

import corpus_pipeline
from martflow.llm import (
    class_model, decontamination, language, mixing, near_duplicates, quality, sharding)

#: Made up for the test: prose of 40 different words, and a benchmark item of 12.
PROSE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
OTHER = " ".join(reversed(PROSE.split()))
ITEM = "which of these twelve words does nobody else put in this order"
ROWS = [(1, PROSE), (1, PROSE), (2, PROSE), (None, OTHER), (None, OTHER + " " + ITEM),
        (3, f"{ITEM} {OTHER} end"), (3, "a text of another length under the same id"), (None, None)]
#: Names that the operators use themselves.
NAMES = ["n_words", "row", "size", "shard", "slot", "mix_id", "mix_times", "hit_n", "hit_words", "document",
         "pieces", "start", "place", "node", "band", "component"]
SCHEMA = "doc_id long, text string, source string, lang string, " + ", ".join(f"{n} long" for n in NAMES)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(d, t, None, None, *range(len(NAMES))) for d, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, ITEM), (None, None)], "item_id long, text string")


def _rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_near_duplicates(documents):
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert _rows(kept) == sorted((r for r in ROWS if r[0] != 2), key=str)
    assert near_duplicates.group_near_duplicates(documents).count() == len(ROWS)


def test_contamination_is_cut_from_its_own_text(documents, benchmark):
    out = decontamination.remove_contamination(documents, benchmark)
    cut = [(d, t and t.replace(f" {ITEM}", " ").replace(f"{ITEM} ", "")) for d, t in ROWS]
    assert out.columns == documents.columns and _rows(out) == sorted(cut, key=str)


def test_every_row_is_scored_by_itself(documents, spark):
    sizes = class_model.Sizes(core=5, classed=10, numbered=20, classes=2)
    held_out = documents.selectExpr("doc_id", "text", "text is null as training")
    scored = class_model.score_texts(held_out, sizes)
    assert sorted(r["n_tokens"] for r in scored.collect()) == sorted(
        len((t or "").split()) + 1 for _, t in ROWS)
    again = class_model.score_texts(documents.selectExpr("doc_id", "text", "true as training"), sizes)
    first = [r["base_score"] for r in again.where("doc_id in (1, 2)").collect()]
    assert len(first) == 3 and max(first) - min(first) < 1e-9


def test_mix_quality_shards_languages(documents):
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() <= 2 * len(ROWS)
    assert mixing.mix_sources(documents).count() == len(ROWS)
    assert quality.keep_good_documents(documents).columns == documents.columns
    assert quality.judge_quality(documents).count() == len(ROWS)
    assert sharding.shard_documents(documents, 3).count() == len(ROWS)
    model = language.language_bundles(documents)
    assert language.identify_language(documents, *model).count() == len(ROWS)


def test_rows_without_or_with_one_id_fill_all_shards(spark):
    for doc_id in (None, 5):
        rows = [(doc_id, f"text {i:03d}", None, None) for i in range(400)]
        df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
        counts = [r["count"] for r in sharding.shard_documents(df, 4).groupBy("shard").count().collect()]
        assert len(counts) == 4 and max(counts) - min(counts) <= 4


def test_pipeline(spark, documents, benchmark, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    documents.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    benchmark.limit(0).write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
