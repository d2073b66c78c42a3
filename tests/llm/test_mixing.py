"""The source mix: targets, apportionment and what is taken, against direct computations."""

import pytest

from martflow.llm import mixing


def _apportion(votes, seats):
    got = dict.fromkeys(votes, 0)
    for _ in range(seats):
        best = min(votes, key=lambda s: (-votes[s] / (2 * got[s] + 1), s))
        got[best] += 1
    return got


@pytest.mark.parametrize("votes", [
    {"a": 5000.0, "b": 3000.0, "c": 900.0, "d": 40.0}, {"a": 100.0, "b": 100.0, "c": 100.0},
    {"a": 99_000.0, **{f"s{i:02}": 130.0 + i for i in range(40)}}, {"a": 3.0}])
def test_quotas_are_sainte_lague(spark, votes):
    targets = spark.createDataFrame(list(votes.items()), "source string, target double")
    for shards in (1, 4):
        got = mixing.block_quotas(targets, 10, shards).collect()
        seats = round(sum(votes.values()) / 10)
        for shard in range(1, shards + 1):
            so_far = {s: sum(r["blocks"] for r in got if r["source"] == s and r["shard"] <= shard)
                      for s in votes}
            assert so_far == _apportion(votes, seats * shard // shards)


def test_targets_stop_at_twice_the_source(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90), ("d", 0)],
                                   "source string, source_size long")
    got = {r[0]: r[2] for r in mixing.source_targets(totals).collect()}
    # Weights: a 5, b 2, c 1, d 5, NULL 2. All but c are full, and c gets the rest.
    assert got == {"a": 20, "b": 200, "c": 1800 - 20 - 200 - 180, "d": 0, None: 180}


def test_mix(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "source")
    docs = docs.union(spark.createDataFrame(
        [(8001, None, "src1"), (8002, "", None), (8003, "a b " * 5000, None)], docs.schema))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    source = dict(docs.select("doc_id", "source").collect())
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"] and 0 <= r["copies"] <= 2
        assert sum(r["shard_words"]) == r["taken"] and min(r["shard_words"]) >= 0
        s = source[r["doc_id"]]
        taken[s], target[s] = taken.get(s, 0) + r["taken"], r["target"]
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1
    for s in taken:
        assert abs(taken[s] - target[s]) <= 48, s


def test_every_shard_has_the_proportions_of_the_mix(spark):
    docs = spark.createDataFrame(
        [(i, "w " * (i % 90), "abc"[i % 7 % 3]) for i in range(3000)] + [(9000, "long " * 50_000, "a")],
        "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, block_words=10, shards=5).collect()
    source = dict(docs.select("doc_id", "source").collect())
    target = {source[r["doc_id"]]: r["target"] for r in rows}
    for shard in range(5):
        for s in "abc":
            words = sum(r["shard_words"][shard] for r in rows if source[r["doc_id"]] == s)
            assert abs(words - target[s] / 5) <= 40, (shard, s)


def test_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame(
        [], "doc_id long, text string, source string")).count() == 0
