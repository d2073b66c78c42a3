"""Merkle manifests against trees built by hand."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        out += [level[at ^ 1]] if at ^ 1 < len(level) else []
        at >>= 1
    return out


@pytest.mark.parametrize("n_leaves", [1, 2, 3, 7, 8, 13])
def test_missing_nodes_prove_any_leaves_and_none_is_spare(n_leaves):
    levels = tree_levels([digest(str(i)) for i in range(n_leaves)])
    for seed in range(20):
        rng = random.Random(seed)
        some = np.array(sorted(rng.sample(range(n_leaves), rng.randint(1, n_leaves))))
        missing = merkle.missing_nodes(some, n_leaves)
        fetched = {(level, at): levels[level][at] for level, at in missing}
        left, right = merkle.expanded(some, np.array(levels[0], object)[some], n_leaves, fetched)
        for at, a, b in zip(some, left, right, strict=True):
            assert [x + y for x, y in zip(a, b, strict=True) if x + y] == siblings(levels, at)
        under = {(level, p >> level) for p in some.tolist() for level in range(len(levels))}
        assert not under & set(missing)


def test_grouped_proofs_equal_trees_built_by_hand(spark):
    rows = [(i, None if i % 5 == 0 else "ab"[i % 3 == 0], digest(f"row {i}")) for i in range(900)]
    rows += [(2000, "c", digest("alone")), (None, "a", digest("no id")), (7, "b", digest("again"))]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, lang string, digest string").repartition(5)
    found = merkle.grouped_proofs(df, "lang", ["doc_id"])
    assert found.columns == ["doc_id", "lang", "digest", "subroot", "root", "left", "right"]
    found = found.withColumn("folded", merkle.folded(F.col("digest"), F.col("left"), F.col("right")))
    found = found.withColumn("proof", merkle.proof_digest(F.col("left"), F.col("right"))).collect()

    groups = {}
    for doc_id, lang, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(lang, []).append(leaf)
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: tree_levels(groups[g]) for g in order}
    top = tree_levels([trees[g][-1][0] for g in order])
    assert len(found) == len(rows)
    for r in found:
        assert r.root == r.folded == top[-1][0]
        assert r.subroot == trees[r.lang][-1][0]
        up = siblings(trees[r.lang], groups[r.lang].index(r.digest)) + siblings(
            top, order.index(r.lang))
        assert r.proof == digest("".join(up))


def test_changed_value_and_null_give_other_digests(spark):
    df = spark.createDataFrame([("a", "é"), ("aé", ""), (None, "-"), ("", None)], "x string, y string")
    got = {r.d for r in df.select(merkle.row_digest(F.col("x"), F.col("y")).alias("d")).collect()}
    assert got == {digest("1:a2:é"), digest("3:aé0:"), digest("-1:-"), digest("0:-")}


def test_no_rows_give_no_proofs(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, digest string")
    assert merkle.grouped_proofs(df, "lang", ["doc_id"]).count() == 0
