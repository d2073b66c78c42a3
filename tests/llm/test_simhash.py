"""SimHash fingerprints and BK-trees against plain versions."""

import random
import re

import numpy as np
import pytest
import xxhash

from martflow.llm import bk_tree, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Odd texts made up for the test.
ODD = [None, "", " \n\t ", "one", "One", "a b c", "É é x\x1fy z\x85w", "x " * 120_000, "漢字 かな 😀 b c d",
       "a b c d a b c d a b c d"]


def plain_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(seed, groups, size):
    rng = random.Random(seed)
    out = set()
    for _ in range(groups):
        base = rng.getrandbits(64)
        for _ in range(size):
            own = base
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                own ^= 1 << bit
            out.add(own)
    return sorted(out)


def plain_components(prints, radius):
    label = {p: p for p in prints}
    for i, p in enumerate(prints):
        for q in prints[i + 1:]:
            if (p ^ q).bit_count() <= radius and label[p] != label[q]:
                old, new = max(label[p], label[q]), min(label[p], label[q])
                label = {k: new if v == old else v for k, v in label.items()}
    groups = {}
    for p, c in label.items():
        groups.setdefault(c, set()).add(p)
    return {frozenset(g) for g in groups.values()}


def test_fingerprints_equal_a_plain_version(sf001):
    import pandas as pd
    texts = ODD + pd.read_parquet(f"{sf001}/documents.parquet")["text"].head(60).tolist()
    for text in texts:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_tree_search_finds_all_pairs():
    prints = np.array(near_copies(1, 40, 12) + [0, (1 << 64) - 1], np.uint64)
    values, edges = bk_tree.grow(prints)
    assert sorted(values) == sorted(prints) and (np.diff(edges) > 0).all()
    wanted = np.array(near_copies(2, 5, 9), np.uint64).repeat(1)
    wanted = np.concatenate((wanted, prints[::3]))
    for radius in (0, 3, 4):
        found = {(int(wanted[q]), int(values[n])) for a, b in bk_tree.search(
            values, edges, wanted, radius) for q, n in zip(a, b, strict=True)}
        assert found == {(int(q), int(v)) for q in wanted for v in prints
                         if (int(q) ^ int(v)).bit_count() <= radius}


@pytest.mark.parametrize("n", [10, 10**6, 10**9, 10**11])
def test_prints_within_the_radius_share_a_shard(n):
    masks, rng = simhash.shard_masks(n, 4), random.Random(n)
    for _ in range(2000):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not changed & m for m in masks)
    assert all(n >> m.bit_count() <= simhash.SHARD for m in masks)


@pytest.mark.parametrize("tree", [4096, 50])
def test_groups_equal_a_plain_version(spark, monkeypatch, tree):
    monkeypatch.setattr(simhash, "_TREE", tree)  # shards of one tree and of several
    prints = near_copies(3, 60, 15)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "print long")).collect()
    label = {p: p for p in prints}
    for a, b in ((r.a % (1 << 64), r.b % (1 << 64)) for r in links):
        assert a in label and b in label
        old, new = label[a], label[b]
        label = {k: new if v == old else v for k, v in label.items()}
    groups = {}
    for p, c in label.items():
        groups.setdefault(c, set()).add(p)
    assert {frozenset(g) for g in groups.values()} == plain_components(prints, 4)


def test_documents_with_odd_rows(spark):
    same = " ".join(f"w{i}" for i in range(400))
    rows = [(5, same), (3, same + " end"), (None, same), (9, None), (8, " "), (7, "other words here"),
            (7, "other words here"), (None, "no id at all")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as print", "2 as component")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in
                 simhash.group_by_fingerprint(df).collect())
    assert got == [(-1, -1), (-1, 3), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert simhash.group_by_fingerprint(df.where("false")).count() == 0
