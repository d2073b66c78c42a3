"""Quality rules, URL verdicts and decontamination against plain Python versions."""

import hashlib
import re
from collections import Counter

import pytest

from martflow.llm import decontamination, quality, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Odd texts made up for the tests.
ODD = [None, "", " \n\t ", "one", "a b c d e f g h " * 5, "Größe\u00a0eins zwei\x1fdrei " * 9,
       "\n".join(["same line here"] * 30), "|" * 50, "x " * 20_000,
       "WORDS ONLY IN CAPITALS " * 8 + "and a few that are not"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def documents(spark, sf001):
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)],
                                "doc_id long, text string")
    return spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").union(odd)


def _statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            inside.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_quality_statistics(documents):
    got = {r[0]: tuple(r)[1:] for r in quality.judge_quality(documents).collect()}
    for doc_id, text in documents.collect():
        assert got[doc_id][:6] == _statistics(text), doc_id
        assert not (got[doc_id][5] and got[doc_id][6])


def test_quality_verdict_agrees_with_labels(spark, sf01):
    kept = quality.document_quality(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    by = {(r[0], r[1]): r[2] for r in kept.where("not base_failed").join(labels, "doc_id")
          .groupBy("quality", "kept").count().collect()}
    assert by[1, True] > 0.97 * (by[1, True] + by.get((1, False), 0))
    assert by[0, False] > 0.9 * (by[0, False] + by.get((0, True), 0))


def test_quality_order_does_not_change_verdicts(documents):
    rules = quality.rejection_rules()
    turned = dict(reversed(rules.items()))
    assert sorted(quality.judge_quality(documents, rules).collect()) == sorted(
        quality.judge_quality(documents, turned, sample_rows=0).collect())
    assert quality.judge_quality(documents.limit(0)).count() == 0


def _contamination(text, items):
    words = PLAIN.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item_id, item in items:
        item = PLAIN.findall((item or "").translate(LOWER))
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return (len(words), len(hit), len(found),
            hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())


@pytest.mark.parametrize("short", [False, True])
def test_contamination(spark, documents, sf001, short):
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet")
             .select("item_id", "text").collect()] + [(900, None), (901, ""), (902, ODD[5])]
    if short:  # items of fewer words than a window
        items += [(903, "One"), (904, "same line HERE same"), (905, "same line here same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most in (250_000, 400):  # in one part and in several
        got = decontamination.find_contamination(documents, benchmark, broadcast_windows=most)
        got = {r["doc_id"]: r for r in got.collect()}
        assert len(got) == documents.count()
        for doc_id, text in documents.collect():
            r = got[doc_id]
            ids = sorted(map(str, r["items"]))
            assert (r["n_words"], len(r["hit_words"]), len(ids), hashlib.sha256(
                ",".join(ids).encode()).hexdigest()) == _contamination(text, items), doc_id


def test_contamination_without_benchmark(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_contamination(documents, none)
    assert found.count() == documents.count()
    assert found.where("size(hit_words) > 0 or size(items) > 0").count() == 0


def test_spans_are_cut_out(spark):
    item = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa."
    around = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"Start {around} {item} end.", 0, "x"), (2, item, 0, "y"), (3, "clean", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, items string")
    out = decontamination.remove_contamination(
        docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [
        (1, f"Start {around} end.", len(f"Start {around} end."), "x"), (3, "clean", 5, None)]


def _verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
        host, _, path = rest.partition("/")
        host, path = host.translate(LOWER), "/" + path if "/" in rest else ""
    fits = []
    for entry, verdict in urls.RULES:
        rule_host, _, rule_path = entry.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(
                "/" + rule_path):
            fits.append((len(entry), entry, verdict))
    blocked = set(host.split(".")) & set(urls.BLOCKED_NAMES)
    _, rule, verdict = max(fits, default=(0, None, "block" if blocked else "allow"))
    return host, path, rule, verdict


def test_url_verdicts(spark, sf001, tmp_path):
    odd = [None, "", "no scheme/en/", "http://", "HTTP://A.Example.COM", "http://com/", "x://net/fr",
           "x://a.net/fr/1?://com/", "x://www.example.com/en/a/b", "x://www.example.com//en/",
           "x://WWW.spam-farm.example.org/a", "x://spam-farm.example.net/fr/", "x://org?a/b",
           "x://casino-win.example.net/de/\n1", "x://Évil.net/es/",
           "https://example.com?next=https://x.org/en/a", "https://x.com#https://y.net/fr/a",
           "x://a.net/" + "fr/" * 100_000, "x://" + "a." * 50_000 + "net/es/", "x://net/es", "x://a.net/es/"]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").union(
        spark.createDataFrame([(9000 + i, u) for i, u in enumerate(odd)],
                              "page_id long, url string"))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r[0]: tuple(r)[1:] for r in urls.page_verdicts(spark, str(tmp_path)).collect()}
    assert len(got) == pages.count()
    for page_id, url in pages.collect():
        assert got[page_id] == _verdict(url), url


def test_every_row_is_judged(spark, tmp_path):
    same = [(1, "x://a.net/fr/1?a"), (1, "x://a.net/fr/1?b"), (1, "x://a.net/fr/1?b"), (None, None), (2, None)]
    spark.createDataFrame(same, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [tuple(r) for r in urls.page_verdicts(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, "a.net", "/fr/1", "net/fr/", "block")] * 3 + [(2, "", "", None, "allow"),
                                                          (None, "", "", None, "allow")], key=str)
    none = spark.createDataFrame([], "page_id long, url string")
    none.write.parquet(f"{tmp_path}/none/pages.parquet")
    assert urls.page_verdicts(spark, f"{tmp_path}/none").count() == 0


def test_filter_of_one_block_leaves_results_right(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    listed = spark.createDataFrame([(e, v, 1) for e, v in urls.RULES],
                                   "entry string, verdict string, level int")
    assert sorted(map(str, urls.judge_urls(pages, listed, blocks=1).collect())) == sorted(
        map(str, urls.judge_urls(pages, listed).collect()))
