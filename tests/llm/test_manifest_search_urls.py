"""Merkle manifests, ranked search and the URL filter against plain Python on small hand-made tables."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adyield.llm import merkle, ranking, url_filter
from adyield.llm.url_filter import Rule


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests and the siblings of each, level by level."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(places):
            beside[k] += nodes[at ^ 1 : (at ^ 1) + 1]
        nodes, places = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], [at // 2 for at in places]
    return (nodes or [None])[0], beside


@pytest.mark.parametrize(("levels", "sizes"), [(2, {None: 1, "de": 4, "en": 37, "fr": 5, "ü": 2}), (8, {"de": 3, "en": 300}), (3, {"en": 1}), (3, {})])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    rows = [(k, lang, None if k % 5 == 0 else f"é{k % 3}", "kept", k) for lang, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string, `at` long").repartition(3)
    got = {(r.lang, r.doc_id): r for r in merkle.prove(table.withColumn("leaf", merkle.leaf("doc_id", "lang", "text")))
           .withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn("beside", merkle.siblings(F.col("proof"))).collect()}
    leaves = {(lang, k): sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (k, lang, text))) for k, lang, text, *_ in rows}
    names = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    subroots = {name: tree([leaves[name, k] for k in range(sizes[name])]) for name in names}
    root, tops = tree([subroots[name][0] for name in names])
    assert got.keys() == leaves.keys()
    for (name, k), r in got.items():
        assert (r.leaf, r.subroot, r.root, r.folded, r["at"]) == (leaves[name, k], subroots[name][0], root, root, k)
        assert r.beside == "".join(subroots[name][1][k] + tops[names.index(name)])


def test_a_changed_row_leads_to_another_root_and_repeated_ids_have_leaves_of_their_own(spark):
    table = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (2, None, None)], "doc_id long, lang string, text string")
    proved = merkle.prove(table.withColumn("leaf", merkle.leaf("doc_id", "text"))).withColumn("other", merkle.leaf(F.col("doc_id") + 1, "text")) \
        .select("doc_id", "root", merkle.fold(F.col("leaf"), F.col("proof")).alias("same"), merkle.fold(F.col("other"), F.col("proof")).alias("changed")).collect()
    assert len(proved) == 5 and len({r.root for r in proved}) == 1
    assert all(r.same == r.root and (r.changed != r.root) == (r.doc_id is not None) for r in proved)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, items, top):
    terms = {k: TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) for k, text in docs}
    terms = {k: t for k, t in terms.items() if t}
    n, length, df = len(terms), sum(map(len, terms.values())), Counter(t for found in terms.values() for t in set(found))
    out = []
    for item, text in items:
        asked = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        scores = []
        for k, found in terms.items():
            m, tf = 100 - 75 + (75 * len(found) * n) // length, Counter(found)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * tf[t]) // (1000 * tf[t] + 8 * m)) for t in asked if tf[t])
            scores.append((-score, k))
        out += [(item, rank, k, -s) for rank, (s, k) in enumerate(sorted(x for x in scores if x[0] < 0)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("shard_docs", "bundle_items"), [(20_000, 200), (50, 3)])
def test_search_equals_a_plain_ranking(spark, monkeypatch, shard_docs, bundle_items):
    monkeypatch.setattr(ranking, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(ranking, "BUNDLE_ITEMS", bundle_items)
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["É", "é", "A-b", "x_Y", "日本"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(900)]
    docs += [(k, t) for k, t in enumerate([None, "", " .,- ", "w1 " * 5000, "same w2 text", "same w2 text", "same w2 text"], 1000)]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(8)] + [(8, None), (9, "nowhere"), (10, "W1 w1 w2"), (11, "same text")]
    got = ranking.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("score", F.lit("x")),
                         spark.createDataFrame(items, "item_id long, text string"), top=10)
    assert sorted(map(tuple, got.collect())) == ranked(docs, items, 10)


def test_search_of_empty_tables_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a"), (1, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (5, "a"), (5, "zzz")], "item_id long, text string")
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in ranking.search(docs, items).collect()) == [(0, 1, 1), (0, 2, 1), (5, 1, 1), (5, 2, 1)]
    assert ranking.search(docs.where("false"), items).count() == 0
    assert ranking.search(docs, items.where("false")).count() == 0


#: Made-up addresses for the test.
URLS = ["http://www.Example.com/en/x", "https://a.example.com/en/x?utm_source=f", "https://a.example.com/EN/", "http://notexample.com/en/", "http://x.net/es/1",
        "http://x.net", "http://net/fr/?q#f", "http://bad.org/p/?b=2&utm_x=1&a=1#top", "https://www.BAD.org:443/p?a=1&b=2", "http://bad.org/p?a=1", "http://bad.org/P?a=1&b=2",
        None, "", "no address", "x://", "http://x.net/a://b/fr/", "://bad.org/p/?a=1&b=2", "http://com", "http://com/", "http://É.com/\n/x", "http://bad.org/p?a=1&b=2"]
RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


@pytest.mark.parametrize("filter_urls", [url_filter.FILTER_URLS, 0])
def test_urls_equal_a_plain_lookup(spark, filter_urls):
    pages = spark.createDataFrame([(k, u, "kept") for k, u in enumerate(URLS)], "page_id long, url string, key string")
    listed = spark.createDataFrame([("http://bad.org/p?b=2&a=1",), (None,), ("nothing",), ("https://bad.org/p/?a=1&b=2",)] + [(f"http://other.org/{k}",) for k in range(3000)], "url string")
    got = {r.page_id: r for r in url_filter.judge(pages, RULES, listed, filter_urls=filter_urls).collect()}
    assert len(got) == len(URLS) and got[0].asDict().keys() == {"page_id", "url", "key", "host", "path", "rule", "verdict"}
    for k, url in enumerate(URLS):
        at = (url or "").find("://")
        rest = url[at + 3 :] if at >= 0 else ""
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.host + r.path), default=None)
        verdict = rule.verdict if rule else "block" if k in (7, 8, 16, 20) else "allow"
        assert (got[k].host, got[k].path, got[k].rule, got[k].verdict, got[k].key) == (host, path, rule and rule.host + rule.path, verdict, "kept"), url


def test_an_empty_list_blocks_nothing(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge(pages, [], pages.where("false")).collect()] == ["allow"]
    assert url_filter.judge(pages.where("false"), RULES, pages).count() == 0
