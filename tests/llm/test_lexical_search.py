"""Ranked search of many queries against one document and one query at a time."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fathomkit.llm import jobs, lexical_search
from fathomkit.session import new_work_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, queries, top):
    """Every query against every document, straight from the definition of the score."""
    terms = {d: Counter(_terms(t)) for d, t in docs}
    n, total = sum(bool(t) for t in terms.values()), sum(sum(t.values()) for t in terms.values())
    holders = Counter(w for t in terms.values() for w in t)
    weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1)))
    out = []
    for name, text in queries:
        scored = []
        for d, found in terms.items():
            length = 100 - 25 + 25 * sum(found.values()) * n // max(1, total)
            score = sum(weight(w) * (10**9 * found[w] // (1000 * found[w] + 12 * length)) for w in _terms(text))
            if score > 0:
                scored.append((-score, d))
        out += [(name, rank, d, -score) for rank, (score, d) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("limits", [(lexical_search.QUERY_TERMS, lexical_search.CELLS), (3, 1), (20, 700)])
def test_search_equals_plain_ranking(spark, monkeypatch, limits):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", limits[0])
    monkeypatch.setattr(lexical_search, "CELLS", limits[1])
    rng = random.Random(1)
    words = ["River", "stone", "é1", "über", "a", "b2", "walks", "GREEN", "hills"]
    make = lambda n: rng.choice([" ", "--", "\n"]).join(rng.choice(words) for _ in range(n))
    docs = [(i, make(rng.randrange(30))) for i in range(80)] + [(100, None), (101, ""), (102, "river " * 5000), (103, "stone"), (104, "stone")]
    queries = [(i, make(rng.randrange(1, 12))) for i in range(12)] + [(20, "absent"), (21, None), (22, "..."), (23, "river river river stone")]
    folder = new_work_dir(spark, "test-search")
    spark.createDataFrame([(d, t, 1, 2) for d, t in docs], "doc_id long, text string, rank int, query int").repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = sorted(map(tuple, jobs.benchmark_search(spark, folder).collect()))
    assert got == _ranked(docs, queries, jobs.SEARCH_RESULTS)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    queries = spark.createDataFrame([("x", "b"), ("x", "b"), (None, "a b")], "item_id string, text string")
    found = lexical_search.search_documents(docs, queries, 5)
    assert sorted((r["item_id"] or "", r["rank"], r["doc_id"]) for r in found.collect()) == [("", 1, 1), ("x", 1, 1), ("x", 1, 1)]
    assert lexical_search.search_documents(docs.limit(0), queries, 5).count() == 0
    assert lexical_search.search_documents(docs, queries.limit(0), 5).count() == 0


def test_shared_terms_are_added_once():
    rng = random.Random(3)
    phrase = Counter(range(12))
    queries = [phrase + Counter(rng.choices(range(12, 60), k=5)) for _ in range(20)] + [Counter({3: 4})]
    plan = lexical_search.share_terms(queries, 60)
    gains = np.array([[rng.randrange(100) for _ in range(7)] for _ in range(60)])
    want = [[sum(n * gains[t, d] for t, n in q.items()) for d in range(7)] for q in queries]
    assert plan.add_up(gains).tolist() == want
    additions = len(plan.parts) - len(queries) + sum(map(len, plan.levels))
    assert additions < 0.6 * sum(len(q) for q in queries)
