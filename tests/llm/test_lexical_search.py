"""Ranked search against the scores of all documents, computed plainly."""

import math
import re
from collections import Counter

import numpy as np

from shipwright.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, key string, terms int", "item_id long, text string, score int"


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, k=10):
    """(item, rank, document, score) by scoring every document for every item."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    total, every = len(held), sum(n for _, _, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    asked, out = {}, []
    for i, t in items:
        asked.setdefault(i, set()).update(terms(t))
    for item, words in asked.items():
        scores = []
        for i, c, n in held:
            m = 10 + (90 * n * total) // every
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in words if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def compare(spark, docs, items, parts=3):
    index = lexical_search.build_index(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(parts))
    found = lexical_search.search(index, spark.createDataFrame([(*i, 1) for i in items], ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items)


def test_results_are_exact_on_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 16)  # several blocks of queries
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"W{int(x)}" for x in rng.zipf(1.3, n) % 3000)
    docs = [(i, text(rng.integers(1, 300))) for i in range(700)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(2000, "w1 " * 5000 + "x7"), (None, "w2 w3"), (None, None), (2001, ""), (2002, "!?"), (5, "w2 w3"), (5, "Ärger ÄRGER w9\x1cw8")]
    items = [(i, text(rng.integers(1, 40))) for i in range(40)] + [(50, docs[3][1]), (51, "w1"), (52, "x7 w2"), (53, None), (54, "none-such"), (None, "w2"), (50, "w4"), (55, "Ärger ärger W8")]
    compare(spark, docs, items)


def test_tables_without_terms(spark):
    compare(spark, [(1, None), (2, "")], [(1, "a")])
    compare(spark, [(1, "a b"), (2, "a")], [])
    compare(spark, [(1, "a b"), (2, "a")], [(1, "a"), (2, "b")])


def test_sample_documents(spark, sf_odd):
    docs, items = (spark.read.parquet(f"{sf_odd}/{n}.parquet").select(k, "text") for n, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    compare(spark, [tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
