"""Ranked documents against plain scoring of all documents, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from kiln.llm import ranking


def terms_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def plain_ranking(docs, items, k):
    counts = [(i, terms_of(t)) for i, t in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item in {i for i, _ in items if i is not None}:
        wanted = {t for i, text in items if i == item for t in terms_of(text)}
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            scored += [(-score, i)] if score else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k, at_once", [(50, 5000), (5, 5)])
def test_ranking_matches_plain_scores(spark, k, at_once):
    pick = random.Random(k)
    words = [f"W{n}" for n in range(80)] + ["é1", "the", "THE", "x-y"]
    text = lambda most: " ".join(pick.choices(words, weights=[1 / (n + 1) for n in range(len(words))], k=pick.randint(0, most)))
    docs = [(i, text(120)) for i in range(400)] + [(400, None), (401, ""), (402, "w1 " * 5000), (None, "w1 w2"), (7, "w3 w70"), (7, "w3 w70")]
    items = [(i, text(30)) for i in range(12)] + [(20, None), (21, "nowhere"), (None, "w1"), (3, "w70 w71"), (22, "w1"), (22, "w1")]
    own = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, item_id string, n int")
    got = ranking.rank_documents(own, spark.createDataFrame(items, "item_id int, text string"), k, at_once)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, items, k)
    assert ranking.rank_documents(own.limit(0), spark.createDataFrame(items, "item_id int, text string")).count() == 0


def test_search_without_spark(monkeypatch):
    monkeypatch.setattr(ranking, "_WHOLE", 2)
    draw = np.random.default_rng(3)
    has = draw.random((900, 12)) < np.linspace(0.01, 0.9, 12)
    doc, term = np.nonzero(has)
    impacts = draw.integers(1, 50, len(doc))
    table, weights = np.zeros(has.shape, int), np.arange(12, 0, -1)
    table[doc, term] = impacts
    postings = ranking.Postings(doc, term, impacts, 900)
    none = np.empty(0, np.int64)
    ids, scores = ranking.search(postings, np.arange(900)[::-1].copy(), np.arange(12), weights, (none, none), 20)
    total = table @ weights
    assert list(zip(-scores, ids)) == sorted((-s, 899 - d) for d, s in enumerate(total))[:20]
