"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from barwright.llm import ranked_search

WORDS = [f"w{i}" for i in range(40)]


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _expected(docs, items, k):
    docs = {i: Counter(_terms(t)) for i, t in docs}
    size = {i: c.total() for i, c in docs.items()}
    n, length = sum(s > 0 for s in size.values()), sum(size.values())
    holding = Counter(w for c in docs.values() for w in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, own in docs.items():
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                        * (10**9 * own[w] // (1000 * own[w] + 8 * (25 + 75 * size[doc] * n // length)))
                        for w, times in Counter(_terms(text)).items() if own[w])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("together", [3, 2_000])
def test_search_equals_scoring_everything(spark, monkeypatch, together):
    monkeypatch.setattr(ranked_search, "ITEMS_TOGETHER", together)
    rng = random.Random(2)

    def text(n):
        return " ".join(rng.choices(WORDS, weights=range(1, 41), k=n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(120)]
    docs += [(200, docs[5][1]), (201, docs[5][1].upper()), (202, None), (203, ""), (204, "?! --"), (205, "É_é w1,w2")]
    items = {i: text(12) for i in range(8)} | {20: "É w1 w1 w1", 21: "unseen words"}
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int").repartition(5)
    asked = spark.createDataFrame([(t, i) for i, t in items.items()] + [(items[3], 3), (None, 22), ("", 23)], "text string, item_id long")
    got = sorted(tuple(r) for r in ranked_search.search_documents(table, asked, 4).collect())
    assert got == _expected(docs, items, 4)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_equal_separate_sums():
    rng = random.Random(1)
    common = set(range(6))
    sets = [common | set(rng.sample(range(30), 8)) for _ in range(20)]
    shared = ranked_search.SharedSums(sets, 30)
    nodes = np.zeros((len(shared), 3), int)
    nodes[:30] = np.arange(90).reshape(30, 3) ** 2
    expected = [nodes[sorted(s)].sum(axis=0).tolist() for s in sets]
    assert shared.sums(nodes).tolist() == expected
    assert len(shared.pairs) + len(shared.flat) < sum(map(len, sets)) / 2
