"""Ranked search against scores of every document, with odd rows and more terms than a mask has bits."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def every_score(docs, items, k):
    """All documents scored for all items, in plain integers."""
    counted = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held, found = Counter(t for _, c in counted for t in c), []
    for item, text in items:
        scores = []
        for i, c in counted:
            length = 10 + 90 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length))
                        for t in set(TERM.findall((text or "").translate(SMALL))) if t in c)
            scores.append((-score, i is None, i))
        found += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return found


@pytest.mark.parametrize("block", [2, 256])
def test_ranks_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(lexical_search, "SEGMENT_CHARS", 20_000)
    rng = np.random.default_rng(1)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(300)]
    docs = [(i, " ".join(words[int(x)] for x in rng.zipf(1.4, rng.integers(1, 90)) % 300)) for i in range(400)]
    docs += [(500, docs[3][1]), (501, docs[3][1]), (3, docs[3][1]), (None, docs[3][1]), (502, None), (503, ""), (504, "-- \x00"), (505, "w1 " * 30_000)]
    items = [(1, " ".join(words[:90])), (2, "w1, W1; w2"), (3, None), (4, ""), (5, "nowhere"), (6, docs[3][1]), (None, "w5 w6")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    got = [tuple(r) for r in lexical_search.rank_documents(frame, asked, 7).collect()]
    assert sorted(got, key=str) == sorted(every_score(docs, items, 7), key=str)


def test_empty_tables_and_split_items(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue fox")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "blue"), (1, "red")], "item_id long, text string")
    assert [r.doc_id for r in lexical_search.rank_documents(docs, items).orderBy("rank").collect()] == [1, 2]
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
