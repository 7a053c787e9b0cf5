"""Top-k search, whichever of its columns are read, and how its bounds rule candidates out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import vector_search


def test_any_column_can_be_read_alone(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 10, (300, 4)).round())]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 100 == 0, 5)
    assert found.count() == 15
    assert sorted(r[0] for r in found.select("rank").collect()) == sorted([1, 2, 3, 4, 5] * 3)
    assert {r[0] for r in found.select("query_id").collect()} == {0, 100, 200}
    assert found.select("score").distinct().count() > 1


def test_bounds_hold_and_rule_out_most_candidates():
    rng = np.random.default_rng(2)
    vectors, queries = np.floor(rng.normal(0, 16, (2000, 24))), np.floor(rng.normal(0, 16, (40, 24)))
    lists, scores = vector_search.SortedLists(vectors), queries @ vectors.T
    for depth in vector_search.DEPTHS:
        lower, upper = lists.bounds(queries, depth)
        assert (lower <= scores).all() and (scores <= upper).all()
    query, at, score = lists.search(queries, 10)
    assert len(query) < 0.1 * scores.size
    assert (score == scores[query, at]).all()
    for q in range(len(queries)):
        assert set(np.argsort(-scores[q], kind="stable")[:10]) <= set(at[query == q])
