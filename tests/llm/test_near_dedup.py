"""Near-duplicates that differ in repeated lines."""

from __future__ import annotations

import numpy as np

from tessera.llm import near_dedup


def test_repeated_lines_do_not_hide_copies(spark):
    rng, rows = np.random.default_rng(7), []
    for i in range(20):  # random words; of about 240 distinct shingles 200 are shared
        words = [f"w{k}" for k in rng.integers(0, 10**6, 240)]
        rows += [(2 * i, " ".join(words[:204])), (2 * i + 1, " ".join([*words[:204], *words[204:] * 100]))]
    groups = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i - i % 2 for i in range(40)}


def test_families_in_one_bucket(spark):
    rng, rows = np.random.default_rng(5), []
    base = [f"w{k}" for k in rng.integers(0, 10**6, 300)]
    for family in range(3):  # families share most of their words; copies differ at the end
        own = base[:250] + [f"f{family}x{k}" for k in range(50)]
        rows += [(family * 100 + copy, " ".join([*own, f"c{copy}", f"d{family}"])) for copy in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_dedup.near_duplicates(frame, small=2).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i - i % 100 for i, _ in rows}
