"""Periodic runs against a search of every period, on made-up sequences and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tessera.llm.periodic_runs import find_runs, runs_of_codes


def every_run(words, least_length=6, least_exponent=4):
    """Try all periods from the smallest; a stretch found with a smaller one doesn't count again."""
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(least_length, least_exponent * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [(6, 4), (4, 2), (8, 3), (2, 2)])
def test_runs_equal_search_of_every_period(least):
    rng = random.Random(1)
    for n in [*range(12), *(rng.randint(12, 70) for _ in range(400))]:
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(n)]
        if n > 10 and rng.random() < 0.5:
            a, p = rng.randrange(n - 4), rng.randint(1, 6)
            words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
        assert [tuple(r) for r in runs_of_codes(np.array(words, np.int64), *least).tolist()] == every_run(words, *least)


def test_long_runs_take_little_time():
    phrase = [w for i in range(3000) for w in (10 + i, *range(7))]  # always another word before the same seven
    assert len(runs_of_codes(np.array(phrase))) == 0
    assert runs_of_codes(np.ones(50_000, np.int64)).tolist() == [[0, 50_000, 1]]


def test_texts_are_searched_apart(spark):
    texts = ["la la la la la la end", None, "", " \t\n", "a b a b a b a b", "a b a b", "é x \x1c y " * 5, "w " * 30_000, "A a A a A a A a"]
    rows = [(i, t, 1, "mine") for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[0], (None, "x x x x x x", None, None)], "doc_id long, text string, runs int, collapsed string")
    got = find_runs(frame.coalesce(1)).collect()
    assert len(got) == len(rows) + 2
    for row, text in zip(got, [*texts, texts[0], "x x x x x x"]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {i for a, n, p in runs for i in range(a + p, a + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert find_runs(frame.limit(0)).count() == 0
