"""Winnowed fingerprints: the least hash of every window, and texts without spaces."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import fingerprints


def test_an_insertion_into_unspaced_text_changes_few_entries(spark):
    letters = np.random.default_rng(6).integers(0x4E00, 0x9000, 400)  # random characters, no real text
    text = "".join(map(chr, letters))
    frame = spark.createDataFrame([(text, text[:3] + "x" + text[3:], text[201:230])], "a string, b string, c string")
    hashes = frame.select(*(fingerprints.entry_hashes(fingerprints.winnow(F.col(c))) for c in "abc")).first()
    a, b, c = map(set, hashes)
    assert len(a & b) > 0.9 * len(a)
    assert a & c


def test_entries_are_the_least_hashes_of_all_windows(spark):
    texts = ["to be or not to be that is the question to be", "a a a a a a a a a a a", "one", "", None, "x" * 30 + " tail", "é 日本語 " * 9]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r.entries for r in frame.select(fingerprints.winnow(F.col("text")).alias("entries")).collect()]
    for text, entries in zip(texts, found, strict=True):
        pieces = [w[i:i + 8] for w in re.findall(r"\S+", text or "") for i in range(len(w) if len(w) > 8 else 1)]
        grams = [tuple(pieces[i - k] if i >= k else None for k in (2, 1, 0)) for i in range(len(pieces))]
        rows = spark.createDataFrame([(i, *g) for i, g in enumerate(grams)], "i int, a string, b string, c string")
        hashes = [r[1] >> fingerprints.POSITION_BITS for r in sorted(rows.select("i", F.xxhash64("a", "b", "c")).collect())]
        want = []
        for end in range(len(hashes)):
            window = range(max(0, end - fingerprints.WINDOW + 1), end + 1)
            least = min(window, key=lambda i: (hashes[i], -i))  # the rightmost of equal ones
            if least not in want:
                want.append(least)
        assert [fingerprints._LAST - (e & fingerprints._LAST) for e in entries] == want
        assert [e >> fingerprints.POSITION_BITS for e in entries] == [hashes[i] for i in want]


def test_compared_texts(spark):
    rows = [("one two three four five", "one two three four five"), (None, ""), ("a b c d", "e f g h")]
    found = fingerprints.compare_texts(spark.createDataFrame(rows, "text string, other string")).collect()
    assert [r.near for r in found] == [1, 1, 0]
