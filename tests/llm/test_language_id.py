"""Languages of texts and words: marginals against all paths, held-out accuracy, odd rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths, moves = np.array([1, 4, 2]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(7, 3))
    got, steps = language_id.marginals(scores, lengths, moves)
    want, stepped, start = np.zeros((7, 3)), np.zeros((3, 3)), 0
    for n in lengths:
        paths = list(itertools.product(range(3), repeat=int(n)))
        worth = np.array([np.exp(sum(scores[start + t, k] for t, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, share in zip(paths, worth / worth.sum()):
            for t, k in enumerate(path):
                want[start + t, k] += share
            for a, b in zip(path, path[1:]):
                stepped[a, b] += share
        start += n
    assert np.allclose(got, want) and np.allclose(steps, stepped)


def test_features_depend_on_the_word_alone():
    words = ["the", "a", "straße", "日本語", "x" * 500]
    features, starts = language_id.word_features(words)
    for i, word in enumerate(words):
        own, _ = language_id.word_features([word])
        assert sorted(own) == sorted(features[starts[i]:[*starts, len(features)][i + 1]])


@pytest.fixture(scope="module")
def learnt(spark):
    """Three invented languages that share some of their words."""
    rng = np.random.default_rng(1)
    shared = ["no", "pan", "rot"]
    words = {lang: shared + ["".join(rng.choice(parts, 3)) for _ in range(150)]
             for lang, parts in {"aa": ["ba", "du", "ki"], "bb": ["str", "och", "ei"], "cc": ["ña", "ué", "ción"]}.items()}
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 80)]
    docs = spark.createDataFrame([*rows, (None, "du du", "aa"), (900, None, "bb"), (901, "ba", None)], "doc_id long, text string, lang string")
    return words, docs, language_id.train_languages(docs, F.col("doc_id") < 180)


def test_held_out_texts_and_mixed_ones(spark, learnt):
    words, docs, chain = learnt
    assert chain.languages == ["aa", "bb", "cc"]
    both = language_id.identify_languages(docs, chain).join(docs.select("doc_id", F.col("lang").alias("own")), "doc_id").where("doc_id between 180 and 899")
    assert both.where("lang = own").count() == both.count() == 60
    first, second = " ".join(words["aa"][3:20]), " ".join(words["bb"][3:12])
    found = language_id.identify_languages(spark.createDataFrame([(1, f"{first}  {second}.")], "doc_id long, text string"), chain).first()
    assert found.lang == "aa"
    assert [tuple(s) for s in found.spans] == [(0, len(first) + 2, "aa"), (len(first) + 2, len(first) + len(second) + 3, "bb")]


def test_odd_texts(spark, learnt):
    _, docs, chain = learnt
    texts = [None, "", " \n", "12 -- 3!", "😀", "ba" * 20_000, "du " * 20_000, "du ba!", "du ba!"]
    frame = spark.createDataFrame([(i % 8, t, 0.5, "mine") for i, t in enumerate(texts)], "doc_id int, text string, score double, spans string")
    got = language_id.identify_languages(frame.coalesce(1), chain).collect()
    assert [r.lang for r in got] == ["und"] * 5 + ["aa"] * 4
    assert all(0 <= r.score <= 1 for r in got) and {(r.score, len(r.spans)) for r in got[:5]} == {(0.0, 0)}
    assert language_id.identify_languages(frame.limit(0), chain).count() == 0
    untaught = language_id.train_languages(docs.limit(0))
    assert {r.lang for r in language_id.identify_languages(frame, untaught).collect()} == {"und"}
