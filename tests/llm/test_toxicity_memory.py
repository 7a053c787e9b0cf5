"""Memory of fitting the toxic-word chain, which runs on Spark's driver. All texts are made up."""

from __future__ import annotations

import random
import tracemalloc

from tessera.llm.toxicity import fit_chain


def test_fitting_takes_a_bounded_number_of_bytes_a_word():
    rng = random.Random(1)
    known = [f"plainword{i}" for i in range(2000)]
    texts, toxic = [], []
    for i in range(200):
        words = rng.choices(known, k=1000)
        if i % 2:
            words[::40] = ["vileword"] * 25  # in every run of 40 words, so all of them are used
        texts.append(" ".join(words))
        toxic.append(i % 2)
    tracemalloc.start()
    try:
        chain = fit_chain(texts, toxic, rounds=2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert chain.weights.any()
    assert peak / 200_000 < 300
