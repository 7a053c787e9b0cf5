"""Corpus operators against plain versions of their methods. All texts, labels and insults are made up."""

from __future__ import annotations

import itertools
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import fingerprints, near_dedup, packing, quality, toxicity


def test_duplicate_groups_equal_all_pairs(spark):
    rng, rows = np.random.default_rng(11), [(900, None), (901, ""), (902, "one two"), (903, "One two!")]
    for family in range(12):  # copies with up to ten changed words, about 0.5 to 1 alike
        base = [f"w{k}" for k in rng.integers(0, 10**6, 120)]
        for copy in range(10):
            own = list(base)
            for place in rng.choice(120, copy, replace=False):
                own[place] = f"x{rng.integers(0, 10**6)}"
            rows.append((family * 10 + copy, " ".join(own)))
    words = {i: re.findall(r"\w+", (t or "").lower()) for i, t in rows}
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert 12 < len(set(group.values())) < len(rows) - 12
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for small in (32, 2):  # the second compares all but the smallest buckets in blocks
        assert {r.doc_id: r.group_id for r in near_dedup.near_duplicates(frame, small=small).collect()} == group


@pytest.mark.parametrize("seed", range(20))
def test_slots_use_as_few_sequences_as_plain_best_fit(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(k) for n, k in zip(rng.choice(np.arange(1, 65), 12, replace=False), rng.integers(1, 40, 12))}
    rooms: list[int] = []
    for length in sorted(np.repeat(list(counts), list(counts.values())).tolist(), reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        best = min(fitting, key=rooms.__getitem__) if fitting else len(rooms)
        rooms[best:best + 1] = [(rooms[best] if fitting else 64) - length]
    taken: dict[int, list[tuple[int, int]]] = {}
    for length, first, last, sequence, offset in packing.plan_slots(counts, 64):
        for k in range(last - first):
            taken.setdefault(sequence + k, []).append((offset, length))
    assert len(taken) == len(rooms)
    assert sum(map(len, taken.values())) == sum(counts.values())
    for pieces in taken.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_pieces_cover_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    made = Tokenizer.from_file(path)
    made.no_truncation()
    made.no_padding()
    texts = [None, "", "short", "many words " * 31, "many words " * 32, "日本語 and é " * 100]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, 64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*made.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces, at = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece), 0
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 64)))
        assert all(p.length == 64 for p in pieces[1:])
        for p in pieces:
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)


def test_winnowing_equals_a_plain_scan(spark):
    texts = [None, "", "a", "to be or not to be " * 40, "天地人你我他大小上下来去" * 30, "x" * 500, "word " * 300,
             " ".join(f"{k * k} {'long' * (k % 7)}" for k in range(900))]
    pieces = [[w[k:k + 8] for w in re.findall(r"\S+", t or "") for k in range(len(w) if len(w) > 8 else 1)] for t in texts]
    runs = [(i, at, *[own[at - k] if at >= k else None for k in (2, 1, 0)]) for i, own in enumerate(pieces) for at in range(len(own))]
    hashed = spark.createDataFrame(runs, "i int, at int, a string, b string, c string").select("i", "at", F.xxhash64("a", "b", "c").alias("h"))
    hashes: dict[int, list[int]] = {i: [] for i in range(len(texts))}
    for row in hashed.orderBy("i", "at").collect():
        hashes[row.i].append(row.h >> fingerprints.POSITION_BITS)
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", fingerprints.winnow(F.col("text")).alias("e"))
    for row in frame.select("i", F.transform("e", lambda e: F.shiftright(e, fingerprints.POSITION_BITS)).alias("h"),
                            fingerprints.entry_positions(F.col("e")).alias("at")).collect():
        own, want = hashes[row.i], []
        for end in range(len(own)):
            window = range(max(0, end - fingerprints.WINDOW + 1), end + 1)
            best = min(window, key=lambda k: (own[k], -k))  # the rightmost of equal ones
            if (own[best], best) not in want[-1:]:
                want.append((own[best], best))
        assert list(zip(row.h, row.at)) == want


def test_tag_chances_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(12)
    chain = toxicity.Chain(np.zeros(1), rng.normal(0, 1, (2, 2)), rng.normal(0, 1, 2))
    lengths = [1, 5, 2, 9, 1, 7]
    scores, begins = rng.normal(0, 3, sum(lengths)), np.cumsum([0, *lengths[:-1]])
    want = []
    for at, n in zip(begins, lengths):
        chance, total = np.zeros(n), 0.0
        for tags in itertools.product((0, 1), repeat=n):
            worth = chain.first[tags[0]] + sum(chain.moves[a, b] for a, b in zip(tags, tags[1:])) + scores[at:at + n] @ tags
            chance, total = chance + np.exp(worth) * np.array(tags), total + np.exp(worth)
        want.extend(chance / total)
    assert np.allclose(toxicity.marginals(scores, begins, chain), want)


@pytest.mark.parametrize("share", [0.2, 0.5, 0.8])
def test_share_of_good_documents_is_recovered(share):
    rng = np.random.default_rng(13)
    good = rng.normal(2, 1, (3000, 4))
    is_good = rng.random(6000) < share
    mixed = np.where(is_good[:, None], rng.normal(2, 1, (6000, 4)), rng.normal(-2, 1, (6000, 4)))
    assert abs(quality.estimate_prior(good, mixed) - share) < 0.06
    assert np.mean((quality.fit_quality(good, mixed).score(mixed) >= 0.5) == is_good) > 0.97


def test_classifiers_take_empty_tables_and_very_long_texts(spark):
    docs = spark.createDataFrame([(i, ("plain words here " * 20 if i % 2 else "zorkful $$ %% " * 20) + str(i)) for i in range(300)],
                                 "doc_id long, text string")
    marks = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (1 - F.col("doc_id") % 2).alias("toxic"))
    odd = spark.createDataFrame([(1, "plain words here " * 100_000), (2, "x" * 1_000_000), (3, None), (4, "")], docs.schema)
    for train, score in ((quality.train_quality, quality.score_quality), (toxicity.train_toxicity, toxicity.score_toxicity)):
        model = train(docs, marks)
        assert score(docs.limit(0), model).count() == 0
        scored = {r.doc_id: r.score for r in score(odd, model).collect()}
        assert sorted(scored) == [1, 2, 3, 4] and all(0 <= s <= 1 for s in scored.values())
        assert score(odd, train(docs.limit(0), marks)).count() == 4
