"""The language of every word and every text by a linear-chain conditional random field.

A word's features are its first and last letters, its letter n-grams and the word itself, as hashed
entries of one table of weights. Learned transitions say how likely the next word changes the
language, so that a word which several languages share takes the language around it. The forward and
backward pass gives each word's chance of every language. A text's language is the one with the
highest mean chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.encoding import slices
from tessera.llm.samples import fold
from tessera.llm.words import split_words
from tessera.plans.tables import table

DIMENSIONS = 1 << 17
GRAMS = (2, 3, 4)  # with a space on either side of the word, so that they include its ends
PER_LANGUAGE = 1500
RUN_WORDS = 40
UNKNOWN = "und"
_SPANS = "array<struct<start:int,end:int,lang:string>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])
_WORD = re.compile(r"[^ \t-\r]+")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def plain_words(words: pa.Array) -> pa.Array:
    """Words in lower case without anything but letters and the marks on them; null without letters."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")
    return pc.if_else(pc.match_substring_regex(letters, r"\pL"), letters, pa.scalar(None, letters.type))


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of many words one after another, and where each word's begin."""
    letters = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    gaps = np.flatnonzero(letters == 32)
    word = np.repeat(np.arange(len(words)), np.diff(gaps))  # each with the space before it
    found, owner, n = [], [], len(word)
    value = letters[:n]
    for size in range(2, max(GRAMS) + 1):
        value = _mix(value[:n - size + 2] * np.uint64(31) + letters[size - 1:n + 1])
        if size in GRAMS:
            whole = np.arange(len(value)) + size - 1 <= gaps[word[:len(value)] + 1]  # does not reach into the next word
            found.append(value[whole])
            owner.append(word[:len(value)][whole])
    place = np.arange(n) - gaps[word]
    found.append(_mix(np.add.reduceat(_mix(letters[:n] + (place.astype(np.uint64) << np.uint64(32))), gaps[:-1])))
    owner.append(np.arange(len(words)))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return ((np.concatenate(found)[order] >> np.uint64(20)) % np.uint64(DIMENSIONS)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(words)))


@dataclass
class LanguageChain:
    """``weights`` have a row for each feature and a column for each language; ``moves[i, j]`` scores
    the step from language i to j."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        features, starts = word_features(words)
        return np.add.reduceat(self.weights[features], starts, 0)


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of every state for each element of many chains one after another, and the summed
    chances of each step from state to state. No chain may be empty.

    All chains advance together: the longest come first, so those still going are always the first.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    going = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), "right")
    bounds, starts = np.concatenate([[0], np.cumsum(going)]), (np.cumsum(lengths) - lengths)[longest_first]
    at = np.concatenate([starts[:n] + t for t, n in enumerate(going.tolist())])
    emit, move = np.exp(scores - scores.max(1, keepdims=True))[at].astype(float), np.exp(moves)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    cuts = bounds.tolist()
    ahead[:cuts[1]] = emit[:cuts[1]] / emit[:cuts[1]].sum(1, keepdims=True)
    for t in range(1, len(going)):
        a, b = cuts[t], cuts[t + 1]
        now = (ahead[cuts[t - 1]:cuts[t - 1] + b - a] @ move) * emit[a:b]
        ahead[a:b] = now / now.sum(1, keepdims=True)
    for t in range(len(going) - 1, 0, -1):
        a, b = cuts[t], cuts[t + 1]
        now = (emit[a:b] * behind[a:b]) @ move.T
        behind[cuts[t - 1]:cuts[t - 1] + b - a] = now / now.sum(1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(1, keepdims=True)
    later = np.arange(bounds[1], len(at))
    before = later - np.repeat(going[:-1], going[1:])
    entered = emit[later] * behind[later]
    steps = move * (ahead[before].T @ (entered / ((ahead[before] @ move) * entered).sum(1, keepdims=True)))
    out = np.empty_like(chance)
    out[at] = chance
    return out, steps


def fit_chain(runs: list[list[str]], languages: list[str], rounds: int = 40, rate: float = 0.3, decay: float = 0.05,
              joined: int = 3) -> LanguageChain:
    """Maximise the likelihood of runs of plain words, each in one of ``languages``.

    ``joined`` runs at a time are put into one chain, as if a text changed its language there;
    this is what the transitions are learnt from.
    """
    names = sorted(set(languages))
    chain = LanguageChain(names, np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros((len(names),) * 2))
    order = [i for i in np.random.default_rng(0).permutation(len(runs)) if runs[i]]
    if not order:
        return chain
    known: dict[str, int] = {}
    at = np.array([known.setdefault(w, len(known)) for i in order for w in runs[i]])
    sizes = np.array([len(runs[i]) for i in order])
    tags = np.repeat([names.index(languages[i]) for i in order], sizes)
    lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), joined))
    features, starts = word_features(list(known))
    counts = np.diff(np.append(starts, len(features)))
    inner = np.ones(len(tags), bool)
    inner[np.cumsum(lengths) - lengths] = False
    inner = np.flatnonzero(inner)
    seen = np.zeros_like(chain.moves)
    np.add.at(seen, (tags[inner - 1], tags[inner]), 1)
    weights, past = np.zeros(chain.weights.shape), [np.zeros(chain.weights.shape), np.zeros_like(seen)]
    for _ in range(rounds):
        chance, steps = marginals(np.add.reduceat(weights[features], starts, 0)[at], lengths, chain.moves)
        gap = -chance
        gap[np.arange(len(tags)), tags] += 1
        of_word = np.stack([np.bincount(at, column, len(known)) for column in gap.T], 1)
        slopes = np.stack([np.bincount(features, np.repeat(column, counts), DIMENSIONS) for column in of_word.T], 1), seen - steps
        for value, slope, mean in zip((weights, chain.moves), slopes, past):
            slope = slope - decay * value
            mean += 0.1 * (slope ** 2 - mean)
            value += rate * slope / np.sqrt(mean + 1)
    chain.weights = weights.astype(np.float32)
    return chain


def train_languages(docs: DataFrame, chosen=None, per_language: int = PER_LANGUAGE, run_words: int = RUN_WORDS) -> LanguageChain:
    """Fit on the rows of ``docs`` (``doc_id``, ``text``, ``lang``) for which the column ``chosen`` is
    true, by default all. At most ``per_language`` documents of each language are used, picked by a
    hash of their id, and of each a run of up to ``run_words`` words from a place that also
    depends on the id. So the driver gets a bounded number of words for each language. Null ids, texts
    and languages are left out.
    """
    known = docs.where("doc_id is not null and text is not null and lang is not null")
    known = known if chosen is None else known.where(chosen)
    by_hash = Window.partitionBy("lang").orderBy("place", "doc_id")
    picked = (known.select("doc_id", "lang", F.xxhash64("doc_id").alias("place")).distinct()
              .withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language).drop("n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, words = split_words(batch.column(0))
            words = plain_words(words.dictionary).take(words.indices)
            runs = []
            for a, b, place in zip(bounds, bounds[1:], batch.column(1).to_pylist()):
                own = words.slice(a, b - a).drop_null()
                runs.append(own.slice(place % max(1, len(own) - run_words + 1), run_words).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(runs, pa.list_(pa.string())), batch.column(2)], names=["words", "lang"])

    rows = (known.select("doc_id", "text", "lang").join(F.broadcast(picked), ["doc_id", "lang"]).select("text", "place", "lang")
            .mapInArrow(cut, "words array<string>, lang string").orderBy("lang", "words").collect())
    return fit_chain([r["words"] for r in rows], [r["lang"] for r in rows])


def _stretches(text: str, word: np.ndarray, tags: np.ndarray, languages: list[str]) -> list[dict]:
    """Where a text is in which language, from the numbers of its words and their languages."""
    turns = np.flatnonzero(np.diff(tags)) + 1
    places = [m.start() for m in _WORD.finditer(text)] if len(turns) else []
    cuts = [0, *(places[word[t]] for t in turns), len(text)]
    return [{"start": a, "end": b, "lang": languages[tags[t]]} for a, b, t in zip(cuts, cuts[1:], [0, *turns])]


def identify_languages(docs: DataFrame, chain: LanguageChain) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``spans`` of every row of ``docs``.

    ``lang`` is the language with the highest mean chance over the text's words and ``score`` that
    mean; ``spans`` says which characters are in which language, the changes being at the starts of
    words. Texts that are null or have no letter are in ``und`` with score 0 and have no spans; so is
    every text if the chain knows no language. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)  # its size depends on the number of languages only

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                bounds, words = split_words(batch.column(1).slice(a, b - a))
                plain = plain_words(words.dictionary)
                lettered = pc.is_valid(plain).to_numpy(zero_copy_only=False)
                codes = words.indices.to_numpy()
                used = np.flatnonzero(lettered[codes]) if fitted.languages else codes[:0]
                text = (np.searchsorted(bounds, used, "right") - 1)
                sizes = np.bincount(text, minlength=b - a)
                some = np.flatnonzero(sizes)
                langs, scores, spans = [UNKNOWN] * (b - a), np.zeros(b - a), [[]] * (b - a)
                if len(some):
                    distinct = (np.cumsum(lettered) - 1)[codes[used]]
                    chance, _ = marginals(fitted.scores(plain.drop_null().to_pylist())[distinct], sizes[some], fitted.moves)
                    starts = (np.cumsum(sizes) - sizes)[some]
                    mean = np.add.reduceat(chance, starts, 0) / sizes[some][:, None]
                    scores[some] = np.minimum(mean.max(1), 1)
                    tags, place = chance.argmax(1), used - bounds[text]
                    for i, best, x, n in zip(some.tolist(), mean.argmax(1), starts, sizes[some]):
                        langs[i] = fitted.languages[best]
                        spans[i] = _stretches(texts[a + i], place[x:x + n], tags[x:x + n], fitted.languages)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(langs, pa.string()), pa.array(scores), pa.array(spans, pa.list_(_SPAN))],
                    names=["doc_id", "lang", "score", "spans"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang string, score double, spans {_SPANS}")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every row of ``documents``, learnt from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(folds=4) == 2
    found = identify_languages(docs, train_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")
