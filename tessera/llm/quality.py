"""Document quality by learning from trusted positives and unlabelled text.

Good documents are known from labels; everything else is a mixture of good and bad. With the
share of good documents (the class prior) estimated from the data, the risk of a classifier on
bad documents is its risk on unlabelled text minus that on good text. The estimate of that
difference is kept from falling below zero, which would only mean that noise is being learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.samples import fold, labelled_ids, sampled
from tessera.plans.tables import table

SAMPLE_POSITIVES = 4000
SAMPLE_UNLABELLED = 8000
THRESHOLD = 0.3
_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",",
           "!?", "*", "#", "%&$", "|<>{}[]\\^~`", "'\"", "()/:;=+-_@")
_POOL = np.array([[chr(c) in g for g in _GROUPS] + [c >= 128] for c in range(256)], float)


def describe(text: str) -> list[float]:
    """What a text looks like, whatever its language or length: shares of character groups,
    word lengths, repetition of neighbouring words, of words and of lines."""
    raw = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    n = max(1, len(raw))
    groups = (np.bincount(raw, minlength=256) @ _POOL) / n
    words, lines = text.split(), [x for x in text.split("\n") if x]
    m = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:])) / m
    return [*np.log(groups + 1e-3), np.log1p(n), np.log1p(n / m), np.log(again + 1e-3),
            len(set(words)) / m, np.log(m / max(1, len(set(words)))), len(set(lines)) / max(1, len(lines)),
            sum(map(str.isupper, words)) / m, sum(not w.isalnum() for w in words) / m]


@dataclass
class Classifier:
    """A network with one hidden layer over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.layers[0] + self.layers[1])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality."""
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-np.clip(self.hidden(x) @ self.layers[2] + self.layers[3], -30, 30)))


def _train(good: np.ndarray, mixed: np.ndarray, prior: float | None, steps: int = 1500, units: int = 24,
           rate: float = 0.01, decay: float = 1e-3) -> Classifier:
    """Adam steps on the non-negative unbiased risk; without a prior, on the plain risk of
    telling ``good`` from ``mixed``."""
    rng = np.random.default_rng(0)
    both = np.concatenate([good, mixed])
    model = Classifier(both.mean(0), both.std(0) + 1e-2, [
        rng.normal(0, both.shape[1] ** -0.5, (both.shape[1], units)), np.zeros(units),
        rng.normal(0, units ** -0.5, units), np.zeros(1)])
    good, mixed = (np.clip((x - model.centre) / model.scale, -8, 8) for x in (good, mixed))
    means = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    for step in range(1, steps + 1):
        x = np.concatenate([good[rng.integers(len(good), size=256)], mixed[rng.integers(len(mixed), size=512)]])
        inner = model.hidden(x)
        z = np.clip(inner @ model.layers[2] + model.layers[3], -30, 30)
        chance = 1 / (1 + np.exp(-z))
        is_good = np.arange(len(x)) < 256
        if prior is None:
            slope = np.where(is_good, (chance - 1) / 256, chance / 512)
        else:
            as_bad = np.logaddexp(0, z)  # the loss of calling it bad
            rest = as_bad[~is_good].mean() - prior * as_bad[is_good].mean()
            negative = np.where(is_good, -prior * chance / 256, chance / 512)
            slope = np.where(is_good, prior * (chance - 1) / 256, 0) + negative if rest >= 0 else -negative
        back = slope[:, None] * model.layers[2] * (1 - inner ** 2)
        slopes = [x.T @ back, back.sum(0), inner.T @ slope, slope.sum(keepdims=True)]
        for w, g, (m, v) in zip(model.layers, slopes, means):
            g = g + decay * w / len(w)
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good documents among ``mixed``.

    Any region holds at least that share of the region's good documents; the bound is tightest
    where a classifier of good against mixed sees only good ones. One half of the documents
    fits that classifier and the other half is counted. Regions with under half of the good
    documents are too noisy to count.
    """
    model = _train(good[::2], mixed[::2], None, steps=600)
    a, b = np.sort(model.score(good[1::2])), np.sort(model.score(mixed[1::2]))
    if not len(a) or not len(b):
        return 0.5
    cuts = np.quantile(a, np.linspace(0, 0.5, 21))
    ratios = (1 - np.searchsorted(b, cuts) / len(b)) / (1 - np.searchsorted(a, cuts) / len(a))
    return float(np.clip(ratios.min(), 0.05, 0.98))


def fit_quality(good: np.ndarray, mixed: np.ndarray) -> Classifier:
    """A classifier from features of trusted good documents and of unlabelled ones. Without
    good or unlabelled documents every score is 1, as nothing speaks against any text."""
    if not len(good) or not len(mixed):
        width = len(describe(""))
        return Classifier(np.zeros(width), np.ones(width),
                          [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.full(1, 30.0)])
    return _train(good, mixed, estimate_prior(good, mixed))


def _described(docs: DataFrame, *keep: str) -> DataFrame:
    kinds = dict(docs.dtypes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [describe(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.float64())), *batch.columns[1:]],
                                             names=["features", *keep])

    return docs.select("text", *keep).mapInArrow(
        read, ", ".join(["features array<double>", *(f"{c} {kinds[c]}" for c in keep)]))


def train_quality(docs: DataFrame, labels: DataFrame, positives: int = SAMPLE_POSITIVES,
                  unlabelled: int = SAMPLE_UNLABELLED) -> Classifier:
    """Fit on whole texts of at most ``positives`` documents labelled good in the training folds
    of ``labels`` (``doc_id``, ``quality``), and about ``unlabelled`` documents of those folds
    picked by a hash of their id, whose labels, if any, are not looked at."""
    trusted = labelled_ids(labels, "quality", positives).where("label = 1")
    picked = sampled(min(1.0, unlabelled / max(1, docs.count())))
    marked = (docs.select("doc_id", "text").where((fold() != 0) & F.col("doc_id").isNotNull())
              .join(F.broadcast(trusted), "doc_id", "left")
              .withColumns({"good": F.col("label").isNotNull(), "mixed": picked}).where("good or mixed"))
    rows = _described(marked, "doc_id", "good", "mixed").orderBy("doc_id", "features").collect()
    of = lambda k: np.array([r["features"] for r in rows if r[k]])
    return fit_quality(of("good"), of("mixed"))


def score_quality(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for every row. A null text
    counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = np.array([describe(t or "") for t in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sent.value.score(features))],
                                                 names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def keep_good(docs: DataFrame, model: Classifier, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, that score at least ``threshold``."""
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = np.array([describe(t or "") for t in batch.column(at).to_pylist()])
                yield batch.filter(pa.array(sent.value.score(features) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learnt from the training folds of ``labels``."""
    docs = table(spark, tables_dir, "documents")
    model = train_quality(docs, table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold() == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
