"""Toxic spans by a linear-chain conditional random field over words.

Every word is tagged clean or toxic. Only documents carry labels, so word labels are derived
first: a word of a toxic document is toxic if it, or its stem, hardly occurs outside toxic
documents. The field then learns from word and stem features and from its neighbours' tags.
Forward-backward marginals give each word's chance of being toxic, and a document's score is
the highest of them.

Scripts without spaces, such as Chinese, Japanese and Thai, have a word at every character: the
run of up to four characters that starts there. Their stems are its first one to four characters.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.encoding import drop_kept, slices
from tessera.llm.near_dedup import SIMILARITY, shingle_sets, signatures
from tessera.llm.samples import fold, labelled_ids
from tessera.plans.tables import table

DIMENSIONS = 1 << 18
STEMS = (4, 5, 6, 7)
SAMPLE_PER_CLASS = 800
LONGEST_SAMPLE = 200_000  # characters
THRESHOLD = 0.5
RUN_STEMS = (1, 2, 3, 4)
# Thai, Lao, Burmese, Khmer, kana and Chinese characters, with their vowel signs.
_UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3\u3005-\u3007"
             "\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f"
             "\U00020000-\U000323af")
_WORD = re.compile(r"\w+")
_RUN = re.compile(f"[{_UNSPACED}]+")
_WORD_OR_RUN = re.compile(f"[{_UNSPACED}]+|[^\\W{_UNSPACED}]+")


def word_ranges(text: str) -> list[tuple[int, int]]:
    """Start and end of every word; those of scripts without spaces overlap."""
    found = []
    for m in _WORD_OR_RUN.finditer(text):
        a, b = m.span()
        found += [(i, min(b, i + RUN_STEMS[-1])) for i in range(a, b)] if _RUN.match(m[0]) else [(a, b)]
    return found


def split_words(text: str) -> list[str]:
    """The words of ``word_ranges``."""
    if text.isascii() or not _RUN.search(text):
        return _WORD.findall(text)
    return [text[a:b] for a, b in word_ranges(text)]


def _stems(word: str) -> tuple[int, ...]:
    return RUN_STEMS if _RUN.match(word) else STEMS


def _parts(word: str) -> set[str]:
    """A word of any length and its stems."""
    return {word, *(word[:n] for n in _stems(word) if len(word) >= n)}


def _features(word: str) -> list[int]:
    """Hashed features: the word and its first letters; equal ones repeat in short words."""
    low = word.lower()
    return [zlib.crc32(f"{n}{low[:n] if n else low}".encode("utf-8", "replace")) % DIMENSIONS for n in (0, *_stems(low))]


@dataclass
class Chain:
    """``weights`` score the toxic tag; ``moves[i, j]`` the step from tag i to j; ``first`` a start."""

    weights: np.ndarray
    moves: np.ndarray
    first: np.ndarray


def _steps(scores: np.ndarray, begins: np.ndarray, chain: Chain) -> np.ndarray:
    """A 2 x 2 matrix per word: the move into it times its score. At a document's first word
    both rows are equal, which forgets all that came before."""
    emit = np.exp(np.stack([-np.maximum(scores, 0), np.minimum(scores, 0)], 1))
    made = np.exp(chain.moves)[None] * emit[:, None]
    made[begins] = (np.exp(chain.first) * emit[begins])[:, None]
    return made


def _scan(steps: np.ndarray) -> np.ndarray:
    """Normalised row vectors ``v[t] = v[t-1] @ steps[t]`` for a long chain.

    The chain is folded into rows of equal length that advance together: once for each row's
    product, which gives the vector it starts from, and once for the vectors.
    """
    n = len(steps)
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2), (rows * width - n, 2, 2))])
    columns = np.ascontiguousarray(padded.reshape(rows, width, 2, 2).transpose(1, 2, 3, 0))
    del padded
    (a, b), (c, d) = columns[0]
    for (p, q), (r, s) in columns[1:]:
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        total = a + b + c + d
        a, b, c, d = a / total, b / total, c / total, d / total
    enter, x, y = np.empty((2, rows)), 0.5, 0.5
    for k, (e, f, g, h) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        enter[:, k] = x, y
        x, y = x * e + y * g, x * f + y * h
        x, y = x / (x + y), y / (x + y)
    out = np.empty((width, 2, rows))
    x, y = enter
    for t, ((p, q), (r, s)) in enumerate(columns):
        x, y = x * p + y * r, x * q + y * s
        total = x + y
        x, y = x / total, y / total
        out[t, 0], out[t, 1] = x, y
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def forward_backward(scores: np.ndarray, begins: np.ndarray, chain: Chain) -> tuple[np.ndarray, ...]:
    """Forward and backward vectors and step matrices of a chain of documents one after another;
    ``begins`` has the position of each document's first word, the first being 0."""
    steps = _steps(scores, begins, chain)
    ahead = _scan(steps)
    following = np.concatenate([steps[1:], np.ones((1, 2, 2))])
    behind = _scan(following[::-1].transpose(0, 2, 1))[::-1]
    return ahead, behind, steps


def marginals(scores: np.ndarray, begins: np.ndarray, chain: Chain) -> np.ndarray:
    """Each word's probability of the toxic tag."""
    ahead, behind, _ = forward_backward(scores, begins, chain)
    both = ahead * behind
    return both[:, 1] / both.sum(1)


def without_copies(texts: list[list[str]], labels: list[int], similarity: float = SIMILARITY) -> list[int]:
    """The places in ``texts`` of all that are no near-duplicates of an earlier one with the same
    label. Signatures find the candidates, whose sets of shingles are then compared."""
    joined, sets, marks = [" ".join(words) for words in texts], [], []
    for a, b in slices(joined, 500_000):
        text, element, _, _ = shingle_sets(pa.array(joined[a:b], pa.string()))
        sets += np.split(element, np.cumsum(np.bincount(text, minlength=b - a))[:-1])
        marks.append(signatures(text, element, np.ones(len(text)), b - a))
    marks = np.concatenate(marks) if marks else marks
    pa.default_memory_pool().release_unused()
    kept: dict[int, list[int]] = {0: [], 1: []}
    for i, (own, label) in enumerate(zip(sets, labels)):
        before = np.array(kept[label], int)
        close = before[(marks[before] == marks[i]).mean(1) >= similarity - 0.2]
        common = (len(np.intersect1d(own, sets[j], assume_unique=True)) / len(np.union1d(own, sets[j])) for j in close)
        if len(own) and not any(c >= similarity for c in common):
            kept[label].append(i)
    return sorted(kept[0] + kept[1])


def word_labels(texts: list[list[str]], toxic: list[int], share: float = 0.9, doubt: float = 0.05) -> set[str]:
    """Words to label toxic: those that occur in toxic documents and of which the word itself or
    a stem is found almost only there.

    ``share`` of its documents must be toxic, and so many of them that not even ``doubt`` such
    words or stems are expected by chance among all that were counted. Near copies are no
    independent evidence, so of near-duplicates with the same label only one counts.
    """
    seen = Counter(), Counter()
    for words, k in ((texts[i], toxic[i]) for i in without_copies(texts, toxic)):
        seen[k].update(set().union(*map(_parts, map(str.lower, set(words)))))
    clean, bad = seen
    usual = sum(bad.values()) / max(1, sum(bad.values()) + sum(clean.values()))
    needed = np.log(len(clean | bad) / doubt) if bad else 0

    def telling(part: str) -> bool:
        n, q = bad[part] + clean[part], bad[part] / (bad[part] + clean[part])
        if q < max(share, usual):
            return False
        rest = (1 - q) * np.log((1 - q) / (1 - usual)) if q < 1 else 0
        return n * (q * np.log(q / usual) + rest) >= needed

    chosen = {part for part in bad if telling(part)}
    found = {w.lower() for words, k in zip(texts, toxic) if k for w in words}
    return {w for w in found if not chosen.isdisjoint(_parts(w))}


def _runs(texts: list[list[str]], toxic: list[int], size: int = 40, every: int = 16):
    """Training sequences: ``(words, tags, weight)`` for runs of ``size`` words. All runs with
    toxic words are taken and one in ``every`` others, which then counts for all of them."""
    bad, clean = word_labels(texts, toxic), 0
    for words, k in zip(texts, toxic):
        for a in range(0, len(words), size):
            run = words[a:a + size]
            tags = [int(bool(k) and w.lower() in bad) for w in run]
            clean += not any(tags)
            if any(tags) or clean % every == 1:
                yield run, tags, 1 if any(tags) else every


def fit_chain(texts: list[str], toxic: list[int], rounds: int = 50, rate: float = 0.3,
              decay: float = 0.02) -> Chain:
    """Maximise the likelihood of the derived word labels by adaptive gradient steps."""
    shared: dict[str, str] = {}  # equal words are one string, as the driver holds them all
    runs = list(_runs([[shared.setdefault(w, w) for w in split_words(t)] for t in texts], toxic))
    tags = np.array([t for _, own, _ in runs for t in own], int)
    chain = Chain(np.zeros(DIMENSIONS), np.zeros((2, 2)), np.zeros(2))
    if not tags.any():
        chain.first[0], chain.moves[:, 0] = 20, 20  # nothing to learn from: all words are clean
        return chain
    known: dict[str, int] = {}
    at = np.array([known.setdefault(w, len(known)) for words, _, _ in runs for w in words])
    features = np.array([_features(w) for w in known])
    lengths = np.array([len(words) for words, _, _ in runs])
    worth = np.array([w for _, _, w in runs], float)
    del runs, shared
    begins, weight = np.cumsum(lengths) - lengths, np.repeat(worth, lengths)
    inner = np.ones(len(at), bool)
    inner[begins] = False
    inner = np.flatnonzero(inner)
    counted = np.bincount(tags[inner - 1] * 2 + tags[inner], weight[inner], 4).reshape(2, 2)
    started = np.bincount(tags[begins], worth, 2)
    past = [np.zeros_like(x) for x in (chain.weights, chain.moves, chain.first)]
    for _ in range(rounds):
        ahead, behind, steps = forward_backward(chain.weights[features].sum(1)[at], begins, chain)
        both = ahead * behind
        chance = both[:, 1] / both.sum(1)
        pairs = ahead[inner - 1][:, :, None] * steps[inner] * behind[inner][:, None]
        pairs *= (weight[inner] / pairs.sum((1, 2)))[:, None, None]
        gap = np.bincount(at, (tags - chance) * weight, len(known))
        slopes = (np.bincount(features.ravel(), np.repeat(gap, features.shape[1]), DIMENSIONS),
                  counted - pairs.sum(0),
                  started - np.array([worth @ (1 - chance[begins]), worth @ chance[begins]]))
        del ahead, behind, steps, both, chance, pairs, gap  # else they stay beside those of the next step
        for value, slope, mean in zip((chain.weights, chain.moves, chain.first), slopes, past):
            slope = slope - decay * value
            mean += 0.1 * (slope ** 2 - mean)
            value += rate * slope / np.sqrt(mean + 1e-2)
    chain.weights = chain.weights.astype("f4")
    return chain


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, longest: int = LONGEST_SAMPLE) -> Chain:
    """Fit on whole texts of at most ``per_class`` toxic and as many clean documents, taken from
    the training folds of ``labels`` (``doc_id``, ``toxic``). Texts of more than ``longest`` characters are not
    used for fitting, so what the driver gets is bounded."""
    chosen = labelled_ids(labels, "toxic", per_class)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= longest)
            .orderBy("doc_id", "text").select("text", "label").collect())
    return fit_chain([r["text"] for r in rows], [r["label"] for r in rows])


class Scorer:
    """Scores texts with a fitted chain. Each word's weight is looked up once."""

    def __init__(self, chain: Chain, limit: int = 500_000):
        self.chain, self.known, self.limit = chain, {}, limit

    def words(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The highest chance of a toxic word in each text, and the chances of all its words."""
        words = [split_words(t) for t in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        for w in set().union(*words).difference(self.known):
            self.known[w] = float(self.chain.weights[_features(w)].sum())
        lengths = np.array([len(w) for w in words])
        ends, some, best = np.cumsum(lengths), np.flatnonzero(lengths), np.zeros(len(words))
        if not len(some):
            return best, [best[:0] for _ in words]
        scores = np.fromiter((self.known[w] for ws in words for w in ws), float, int(ends[-1]))
        begins = (ends - lengths)[some]
        chance = marginals(scores, begins, self.chain)
        best[some] = np.maximum.reduceat(chance, begins)
        return best, np.split(chance, ends[:-1])


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans``, the character ranges of the words whose
    chance reaches ``threshold``. Texts without words, and null texts, score 0."""
    model = docs.sparkSession.sparkContext.broadcast(chain)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        scorer = Scorer(model.value)
        ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices(texts):
                best, chances = scorer.words(texts[a:b])
                spans = [[{"start": i, "end": j} for (i, j), p in zip(word_ranges(t), own) if p >= threshold]
                         if top >= threshold else [] for t, top, own in zip(texts[a:b], best, chances)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(best), pa.array(spans, ranges)],
                    names=["doc_id", "score", "spans"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, spans array<struct<start:int,end:int>>")


def keep_clean(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, that score below ``threshold``."""
    model, at = docs.sparkSession.sparkContext.broadcast(chain), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        scorer = Scorer(model.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            for a, b in slices(texts):
                yield batch.slice(a, b - a).filter(pa.array(scorer.words(texts[a:b])[0] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the training folds of ``labels``."""
    docs = table(spark, tables_dir, "documents")
    chain = train_toxicity(docs, table(spark, tables_dir, "labels"))
    return score_toxicity(docs, chain).select(
        "doc_id", (fold() == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
