"""Periodic runs of words, such as a phrase repeated over and over, by enumerating maximal pairs.

Two places of a text form a maximal pair if the same words follow both and neither the words before
them nor the words after what they share agree. If what they share is long enough for their
distance, the stretch from the first place to the end of the second's share repeats with that
distance as its period, and no neighbour extends it: such pairs are the runs.

The texts' suffixes are sorted, and the numbers of words that neighbours in that order share span a
tree of intervals. Going up the tree, places meet in the interval of exactly the words they share.
Each interval keeps its places in order and by the word to their left, so that only partners within
reach and with another word to their left are visited.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.llm.encoding import slices
from tessera.llm.words import split_words

LEAST_LENGTH = 6
LEAST_EXPONENT = 4
RUNS = "array<struct<start:long,length:long,period:long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def shared_prefixes(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``codes`` that share at least ``least`` elements with a neighbour in sorted
    order: their starts in that order, and how many each shares with the one before (0 where that
    is below ``least``).

    Suffixes are sorted by their first 1, 2, 4, ... elements. Only those that are still equal to
    another take part in the next step.
    """
    n = len(codes)
    order, at = np.argsort(codes), np.arange(n)
    key, who, rank, width, ranks = codes[order], order, np.full(n + 1, -1, np.int64), 1, []
    while len(who):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank = rank.copy()
        rank[who] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        ranks.append(rank.astype(np.int32) if n < 1 << 31 else rank)
        equal = ~(new & np.append(new[1:], True))
        at, who = at[equal], who[equal]
        key = rank[who] * (n + 2) + rank[who + width] + 1
        by_key = np.argsort(key)
        key, who = key[by_key], who[by_key]
        order[at] = who
        width *= 2
    level = min(least.bit_length(), len(ranks)) - 1
    near = np.flatnonzero(ranks[level][order[1:]] == ranks[level][order[:-1]]) + 1 if n else at
    before, after, common = order[near - 1], order[near], np.zeros(len(near), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        common += (ranks[k][before + common] == ranks[k][after + common]).astype(np.int64) << k
    near, common = near[common >= least], common[common >= least]
    first = near[np.concatenate([[True], np.diff(near) > 1])] - 1 if len(near) else near  # those that begin an interval
    slots = np.concatenate([near, first])
    by_slot = np.argsort(slots)
    return order[slots[by_slot]], np.concatenate([common, np.zeros(len(first), np.int64)])[by_slot]


def _partners(i: int, left: list[int], places: list[int], alike: list[int], reach: int) -> Iterator[int]:
    """Those of ``places`` within ``reach`` of ``i`` that have another word to their left. ``alike``
    are those with the same one; an unbroken row of them is passed over in one step."""
    for way in (1, -1):
        k = bisect_left(places, i) - (way < 0)
        while 0 <= k < len(places) and abs(places[k] - i) <= reach:
            if left[places[k]] != left[i]:
                yield places[k]
                k += way
            else:
                own = bisect_left(alike, places[k])
                longest = min(len(places) - k, len(alike) - own) if way > 0 else min(k, own) + 1
                k += way * bisect_left(range(longest), True, key=lambda t: places[k + way * t] != alike[own + way * t])


def maximal_pairs(starts: list[int], common: list[int], left: list[int], least_length: int,
                  least_exponent: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal pair that is long enough for its distance."""
    def joined(a: tuple, b: tuple, shared: int) -> tuple:
        """The places of two branches that meet where ``shared`` words agree."""
        if len(a[0]) < len(b[0]):
            a, b = b, a
        places, by_left = a
        reach = shared // (least_exponent - 1)
        for i in b[0]:
            for j in _partners(i, left, places, by_left.get(left[i], []), reach):
                period = abs(i - j)
                if shared + period >= least_length:
                    found.append((min(i, j), shared + period, period))
        for i in b[0]:
            insort(places, i)
            insort(by_left.setdefault(left[i], []), i)
        return a

    found: list[tuple[int, int, int]] = []
    open_: list[tuple[int, tuple]] = []  # intervals that may still grow, by the words they share
    for i, shared in zip([*starts, -1], [*common[1:], 0, 0]):
        if i < 0:
            break
        branch = [i], {left[i]: [i]}
        while open_ and open_[-1][0] > shared:
            words, others = open_.pop()
            branch = joined(others, branch, words)
        if open_ and open_[-1][0] == shared:
            open_[-1] = shared, joined(open_[-1][1], branch, shared)
        elif shared:
            open_.append((shared, branch))
        yield from found
        found.clear()


def runs_of_codes(codes: np.ndarray, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> np.ndarray:
    """All runs of a sequence as rows ``start, length, period``, by start and then period."""
    least = min(max(least_length, least_exponent * q) - q for q in range(1, least_length + 1))
    starts, common = shared_prefixes(codes, least)
    left = np.concatenate([[-1], codes[:-1]]).tolist() if len(starts) else []
    found = np.array(list(maximal_pairs(starts.tolist(), common.tolist(), left, least_length, least_exponent)), np.int64).reshape(-1, 3)
    found = found[np.lexsort(found.T[::-1])]
    # A stretch also repeats with multiples of its period; the least one counts.
    found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(1)])[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``runs`` and ``collapsed``.

    A run is a stretch of words with smallest period p that is at least ``least_length`` words and
    ``least_exponent`` (2 or more) periods long and that no neighbouring word extends. Words end at ASCII
    white space and are compared exactly. ``runs`` has their ``start`` (counted in words from 0),
    ``length`` and ``period``, by start and then period; ``collapsed`` is the text with only the
    first period of each run, its words joined by one space. Null and blank texts have no runs and
    collapse to an empty text. Repeated rows stay; other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1).to_pylist()):
                bounds, words = split_words(batch.column(1).slice(a, b - a))
                text = np.repeat(np.arange(b - a), np.diff(bounds))
                # Words of different texts never count as equal, so all texts are searched at once.
                runs = runs_of_codes(text * len(words.dictionary) + words.indices.to_numpy(), least_length, least_exponent)
                start, length, period = runs.T
                inside = np.zeros(len(words) + 1, np.int64)
                np.add.at(inside, start + period, 1)
                np.add.at(inside, start + length, -1)
                kept = np.cumsum(inside)[:-1] == 0
                ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
                left = pa.LargeListArray.from_arrays(ends, words.filter(pa.array(kept)).dictionary_decode())
                places = pa.StructArray.from_arrays([start - bounds[text[start]], length, period], fields=list(_RUN))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a),
                     pa.ListArray.from_arrays(np.searchsorted(start, bounds).astype(np.int32), places),
                     pc.binary_join(left, " ")], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {dict(docs.dtypes)['doc_id']}, runs {RUNS}, collapsed string")
