"""Ranked search for words, exact, by grouping documents on which of the words they hold.

Documents are read once into segments: for a few thousand documents at a time, the lists of those
that hold each wanted term. A query sets one bit per term in a mask for each document. Documents with
equal masks form a group with an upper bound of its scores, from the weights of its terms, the most
frequent occurrence of each and the shortest document of the group. Groups are evaluated from the
highest bound down, until no bound reaches the worst of the best documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.encoding import slices
from tessera.llm.words import split_words
from tessera.plans.tables import table
from tessera.session import work_path

TOP = 10
BLOCK_ITEMS = 256
SEGMENT_CHARS = 8_000_000
_SEGMENT = ("n_docs long, n_terms long, doc_id array<long>, sizes array<long>, terms array<int>, ends array<int>, "
            "docs array<int>, counts array<int>")
_FOUND = "item int, doc_id long, score long"
# Letters and digits stay, of which A to Z become lower case; all other ASCII characters end a term.
_PLAIN = np.array([c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The terms of many texts, coded, and the bounds of each text's terms among them. A term is a
    longest stretch of ASCII letters, digits and any characters beyond ASCII."""
    texts = pc.fill_null(texts, "")
    _, ends, data = texts.buffers()
    plain = pa.py_buffer(_PLAIN[np.frombuffer(data, np.uint8)]) if data and data.size else data
    return split_words(pa.Array.from_buffers(texts.type, len(texts), [None, ends, plain], offset=texts.offset))


def term_factor(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much of its weight a term earns that occurs ``count`` times in a document of relative
    ``length`` (100 is the mean); in millionths, saturating in the count."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


@dataclass
class Query:
    """The terms of an item as codes, and their weights."""

    terms: list[int]
    weights: np.ndarray


def _groups(has: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the columns of a table of bits: the first column of each group, and every column's group."""
    group = np.zeros(has.shape[1], np.int64)
    for a in range(0, len(has), 32):
        mask = np.zeros(has.shape[1], np.int64)
        for bit, own in enumerate(has[a:a + 32]):
            mask |= own.astype(np.int64) << bit
        _, first, group = np.unique((group << 32) | mask, return_index=True, return_inverse=True)
    return first, group


def best_documents(query: Query, postings: dict[int, tuple[np.ndarray, np.ndarray]], length: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of one segment that may be among the ``k`` best of a query, ties included, and
    their scores. ``length`` is the relative length of every document."""
    held = [(w, *postings[t]) for t, w in zip(query.terms, query.weights.tolist()) if t in postings]
    if not held:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    counts = np.zeros((len(held), len(length)), np.int64)
    for own, (_, docs, n) in zip(counts, held):
        own[docs] = n
    weights = np.array([w for w, _, _ in held])
    some = np.flatnonzero(counts.any(0))
    counts, length = counts[:, some], length[some]
    first, group = _groups(counts > 0)
    shortest = np.full(len(first), np.iinfo(np.int64).max >> 8)
    np.minimum.at(shortest, group, length)
    most = term_factor(counts.max(1)[:, None], shortest) * weights[:, None]
    bound = np.where(counts[:, first] > 0, most, 0).sum(0)
    by_bound = np.argsort(-bound[group], kind="stable")  # documents, those of the most promising groups first
    bounds, found, start, size = bound[group][by_bound], np.zeros(0, np.int64), 0, 4 * k
    while start < len(some) and (len(found) < k or bounds[start] >= np.partition(found, -k)[-k]):
        own = by_bound[start:start + size]
        found = np.append(found, weights @ term_factor(counts[:, own], length[own]))
        start, size = start + size, 2 * size
    least = max(1, np.partition(found, -k)[-k] if len(found) > k else 0)
    good = found >= least
    return some[by_bound[:len(found)][good]], found[good]


def _segments(docs: DataFrame, terms: list[str]) -> DataFrame:
    """One row per segment of ``docs``: the number of documents with terms and of their terms, and of the
    documents that hold any of ``terms`` the ids, sizes and, for each such term, documents and counts."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)  # those of at most BLOCK_ITEMS items

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(sent.value, pa.string())
        for batch in batches:
            for a, b in slices(batch.column(1).to_pylist(), SEGMENT_CHARS):
                bounds, words = split_terms(batch.column(1).slice(a, b - a))
                sizes = np.diff(bounds)
                code = pc.fill_null(pc.index_in(words.dictionary, wanted), -1).to_numpy()[words.indices.to_numpy()]
                of = np.repeat(np.arange(b - a), sizes)[code >= 0]
                key, counts = np.unique(code[code >= 0].astype(np.int64) * (b - a) + of, return_counts=True)
                term, doc = np.divmod(key, b - a)
                held, starts = np.unique(term, return_index=True)
                row = {"n_docs": np.count_nonzero(sizes), "n_terms": int(sizes.sum()), "doc_id": batch.column(0).slice(a, b - a).to_pylist(),
                       "sizes": sizes, "terms": held, "ends": np.append(starts, len(key))[1:], "docs": doc, "counts": counts}
                kinds = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.int32())] * 4
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row.values(), kinds)], names=list(row))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, _SEGMENT)


def _search(docs: DataFrame, items: list[set[str]], k: int) -> DataFrame:
    """The best documents of a bounded number of items, numbered in their order."""
    spark, stored = docs.sparkSession, work_path(docs.sparkSession, "lexical_segments")
    terms = sorted(set().union(*items))
    _segments(docs, terms).write.parquet(stored)
    segments = spark.read.schema(_SEGMENT).parquet(stored)
    n, total = segments.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    sizes = F.transform("ends", lambda end, i: end - F.coalesce(F.get("ends", i - 1), F.lit(0)))
    held = segments.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), sizes.alias("n")))).groupBy("term").agg(F.sum("n").alias("n"))
    weight = {r["term"]: math.floor(1000 * math.log((2 * n + 2) / (2 * r["n"] + 1))) for r in held.collect()}  # a row per wanted term
    code = {t: i for i, t in enumerate(terms)}
    queries = []
    for item in items:
        own = sorted(code[t] for t in item if code[t] in weight)
        queries.append(Query(own, np.array([weight[t] for t in own], np.int64)))
    sent = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column(2)[i].values
                sizes, held, ends, docs_, counts = (batch.column(c)[i].values.to_numpy() for c in range(3, 8))
                cuts = ends[:-1]
                postings = dict(zip(held.tolist(), zip(np.split(docs_, cuts), np.split(counts, cuts))))
                length = 10 + 90 * sizes * n // max(1, total)
                for item, query in enumerate(sent.value):
                    at, score = best_documents(query, postings, length, k)
                    if len(at):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), item), pa.int32()), ids.take(pa.array(at)), pa.array(score)],
                                                         names=["item", "doc_id", "score"])

    return segments.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(search, _FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best rows of ``docs`` (``doc_id``, ``text``) for every item of ``items`` (``item_id``,
    ``text``): ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document scores, for each distinct term of the item that it holds, the term's weight, which is the higher
    the fewer documents hold it, times a factor that grows with the term's count and falls with the
    document's length. Only scores above 0 count; equal ones go to the smaller ``doc_id``, null last.
    Null texts have no terms. Rows of ``items`` that share an id are one item; rows of
    ``docs`` that share one are ranked one by one. Items are searched in blocks of ``BLOCK_ITEMS``,
    each in one pass over all documents.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, words = split_terms(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.LargeListArray.from_arrays(bounds, words.dictionary_decode()).cast(pa.list_(pa.string()))],
                                             names=["item_id", "terms"])

    spark, kind = docs.sparkSession, dict(items.dtypes)["item_id"]
    asked = (items.select("item_id", "text").mapInArrow(terms, f"item_id {kind}, terms array<string>").groupBy("item_id")
             .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).orderBy("item_id").toLocalIterator())
    schema, found, block = f"item int, item_id {kind}", [], []

    def searched() -> DataFrame:
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], schema)
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return (_search(docs, [set(r["terms"]) for r in block], k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))

    for row in asked:
        block.append(row)
        if len(block) == BLOCK_ITEMS:
            found.append(searched())
            block = []
    if block or not found:
        found.append(searched())
    return reduce(DataFrame.unionAll, found)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best ``documents`` for every item of ``benchmark``."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
