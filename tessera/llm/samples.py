"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

FOLDS = 5


def fold(doc_id="doc_id", folds: int = FOLDS):
    """The document's fold, counted from 0. Of the usual five folds, fold 0 is held out from every fit."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sampled(share: float, doc_id="doc_id"):
    """True for about that share of the ids, however small it is, by a 64-bit hash of the id."""
    bound = min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1)
    return F.xxhash64(F.lit("sample"), F.col(doc_id)) <= F.lit(bound)


def labelled_ids(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` document ids of either label from the training folds, chosen by a
    hash of the id: ``doc_id``, ``label``. Null labels and ids are left out."""
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (fold() != 0))
             .select("doc_id", F.col(label).cast("int").alias("label")).distinct())
    pick = lambda k: known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
    return pick(0).unionAll(pick(1))
