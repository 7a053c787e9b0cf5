"""Deduplication of re-delivered records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per ``keys``, every row whose ``order`` tuple (ascending) equals the smallest one
    of its key; tied rows all survive. Applying it twice changes nothing.

    Equal rows are first collapsed to one with a count, which combines map-side, so an event
    delivered very often is a few rows from then on. The rank is limited before its shuffle
    too. NULL keys form their own group.
    """
    ranked = Window.partitionBy(*keys).orderBy(*order)
    counted = df.groupBy(*df.columns).agg(F.count("*").cast("int").alias("__copies"))
    firsts = counted.withColumn("__rank", F.rank().over(ranked)).where(F.col("__rank") == 1)
    return firsts.select(*df.columns, F.explode(F.array_repeat(F.lit(0), F.col("__copies"))).alias("__copy")).drop("__copy")


def keep_one(df: DataFrame, keys: Sequence[str], best: Sequence[Column]) -> DataFrame:
    """Exactly one row per ``keys``: the one whose ``best`` tuple is smallest.

    A plain aggregation (``min_by`` over a struct), so it combines map-side and a hot key
    never gathers its rows in one task. Negate a column in ``best`` to prefer its highest
    value.
    """
    cols = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*best)).alias("__row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols])
