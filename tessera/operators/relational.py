"""Joins and checks composed from Spark built-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fill_from_group(rows: DataFrame, masters: DataFrame, key: str | Sequence[str],
                    attrs: Sequence[str]) -> DataFrame:
    """Copy onto every ``rows`` row the greatest ``attrs`` tuple among the ``masters`` rows of
    its ``key`` (compared field by field, NULL lowest); NULLs when the key has no master.

    The masters are reduced to one tuple per key with a partial aggregate before the join,
    so a key with very many rows neither gathers them in one task nor multiplies the
    join output; adaptive execution splits a skewed join partition on the ``rows`` side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = (
        masters.groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(a) for a in attrs])).alias("__best"))
    )
    keep = [c for c in rows.columns if c not in attrs]
    return (
        rows.select(*keep)
        .join(best, on=keys, how="left")
        .select(*keep, *[F.col(f"__best.{a}").alias(a) for a in attrs])
    )


def not_in(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """SQL ``left_col NOT IN (select right_col from right)`` with its NULL rules: a NULL in
    ``right`` empties the result and a NULL ``left_col`` never qualifies.

    Spark plans a literal ``NOT IN`` subquery as a nested-loop join unless the right side
    fits a broadcast. Here it is an ordinary anti join on the key (hash-partitioned, any
    size) plus a one-value subquery that checks ``right`` for NULLs.
    """
    keys = right.select(F.col(right_col).alias("__k"))
    right_has_null = keys.agg(F.count_if(F.col("__k").isNull()) > 0).scalar()
    return (
        left.where(F.col(left_col).isNotNull())
        .join(keys.where(F.col("__k").isNotNull()), F.col(left_col) == F.col("__k"), "left_anti")
        .where(~right_has_null)
    )


def divide(facts: DataFrame, required: DataFrame, entity: str, item: str,
           distinct: bool = False) -> DataFrame:
    """Relational division by counting: the ``entity`` values whose ``facts`` rows with an
    ``item`` in ``required`` number as many as ``required`` has items.

    ``distinct=False`` counts fact rows, so a repeated fact (a retake) adds to the count,
    which is what a row-count query does. ``distinct=True`` counts distinct items and gives
    true division. Returns one row per qualifying entity: ``entity`` and ``n``.
    """
    items = required.select(F.col(item)).distinct()
    matched = facts.join(items, on=item, how="left_semi")
    n = F.count_distinct(item) if distinct else F.count(F.lit(1))
    total = items.agg(F.count(F.lit(1))).scalar()
    return matched.groupBy(entity).agg(n.alias("n")).where(F.col("n") == total)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: a NULL part, or more than one row. One row per
    such value with ``rows`` = its row count. A partial aggregate, so it scales with the
    number of distinct keys, not with skew."""
    any_null: Column = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | any_null)
    )


def union_aligned(frames: Sequence[DataFrame], tag: str | None = None,
                  tags: Sequence[str] | None = None) -> DataFrame:
    """``UNION ALL`` of frames with different columns, matched by name and NULL-padded;
    with ``tag`` each row also says which frame it came from."""
    out = None
    for i, df in enumerate(frames):
        if tag:
            df = df.withColumn(tag, F.lit(tags[i] if tags else str(i)))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
