"""Reshaping helpers: key/value rows to columns, record ids from start markers, and a
last-row flag per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pivot_tags(df: DataFrame, id_cols: Sequence[str], key: str, value: str, keys: Sequence[str]) -> DataFrame:
    """Key/value rows to one row per ``id_cols`` with a column per name in ``keys`` (the
    largest value when a key repeats; NULL when absent). The key list is given, so Spark
    needs no extra pass to discover it and the pivot is one aggregation."""
    return df.groupBy(*id_cols).pivot(key, list(keys)).agg(F.max(value))


def segment(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], is_start: Column,
            out: str = "record_id", part: Column | None = None) -> DataFrame:
    """Number records inside each ``by`` group: a running count of start markers in
    ``order``, so every row gets the id of the latest record that started at or before it; 0
    before the first.

    ``part`` cuts a group into consecutive parts, such as the blocks of a file or ranges of line numbers:
    it must never fall in ``order``. Each part is numbered by a task of its own and shifted by the starts in
    the parts before it, so a group of any size is spread over many tasks. Without it a group is numbered by one.
    ``by`` is required.
    """
    if not by:
        raise ValueError("segment needs partition columns; a global running count runs in one task")
    starts = F.sum(F.when(is_start, 1).otherwise(0))
    if part is None:
        return df.withColumn(out, starts.over(Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    parted = df.withColumn("__part", part)
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (parted.groupBy(*by, "__part").agg(starts.alias("__starts"))
              .select(*(F.col(c).alias(f"__by{i}") for i, c in enumerate(by)), F.col("__part").alias("__at"),
                      F.coalesce(F.sum("__starts").over(before), F.lit(0)).alias("__shift")))
    same = F.col("__part").eqNullSafe(F.col("__at"))
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"__by{i}"))
    within = Window.partitionBy(*by, "__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return parted.withColumn("__own", starts.over(within)).join(shifts, same).select(*df.columns, (F.col("__own") + F.col("__shift")).alias(out))


def flag_group_max(df: DataFrame, by: Sequence[str], col: str, out: str = "is_max") -> DataFrame:
    """Flag the rows holding their group's largest ``col`` (ties all flagged). Computed as
    an aggregate joined back on the group keys, so a large group is combined map-side
    instead of being buffered whole in one window partition."""
    top = df.groupBy(*by).agg(F.max(col).alias("__max"))
    return (df.join(top, on=list(by), how="left")
            .withColumn(out, F.coalesce(F.col(col) == F.col("__max"), F.lit(False))).drop("__max"))


def computed_once(df: DataFrame) -> DataFrame:
    """Return ``df`` behind a one-row ``inline``: later filters stay above it, so costly
    columns (parsed text, split arrays) are computed once per row instead of being
    re-inlined into every predicate that Catalyst pushes down."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
