"""Time-ordered window helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.asof import asof_join
from tessera.operators.timekeys import MICROS_PER_MINUTE, choose_buckets, epoch_micros, time_bucket

__all__ = ["trailing_mean", "epoch_micros", "time_bucket", "MICROS_PER_MINUTE"]


def _mean(total: Column, count: Column) -> Column:
    """The same division in every plan, so that the plan never shows in the result."""
    return total.cast("double") / F.nullif(count, F.lit(0))


def trailing_mean(df: DataFrame, by: Sequence[str], time: str, value: str, span_minutes: int = 30,
                  out: str = "mov_avg", bucket_minutes: int | str | None = "auto") -> DataFrame:
    """Add ``out`` = mean of ``value`` over the rows of the same ``by`` group whose ``time``
    lies in ``[time - span, time]``, both ends and equal-time rows included.

    With ``bucket_minutes=None`` this is one range-frame window per ``by`` group. With a
    bucket width (any width, independent of the span) no group is ever gathered whole:

    * within each (group, time bucket) a range-frame running sum and count give every row
      the totals of its bucket up to and including its own time;
    * a small per-bucket table adds the totals of all earlier buckets, so each row knows
      P(t), the sum of the group's values at times <= t, and the matching count;
    * a strict as-of lookup (itself bucketed) finds P just before ``t - span``; the
      difference of the two prefixes is the frame's sum.

    Sums are exact decimals (or doubles for floating inputs), so the mean equals the plain
    window's. ``bucket_minutes="auto"`` picks between the two by the largest group's size
    (see ``choose_buckets``).
    """
    bucket_minutes = choose_buckets(bucket_minutes, [df], by)
    span = span_minutes * MICROS_PER_MINUTE
    v = F.col(value)
    if bucket_minutes is None:
        w = Window.partitionBy(*by).orderBy("__t").rangeBetween(-span, 0)
        return df.withColumn("__t", epoch_micros(F.col(time))).withColumn(out, _mean(F.sum(v).over(w), F.count(v).over(w))).drop("__t")

    width = bucket_minutes * MICROS_PER_MINUTE
    keyed = (
        df.withColumn("__t", epoch_micros(F.col(time)))
        .withColumn("__b", F.floor(F.col("__t") / F.lit(width)).cast("long"))
    )
    within = Window.partitionBy(*by, "__b").orderBy("__t").rangeBetween(Window.unboundedPreceding, 0)
    keyed = keyed.withColumn("__s_in", F.sum(v).over(within)).withColumn("__c_in", F.count(v).over(within))
    totals = keyed.groupBy(*by, "__b").agg(F.sum(v).alias("__s_b"), F.count(v).alias("__c_b"))
    earlier = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*by, "__b", F.sum("__s_b").over(earlier).alias("__s_before"),
                          F.sum("__c_b").over(earlier).alias("__c_before"))
    prefixed = (
        keyed.join(carry, on=[*by, "__b"], how="left")
        .withColumn("__p", F.col("__s_in") + F.coalesce(F.col("__s_before"), F.lit(0)))
        .withColumn("__n", F.col("__c_in") + F.coalesce(F.col("__c_before"), F.lit(0)))
        .drop("__s_in", "__c_in", "__s_before", "__c_before", "__b", "__t")
    )
    lookups = prefixed.withColumn("__from", F.col(time) - F.expr(f"INTERVAL {int(span_minutes)} MINUTES"))
    sources = prefixed.select(*by, F.col(time).alias("__src_time"), "__p", "__n")
    found = asof_join(lookups, sources, by, "__from", {"__p0": "__p", "__n0": "__n"}, strict=True,
                      bucket_minutes=bucket_minutes, right_time="__src_time")
    total = F.col("__p") - F.coalesce(F.col("__p0"), F.lit(0))
    count = F.col("__n") - F.coalesce(F.col("__n0"), F.lit(0))
    return found.withColumn(out, _mean(total, count)).drop("__p", "__n", "__from", "__p0", "__n0")
