"""As-of join: each left row gets the latest right row at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.timekeys import MICROS_PER_MINUTE, choose_buckets, epoch_micros


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], time: str,
              payload: dict[str, str], tie_break: Sequence[str] = (), strict: bool = True,
              bucket_minutes: int | str | None = "auto", right_time: str | None = None) -> DataFrame:
    """Add to every ``left`` row the ``payload`` columns (``{output name: right column}``) of
    the latest ``right`` row with the same ``by`` values and a ``time`` strictly before the
    left row's (``strict=False``: at or before); ``right_time`` names the right side's time
    column when it differs. Among right rows at that time the highest ``tie_break`` tuple
    wins. Payload columns are NULL when nothing qualifies. Left rows are
    kept one for one, repeats included.

    Plan: both sides are unioned and sorted once per partition; a running
    ``last(..., ignorenulls)`` carries the latest right row forward. There is no range
    join and nothing quadratic. The right row travels as one struct, so a NULL payload
    field never lets an older row's value show through.

    Hot keys: with ``bucket_minutes`` the partitions are (``by``, time bucket), not ``by``;
    ``"auto"`` buckets only when the largest key group exceeds a checked bound.
    A small side table holds the latest right row of every earlier bucket (one row per key
    and bucket, a partial aggregate plus a window over buckets) and seeds each bucket, so a
    key with a third of all rows is still spread over many tasks.
    """
    by = list(by)
    bucket_minutes = choose_buckets(bucket_minutes, [left, right], by)
    names = list(payload)
    # Right rows first at equal time for an inclusive match, left rows first for a strict one.
    left_side, right_side = (0, 1) if strict else (1, 0)
    rtime = right_time or time
    match = F.struct(
        F.col(rtime).alias("t"),
        *[F.col(c).alias(f"k{i}") for i, c in enumerate(tie_break)],
        *[F.col(src).alias(f"p{i}") for i, src in enumerate(payload.values())],
    )
    r = right.select(*by, F.col(rtime).alias("__time"), match.alias("__match"), F.lit(right_side).alias("__side"))
    l_cols = left.columns
    l = left.select(*[F.col(c) for c in l_cols], F.col(time).alias("__time"), F.lit(left_side).alias("__side"))
    # Left columns may share names with the join keys only.
    u = l.unionByName(r, allowMissingColumns=True)

    order = ["__time", "__side", "__match"]
    running = F.last("__match", ignorenulls=True)
    if bucket_minutes is None:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = u.withColumn("__found", running.over(w))
    else:
        width = bucket_minutes * MICROS_PER_MINUTE
        u = u.withColumn("__b", F.floor(epoch_micros(F.col("__time")) / F.lit(width)).cast("long"))
        # Latest right row per (key, bucket); buckets that hold only left rows appear too,
        # with NULL, so that each of them receives a carried-in row.
        per_bucket = u.groupBy(*by, "__b").agg(F.max("__match").alias("__last"))
        before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
        carry = per_bucket.select(*by, "__b", F.last("__last", ignorenulls=True).over(before).alias("__carry"))
        w = Window.partitionBy(*by, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = (
            u.join(carry, on=[*by, "__b"], how="left")
            .withColumn("__found", F.coalesce(running.over(w), F.col("__carry")))
        )
    out = found.where(F.col("__side") == left_side)
    return out.select(
        *[F.col(c) for c in l_cols],
        *[F.col(f"__found.p{i}").alias(n) for i, n in enumerate(names)],
    )
