"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_median(df: DataFrame, by: Sequence[str], value: str, width: float, out: str = "median") -> DataFrame:
    """The exact median of ``value`` per ``by`` group: the middle one, or the mean of the middle two.

    Values are first counted in cells of ``width``, which tells the cell that holds the middle. Only the
    values of that cell are then sorted, so no task holds or sorts a whole group. Null values are left
    out, and groups without any other have no row.
    """
    keys = [f"__by{i}" for i in range(len(by))]
    cells = df.where(F.col(value).isNotNull()).select(
        *(F.col(c).alias(k) for c, k in zip(by, keys)), F.col(value).alias("__value"), F.floor(F.col(value) / F.lit(width)).alias("__cell"))
    group, upto = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("__cell")
    counts = cells.groupBy(*keys, "__cell").agg(F.count(F.lit(1)).alias("__n"))
    total, reached = F.sum("__n").over(group), F.sum("__n").over(upto)
    placed = counts.withColumns({"__before": reached - F.col("__n"), "__low": F.floor((total + 1) / 2), "__high": F.floor((total + 2) / 2)})
    middle = placed.where((F.col("__before") < F.col("__high")) & (F.col("__before") + F.col("__n") >= F.col("__low"))).alias("m")
    same = reduce(lambda x, k: x & F.col(f"v.{k}").eqNullSafe(F.col(f"m.{k}")), keys, F.col("v.__cell") == F.col("m.__cell"))
    near = cells.alias("v").join(middle, same).select("v.*", "__before", "__low", "__high")
    place = F.col("__before") + F.row_number().over(Window.partitionBy(*keys, "__cell").orderBy("__value"))
    return (near.withColumn("__place", place).where(F.col("__place").between(F.col("__low"), F.col("__high")))
            .groupBy(*(F.col(k).alias(c) for c, k in zip(by, keys))).agg(F.avg("__value").alias(out)))
