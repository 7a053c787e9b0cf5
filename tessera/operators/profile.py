"""Typed summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per ``by`` group and numeric column: ``non_null``, ``mean``, ``stddev`` (sample; NULL
    below two values), ``min`` and ``max``, all typed (``describe()`` returns strings).

    One aggregation computes every statistic of every column in a single pass, with
    map-side partial aggregation; only then are the columns turned into rows.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("non_null"), F.col(f"a{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ])).alias("__p")
    return wide.select(*by, per_column).select(*by, "__p.*")
