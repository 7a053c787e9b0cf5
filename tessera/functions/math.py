"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(x: Column, width: int = 100) -> Column:
    """``x`` rounded down to a multiple of ``width`` as an int; NULL stays NULL."""
    return (F.floor(x / F.lit(width)) * F.lit(width)).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(cond: Column, scale: float = 100.0) -> Column:
    """Aggregate: ``scale`` times the share of rows where ``cond`` holds."""
    return F.try_divide(F.count_if(cond) * F.lit(scale), F.count(F.lit(1)))
