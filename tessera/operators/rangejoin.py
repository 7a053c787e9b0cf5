"""Range join: each row with all rows of its key from a limited time before it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.timekeys import epoch_micros


def range_join(later: DataFrame, earlier: DataFrame, by: Sequence[str], time: str, earlier_time: str,
               look_back: timedelta, cells: int = 4) -> DataFrame:
    """Every pair of a ``later`` and an ``earlier`` row with equal ``by`` columns, the earlier one
    being before the other by more than nothing and at most ``look_back``.

    ``look_back`` is required: without it every row would meet all that came before. Time is cut into cells,
    ``cells`` to a look-back, and rows are joined on key and cell. So a later row meets only rows of the
    cells in its reach, and a key with a large share of all rows is spread over as many tasks as
    it has cells. Each later row is sent to ``cells + 1`` cells. Rows with a null key or time have no pairs.
    Apart from ``by``, the two sides must not share column names.
    """
    micros = look_back // timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError("range_join needs a look-back above zero")
    width = max(1, -(-micros // cells))
    cell = lambda name: F.floor(epoch_micros(F.col(name)) / F.lit(width)).cast("long")
    reached = later.where(F.col(time).isNotNull()).withColumn("__cell", F.explode(F.sequence(cell(time) - cells, cell(time))))
    before = epoch_micros(F.col(time)) - epoch_micros(F.col(earlier_time))
    return (reached.join(earlier.withColumn("__cell", cell(earlier_time)), [*by, "__cell"])
            .where((before > 0) & (before <= micros)).drop("__cell"))
