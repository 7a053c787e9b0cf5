"""String helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_value(text: Column, name: str) -> Column:
    """Value of the tag line ``[name "value"]`` inside a multi-line text (the text between
    the quotes); NULL when no such line exists. The name must match exactly, so ``White``
    never reads ``WhiteElo``. ``text`` must already be free of carriage returns."""
    pattern = r'(?m)^\[' + re.escape(name) + r' "(.*)"\][ \t]*$'
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), F.lit(0))


TAG_LINE = r'(?m)^\[([A-Za-z0-9_]+) "(.*)"\][ \t]*$'


def tag_arrays(text: Column) -> tuple[Column, Column]:
    """All tag names and values of a tag section, in order, from one regex pass each.
    ``text`` must already be free of carriage returns."""
    return (F.regexp_extract_all(text, F.lit(TAG_LINE), 1), F.regexp_extract_all(text, F.lit(TAG_LINE), 2))


def tag_lookup(names: Column, values: Column, name: str) -> Column:
    """The value of the first tag called exactly ``name``; NULL when there is none."""
    return F.get(values, F.array_position(names, F.lit(name)).cast("int") - 1)


def collapse_ws(s: Column) -> Column:
    """All whitespace runs (line breaks included) to one space, ends trimmed."""
    return F.trim(F.regexp_replace(s, r"\s+", " "))
