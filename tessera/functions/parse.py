"""Tolerant, exact parsers: each returns NULL for text that does not have the exact form,
instead of raising (ANSI casts raise) or guessing (lenient casts accept stray forms)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORM = r"^\d{4}-\d{2}-\d{2}\z"
# yyyy-MM-dd HH:mm:ss with a required fraction of 1 to 6 digits.
TIMESTAMP_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}\z"
INT_FORM = r"^\s*[+-]?\d+\s*\z"


def strict_date(s: Column) -> Column:
    """``yyyy-MM-dd`` to a date; NULL for any other form or an impossible day."""
    return F.when(s.rlike(DATE_FORM), s.try_cast("date"))


def strict_timestamp(s: Column, form: str = TIMESTAMP_FORM) -> Column:
    """Local date-time text of the exact ``form`` to ``timestamp_ntz``; NULL otherwise."""
    return F.when(s.rlike(form), s.try_cast("timestamp_ntz"))


def strict_int(s: Column) -> Column:
    """Decimal integer text to a 32-bit int; NULL when it is not an integer or overflows."""
    return F.when(s.rlike(INT_FORM), s.try_cast("int"))


def strict_decimal(s: Column, precision: int = 18, scale: int = 6) -> Column:
    """Number text to ``decimal(precision, scale)``; NULL when it does not parse or fit."""
    return s.try_cast(f"decimal({precision},{scale})")


def json_object(text: Column) -> Column:
    """The text as a variant holding an array of one object; NULL unless the whole text is one
    JSON object. Within brackets, text after the object no longer parses."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = F.size(F.try_variant_get(parsed, "$", "array<variant>")) == 1
    return F.when(single & F.schema_of_variant(parsed).startswith("ARRAY<OBJECT<"), parsed)


def is_flat(parsed: Column) -> Column:
    """Whether the values of a ``json_object`` are strings, numbers or null."""
    schema = F.schema_of_variant(parsed)
    return F.coalesce(schema.rlike(r"^ARRAY<OBJECT<[^<>]*>>$") & ~schema.rlike(": BOOLEAN"), F.lit(False))
