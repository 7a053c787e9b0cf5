"""Document fingerprints by winnowing.

A text is read as pieces of up to eight characters that never cross white space. A word of up to
eight characters is one piece. In longer runs without white space, such as Chinese text or encoded
strings, a piece starts at every character, so that an insertion changes only the pieces around it.
Every run of three pieces is hashed, and of every six neighbouring hashes the least is kept, the rightmost of
equal ones, with its position. Texts that share eight pieces in a row therefore share a fingerprint
entry. Runs and windows at the start of a text are shorter, so that short texts have entries too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The first group is the piece; the match itself moves on by a short word or by one character.
PIECE = r"(?=(\S{1,8}+))(?:(?<!\S)\S{1,8}+(?!\S)|\S)"
GRAM, WINDOW = 3, 6
POSITION_BITS = 24
_LAST = (1 << POSITION_BITS) - 1


def _with_before(values: Column, n: int, combine) -> Column:
    """``combine`` of every element and the ``n - 1`` before it; those before the start are null."""
    return F.transform(values, lambda x, i: combine(*(F.get(values, i - k) for k in range(n - 1, 0, -1)), x))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def winnow(text: Column) -> Column:
    """The fingerprint of a text: an array of entries in text order, each a hash above
    ``POSITION_BITS`` bits that count the piece's position down. A null text has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(1))

    def placed(*gram: Column) -> Column:
        return F.xxhash64(*gram).bitwiseAND(F.lit(~_LAST))

    grams = _bound(pieces, lambda p: _with_before(p, GRAM, placed))
    marked = F.transform(grams, lambda h, i: h.bitwiseOR(F.lit(_LAST) - i.cast("long").bitwiseAND(F.lit(_LAST))))
    return F.array_distinct(_bound(marked, lambda m: _with_before(m, WINDOW, F.least)))


def entry_hashes(entries: Column) -> Column:
    return F.transform(entries, lambda e: F.shiftrightunsigned(e, POSITION_BITS))


def entry_positions(entries: Column) -> Column:
    """The number of the piece at which each entry's run ends, from 0."""
    return F.transform(entries, lambda e: (F.lit(_LAST) - e.bitwiseAND(F.lit(_LAST))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of hashes; 1 for two empty ones."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / both)


def compare_texts(df: DataFrame, text: str = "text", other: str = "other") -> DataFrame:
    """Add the fingerprints of two text columns (``entries``, ``other_entries``), the hashes in them (``own``,
    ``others``) and how alike they are (``near``, 0 to 1). Equal texts, also null and empty ones, are alike by 1."""
    found = df.withColumns({"entries": winnow(F.col(text)), "other_entries": winnow(F.col(other))})
    hashed = found.withColumns({"own": entry_hashes(F.col("entries")), "others": entry_hashes(F.col("other_entries"))})
    return hashed.withColumn("near", likeness(F.col("own"), F.col("others")))
