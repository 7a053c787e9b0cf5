"""Text sources: lines, multi-line records, log trees and monthly archives.

All of them are plain ``spark.read.text`` scans, so compressed inputs (gzip, bzip2)
are decoded by Hadoop codecs inside the tasks and bzip2 files stay splittable.
The file a row came from is taken from the hidden ``_metadata`` column, never by
listing files on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str], **options: str) -> DataFrame:
    """One row per text line: ``source_file`` (full path), ``line_no`` (1-based is not
    known to a split reader, so it is left out) and ``line``.

    ``paths`` may hold wildcards and any Hadoop filesystem URI.
    """
    df = spark.read.options(**options).text(paths)
    return df.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line"))


def read_records(spark: SparkSession, paths: str | list[str], start: str = '[Event "') -> DataFrame:
    """Multi-line records that each begin with ``start`` (a PGN game begins with ``[Event "``).

    The reader splits on ``start`` itself (``lineSep``), so a record never crosses a row,
    even when it crosses a file split: Hadoop's line reader finishes the record that
    straddles the split boundary. The empty piece before the first marker of each file is
    dropped and the marker is put back in front of every record. The space and quote in
    the default marker keep ``[EventDate`` from starting a record.
    """
    df = spark.read.option("lineSep", start).text(paths)
    body = F.col("value")
    return (
        df.where(body.rlike(r"\S"))
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_name").alias("archive"),
            F.concat(F.lit(start), body).alias("record"),
        )
    )


def read_tree(spark: SparkSession, root: str, pattern: str = "*.log") -> DataFrame:
    """Every line of every file below ``root`` whose name matches ``pattern``.

    Returns ``log_path`` and ``line``; the folder walk happens in the file index, which
    lists in parallel on large trees.
    """
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(root)
    )
    return df.select(F.col("_metadata.file_path").alias("log_path"), F.col("value").alias("line"))


def month_range(first: str, last: str) -> list[str]:
    """Inclusive list of ``YYYY-MM`` months from ``first`` to ``last``."""
    y, m = (int(p) for p in first.split("-"))
    ly, lm = (int(p) for p in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _month_pattern(template: str) -> str:
    """Regex that finds the month where ``{month}`` sits in a path built from ``template``:
    the month followed by the template's text up to the next folder separator."""
    after = template.split("{month}", 1)[1].split("/", 1)[0]
    return r".*(\d{4}-\d{2})" + (re.escape(after) if after else r"(?:/|$)")


def read_months(spark: SparkSession, template: str, first: str, last: str,
                start: str = '[Event "') -> DataFrame:
    """Records of the monthly archives ``template.format(month=...)`` from ``first`` to
    ``last`` inclusive, tagged with ``month``. One scan over a glob of the months, so a
    month without an archive is simply absent rather than an error."""
    months = month_range(first, last)
    if not months:
        raise ValueError(f"empty month range {first}..{last}")
    df = spark.read.option("lineSep", start).text(template.format(month="{" + ",".join(months) + "}"))
    return (
        df.where(F.col("value").rlike(r"\S"))
        .select(
            F.col("_metadata.file_path").alias("archive"),
            F.concat(F.lit(start), F.col("value")).alias("record"),
        )
        .withColumn("month", F.nullif(F.regexp_extract(F.col("archive"), _month_pattern(template), 1), F.lit("")))
    )
