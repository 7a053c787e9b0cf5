"""University queries over ``student``, ``professor``, ``course``, ``teaching`` and
``transcript`` frames, passed as a mapping from table name to DataFrame.

Columns: student(id, name), professor(id), course(crsCode, deptId),
teaching(crsCode, profId, semester), transcript(studId, crsCode, semester).
A transcript row is one course taken in one semester; a retake is another row, and the
row-count queries keep that on purpose (``distinct=True`` gives true division).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import divide, not_in

Tables = Mapping[str, DataFrame]


def student_by_id(t: Tables, student_id: int = 7) -> DataFrame:
    """Name of the student with ``student_id`` (a pushed-down equality filter)."""
    return t["student"].where(F.col("id") == student_id).select("name")


def students_in_range(t: Tables, lo: int = 100, hi: int = 200) -> DataFrame:
    """Students with ``lo <= id <= hi``."""
    return t["student"].where(F.col("id").between(lo, hi)).select("id", "name")


def students_in_course(t: Tables, course: str = "PROMO1") -> DataFrame:
    """One name per transcript row of ``course`` (a retake lists the name twice)."""
    rows = t["transcript"].where(F.col("crsCode") == course)
    return rows.join(t["student"], rows["studId"] == t["student"]["id"], "inner").select("name")


def students_of_professor(t: Tables, prof_id: int = 3) -> DataFrame:
    """Names for every pair of a teaching row of ``prof_id`` and a transcript row with the
    same course and semester."""
    teaching = (
        t["teaching"].where(F.col("profId") == prof_id)
        .join(t["professor"].select(F.col("id").alias("profId")), "profId", "left_semi")
        .select("crsCode", "semester")
    )
    taken = t["transcript"].join(teaching, ["crsCode", "semester"], "inner")
    return taken.join(t["student"], taken["studId"] == t["student"]["id"], "inner").select("name")


def students_in_dept_not_other(t: Tables, dept: str = "PROMO", other: str = "ECONOMY") -> DataFrame:
    """Transcript rows of a ``dept`` course whose student took no ``other`` course, with
    SQL ``NOT IN`` semantics: a NULL student among the ``other`` rows empties the result
    and a NULL student never qualifies. Joined to the student: id, name, studId."""
    courses = t["course"].select("crsCode", "deptId")
    taken = t["transcript"].join(courses, "crsCode", "inner")
    excluded = taken.where(F.col("deptId") == other).select("studId")
    kept = not_in(taken.where(F.col("deptId") == dept), excluded, "studId", "studId")
    return kept.join(t["student"], kept["studId"] == t["student"]["id"], "inner").select("id", "name", "studId")


def students_with_all_courses(t: Tables, dept: str = "PROMO", distinct: bool = False) -> DataFrame:
    """Students whose transcript rows in the department's taught courses number as many
    as those courses (relational division by counting)."""
    taught = (
        t["course"].where(F.col("deptId") == dept).select("crsCode")
        .join(t["teaching"].select("crsCode"), "crsCode", "left_semi")
    )
    rows = t["transcript"].where(F.col("studId").isNotNull())
    qualified = divide(rows, taught, "studId", "crsCode", distinct=distinct)
    return qualified.join(t["student"], qualified["studId"] == t["student"]["id"], "inner").select("name")
