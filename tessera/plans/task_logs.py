"""Task logs: find the lines that report a failed job execution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reshape import flag_group_max, segment
from tessera.plans.tables import table
from tessera.sources.text import read_tree

FAILURE = "ERROR - Failed to execute job"


def failures(lines: DataFrame, needle: str = FAILURE, path_col: str = "log_path") -> DataFrame:
    """Lines of ``*.log`` files that contain ``needle`` as exact, case-sensitive text."""
    return lines.where(F.col(path_col).endswith(".log") & F.col("line").contains(needle))


def failures_in_tree(spark: SparkSession, root: str, needle: str = FAILURE, pattern: str = "*.log") -> DataFrame:
    """Failure lines of every ``pattern`` file below ``root`` (nested folders included),
    with the file path; the folder walk and the scan run on the cluster."""
    return failures(read_tree(spark, root, pattern), needle)


def failures_by_folder(spark: SparkSession, root: str, needle: str = FAILURE, pattern: str = "*.log*", levels: int = 2) -> DataFrame:
    """Lines and failure lines of the log files below ``root``, per ``folder``: the last ``levels`` folders of a
    file's path. Compressed files are read too, so rotated logs count. One aggregate, combined before its shuffle."""
    folder = F.regexp_extract("log_path", rf"((?:[^/]+/){{{levels - 1}}}[^/]+)/[^/]*\z", 1).alias("folder")
    return read_tree(spark, root, pattern).groupBy(folder).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line").contains(needle)).alias("failures"))


def tries(lines: DataFrame, needle: str = FAILURE) -> DataFrame:
    """One row per try of a task run: ``dag``, ``task``, ``run``, ``attempt`` and whether it ``failed``. A try
    is a log file ``DAG/TASK/RUN/N.log``; lines of other files are ignored."""
    part = lambda i: F.regexp_extract("log_path", r"(?:^|/)([^/]+)/([^/]+)/([^/]+)/([0-9]{1,9})\.log\z", i)
    read = lines.select(part(1).alias("dag"), part(2).alias("task"), part(3).alias("run"), part(4).try_cast("int").alias("attempt"),
                        F.col("line").contains(needle).alias("failed"))
    return read.where("attempt is not null").groupBy("dag", "task", "run", "attempt").agg(F.max("failed").alias("failed"))


def retry_summary(tried: DataFrame) -> DataFrame:
    """Per task, its runs and ``tries``, those that failed, the runs that recovered on a later try and those whose
    last try failed."""
    last = flag_group_max(tried, ["dag", "task", "run"], "attempt", "last")
    runs = last.groupBy("dag", "task", "run").agg(
        F.count(F.lit(1)).alias("tries"), F.count_if("failed").alias("failed"), F.max(F.col("last") & F.col("failed")).alias("lost"))
    return runs.groupBy("dag", "task").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("tries").alias("tries"), F.sum("failed").alias("failed_tries"),
        F.count_if((F.col("failed") > 0) & ~F.col("lost")).alias("recovered_runs"), F.count_if("lost").alias("failed_runs"))


def entries(lines: DataFrame, lines_per_part: int = 100_000) -> DataFrame:
    """Log lines gathered into entries. An entry starts at a line with a time in square brackets; lines without
    one, such as those of a stack trace, belong to the entry before them. Returns ``log_path``, ``entry`` (from 1; 0 for
    lines before the first), ``first_line``, ``lines`` and ``failed``. A log of any length is numbered by many tasks."""
    starts = F.col("line").rlike(r"^\[\d{4}-\d{2}-\d{2}")
    part = F.floor(F.col("line_no") / F.lit(lines_per_part))
    numbered = segment(lines.select("log_path", "line_no", "line"), ["log_path"], ["line_no"], starts, "entry", part)
    return numbered.groupBy("log_path", "entry").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"), F.max(F.col("line").contains(FAILURE)).alias("failed"))


def task_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many runs of each task recovered on a retry, and how many stayed failed."""
    return retry_summary(tries(table(spark, tables_dir, "task_log_lines")))


def task_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entries of every task log, with the lines that continue them."""
    return entries(table(spark, tables_dir, "task_log_lines"))


def failure_lines(spark: SparkSession, tables_dir: str, needle: str = FAILURE) -> DataFrame:
    """Failed-job lines of the task logs."""
    return failures(table(spark, tables_dir, "task_log_lines"), needle).select("log_path", "line_no", "line")


def failure_count(spark: SparkSession, tables_dir: str, needle: str = FAILURE) -> DataFrame:
    """Number of failed-job lines."""
    return failures(table(spark, tables_dir, "task_log_lines"), needle).agg(F.count(F.lit(1)).alias("failures"))


# Result SQL (DuckDB dialect) for the reports.
RETRY_SQL = r"""
WITH t AS (SELECT regexp_extract(log_path, '(?:^|/)([^/]+)/([^/]+)/([^/]+)/([0-9]{1,9})\.log$', ['dag', 'task', 'run', 'n']) AS p, line FROM task_log_lines),
a AS (SELECT p.dag AS dag, p.task AS task, p.run AS run, CAST(p.n AS INTEGER) AS n, bool_or(contains(line, 'ERROR - Failed to execute job')) AS failed
      FROM t WHERE p.n <> '' GROUP BY 1, 2, 3, 4),
r AS (SELECT dag, task, run, count(*) AS n, count(*) FILTER (WHERE failed) AS f, arg_max(failed, n) AS lost FROM a GROUP BY 1, 2, 3)
SELECT dag, task, count(*) AS runs, CAST(sum(n) AS BIGINT) AS tries, CAST(sum(f) AS BIGINT) AS failed_tries,
  count(*) FILTER (WHERE f > 0 AND NOT lost) AS recovered_runs, count(*) FILTER (WHERE lost) AS failed_runs FROM r GROUP BY 1, 2"""
LOG_ENTRIES_SQL = r"""
SELECT log_path, entry, min(line_no) AS first_line, count(*) AS lines, bool_or(contains(line, 'ERROR - Failed to execute job')) AS failed
FROM (SELECT *, CAST(count(*) FILTER (WHERE regexp_matches(line, '^\[\d{4}-\d{2}-\d{2}')) OVER
               (PARTITION BY log_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS BIGINT) AS entry FROM task_log_lines)
GROUP BY 1, 2"""
FAILURE_LINES_SQL = """
SELECT log_path, line_no, line FROM task_log_lines
WHERE ends_with(log_path, '.log') AND contains(line, 'ERROR - Failed to execute job')"""
FAILURE_COUNT_SQL = "SELECT count(*) AS failures FROM (" + FAILURE_LINES_SQL + ")"
