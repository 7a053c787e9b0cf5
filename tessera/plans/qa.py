"""Q&A activity: answers per question per calendar month, and how soon questions are answered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.medians import group_median
from tessera.operators.timekeys import epoch_micros
from tessera.plans.tables import table


def answers_by_month(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per question and answer month: the question's ``creation_date`` and ``title``,
    ``count`` = rows of the question-answer left join (so an unanswered question shows a
    NULL month and count 1) and ``answer_count`` = answers (0 when unanswered).

    Answers are aggregated to (question, month) before the join, so a question with very
    many answers is combined map-side and the join sees one row per month. Answers to
    unknown questions drop out in the join.
    """
    month = F.trunc(F.col("creation_date").cast("date"), "month").cast("timestamp_ntz")
    per_month = answers.groupBy("question_id", month.alias("month")).agg(F.count(F.lit(1)).alias("answer_count"))
    q = questions.select("question_id", "creation_date", "title")
    return q.join(per_month, on="question_id", how="left").select(
        "question_id", "creation_date", "title", "month",
        F.coalesce(F.col("answer_count"), F.lit(1)).cast("bigint").alias("count"),
        F.coalesce(F.col("answer_count"), F.lit(0)).cast("bigint").alias("answer_count"),
    )


def answers_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers per question and month, unanswered questions kept."""
    return answers_by_month(table(spark, tables_dir, "questions"), table(spark, tables_dir, "answers"))


def response_times(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per tag: questions, those with an answer, the median wait for the first one in hours, and the percentage
    answered within a day. A question counts once under each of its tags, or under NULL without any.

    Answers dated before their question, or not at all, count as answers but end no wait.
    """
    asked = questions.select("question_id", "creation_date", "tags")
    dated = answers.select("question_id", F.col("creation_date").alias("answered_at"))
    waits = (dated.join(asked.drop("tags"), "question_id").groupBy("question_id")
             .agg(F.min(F.when(F.col("answered_at") >= F.col("creation_date"), epoch_micros(F.col("answered_at")) - epoch_micros(F.col("creation_date")))).alias("wait")))
    tags = F.filter(F.array_distinct(F.split(F.coalesce("tags", F.lit("")), r"\|")), lambda t: t != "")
    each = (asked.join(waits.withColumn("answered", F.lit(True)), "question_id", "left")
            .select(F.explode_outer(tags).alias("tag"), "answered", (F.col("wait") / 3.6e9).alias("hours")))
    medians = group_median(each, ["tag"], "hours", 1.0, "median_hours").select(F.col("tag").alias("__tag"), "median_hours")
    counts = each.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"), F.count("answered").alias("answered"),
                                     (F.lit(100.0) * F.count_if(F.col("hours") <= 24) / F.count(F.lit(1))).alias("within_day_pct"))
    return (counts.join(medians, F.col("tag").eqNullSafe(F.col("__tag")), "left")
            .select("tag", "questions", "answered", "median_hours", "within_day_pct"))


def question_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many questions of each tag are answered, and how soon."""
    return response_times(table(spark, tables_dir, "questions"), table(spark, tables_dir, "answers"))


QUESTION_RESPONSE_SQL = """
WITH w AS (SELECT q.question_id, count(a.answer_id) > 0 AS answered,
             min(CASE WHEN a.creation_date >= q.creation_date THEN date_diff('microsecond', q.creation_date, a.creation_date) END) / 3.6e9 AS hours
           FROM questions q LEFT JOIN answers a ON a.question_id = q.question_id GROUP BY 1),
t AS (SELECT question_id, unnest(CASE WHEN len(g) = 0 THEN [NULL] ELSE g END) AS tag FROM (
        SELECT question_id, list_filter(list_distinct(string_split(coalesce(tags, ''), '|')), lambda x: x <> '') AS g FROM questions))
SELECT tag, count(*) AS questions, count(*) FILTER (WHERE answered) AS answered, median(hours) AS median_hours,
  100.0 * count(*) FILTER (WHERE hours <= 24) / count(*) AS within_day_pct FROM t JOIN w USING (question_id) GROUP BY 1"""

# Result SQL (DuckDB dialect): the left join first, then the count per month.
ANSWERS_PER_MONTH_SQL = """
SELECT q.question_id, q.creation_date, q.title, CAST(date_trunc('month', a.creation_date) AS TIMESTAMP) AS month,
  count(*) AS count, count(a.answer_id) AS answer_count
FROM questions q LEFT JOIN answers a ON a.question_id = q.question_id
GROUP BY q.question_id, q.creation_date, q.title, 4"""
