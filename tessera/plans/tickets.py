"""Ticket sales: load partner CSV files by position, and find the best-selling event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
)

from tessera.plans.tables import table

SALES_SCHEMA = StructType([
    StructField("ticket_id", LongType()),
    StructField("trans_date", DateType()),
    StructField("event_id", LongType()),
    StructField("event_name", StringType()),
    StructField("event_date", DateType()),
    StructField("event_type", StringType()),
    StructField("event_city", StringType()),
    StructField("customer_id", LongType()),
    StructField("price", DecimalType(12, 2)),
    StructField("num_tickets", IntegerType()),
])


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """A partner's ten-column sales CSV: one header line per file (skipped, never used for
    names), fields typed by position, dates ``yyyy-MM-dd``, empty fields NULL."""
    return (
        spark.read.schema(SALES_SCHEMA)
        .option("header", "true").option("enforceSchema", "true")
        .option("dateFormat", "yyyy-MM-dd").option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def load_sales(spark: SparkSession, csv_path: str, sink: str, staging: str) -> DataFrame:
    """Append a partner file to the typed sales table at ``sink`` and return the appended
    rows. The parsed rows are staged once, appended from that copy, and the staged copy
    is what is returned, so the CSV is parsed a single time."""
    read_sales_csv(spark, csv_path).write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(SALES_SCHEMA).parquet(staging)
    staged.write.mode("append").parquet(sink)
    return staged


def top_event(sales: DataFrame, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    """The event name with most tickets sold (NULL counts add nothing; names compared
    exactly), ties going to the greater name; optionally within a trans_date range."""
    if first_date:
        sales = sales.where(F.col("trans_date") >= F.lit(first_date).cast("date"))
    if last_date:
        sales = sales.where(F.col("trans_date") <= F.lit(last_date).cast("date"))
    totals = sales.groupBy("event_name").agg(F.coalesce(F.sum("num_tickets"), F.lit(0)).cast("bigint").alias("tickets"))
    return totals.orderBy(F.col("tickets").desc(), F.col("event_name").desc()).limit(1)


def event_sales(sales: DataFrame) -> DataFrame:
    """Sales, tickets, revenue and distinct buyers per event. Rows that share a ``ticket_id`` are copies of
    one sale, delivered again, and count once."""
    once = sales.dropDuplicates(["ticket_id"])
    total = lambda x, kind: F.coalesce(F.sum(x), F.lit(0)).cast(kind)
    return once.groupBy("event_id").agg(
        F.max(F.trim("event_name")).alias("event_name"), F.count(F.lit(1)).alias("sales"), total("num_tickets", "bigint").alias("tickets"),
        total(F.col("price") * F.col("num_tickets"), "decimal(38,2)").alias("revenue"), F.count_distinct("customer_id").alias("customers"))


def event_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each event sold, repeated deliveries left out."""
    return event_sales(table(spark, tables_dir, "ticket_sales_event"))


def top_ticket_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling event."""
    return top_event(table(spark, tables_dir, "ticket_sales_event"))


# Result SQL (DuckDB dialect) for the sales per event and the best-selling one.
EVENT_SALES_SQL = """
SELECT event_id, max(trim(event_name, ' ')) AS event_name, count(*) AS sales, CAST(coalesce(sum(num_tickets), 0) AS BIGINT) AS tickets,
  CAST(coalesce(sum(price * num_tickets), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT ON (ticket_id) * FROM ticket_sales_event) GROUP BY event_id"""
TOP_TICKET_EVENT_SQL = """
SELECT event_name, CAST(coalesce(sum(num_tickets), 0) AS BIGINT) AS tickets FROM ticket_sales_event
GROUP BY event_name ORDER BY tickets DESC, event_name DESC LIMIT 1"""
