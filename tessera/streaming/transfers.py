"""Payment routing: every message goes, unchanged, to exactly one of the fraud, legit or
invalid topics, decided by its amount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.math import ratio
from tessera.functions.parse import json_object
from tessera.operators.timekeys import start_of_hour
from tessera.session import work_path

THRESHOLD = 900.0
ROUTE_COLUMNS = ["kafka_partition", "kafka_offset", "value", "route"]
ALERT_SCHEMA = "hour timestamp_ntz, fraud long, legit long, invalid long, fraud_pct double"
MESSAGE_SCHEMA = "kafka_partition int, kafka_offset bigint, published_at timestamp_ntz, value string"


def route_of(value: Column, threshold: float = THRESHOLD) -> Column:
    """``invalid`` when the value is NULL, not a JSON object, or has no numeric amount;
    else ``fraud`` when amount >= threshold, else ``legit``. Currency and other keys are
    ignored; integers count as numbers."""
    parsed = json_object(value)
    amount = lambda kind: F.try_variant_get(parsed, "$[0].amount", kind)
    numeric = F.schema_of_variant(amount("variant")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    # Compared as a decimal where it fits, as 899.99... with many digits rounds up to 900 as a double.
    high = F.coalesce(amount("decimal(38,28)") >= F.lit(Decimal(str(threshold))), amount("double") >= threshold)
    return F.when(~F.coalesce(numeric, F.lit(False)), "invalid").when(high, "fraud").otherwise("legit")


def route(messages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``route`` to every message; the same function serves batch and streaming."""
    return messages.select("kafka_partition", "kafka_offset", "value",
                           route_of(F.col("value"), threshold).alias("route"))


def message_stream(spark: SparkSession, tables_dir: str, table_name: str = "transfer_messages",
                   max_files_per_trigger: int | None = 1000) -> DataFrame:
    """The message table, one file or a folder of them, as a stream of its Parquet files (new
    files are new messages), at most ``max_files_per_trigger`` files per micro-batch. Other
    tables beside it are not read, whatever their names begin with."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # A stream source takes a single file only by a pattern; this one matches nothing else.
    return reader.parquet(f"{tables_dir.rstrip('/')}/[{table_name[0]}]{table_name[1:]}.parquet")


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to ``topic`` and present its records with the message-table columns
    (partition, offset, publish time, value as text). Needs the Spark Kafka connector on
    the classpath; the routing itself is the same as for files."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets)
           .option("maxOffsetsPerTrigger", options.pop("maxOffsetsPerTrigger", "1000000")).options(**options).load())
    return raw.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("published_at"), F.col("value").cast("string").alias("value"),
    )


def start_routing(messages: DataFrame, out: str, checkpoint: str, threshold: float = THRESHOLD,
                  sink_format: str = "parquet", sink_options: dict[str, str] | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Route a message stream and publish it.

    ``sink_format="parquet"`` writes one folder per topic (``route=fraud`` ...), with
    exactly-once output through the file sink's commit log. ``sink_format="kafka"``
    publishes the unchanged value with no key to the topic named by the route (the
    connector must be on the classpath; delivery is at-least-once there).
    """
    routed = route(messages, threshold)
    if sink_format == "kafka":
        out_df = routed.select(F.col("route").alias("topic"), F.col("value"))
        writer = out_df.writeStream.format("kafka").options(**(sink_options or {}))
    else:
        writer = routed.writeStream.format(sink_format).options(**(sink_options or {})).partitionBy("route")
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start() if sink_format == "kafka" else writer.start(out)


def hourly_alerts(messages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Messages per clock hour of ``published_at`` and route, and the suspicious share of the valid ones in
    percent. For batches and streams; a stream counts messages however late they arrive, as its
    state is no more than one row an hour."""
    routed = messages.select(start_of_hour(F.col("published_at")).alias("hour"), route_of(F.col("value"), threshold).alias("route"))
    counts = routed.groupBy("hour").agg(*(F.count_if(F.col("route") == r).alias(r) for r in ("fraud", "legit", "invalid")))
    return counts.withColumn("fraud_pct", ratio(F.lit(100) * F.col("fraud"), F.col("fraud") + F.col("legit")))


def start_hourly_alerts(messages: DataFrame, out: str, checkpoint: str, threshold: float = THRESHOLD,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the hourly counts of a message stream up to date below ``out``.

    Each micro-batch stores the whole table, which ``latest_alerts`` reads, under its own number. The counts live in the
    state store below ``checkpoint``. A batch that is repeated after a failure starts from the
    state before it and stores the same table again, so no message is dropped or counted twice.
    """
    def store(table: DataFrame, batch: int) -> None:
        # One file a year. Merging the partitions instead would count all of them in one task, with the memory of all.
        table.repartition(F.year("hour")).write.mode("overwrite").parquet(f"{out}/batch={batch}")

    writer = hourly_alerts(messages, threshold).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The newest table that ``start_hourly_alerts`` has stored below ``out``."""
    stored = spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(out)
    newest = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch").eqNullSafe(F.lit(newest))).drop("batch")


def transfer_hourly_alerts(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Run the hourly counts over the message table until they have caught up."""
    root = work_path(spark, "transfer_alerts")
    query = start_hourly_alerts(message_stream(spark, tables_dir), f"{root}/hours", f"{root}/checkpoint", threshold)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return latest_alerts(spark, f"{root}/hours")


def transfer_routing(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Run the routing stream over the message table until it has caught up, then return
    what was published: one row per message with its route."""
    root = work_path(spark, "transfer_routes")
    query = start_routing(message_stream(spark, tables_dir), f"{root}/topics", f"{root}/checkpoint", threshold)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    stored = spark.read.schema("kafka_partition int, kafka_offset bigint, value string, route string")
    return stored.parquet(f"{root}/topics").select(*ROUTE_COLUMNS)


# Result SQL (DuckDB dialect): the route of every message of the table, and the hourly counts.
TRANSFER_ROUTES_SQL = r"""
SELECT kafka_partition, kafka_offset, value,
  CASE WHEN value IS NULL OR NOT json_valid(value) OR regexp_matches(value, ',\s*[}\]]')
         OR json_type(value) <> 'OBJECT'
         OR coalesce(json_type(value, '$.amount') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), true) THEN 'invalid'
       WHEN CAST(json_extract(value, '$.amount') AS DOUBLE) >= 900 THEN 'fraud'
       ELSE 'legit' END AS route
FROM transfer_messages"""

HOURLY_ALERTS_SQL = """
SELECT CAST(date_trunc('hour', published_at) AS TIMESTAMP) AS hour, count(*) FILTER (WHERE route = 'fraud') AS fraud,
  count(*) FILTER (WHERE route = 'legit') AS legit, count(*) FILTER (WHERE route = 'invalid') AS invalid,
  100.0 * count(*) FILTER (WHERE route = 'fraud') / nullif(count(*) FILTER (WHERE route <> 'invalid'), 0) AS fraud_pct
FROM (""" + TRANSFER_ROUTES_SQL.replace("SELECT kafka_partition,", "SELECT published_at, kafka_partition,", 1) + """) GROUP BY 1"""
