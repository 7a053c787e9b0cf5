"""Suspicious payments between accounts: rings of connected accounts, and money passed on."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parse import json_object
from tessera.operators.components import connected_components
from tessera.operators.rangejoin import range_join
from tessera.operators.reshape import computed_once
from tessera.plans.tables import table
from tessera.streaming.transfers import THRESHOLD, route_of

RELAY_COLUMNS = ["account", "in_partition", "in_offset", "out_partition", "out_offset", "received_from", "sent_to",
                 "in_amount", "out_amount", "delay_seconds"]


def suspicious_transfers(messages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The messages routed to ``fraud`` whose ``source`` and ``target`` are non-empty JSON strings, with
    both and the ``amount``."""
    parsed = json_object(F.col("value"))

    def account(name: str):
        found = F.try_variant_get(parsed, f"$[0].{name}", "variant")
        return F.when(F.schema_of_variant(found) == "STRING", F.nullif(F.try_variant_get(parsed, f"$[0].{name}", "string"), F.lit("")))

    suspicious = messages.where(route_of(F.col("value"), threshold) == "fraud")
    read = computed_once(suspicious.select(
        "kafka_partition", "kafka_offset", "published_at", account("source").alias("source"), account("target").alias("target"),
        F.try_variant_get(parsed, "$[0].amount", "double").alias("amount")))
    return read.where("source is not null and target is not null")


def rings(transfers: DataFrame) -> DataFrame:
    """Every account of ``transfers`` (``source``, ``target``) with its ``ring``, the smallest of all
    accounts connected to it through any number of transfers, and the number of accounts there."""
    found = connected_components(transfers.select("source", "target").distinct(), "source", "target")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("ring_accounts"))
    return found.join(sizes, "component").select(F.col("node").alias("account"), F.col("component").alias("ring"), "ring_accounts")


def relays(transfers: DataFrame, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Every pair of transfers in which an account receives one and sends the other within
    ``window`` after it. Transfers of an account to itself don't count."""
    between = transfers.where(F.col("source") != F.col("target"))

    def side(prefix: str, account: str, other: str, name: str) -> DataFrame:
        return between.select(F.col(account).alias("account"), F.col("kafka_partition").alias(f"{prefix}_partition"),
                              F.col("kafka_offset").alias(f"{prefix}_offset"), F.col(other).alias(name),
                              F.col("amount").alias(f"{prefix}_amount"), F.col("published_at").alias(f"{prefix}_at"))

    pairs = range_join(side("out", "source", "target", "sent_to"), side("in", "target", "source", "received_from"),
                       ["account"], "out_at", "in_at", window)
    delay = F.timestamp_diff("MICROSECOND", F.col("in_at"), F.col("out_at")) / 1e6
    return pairs.withColumn("delay_seconds", delay).select(*RELAY_COLUMNS)


# Reports over the input tables -------------------------------------------------------

def transfer_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts connected through suspicious transfers."""
    return rings(suspicious_transfers(table(spark, tables_dir, "transfer_messages")))


def transfer_relays(spark: SparkSession, tables_dir: str, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Suspicious money that an account passes on soon after it came in."""
    return relays(suspicious_transfers(table(spark, tables_dir, "transfer_messages")), window)


# Result SQL (DuckDB dialect) for the money passed on.
TRANSFER_RELAYS_SQL = r"""
WITH t AS (
  SELECT kafka_partition, kafka_offset, published_at, value ->> '$.source' AS source, value ->> '$.target' AS target,
    CAST(value -> '$.amount' AS DOUBLE) AS amount
  FROM transfer_messages
  WHERE json_valid(value) AND NOT regexp_matches(value, ',\s*[}\]]') AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AND CAST(value -> '$.amount' AS DOUBLE) >= 900
    AND json_type(value, '$.source') = 'VARCHAR' AND json_type(value, '$.target') = 'VARCHAR'
    AND value ->> '$.source' <> '' AND value ->> '$.target' <> '' AND value ->> '$.source' <> value ->> '$.target')
SELECT i.target AS account, i.kafka_partition AS in_partition, i.kafka_offset AS in_offset, o.kafka_partition AS out_partition,
  o.kafka_offset AS out_offset, i.source AS received_from, o.target AS sent_to, i.amount AS in_amount, o.amount AS out_amount,
  date_diff('microsecond', i.published_at, o.published_at) / 1e6 AS delay_seconds
FROM t i JOIN t o ON i.target = o.source AND o.published_at > i.published_at AND o.published_at <= i.published_at + INTERVAL 24 HOUR"""
