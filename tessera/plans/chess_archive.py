"""The whole chess job: archive records to stored games, moves and report tables, and monthly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.math import ratio
from tessera.functions.text import tag_value
from tessera.plans import chess, pgn
from tessera.plans.tables import table
from tessera.session import work_path


def first_records(records: DataFrame) -> DataFrame:
    """Of evaluated ``records`` (``record_id``, ``archive``, ``record``) with equal game id the one with the lowest
    ``record_id``. Records without a game id are left out. Only ids are shuffled to choose."""
    evaluated = pgn.eval_games(records)
    head = F.substring_index(F.regexp_replace("record", "\r", ""), "\n\n", 1)
    game = F.substring_index(tag_value(head, "Site"), "/", -1)
    first = (evaluated.select("record_id", game.alias("game_id")).where("game_id <> ''")
             .groupBy("game_id").agg(F.min("record_id").alias("record_id")))
    return evaluated.join(first.select("record_id"), "record_id", "left_semi")


def monthly_figures(games: DataFrame, moves: DataFrame, with_mates: DataFrame, chances: DataFrame, reversed_: DataFrame) -> DataFrame:
    """Per month of ``games``: checkmates, games with a mate in one, chances missed, games won all
    the same, and reversals. The last three inputs are tables of ``chess.report_tables``."""
    def per_month(rows: DataFrame, **counts) -> DataFrame:
        return rows.groupBy("month").agg(*(c.alias(name) for name, c in counts.items()))

    rows = F.count(F.lit(1))
    mated = moves.where(F.col("move").endswith("#")).groupBy("month").agg(F.count_distinct("game_id").alias("mated"))
    outcomes = chess.results_after_miss(chances, with_mates).groupBy("month").agg(
        F.sum("games").alias("missed_games"), F.sum(F.when(F.col("game_result") == "win", F.col("games"))).alias("won"))
    found = (per_month(games, games=rows).join(mated, "month", "left").join(per_month(with_mates, with_mates=rows), "month", "left")
             .join(per_month(chances, chances=rows, missed=F.count_if(F.col("checkmate_in_one_found") == "missed")), "month", "left")
             .join(outcomes, "month", "left").join(per_month(reversed_, reversals=rows), "month", "left").na.fill(0))
    pct = lambda part, whole: F.lit(100.0) * ratio(F.col(part), F.col(whole))
    return found.select(
        "month", "games", pct("mated", "games").alias("checkmate_pct"), pct("with_mates", "games").alias("mate_in_one_pct"), "chances",
        pct("missed", "chances").alias("missed_pct"), pct("won", "missed_games").alias("won_after_miss_pct"), "reversals",
        F.expr("CASE WHEN reversals > 0 THEN games div reversals END").alias("one_in"))


def archive_report(records: DataFrame, root: str) -> DataFrame:
    """Store the games, moves and report tables of ``records`` below ``root`` and return the monthly figures."""
    spark = records.sparkSession
    pgn.ingest_records(first_records(records), root)
    games, moves = (spark.read.parquet(f"{root}/{name}").withColumn("month", F.col("month").cast("string")) for name in ("games", "moves"))
    chess.report_tables(games, moves, f"{root}/reports")
    with_mates, chances, reversed_ = (spark.read.parquet(f"{root}/reports/{name}") for name in
                                      ("one_move_cm_games", "one_move_cm_moves", "one_move_cm_losses"))
    return monthly_figures(games, moves, with_mates, chances, reversed_)


def chess_archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly headline figures from the raw archive records."""
    return archive_report(table(spark, tables_dir, "pgn_records"), work_path(spark, "chess_archive"))
