"""Chess archive jobs: PGN game records to typed ``games`` and ``moves`` tables.

A record is one game: tag lines ``[Name "value"]``, an empty line, then the movetext.
Everything is column expressions over the record text (regex extraction, ``split``,
``posexplode``), so parsing is one map-only stage: no shuffle, no Python per row, and no
data on the driver. Archives are read with the record marker as the line separator, so a
compressed archive splits across many tasks without cutting a game in two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.math import ratio
from tessera.functions.parse import strict_date, strict_int
from tessera.functions.text import collapse_ws, tag_arrays, tag_lookup, tag_value
from tessera.operators.relational import key_violations
from tessera.operators.reshape import computed_once
from tessera.plans.tables import table
from tessera.session import work_path
from tessera.sources.files import empty_partitions, replace_partitions, write_csv, write_partitioned
from tessera.sources.text import read_months

GAME_COLUMNS = ["game_type", "game_id", "utc_date", "utc_time", "white", "black", "result",
                "white_elo", "black_elo", "termination", "month"]
MOVE_COLUMNS = ["game_id", "move_number", "move", "eval", "white", "month"]
RECORD_START = '[Event "'
# Plies are separated by a space, a move number with one or three dots, and a space.
PLY_SEPARATOR = r" [0-9]+\. | [0-9]+\.\.\. "
# An evaluation: a decimal score with digits on both sides of the point, or a mate distance.
EVAL_PATTERN = r"%eval (-?[0-9]+\.[0-9]+|#-?[0-9]+)"
MAX_PLIES = 399


def archive_month(name):
    """``YYYY-MM`` of an archive: the one just before ``.pgn`` in its name or path (so a
    generated part-file name can never be taken for it), else the last such text."""
    return F.coalesce(
        F.nullif(F.regexp_extract(name, r".*(\d{4}-\d{2})\.pgn", 1), F.lit("")),
        F.nullif(F.regexp_extract(name, r".*(\d{4}-\d{2})", 1), F.lit("")),
    )


def eval_games(records: DataFrame) -> DataFrame:
    """Records whose text contains the literal ``%eval`` (engine-evaluated games)."""
    return records.where(F.col("record").contains("%eval"))


def eval_coverage(records: DataFrame) -> DataFrame:
    """Per archive month: ``games``, ``eval_games`` and ``eval_share``."""
    has_eval = F.col("record").contains("%eval")
    return (
        records.groupBy(archive_month(F.col("archive")).alias("month"))
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(has_eval).alias("eval_games"))
        .withColumn("eval_share", F.col("eval_games") / F.col("games"))
    )


def _clean(records: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("record"), "\r", "")
    month = F.col("month") if "month" in records.columns else archive_month(F.col("archive"))
    return records.select(text.alias("__text"), month.alias("month"))


def parse_games(records: DataFrame) -> DataFrame:
    """One games row per record, from its tag section.

    ``game_type`` is the second word of Event, ``game_id`` the part of Site after its last
    ``/``, ``utc_date`` reads ``yyyy.MM.dd``, Elo ``?`` or any non-number is NULL, and a
    missing tag is NULL. Only the tag section is searched, never the movetext.
    """
    base = _clean(records)
    names, values = tag_arrays(F.substring_index(F.col("__text"), "\n\n", 1))
    pairs = computed_once(base.select("month", names.alias("__names"), values.alias("__values")))
    tags = pairs.select(
        "month",
        *[tag_lookup(F.col("__names"), F.col("__values"), n).alias(n) for n in
          ("Event", "Site", "UTCDate", "UTCTime", "White", "Black", "Result", "WhiteElo", "BlackElo", "Termination")],
    )
    return tags.select(
        F.get(F.split(F.col("Event"), " "), F.lit(1)).alias("game_type"),
        F.substring_index(F.col("Site"), "/", -1).alias("game_id"),
        F.when(F.col("UTCDate").contains("."), strict_date(F.translate(F.col("UTCDate"), "-.", " -"))).alias("utc_date"),
        F.col("UTCTime").alias("utc_time"),
        F.col("White").alias("white"),
        F.col("Black").alias("black"),
        F.col("Result").alias("result"),
        strict_int(F.col("WhiteElo")).alias("white_elo"),
        strict_int(F.col("BlackElo")).alias("black_elo"),
        F.col("Termination").alias("termination"),
        "month",
    )


def parse_moves(records: DataFrame, max_plies: int = MAX_PLIES) -> DataFrame:
    """One row per ply of each record's movetext.

    The movetext (after the first empty line) has its whitespace collapsed and is split
    at every move number; piece i is ply i. ``move`` is the piece's first token (its
    second for the first piece, after ``1.``), with ``+ # ? !`` kept; ``eval`` is the
    first evaluation in the piece, or ``-``; ``white`` is 1 on odd plies. Games of more
    than ``max_plies`` plies give no moves.
    """
    base = _clean(records)
    text = F.col("__text")
    body = F.when(F.instr(text, "\n\n") > 0, text.substr(F.instr(text, "\n\n") + 2, F.lit(1 << 30)))
    site = tag_value(F.substring_index(text, "\n\n", 1), "Site")
    pieces = computed_once(base.select(
        F.substring_index(site, "/", -1).alias("game_id"),
        "month",
        F.split(collapse_ws(body), PLY_SEPARATOR, -1).alias("__plies"),
    )).where(F.size("__plies") <= max_plies)
    plies = pieces.select("game_id", "month", F.posexplode("__plies").alias("__i", "__piece"))
    tokens = F.split(F.col("__piece"), " ")
    number = F.col("__i") + 1
    return plies.select(
        "game_id",
        number.cast("int").alias("move_number"),
        F.when(F.col("__i") == 0, F.get(tokens, F.lit(1))).otherwise(F.get(tokens, F.lit(0))).alias("move"),
        F.coalesce(F.nullif(F.regexp_extract("__piece", EVAL_PATTERN, 1), F.lit("")), F.lit("-")).alias("eval"),
        F.when(number % 2 == 1, 1).otherwise(0).alias("white"),
        "month",
    )


def opening_scores(records: DataFrame) -> DataFrame:
    """Per opening code (the ECO tag, NULL where it is missing): different games, their results, and White's score in
    percent of the decided and drawn ones. Of records (``record_id``, ``record``) with equal game id the one with
    the lowest ``record_id`` counts; those without an id count one by one. A partial aggregate on the tags
    alone picks them, so no text is shuffled."""
    names, values = tag_arrays(F.substring_index(F.regexp_replace("record", "\r", ""), "\n\n", 1))
    tags = computed_once(records.select("record_id", names.alias("names"), values.alias("values")))
    tag = lambda name: tag_lookup(F.col("names"), F.col("values"), name)
    game = F.nullif(F.substring_index(tag("Site"), "/", -1), F.lit(""))
    games = (tags.select("record_id", game.alias("game_id"), F.struct(tag("ECO").alias("eco"), tag("Result").alias("result")).alias("found"))
             .groupBy("game_id", F.when(F.col("game_id").isNull(), F.col("record_id")).alias("own")).agg(F.min_by("found", "record_id").alias("found")))
    result = lambda text: F.count_if(F.col("found.result") == text)
    counts = games.groupBy("found.eco").agg(F.count(F.lit(1)).alias("games"), result("1-0").alias("white_wins"),
                                            result("1/2-1/2").alias("draws"), result("0-1").alias("black_wins"))
    return counts.withColumn("white_score_pct", F.lit(100.0) * ratio(F.col("white_wins") + F.col("draws") / 2, F.col("white_wins") + F.col("draws") + F.col("black_wins")))


def drop_incomplete_games(moves: DataFrame) -> DataFrame:
    """Remove every move of a game in which a ply that is not a mating move (not ending in
    ``#``) has no evaluation (``-``). An anti join against the few incomplete game ids;
    a bounded-size game never concentrates in one task beyond its own plies."""
    gap = (F.col("eval") == "-") & ~F.col("move").endswith("#")
    incomplete = moves.where(gap).select("game_id").distinct()
    return moves.join(incomplete, on="game_id", how="left_anti")


def ply_eval_coverage(moves: DataFrame) -> DataFrame:
    """Per month: plies, plies with an evaluation, mating plies (which never carry one),
    and the share of non-mating plies that are evaluated. One partial aggregate."""
    mating = F.col("move").endswith("#")
    evaluated = F.col("eval") != "-"
    return moves.groupBy("month").agg(
        F.count(F.lit(1)).alias("plies"),
        F.count_if(evaluated).alias("evaluated"),
        F.count_if(mating).alias("mating"),
        F.try_divide(F.count_if(evaluated & ~mating).cast("double"), F.count_if(~mating).cast("double"))
        .alias("eval_share"),
    )


def chess_keys(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Duplicate or NULL primary keys of ``games`` (game_id) and ``moves``
    (game_id, move_number), tagged with the table name."""
    g = key_violations(games, ["game_id"]).select(
        F.lit("games").alias("table_name"), "game_id", F.lit(None).cast("int").alias("move_number"), "rows")
    m = key_violations(moves, ["game_id", "move_number"]).select(
        F.lit("moves").alias("table_name"), "game_id", "move_number", "rows")
    return g.unionByName(m)


def ingest_archives(spark: SparkSession, template: str, first: str, last: str, out_root: str,
                    csv_rows_per_file: int | None = 10_000) -> DataFrame:
    """The archive job: read the monthly archives ``template.format(month=YYYY-MM)`` from
    ``first`` to ``last`` (compressed text is fine; months without an archive are skipped),
    keep evaluated games and write ``games`` and ``moves`` partitioned by month below
    ``out_root``, replacing only the months read. With ``csv_rows_per_file`` the same rows
    are also written as CSV files of at most that many rows (``games_csv``, ``moves_csv``).

    The archives are decompressed once: that single scan stages one small row per game
    (its month and, for evaluated games only, its text); both tables are parsed from the
    staged copy. Returns, per month with records, the rows stored in ``games`` and
    ``moves`` for it.
    """
    records = read_months(spark, template, first, last, RECORD_START)
    return ingest_records(records, out_root, csv_rows_per_file)


def ingest_records(records: DataFrame, root: str, csv_rows_per_file: int | None = 10_000) -> DataFrame:
    """Parse records (``archive``, ``record``) into ``games`` and ``moves`` under ``root``;
    see ``ingest_archives``."""
    spark = records.sparkSession
    root = root.rstrip("/")
    staged_path = f"{root}/_records"
    has_eval = F.col("record").contains("%eval")
    month = F.col("month") if "month" in records.columns else archive_month(F.col("archive"))
    seen = Observation()
    (records.select("archive", month.alias("month"), F.when(has_eval, F.col("record")).alias("record"))
     .observe(seen, F.array_join(F.collect_set("month"), " ").alias("months"))  # at most those of the requested range
     .write.mode("overwrite").parquet(staged_path))
    months = sorted((seen.get.get("months") or "").split())
    evaluated = spark.read.parquet(staged_path).where(F.col("record").isNotNull())
    written = {}
    for name, parsed in (("games", parse_games(evaluated)), ("moves", parse_moves(evaluated))):
        written[name] = replace_partitions(parsed, f"{root}/{name}", "month", months)
        if csv_rows_per_file and months:
            # Copied from the stored months, so nothing is parsed twice.
            stored = spark.read.schema(parsed.schema).parquet(f"{root}/{name}").where(F.col("month").isin(months)).select(*parsed.columns)
            write_csv(stored, f"{root}/{name}_csv", rows_per_file=csv_rows_per_file, partition_by="month")
            empty_partitions(stored, f"{root}/{name}_csv", "month", [m for m in months if not written[name][m]], "csv")
    return spark.createDataFrame([(m, written["games"][m], written["moves"][m]) for m in months], "month string, games long, moves long")


# Reports over the input tables -------------------------------------------------------

def pgn_eval_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive records that carry engine evaluations."""
    return eval_games(table(spark, tables_dir, "pgn_records")).select("record_id", "archive", "record")


def opening_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How White and Black score in each opening, over all archived games."""
    return opening_scores(table(spark, tables_dir, "pgn_records"))


def pgn_eval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, evaluated games and their share per archive month."""
    return eval_coverage(table(spark, tables_dir, "pgn_records"))


def _stored_by_month(parsed: DataFrame, name: str) -> DataFrame:
    """``parsed`` as read back from a table partitioned by month."""
    out = work_path(parsed.sparkSession, name)
    write_partitioned(parsed, out, "month", few_files=True)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(out).select(*parsed.columns)


def pgn_games_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed games row per evaluated record, stored by month."""
    return _stored_by_month(parse_games(eval_games(table(spark, tables_dir, "pgn_records"))), "games")


def pgn_moves_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ply of every evaluated record, stored by month."""
    return _stored_by_month(parse_moves(eval_games(table(spark, tables_dir, "pgn_records"))), "moves")


def complete_eval_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of the games with no evaluation gap."""
    return drop_incomplete_games(table(spark, tables_dir, "chess_moves")).select(*MOVE_COLUMNS)


def ply_eval_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engine-evaluation coverage of the stored plies, per month."""
    return ply_eval_coverage(table(spark, tables_dir, "chess_moves"))


def chess_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate or NULL keys of the parsed games and moves."""
    evaluated = eval_games(table(spark, tables_dir, "pgn_records"))
    return chess_keys(parse_games(evaluated), parse_moves(evaluated))
