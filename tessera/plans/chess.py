"""Chess analytics over the ``games`` and ``moves`` tables: mate-in-one chances, whether
they were found, reversals of fortune, and the reports built on them.

An evaluation describes the position after its ply. A *chance* is a ply after which the
side to move can mate at once: eval ``#1`` on a Black ply (``white = 0``) or ``#-1`` on a
White ply. Its *holder* is White for ``#1`` and Black for ``#-1`` -- the opponent of the
player who made that ply. ``games.white`` is a player name and ``moves.white`` a 0/1 flag.

Every per-game step is a window partitioned by ``game_id`` and ordered by ply; a game has
at most a few hundred plies, so no window partition can grow with the data. Only the
plies of games that contain a mate-in-one evaluation are windowed at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.math import bucket
from tessera.plans.tables import table
from tessera.session import work_path
from tessera.sources.tables import materialize

GAME_COLUMNS = ["game_id", "game_type", "utc_date", "utc_time", "white", "black", "result",
                "white_elo", "black_elo", "termination", "month"]
MOVE_COLUMNS = ["game_id", "move_number", "move", "eval", "white", "month"]
MATE_EVALS = ("#1", "#-1")


def is_chance(eval_col: Column | None = None, white_col: Column | None = None) -> Column:
    e = F.col("eval") if eval_col is None else eval_col
    w = F.col("white") if white_col is None else white_col
    return ((e == "#1") & (w == 0)) | ((e == "#-1") & (w == 1))


def holder_elo() -> Column:
    """The chance holder's rating: White's for ``#1``, Black's for ``#-1``."""
    return F.when(F.col("eval") == "#1", F.col("white_elo")).when(F.col("eval") == "#-1", F.col("black_elo"))


def holder_name() -> Column:
    return F.when(F.col("eval") == "#1", F.col("white")).when(F.col("eval") == "#-1", F.col("black"))


def with_next(moves: DataFrame) -> DataFrame:
    """Add ``next_move`` and ``next_eval``: the same game's ply with the next higher
    ``move_number``; NULL on the last ply."""
    w = Window.partitionBy("game_id").orderBy("move_number")
    return moves.withColumn("next_move", F.lead("move").over(w)).withColumn("next_eval", F.lead("eval").over(w))


def mate_games(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Games with at least one ``#1`` or ``#-1`` evaluation, whoever is to move."""
    ids = moves.where(F.col("eval").isin(*MATE_EVALS)).select("game_id")
    return games.join(ids, on="game_id", how="left_semi").select(*GAME_COLUMNS)


def mate_game_moves(games: DataFrame, moves: DataFrame) -> DataFrame:
    """All plies of the games in ``mate_games``."""
    return moves.join(mate_games(games, moves).select("game_id"), on="game_id", how="left_semi").select(*MOVE_COLUMNS)


def mate_chances(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Every chance that has a next ply, labelled ``found`` when that ply's move mates
    (ends with ``#``) and ``missed`` otherwise. The next ply is taken before filtering,
    from all plies of the game."""
    return label_chances(mate_game_moves(games, moves))


def label_chances(mate_moves: DataFrame) -> DataFrame:
    """``mate_chances`` from the rows of ``mate_game_moves``."""
    return with_next(mate_moves).where(is_chance() & F.col("next_move").isNotNull()).select(
        *MOVE_COLUMNS,
        F.when(F.col("next_move").endswith("#"), "found").otherwise("missed").alias("checkmate_in_one_found"),
    )


def reversals(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Chances whose next ply hands the opponent a mate in one (``#1`` then ``#-1`` or the
    reverse), with ``next_eval`` and ``losing_elo`` (the holder's rating)."""
    return find_reversals(games, mate_game_moves(games, moves))


def find_reversals(games: DataFrame, mate_moves: DataFrame) -> DataFrame:
    """``reversals`` from the rows of ``mate_game_moves`` and their games."""
    flipped = with_next(mate_moves).where(
        is_chance()
        & (((F.col("eval") == "#1") & (F.col("next_eval") == "#-1"))
           | ((F.col("eval") == "#-1") & (F.col("next_eval") == "#1")))
    )
    elo = games.select("game_id", "white_elo", "black_elo")
    return flipped.join(elo, on="game_id", how="inner").select(
        holder_elo().alias("losing_elo"), *MOVE_COLUMNS, "next_eval")


def termination_split(games: DataFrame, moves: DataFrame) -> DataFrame:
    """One row: ``checkmate`` (games with a mating move), ``time_forfeit`` and the rest as
    ``resignation`` (which therefore includes draws)."""
    mated = moves.where(F.col("move").endswith("#")).select("game_id").distinct()
    flagged = games.join(mated.withColumn("__mate", F.lit(True)), on="game_id", how="left")
    return flagged.agg(
        F.count_if(F.col("__mate").isNotNull()).alias("checkmate"),
        F.count_if(F.col("termination") == "Time forfeit").alias("time_forfeit"),
        F.count(F.lit(1)).alias("__all"),
    ).select("checkmate", "time_forfeit",
             (F.col("__all") - F.col("checkmate") - F.col("time_forfeit")).alias("resignation"))


def mate_game_share(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Game counts labelled ``'True'`` / ``'False'`` by whether a mate in one occurred."""
    ids = moves.where(F.col("eval").isin(*MATE_EVALS)).select("game_id").distinct().withColumn("__m", F.lit(True))
    return (
        games.join(ids, on="game_id", how="left")
        .groupBy(F.when(F.col("__m").isNotNull(), "True").otherwise("False").alias("game_has_checkmate_in_one"))
        .agg(F.count(F.lit(1)).alias("games"))
    )


def found_vs_missed(chances: DataFrame) -> DataFrame:
    return chances.groupBy("checkmate_in_one_found").agg(F.count(F.lit(1)).alias("chances"))


def _with_games(chances: DataFrame, games: DataFrame) -> DataFrame:
    g = games.select("game_id", "game_type", "white", "black", "result", "white_elo", "black_elo")
    return chances.drop("white").join(g, on="game_id", how="inner")


def _found_pct() -> Column:
    return (F.lit(100.0) * F.count_if(F.col("checkmate_in_one_found") == "found") / F.count(F.lit(1)))


def found_rate(chances: DataFrame, games: DataFrame, by_type: bool, by_elo: bool) -> DataFrame:
    """Percent of chances found per game type and/or 100-point bucket of the holder's rating
    (NULL rating is its own bucket); one aggregation for any combination."""
    keys = []
    joined = _with_games(chances, games)
    if by_type:
        keys.append(F.col("game_type"))
    if by_elo:
        keys.append(bucket(holder_elo(), 100).alias("player_elo"))
    return joined.groupBy(*keys).agg(_found_pct().alias("checkmate_found_pct"))


def result_after_miss(chances: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct games by the holder's final result in games with a missed chance."""
    return results_after_miss(chances.withColumn("month", F.lit(None).cast("string")), games).drop("month")


def results_after_miss(chances: DataFrame, games: DataFrame) -> DataFrame:
    """``result_after_miss`` for each month."""
    e, r = F.col("eval"), F.col("result")
    outcome = (
        F.when(((e == "#1") & (r == "1-0")) | ((e == "#-1") & (r == "0-1")), "win")
        .when(((e == "#1") & (r == "0-1")) | ((e == "#-1") & (r == "1-0")), "loss")
        .when(r == "1/2-1/2", "draw")
        .otherwise("error")
    )
    missed = _with_games(chances.where(F.col("checkmate_in_one_found") == "missed"), games)
    return missed.groupBy("month", outcome.alias("game_result")).agg(F.count_distinct("game_id").alias("games"))


def top_reversals(rev: DataFrame, k: int = 10) -> DataFrame:
    return rev.orderBy(F.col("losing_elo").desc_nulls_last(), "game_id", "move_number").limit(k)


def reversal_frequency(games: DataFrame, rev: DataFrame) -> DataFrame:
    """One row: games, reversals, ``one_in`` = games div reversals and a sentence."""
    n_rev = rev.agg(F.count(F.lit(1))).scalar()
    base = games.agg(F.count(F.lit(1)).alias("games")).withColumn("reversals", n_rev)
    one_in = F.when(F.col("reversals") > 0, F.expr("games div reversals"))
    return base.withColumn("one_in", one_in).withColumn(
        "message",
        F.concat(F.lit("1 in "), F.col("one_in").cast("string"),
                 F.lit(" games go from checkmate in one to losing by checkmate in one the next turn")),
    )


def perfect_finishers(chances: DataFrame, games: DataFrame, k: int = 10) -> DataFrame:
    """Holders who found every chance they had, most chances first (then highest rating,
    NULL last, then name)."""
    joined = _with_games(chances, games)
    found = F.count_if(F.col("checkmate_in_one_found") == "found")
    per_player = joined.groupBy(holder_name().alias("player_name")).agg(
        F.max(holder_elo()).alias("max_player_elo"),
        F.count(F.lit(1)).alias("checkmate_in_one_games"),
        found.alias("__found"),
    )
    return (
        per_player.where(F.col("__found") == F.col("checkmate_in_one_games"))
        .select("player_name", "max_player_elo", "checkmate_in_one_games",
                F.expr("(100 * __found) div checkmate_in_one_games").alias("pct_checkmate_in_one_found"))
        .orderBy(F.col("checkmate_in_one_games").desc(), F.col("max_player_elo").desc_nulls_last(), "player_name")
        .limit(k)
    )


def scored_moves(moves: DataFrame, bound: float = 10) -> DataFrame:
    """The gain of the mover (``swing``) for every ply that has a plain score and follows one, both under
    ``bound`` in size: evaluation minus the previous ply's, negated for Black. The difference is exact
    decimal arithmetic, so equal swings tie exactly."""
    score = F.col("eval").try_cast("decimal(18,6)")
    before = F.lag(score).over(Window.partitionBy("game_id").orderBy("move_number"))
    return (
        moves.withColumns({"prev_eval": before, "eval_score": score})
        .where((F.abs("eval_score") < bound) & (F.abs("prev_eval") < bound))
        .withColumn("swing", F.when(F.col("white") == 0, F.col("prev_eval") - F.col("eval_score"))
                    .otherwise(F.col("eval_score") - F.col("prev_eval")))
    )


def eval_swings(moves: DataFrame, bound: float = 10, k: int = 25) -> DataFrame:
    """The ``k`` largest single-ply gains for the mover (see ``scored_moves``)."""
    return (
        scored_moves(moves, bound).orderBy(F.col("swing").desc(), "game_id", "move_number").limit(k)
        .select("game_id", "move_number", "move", "white", *(F.col(c).cast("double").alias(c) for c in ("prev_eval", "eval_score", "swing")))
    )


def move_quality(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Per 100-point bucket of the mover's rating: moves, those marked ``?!``, ``?`` and ``??``, and the mean
    evaluation lost over the moves that ``scored_moves`` has."""
    swings = scored_moves(moves).select("game_id", "move_number", "swing")
    elo = games.select("game_id", "white_elo", "black_elo")
    rated = moves.join(swings, ["game_id", "move_number"], "left").join(elo, "game_id")
    mark = F.regexp_extract("move", r"([?!]*)$", 1)
    lost = F.greatest(-F.col("swing").cast("double"), F.lit(0.0))
    return rated.groupBy(bucket(F.when(F.col("white") == 1, F.col("white_elo")).otherwise(F.col("black_elo"))).alias("player_elo")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_if(mark == "?!").alias("inaccuracies"), F.count_if(mark == "?").alias("mistakes"),
        F.count_if(mark == "??").alias("blunders"), F.count("swing").alias("scored"),
        F.avg(F.when(F.col("swing").isNotNull(), lost)).alias("mean_loss"))


def forced_mates(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Every forced mate in ``mate_in`` moves, its holder's rating and whether it was carried out.

    After a mate in n the holder has n of the next 2n - 1 plies, the first, third and so on. The mate
    is ``found`` if one of those mates, and missed if the game goes on that long or the opponent
    mates within it. Games that end earlier for another reason say nothing and drop out.

    The next mating ply of either side is carried backwards over each game once, so that one window
    serves every n. Only games with a mate evaluation are looked at.
    """
    ids = moves.where(F.col("eval").startswith("#")).select("game_id").distinct()
    in_order = Window.partitionBy("game_id").orderBy("move_number")
    plies = moves.join(ids, "game_id", "left_semi").select(
        "game_id", "move", "eval", "white", F.row_number().over(in_order).alias("ply"), F.count(F.lit(1)).over(Window.partitionBy("game_id")).alias("plies"))
    rest = Window.partitionBy("game_id").orderBy("ply").rowsBetween(1, Window.unboundedFollowing)
    upcoming = lambda odd: F.min(F.when(F.col("move").endswith("#") & (F.col("ply") % 2 == odd), F.col("ply"))).over(rest)
    mates = plies.withColumns({"even": upcoming(0), "odd": upcoming(1), "mate_in": F.regexp_extract("eval", r"^#-?([0-9]+)$", 1).try_cast("int")})
    for_white = ~F.col("eval").startswith("#-")
    chances = mates.where((F.col("mate_in") >= 1) & (F.col("white") == F.when(for_white, 0).otherwise(1)))
    last = F.col("ply") + 2 * F.col("mate_in").cast("long") - 1
    own, others = (F.when(F.col("ply") % 2 == k, F.col("odd")).otherwise(F.col("even")) for k in (0, 1))
    found = F.coalesce(own <= last, F.lit(False))
    return (chances.withColumn("found", found).where(F.col("found") | (last <= F.col("plies")) | F.coalesce(others <= last, F.lit(False)))
            .join(games.select("game_id", "white_elo", "black_elo"), "game_id")
            .select("game_id", "ply", "mate_in", F.when(for_white, F.col("white_elo")).otherwise(F.col("black_elo")).alias("holder_elo"), "found"))


def conversions(games: DataFrame, moves: DataFrame) -> DataFrame:
    """Every chance, last plies included, with ``converted``: the next ply has no
    evaluation (the mate was played), or there is no next ply and the holder won. Games
    missing from ``games`` count with a NULL result and rating."""
    ids = moves.where(F.col("eval").isin(*MATE_EVALS)).select("game_id").distinct()
    plies = with_next(moves.join(ids, on="game_id", how="left_semi"))
    chances = plies.where(is_chance())
    g = games.select("game_id", "result", "white_elo", "black_elo")
    won = ((F.col("eval") == "#1") & (F.col("result") == "1-0")) | ((F.col("eval") == "#-1") & (F.col("result") == "0-1"))
    converted = (F.col("next_eval") == "-") | (F.col("next_move").isNull() & won)
    return chances.join(g, on="game_id", how="left").select(
        "game_id", "move_number", "eval", holder_elo().alias("holder_elo"),
        F.coalesce(converted, F.lit(False)).alias("converted"))


def conversion_rate(games: DataFrame, moves: DataFrame) -> DataFrame:
    return conversions(games, moves).agg(
        F.count(F.lit(1)).alias("chances"), F.count_if("converted").alias("converted"),
    ).withColumn("conversion_rate", F.try_divide(F.col("converted").cast("double"), F.col("chances")))


def conversion_rate_by_elo(games: DataFrame, moves: DataFrame) -> DataFrame:
    return (
        conversions(games, moves)
        .groupBy(bucket(F.col("holder_elo"), 100).alias("fm_elo_floor"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if("converted").alias("fcm"))
        .withColumn("pct", F.col("fcm") / F.col("total"))
    )


def report_tables(games: DataFrame, moves: DataFrame, root: str) -> DataFrame:
    """Drop and recreate the four tables the reports share, stored below ``root``; one row
    per table with the rows written. Each is made from those stored before it."""
    spark, counts = games.sparkSession, []

    def stored(name: str, rows: DataFrame) -> DataFrame:
        counts.append((name, materialize(rows, name, f"{root}/{name}")))
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    with_mates = stored("one_move_cm_games", mate_games(games, moves))
    plies = stored("one_move_cm_game_moves", moves.join(with_mates.select("game_id"), "game_id", "left_semi").select(*MOVE_COLUMNS))
    stored("one_move_cm_moves", label_chances(plies))
    stored("one_move_cm_losses", find_reversals(with_mates, plies))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# Reports over the input tables -------------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "chess_games"), table(spark, tables_dir, "chess_moves")


def mate_in_one_games(spark, tables_dir):
    """Games in which either side could mate in one at some point."""
    return mate_games(*_tables(spark, tables_dir))


def mate_in_one_game_moves(spark, tables_dir):
    """Every ply of those games."""
    return mate_game_moves(*_tables(spark, tables_dir))


def mate_in_one_chances(spark, tables_dir):
    """Each mate-in-one chance with a next ply, labelled found or missed."""
    return mate_chances(*_tables(spark, tables_dir))


def mate_in_one_reversals(spark, tables_dir):
    """Chances answered by handing the opponent a mate in one."""
    return reversals(*_tables(spark, tables_dir))


def termination_breakdown(spark, tables_dir):
    """Checkmates, time forfeits and the rest, in one row."""
    return termination_split(*_tables(spark, tables_dir))


def mate_in_one_game_share(spark, tables_dir):
    """Games with and without a mate-in-one position."""
    return mate_game_share(*_tables(spark, tables_dir))


def chances_found_vs_missed(spark, tables_dir):
    """Chances found versus missed."""
    return found_vs_missed(mate_chances(*_tables(spark, tables_dir)))


def player_found_vs_missed(spark, tables_dir, player: str = "Kestrel_Vane"):
    """Chances found versus missed in one player's games (both sides' chances)."""
    games, moves = _tables(spark, tables_dir)
    theirs = games.where((F.col("white") == player) | (F.col("black") == player)).select("game_id")
    return found_vs_missed(mate_chances(games, moves).join(theirs, on="game_id", how="left_semi"))


def player_own_chances(spark, tables_dir, player: str = "Kestrel_Vane"):
    """Chances that one player held, found versus missed, in number and percent."""
    games, moves = _tables(spark, tables_dir)
    theirs = games.where((F.col("white") == player) | (F.col("black") == player))
    held = _with_games(mate_chances(theirs, moves), theirs).where(holder_name() == player)
    counts = found_vs_missed(held)
    total = counts.agg(F.sum("chances")).scalar()
    return counts.withColumn("pct", F.lit(100.0) * F.col("chances") / total)


def forced_mate_found_by_elo(spark, tables_dir):
    """Percent of forced mates carried out, per number of moves and rating bucket of the holder."""
    return forced_mates(*_tables(spark, tables_dir)).groupBy("mate_in", bucket(F.col("holder_elo")).alias("player_elo")).agg(
        F.count(F.lit(1)).alias("chances"), (F.lit(100.0) * F.count_if("found") / F.count(F.lit(1))).alias("checkmate_found_pct"))


def move_quality_by_elo(spark, tables_dir):
    """Marked mistakes and mean evaluation lost per rating bucket of the mover."""
    return move_quality(*_tables(spark, tables_dir))


def found_rate_by_game_type(spark, tables_dir):
    """Percent of chances found per game type."""
    games, moves = _tables(spark, tables_dir)
    return found_rate(mate_chances(games, moves), games, by_type=True, by_elo=False)


def found_rate_by_elo(spark, tables_dir):
    """Percent of chances found per 100-point bucket of the holder's rating."""
    games, moves = _tables(spark, tables_dir)
    return found_rate(mate_chances(games, moves), games, by_type=False, by_elo=True)


def found_rate_by_type_and_elo(spark, tables_dir):
    """Percent of chances found per game type and rating bucket, in one aggregation."""
    games, moves = _tables(spark, tables_dir)
    return found_rate(mate_chances(games, moves), games, by_type=True, by_elo=True)


def missed_chance_results(spark, tables_dir):
    """Holder's result in games with a missed chance."""
    games, moves = _tables(spark, tables_dir)
    return result_after_miss(mate_chances(games, moves), games)


def highest_rated_reversals(spark, tables_dir, k: int = 10):
    """The reversals with the highest-rated holders."""
    return top_reversals(reversals(*_tables(spark, tables_dir)), k)


def reversal_rate(spark, tables_dir):
    """Reversals stated as one in N games."""
    games, moves = _tables(spark, tables_dir)
    return reversal_frequency(games, reversals(games, moves))


def perfect_finisher_ranking(spark, tables_dir, k: int = 10):
    """Holders who converted every chance, most chances first."""
    games, moves = _tables(spark, tables_dir)
    return perfect_finishers(mate_chances(games, moves), games, k)


def largest_eval_swings(spark, tables_dir, k: int = 25):
    """The largest single-ply evaluation gains for the mover."""
    return eval_swings(table(spark, tables_dir, "chess_moves"), k=k)


def chance_conversion_rate(spark, tables_dir):
    """Share of chances converted, last plies included."""
    return conversion_rate(*_tables(spark, tables_dir))


def chance_conversion_by_elo(spark, tables_dir):
    """Conversion per rating bucket of the holder."""
    return conversion_rate_by_elo(*_tables(spark, tables_dir))


def chess_report_tables(spark, tables_dir):
    """Materialise the four shared report tables below the working folder."""
    games, moves = _tables(spark, tables_dir)
    return report_tables(games, moves, work_path(spark, "chess_reports"))
