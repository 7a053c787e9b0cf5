"""PGN records with hand-computed games and plies, and archives read back across splits."""

from __future__ import annotations

import bz2
import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import pgn

# A made-up game record for the test.
RECORD = """[Event "Rated Blitz game"]
[Site "https://example.org/g0000001"]
[White "ana"]
[Black "bo"]
[Result "0-1"]
[UTCDate "2020.03.01"]
[UTCTime "10:00:00"]
[WhiteElo "?"]
[BlackElo "1540"]
[WhiteRatingDiff "+5"]
[EventDate "2020.03.01"]
[Termination "Normal"]

1. f3 { [%eval -0.6] } 1... e5 { [%eval -0.55] } 2. g4?? { [%eval #-1] } 2... Qh4# 0-1
"""


def _records(spark, items):
    return spark.createDataFrame(items, "record_id long, archive string, record string")


def test_worked_record(spark):
    recs = _records(spark, [(1, "archive_standard_rated_2020-03.pgn.bz2", RECORD)])
    games = pgn.parse_games(recs).collect()
    assert len(games) == 1
    g = games[0]
    assert (g.game_type, g.game_id, g.white, g.black, g.result) == ("Blitz", "g0000001", "ana", "bo", "0-1")
    assert g.utc_date == dt.date(2020, 3, 1) and g.utc_time == "10:00:00"
    assert g.white_elo is None and g.black_elo == 1540 and g.termination == "Normal" and g.month == "2020-03"
    plies = [tuple(r) for r in pgn.parse_moves(recs).orderBy("move_number").collect()]
    assert plies == [
        ("g0000001", 1, "f3", "-0.6", 1, "2020-03"),
        ("g0000001", 2, "e5", "-0.55", 0, "2020-03"),
        ("g0000001", 3, "g4??", "#-1", 1, "2020-03"),
        ("g0000001", 4, "Qh4#", "-", 0, "2020-03"),
    ]


def test_crlf_wrapping_missing_tags_and_bare_scores(spark):
    text = RECORD.replace("[Termination \"Normal\"]\n", "").replace(
        "1... e5 { [%eval -0.55] }", "1... e5\n{ [%eval 2] }").replace("\n", "\r\n")
    recs = _records(spark, [(1, "archive_standard_rated_2020-03.pgn.bz2", text)])
    g = pgn.parse_games(recs).first()
    assert g.termination is None and g.white == "ana" and g.game_id == "g0000001"
    plies = [(r.move_number, r.move, r.eval) for r in pgn.parse_moves(recs).orderBy("move_number").collect()]
    assert plies == [(1, "f3", "-0.6"), (2, "e5", "-"), (3, "g4??", "#-1"), (4, "Qh4#", "-")]


def _long_game(plies: int) -> str:
    moves = []
    for i in range(plies):
        n = i // 2 + 1
        moves.append(f"{n}. a3 {{ [%eval 0.1] }}" if i % 2 == 0 else f"{n}... a6 {{ [%eval 0.2] }}")
    head = RECORD.split("\n\n")[0].replace("g0000001", f"len{plies}")
    return head + "\n\n" + " ".join(moves) + " 1-0\n"


def test_ply_cap(spark):
    recs = _records(spark, [(1, "a_2020-03.pgn", _long_game(399)), (2, "a_2020-03.pgn", _long_game(400))])
    counts = {r.game_id: r["count"] for r in pgn.parse_moves(recs).groupBy("game_id").count().collect()}
    assert counts == {"len399": 399}
    assert pgn.parse_games(recs).count() == 2


def test_incomplete_games_lose_all_moves(spark):
    moves = spark.createDataFrame([
        ("a", 1, "e4", "0.1", 1, "m"), ("a", 2, "e5", "-", 0, "m"),
        ("b", 1, "e4", "0.1", 1, "m"), ("b", 2, "Qh4#", "-", 0, "m"),
    ], "game_id string, move_number int, move string, eval string, white int, month string")
    assert sorted(r.game_id for r in pgn.drop_incomplete_games(moves).collect()) == ["b", "b"]


def test_key_violations(spark):
    recs = _records(spark, [(1, "a_2020-03.pgn", RECORD), (2, "a_2020-03.pgn", RECORD)])
    rows = pgn.chess_keys(pgn.parse_games(recs), pgn.parse_moves(recs)).collect()
    games = [r for r in rows if r.table_name == "games"]
    moves = [r for r in rows if r.table_name == "moves"]
    assert [(r.game_id, r.move_number, r.rows) for r in games] == [("g0000001", None, 2)]
    assert sorted(r.move_number for r in moves) == [1, 2, 3, 4] and all(r.rows == 2 for r in moves)


def test_archive_round_trip_across_splits(spark, tmp_path):
    # Many records in one bzip2 file, read with tiny splits: every record arrives whole.
    games = [_long_game(10 + i % 30).replace("len", f"g{i}-len") for i in range(400)]
    folder = tmp_path / "archives"
    folder.mkdir()
    with bz2.open(folder / "archive_standard_rated_2020-03.pgn.bz2", "wt") as f:
        f.write("".join(g + "\n" for g in games))
    with bz2.open(folder / "archive_standard_rated_2020-05.pgn.bz2", "wt") as f:
        f.write(RECORD.replace("%eval", "comment") + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        out = pgn.ingest_archives(spark, str(folder) + "/archive_standard_rated_{month}.pgn.bz2",
                                  "2020-02", "2020-05", str(tmp_path / "tables"), csv_rows_per_file=500)
        counts = {r.month: (r.games, r.moves) for r in out.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert counts == {"2020-03": (400, sum(10 + i % 30 for i in range(400))), "2020-05": (0, 0)}
    stored = spark.read.parquet(str(tmp_path / "tables" / "games"))
    assert stored.select("game_id").distinct().count() == 400
    csv_rows = spark.read.option("header", "true").csv(str(tmp_path / "tables" / "moves_csv"))
    assert csv_rows.count() == counts["2020-03"][1]
    per_file = csv_rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 500
