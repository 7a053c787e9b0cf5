"""Hand-made games and plies with hand-computed report values (all names made up)."""

from __future__ import annotations

import pytest

from tessera.plans import chess

GAMES = [
    ("g1", "Blitz", None, "10:00:00", "A", "B", "1-0", 1500, 1600, "Normal", "m"),
    ("g2", "Bullet", None, "10:00:00", "C", "D", "0-1", 1450, None, "Normal", "m"),
    ("g3", "Blitz", None, "10:00:00", "E", "F", "1-0", 2000, 1900, "Normal", "m"),
    ("g4", "Classical", None, "10:00:00", "A", "F", "0-1", 1500, 1900, "Time forfeit", "m"),
    ("g5", "Blitz", None, "10:00:00", "E", "A", "1/2-1/2", 2000, 1500, "Normal", "m"),
]
MOVES = [
    ("g1", 1, "e4", "0.1", 1), ("g1", 2, "e5", "#1", 0), ("g1", 3, "Qh5#", "-", 1),
    ("g2", 3, "b3", "-0.5", 1), ("g2", 1, "e4", "#-1", 1), ("g2", 2, "a6", "#1", 0),
    ("g3", 1, "e4", "0.2", 1), ("g3", 2, "d5", "#1", 0),
    ("g4", 1, "d4", "0.3", 1),
    ("g5", 1, "e4", "0.3", 1), ("g5", 2, "e5", "0.1", 0), ("g5", 3, "Nf3", "0.8", 1), ("g5", 4, "Nc6", "12.0", 0),
    ("gX", 1, "e4", "#-1", 1), ("gX", 2, "e5", "-", 0),
]


@pytest.fixture(scope="module")
def tables(spark):
    games = spark.createDataFrame(GAMES, "game_id string, game_type string, utc_date date, utc_time string, "
                                         "white string, black string, result string, white_elo int, "
                                         "black_elo int, termination string, month string")
    moves = spark.createDataFrame([(*m, "m") for m in MOVES],
                                  "game_id string, move_number int, move string, eval string, white int, month string")
    return games, moves


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_mate_games_and_chances(tables):
    games, moves = tables
    assert _pairs(chess.mate_games(games, moves), "game_id") == [("g1",), ("g2",), ("g3",)]
    assert chess.mate_game_moves(games, moves).count() == 8
    chances = chess.mate_chances(games, moves)
    assert _pairs(chances, "game_id", "move_number", "checkmate_in_one_found") == [
        ("g1", 2, "found"), ("g2", 1, "missed"), ("g2", 2, "missed")]


def test_reversals_and_frequency(tables):
    games, moves = tables
    rev = chess.reversals(games, moves)
    assert _pairs(rev, "game_id", "move_number", "next_eval", "losing_elo") == [("g2", 1, "#1", None)]
    freq = chess.reversal_frequency(games, rev).first()
    assert (freq.games, freq.reversals, freq.one_in) == (5, 1, 5)
    assert freq.message == "1 in 5 games go from checkmate in one to losing by checkmate in one the next turn"
    none = chess.reversal_frequency(games, rev.limit(0)).first()
    assert none.one_in is None and none.message is None


def test_termination_and_share(tables):
    games, moves = tables
    t = chess.termination_split(games, moves).first()
    assert (t.checkmate, t.time_forfeit, t.resignation) == (1, 1, 3)
    assert _pairs(chess.mate_game_share(games, moves), "game_has_checkmate_in_one", "games") == [
        ("False", 2), ("True", 3)]


def test_rates(tables):
    games, moves = tables
    chances = chess.mate_chances(games, moves)
    by_elo = {r.player_elo: r.checkmate_found_pct for r in chess.found_rate(chances, games, False, True).collect()}
    assert by_elo == {1500: 100.0, None: 0.0, 1400: 0.0}
    by_type = {r.game_type: r.checkmate_found_pct for r in chess.found_rate(chances, games, True, False).collect()}
    assert by_type == {"Blitz": 100.0, "Bullet": 0.0}
    outcome = _pairs(chess.result_after_miss(chances, games), "game_result", "games")
    assert outcome == [("loss", 1), ("win", 1)]


def test_perfect_finishers(tables):
    games, moves = tables
    rows = chess.perfect_finishers(chess.mate_chances(games, moves), games).collect()
    assert [tuple(r) for r in rows] == [("A", 1500, 1, 100)]


def test_conversions(tables):
    games, moves = tables
    overall = chess.conversion_rate(games, moves).first()
    assert (overall.chances, overall.converted) == (5, 3)
    assert overall.conversion_rate == pytest.approx(0.6)
    by_elo = {r.fm_elo_floor: (r.total, r.fcm) for r in chess.conversion_rate_by_elo(games, moves).collect()}
    assert by_elo == {1500: (1, 1), None: (2, 1), 1400: (1, 0), 2000: (1, 1)}


def test_eval_swings(tables):
    _, moves = tables
    rows = chess.eval_swings(moves).collect()
    assert [(r.game_id, r.move_number) for r in rows] == [("g5", 3), ("g5", 2)]
    assert rows[0].swing == pytest.approx(0.7) and rows[1].swing == pytest.approx(0.2)


def test_report_tables(spark, tables, tmp_path):
    games, moves = tables
    counts = {r.table_name: r.rows for r in chess.report_tables(games, moves, str(tmp_path)).collect()}
    assert counts == {"one_move_cm_games": 3, "one_move_cm_game_moves": 8, "one_move_cm_moves": 3,
                      "one_move_cm_losses": 1}
    again = {r.table_name: r.rows for r in chess.report_tables(games, moves, str(tmp_path / "again")).collect()}
    assert again == counts
    assert spark.table("one_move_cm_losses").count() == 1
