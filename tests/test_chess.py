"""Chess parsing and reports checked against result SQL at sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from tessera.plans import chess, chess_sql, pgn, pgn_sql
from tests.oracle import assert_same

CASES = [
    (pgn.pgn_eval_games, pgn_sql.EVAL_GAMES_SQL),
    (pgn.pgn_eval_coverage, pgn_sql.EVAL_COVERAGE_SQL),
    (pgn.pgn_games_parse, pgn_sql.GAMES_PARSE_SQL),
    (pgn.pgn_moves_parse, pgn_sql.MOVES_PARSE_SQL),
    (pgn.chess_key_violations, pgn_sql.KEY_VIOLATIONS_SQL),
    (pgn.complete_eval_moves, pgn_sql.COMPLETE_EVAL_MOVES_SQL),
    (pgn.ply_eval_share, pgn_sql.PLY_EVAL_SHARE_SQL),
    (chess.mate_in_one_games, chess_sql.MATE_GAMES_SQL),
    (chess.mate_in_one_game_moves, chess_sql.MATE_GAME_MOVES_SQL),
    (chess.mate_in_one_chances, chess_sql.CHANCES_SQL),
    (chess.mate_in_one_reversals, chess_sql.REVERSALS_SQL),
    (chess.termination_breakdown, chess_sql.TERMINATION_SQL),
    (chess.mate_in_one_game_share, chess_sql.GAME_SHARE_SQL),
    (chess.chances_found_vs_missed, chess_sql.FOUND_VS_MISSED_SQL),
    (chess.player_found_vs_missed, chess_sql.PLAYER_FOUND_VS_MISSED_SQL),
    (chess.found_rate_by_game_type, chess_sql.FOUND_RATE_BY_TYPE_SQL),
    (chess.found_rate_by_elo, chess_sql.FOUND_RATE_BY_ELO_SQL),
    (chess.found_rate_by_type_and_elo, chess_sql.FOUND_RATE_BY_TYPE_AND_ELO_SQL),
    (chess.missed_chance_results, chess_sql.RESULT_AFTER_MISS_SQL),
    (chess.highest_rated_reversals, chess_sql.TOP_REVERSALS_SQL),
    (chess.reversal_rate, chess_sql.REVERSAL_FREQUENCY_SQL),
    (chess.perfect_finisher_ranking, chess_sql.PERFECT_FINISHERS_SQL),
    (chess.largest_eval_swings, chess_sql.EVAL_SWINGS_SQL),
    (chess.chance_conversion_rate, chess_sql.CONVERSION_RATE_SQL),
    (chess.chance_conversion_by_elo, chess_sql.CONVERSION_BY_ELO_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_result_sql(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), tables, sql)
