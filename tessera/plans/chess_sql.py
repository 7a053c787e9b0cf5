"""Result SQL (DuckDB dialect) for the chess reports over ``chess_games`` and
``chess_moves``."""

_BASE = """
mg AS (
  SELECT * FROM chess_games WHERE game_id IN (SELECT game_id FROM chess_moves WHERE eval IN ('#1', '#-1'))
), mgm AS (
  SELECT * FROM chess_moves WHERE game_id IN (SELECT game_id FROM mg)
), nxt AS (
  SELECT *, lead(move) OVER w AS next_move, lead(eval) OVER w AS next_eval
  FROM mgm WINDOW w AS (PARTITION BY game_id ORDER BY move_number)
), chances AS (
  SELECT game_id, move_number, move, eval, white, month,
    CASE WHEN ends_with(next_move, '#') THEN 'found' ELSE 'missed' END AS checkmate_in_one_found
  FROM nxt
  WHERE ((eval = '#1' AND white = 0) OR (eval = '#-1' AND white = 1)) AND next_move IS NOT NULL
), rev AS (
  SELECT CASE WHEN n.eval = '#1' THEN g.white_elo ELSE g.black_elo END AS losing_elo,
    n.game_id, n.move_number, n.move, n.eval, n.white, n.month, n.next_eval
  FROM nxt n JOIN chess_games g USING (game_id)
  WHERE (n.eval = '#1' AND n.white = 0 AND n.next_eval = '#-1') OR (n.eval = '#-1' AND n.white = 1 AND n.next_eval = '#1')
), cg AS (
  SELECT c.*, g.game_type, g.white AS white_name, g.black AS black_name, g.result,
    CASE WHEN c.eval = '#1' THEN g.white_elo ELSE g.black_elo END AS h_elo,
    CASE WHEN c.eval = '#1' THEN g.white ELSE g.black END AS h_name
  FROM chances c JOIN chess_games g USING (game_id)
), allnxt AS (
  SELECT *, lead(move) OVER w AS next_move, lead(eval) OVER w AS next_eval
  FROM chess_moves WINDOW w AS (PARTITION BY game_id ORDER BY move_number)
), conv AS (
  SELECT n.*, CASE WHEN n.eval = '#1' THEN g.white_elo ELSE g.black_elo END AS h_elo,
    coalesce(n.next_eval = '-' OR (n.next_move IS NULL AND
      ((n.eval = '#1' AND g.result = '1-0') OR (n.eval = '#-1' AND g.result = '0-1'))), false) AS converted
  FROM allnxt n LEFT JOIN chess_games g USING (game_id)
  WHERE (n.eval = '#1' AND n.white = 0) OR (n.eval = '#-1' AND n.white = 1)
)"""


def _q(body: str) -> str:
    return "WITH " + _BASE + " " + body


MATE_GAMES_SQL = _q("SELECT game_id, game_type, utc_date, utc_time, white, black, result, white_elo, black_elo, termination, month FROM mg")
MATE_GAME_MOVES_SQL = _q("SELECT * FROM mgm")
CHANCES_SQL = _q("SELECT * FROM chances")
REVERSALS_SQL = _q("SELECT * FROM rev")
TERMINATION_SQL = _q("""SELECT cm AS checkmate, tf AS time_forfeit, total - cm - tf AS resignation FROM (
  SELECT count(*) FILTER (WHERE game_id IN (SELECT game_id FROM chess_moves WHERE ends_with(move, '#'))) AS cm,
         count(*) FILTER (WHERE termination = 'Time forfeit') AS tf, count(*) AS total FROM chess_games)""")
GAME_SHARE_SQL = _q("""SELECT CASE WHEN game_id IN (SELECT game_id FROM mg) THEN 'True' ELSE 'False' END
  AS game_has_checkmate_in_one, count(*) AS games FROM chess_games GROUP BY 1""")
FOUND_VS_MISSED_SQL = _q("SELECT checkmate_in_one_found, count(*) AS chances FROM chances GROUP BY 1")
PLAYER_FOUND_VS_MISSED_SQL = _q("""SELECT checkmate_in_one_found, count(*) AS chances FROM chances
  WHERE game_id IN (SELECT game_id FROM chess_games WHERE white = 'Kestrel_Vane' OR black = 'Kestrel_Vane') GROUP BY 1""")
FOUND_RATE_BY_TYPE_SQL = _q("""SELECT game_type,
  100.0 * count(*) FILTER (WHERE checkmate_in_one_found = 'found') / count(*) AS checkmate_found_pct FROM cg GROUP BY 1""")
FOUND_RATE_BY_ELO_SQL = _q("""SELECT CAST(floor(h_elo / 100) * 100 AS INTEGER) AS player_elo,
  100.0 * count(*) FILTER (WHERE checkmate_in_one_found = 'found') / count(*) AS checkmate_found_pct FROM cg GROUP BY 1""")
FOUND_RATE_BY_TYPE_AND_ELO_SQL = _q("""SELECT game_type, CAST(floor(h_elo / 100) * 100 AS INTEGER) AS player_elo,
  100.0 * count(*) FILTER (WHERE checkmate_in_one_found = 'found') / count(*) AS checkmate_found_pct FROM cg GROUP BY 1, 2""")
RESULT_AFTER_MISS_SQL = _q("""SELECT CASE
    WHEN (eval = '#1' AND result = '1-0') OR (eval = '#-1' AND result = '0-1') THEN 'win'
    WHEN (eval = '#1' AND result = '0-1') OR (eval = '#-1' AND result = '1-0') THEN 'loss'
    WHEN result = '1/2-1/2' THEN 'draw' ELSE 'error' END AS game_result, count(DISTINCT game_id) AS games
  FROM cg WHERE checkmate_in_one_found = 'missed' GROUP BY 1""")
TOP_REVERSALS_SQL = _q("SELECT * FROM rev ORDER BY losing_elo DESC NULLS LAST, game_id, move_number LIMIT 10")
REVERSAL_FREQUENCY_SQL = _q("""SELECT games, reversals, one_in,
  '1 in ' || one_in || ' games go from checkmate in one to losing by checkmate in one the next turn' AS message
  FROM (SELECT g AS games, r AS reversals, CASE WHEN r > 0 THEN g // r END AS one_in
        FROM (SELECT (SELECT count(*) FROM chess_games) AS g, (SELECT count(*) FROM rev) AS r))""")
PERFECT_FINISHERS_SQL = _q("""SELECT player_name, max_player_elo, checkmate_in_one_games, pct_checkmate_in_one_found FROM (
  SELECT h_name AS player_name, max(h_elo) AS max_player_elo, count(*) AS checkmate_in_one_games,
    (100 * count(*) FILTER (WHERE checkmate_in_one_found = 'found')) // count(*) AS pct_checkmate_in_one_found,
    count(*) FILTER (WHERE checkmate_in_one_found = 'found') AS f
  FROM cg GROUP BY 1) WHERE f = checkmate_in_one_games
  ORDER BY checkmate_in_one_games DESC, max_player_elo DESC NULLS LAST, player_name LIMIT 10""")
EVAL_SWINGS_SQL = """
WITH s AS (
  SELECT game_id, move_number, move, white, TRY_CAST(eval AS DECIMAL(18,6)) AS now,
    lag(TRY_CAST(eval AS DECIMAL(18,6))) OVER (PARTITION BY game_id ORDER BY move_number) AS prev
  FROM chess_moves)
SELECT game_id, move_number, move, white, CAST(prev AS DOUBLE) AS prev_eval, CAST(now AS DOUBLE) AS eval_score,
  CAST(CASE WHEN white = 0 THEN prev - now ELSE now - prev END AS DOUBLE) AS swing
FROM s WHERE prev IS NOT NULL AND now IS NOT NULL AND abs(now) < 10 AND abs(prev) < 10
ORDER BY CASE WHEN white = 0 THEN prev - now ELSE now - prev END DESC, game_id, move_number LIMIT 25"""
CONVERSION_RATE_SQL = _q("""SELECT count(*) AS chances, count(*) FILTER (WHERE converted) AS converted,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE converted)) / count(*) END AS conversion_rate FROM conv""")
CONVERSION_BY_ELO_SQL = _q("""SELECT CAST(floor(h_elo / 100) * 100 AS INTEGER) AS fm_elo_floor, count(*) AS total,
  count(*) FILTER (WHERE converted) AS fcm, (count(*) FILTER (WHERE converted)) / count(*) AS pct FROM conv GROUP BY 1""")

PLAYER_OWN_CHANCES_SQL = _q("""SELECT checkmate_in_one_found, count(*) AS chances, 100.0 * count(*) / sum(count(*)) OVER () AS pct
  FROM cg WHERE h_name = 'Kestrel_Vane' GROUP BY 1""")
# Each forced mate with the plies it leaves, one by one.
FORCED_MATES_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY move_number) AS ply, count(*) OVER (PARTITION BY game_id) AS plies
           FROM chess_moves),
c AS (SELECT game_id, ply, plies, CAST(regexp_extract(eval, '[0-9]+') AS INTEGER) AS n, starts_with(eval, '#-') AS black FROM p
      WHERE regexp_full_match(eval, '#-?[0-9]+') AND white = CASE WHEN starts_with(eval, '#-') THEN 1 ELSE 0 END),
s AS (SELECT c.game_id, c.ply, any_value(c.n) AS n, any_value(c.black) AS black, any_value(c.ply + 2 * c.n - 1 <= c.plies) AS whole,
        coalesce(bool_or(ends_with(p.move, '#') AND (p.ply - c.ply) % 2 = 1), false) AS found,
        coalesce(bool_or(ends_with(p.move, '#') AND (p.ply - c.ply) % 2 = 0), false) AS lost
      FROM c LEFT JOIN p ON p.game_id = c.game_id AND p.ply > c.ply AND p.ply <= c.ply + 2 * c.n - 1
      WHERE c.n > 0 GROUP BY 1, 2)
SELECT n AS mate_in, CAST(floor(CASE WHEN s.black THEN black_elo ELSE white_elo END / 100) * 100 AS INTEGER) AS player_elo,
  count(*) AS chances, 100.0 * count(*) FILTER (WHERE found) / count(*) AS checkmate_found_pct
FROM s JOIN chess_games g USING (game_id) WHERE found OR whole OR lost GROUP BY 1, 2"""
MOVE_QUALITY_SQL = """
WITH s AS (SELECT *, TRY_CAST(eval AS DECIMAL(18,6)) AS now,
             lag(TRY_CAST(eval AS DECIMAL(18,6))) OVER (PARTITION BY game_id ORDER BY move_number) AS prev FROM chess_moves),
r AS (SELECT move, CAST(floor(CASE WHEN s.white = 1 THEN white_elo ELSE black_elo END / 100) * 100 AS INTEGER) AS player_elo,
        regexp_extract(move, '[?!]*$') AS mark,
        CASE WHEN abs(now) < 10 AND abs(prev) < 10 THEN greatest(CASE WHEN s.white = 1 THEN prev - now ELSE now - prev END, 0) END AS lost
      FROM s JOIN chess_games g USING (game_id))
SELECT player_elo, count(*) AS moves, count(*) FILTER (WHERE mark = '?!') AS inaccuracies, count(*) FILTER (WHERE mark = '?') AS mistakes,
  count(*) FILTER (WHERE mark = '??') AS blunders, count(lost) AS scored, avg(CAST(lost AS DOUBLE)) AS mean_loss FROM r GROUP BY 1"""
