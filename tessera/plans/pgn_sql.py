"""Result SQL (DuckDB dialect) for the archive parsing reports, over the input tables
registered as views under their own names."""

_RECORDS = r"""
ev AS (
  SELECT record_id, archive, replace(record, chr(13), '') AS text,
         coalesce(nullif(regexp_extract(archive, '.*(\d{4}-\d{2})\.pgn', 1), ''), nullif(regexp_extract(archive, '.*(\d{4}-\d{2})', 1), '')) AS month
  FROM pgn_records WHERE contains(record, '%eval')
), hd AS (
  SELECT *, split_part(text, chr(10) || chr(10), 1) AS header FROM ev
)"""


def _tag(name: str) -> str:
    pattern = r"(?m)^\[" + name + r' "(.*)"\][ \t]*$'
    return (f"CASE WHEN regexp_matches(header, '{pattern}') "
            f"THEN regexp_extract(header, '{pattern}', 1) END")


_GAMES = _RECORDS + f""", tags AS (
  SELECT month, {_tag('Event')} AS event, {_tag('Site')} AS site, {_tag('UTCDate')} AS utc_date,
    {_tag('UTCTime')} AS utc_time, {_tag('White')} AS white, {_tag('Black')} AS black,
    {_tag('Result')} AS result, {_tag('WhiteElo')} AS white_elo, {_tag('BlackElo')} AS black_elo,
    {_tag('Termination')} AS termination
  FROM hd
), games AS (
  SELECT string_split(event, ' ')[2] AS game_type,
    CASE WHEN site IS NOT NULL THEN string_split(site, '/')[-1] END AS game_id,
    CASE WHEN regexp_full_match(replace(utc_date, '.', '-'), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN TRY_CAST(replace(utc_date, '.', '-') AS DATE) END AS utc_date,
    utc_time, white, black, result,
    CASE WHEN regexp_full_match(white_elo, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(white_elo) AS INTEGER) END AS white_elo,
    CASE WHEN regexp_full_match(black_elo, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(trim(black_elo) AS INTEGER) END AS black_elo,
    termination, month
  FROM tags
)"""

_MOVES = _RECORDS + f""", bodies AS (
  SELECT month,
    CASE WHEN regexp_matches(header, '(?m)^\\[Site "(.*)"\\][ \\t]*$')
         THEN string_split(regexp_extract(header, '(?m)^\\[Site "(.*)"\\][ \\t]*$', 1), '/')[-1] END AS game_id,
    string_split_regex(trim(regexp_replace(
        CASE WHEN strpos(text, chr(10) || chr(10)) > 0 THEN substr(text, strpos(text, chr(10) || chr(10)) + 2) END,
        '\\s+', ' ', 'g')), ' [0-9]+\\. | [0-9]+\\.\\.\\. ') AS plies
  FROM hd
), pieces AS (
  SELECT game_id, month, unnest(plies) AS piece, generate_subscripts(plies, 1) AS i
  FROM bodies WHERE len(plies) <= 399
), moves AS (
  SELECT game_id, CAST(i AS INTEGER) AS move_number,
    CASE WHEN i = 1 THEN string_split(piece, ' ')[2] ELSE string_split(piece, ' ')[1] END AS move,
    coalesce(nullif(regexp_extract(piece, '%eval (-?[0-9]+\\.[0-9]+|#-?[0-9]+)', 1), ''), '-') AS eval,
    CASE WHEN i % 2 = 1 THEN 1 ELSE 0 END AS white, month
  FROM pieces
)"""

EVAL_GAMES_SQL = "SELECT record_id, archive, record FROM pgn_records WHERE contains(record, '%eval')"

EVAL_COVERAGE_SQL = r"""
SELECT coalesce(nullif(regexp_extract(archive, '.*(\d{4}-\d{2})\.pgn', 1), ''), nullif(regexp_extract(archive, '.*(\d{4}-\d{2})', 1), '')) AS month, count(*) AS games,
       count(*) FILTER (WHERE contains(record, '%eval')) AS eval_games,
       count(*) FILTER (WHERE contains(record, '%eval')) / count(*) AS eval_share
FROM pgn_records GROUP BY 1"""

GAMES_PARSE_SQL = "WITH " + _GAMES + " SELECT * FROM games"
MOVES_PARSE_SQL = "WITH " + _MOVES + " SELECT * FROM moves"

KEY_VIOLATIONS_SQL = ("WITH " + _GAMES + "," + _MOVES.replace(_RECORDS, "", 1).lstrip(", ") + """
SELECT 'games' AS table_name, game_id, CAST(NULL AS INTEGER) AS move_number, count(*) AS rows
FROM games GROUP BY game_id HAVING count(*) > 1 OR game_id IS NULL
UNION ALL
SELECT 'moves', game_id, move_number, count(*)
FROM moves GROUP BY game_id, move_number HAVING count(*) > 1 OR game_id IS NULL OR move_number IS NULL""")

COMPLETE_EVAL_MOVES_SQL = """
SELECT * FROM chess_moves WHERE game_id NOT IN (
  SELECT game_id FROM chess_moves WHERE eval = '-' AND NOT ends_with(move, '#'))"""

PLY_EVAL_SHARE_SQL = """
SELECT month, count(*) AS plies, count(*) FILTER (WHERE eval <> '-') AS evaluated,
  count(*) FILTER (WHERE ends_with(move, '#')) AS mating,
  CASE WHEN count(*) FILTER (WHERE NOT ends_with(move, '#')) > 0
       THEN (count(*) FILTER (WHERE eval <> '-' AND NOT ends_with(move, '#')))
            / (count(*) FILTER (WHERE NOT ends_with(move, '#'))) END AS eval_share
FROM chess_moves GROUP BY month"""

OPENING_RESULTS_SQL = f"""
WITH hd AS (SELECT record_id, split_part(replace(record, chr(13), ''), chr(10) || chr(10), 1) AS header FROM pgn_records),
t AS (SELECT record_id, nullif(string_split({_tag('Site')}, '/')[-1], '') AS game_id, {_tag('ECO')} AS eco, {_tag('Result')} AS result FROM hd),
g AS (SELECT * FROM t QUALIFY game_id IS NULL OR row_number() OVER (PARTITION BY game_id ORDER BY record_id) = 1)
SELECT eco, count(*) AS games, count(*) FILTER (WHERE result = '1-0') AS white_wins, count(*) FILTER (WHERE result = '1/2-1/2') AS draws,
  count(*) FILTER (WHERE result = '0-1') AS black_wins, 100.0 * (count(*) FILTER (WHERE result = '1-0') + count(*) FILTER (WHERE result = '1/2-1/2') / 2)
    / nullif(count(*) FILTER (WHERE result IN ('1-0', '0-1', '1/2-1/2')), 0) AS white_score_pct FROM g GROUP BY 1"""
