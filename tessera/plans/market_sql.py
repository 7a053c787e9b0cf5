"""Result SQL (DuckDB dialect) stating what each market report returns, over the input
tables registered as views under their own names. Used to check the Spark jobs."""

# Feed lines to typed events, with the exact-form rules of parse_feed_lines.
_EVENTS = r"""
src AS (
  SELECT source_file, regexp_replace(line, '\r$', '') AS text,
         regexp_matches(source_file, '(^|/)feeds/csv/') AS is_csv,
         regexp_matches(source_file, '(^|/)feeds/json/') AS is_json
  FROM tick_lines
), dec AS (
  SELECT source_file, text,
         CASE WHEN is_csv THEN string_split(text, ',') END AS c,
         CASE WHEN is_json AND json_valid(text) AND json_type(text) = 'OBJECT'
                   AND NOT regexp_matches(text, ',\s*[}\]]') THEN text END AS j
  FROM src
), raw AS (
  SELECT source_file, text,
    coalesce(c[1], json_extract_string(j, '$.trade_dt')) AS s_dt,
    coalesce(c[2], json_extract_string(j, '$.file_tm')) AS s_arr,
    coalesce(c[3], json_extract_string(j, '$.event_type')) AS rec_type,
    coalesce(c[4], json_extract_string(j, '$.symbol')) AS symbol,
    coalesce(c[5], json_extract_string(j, '$.event_tm')) AS s_tm,
    coalesce(c[6], json_extract_string(j, '$.event_seq_nb')) AS s_seq,
    coalesce(c[7], json_extract_string(j, '$.exchange')) AS exchange,
    coalesce(c[9], json_extract_string(j, '$.price')) AS s_tp,
    coalesce(c[8], json_extract_string(j, '$.bid_pr')) AS s_bp,
    coalesce(c[9], json_extract_string(j, '$.bid_size')) AS s_bs,
    coalesce(c[10], json_extract_string(j, '$.ask_pr')) AS s_ap,
    coalesce(c[11], json_extract_string(j, '$.ask_size')) AS s_as
  FROM dec
), typed AS (
  SELECT source_file, text, rec_type, symbol, exchange,
    CASE WHEN regexp_full_match(s_dt, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(s_dt AS DATE) END AS trade_dt,
    CASE WHEN regexp_full_match(s_arr, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}') THEN TRY_CAST(s_arr AS TIMESTAMP) END AS arrival_tm,
    CASE WHEN regexp_full_match(s_tm, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}') THEN TRY_CAST(s_tm AS TIMESTAMP) END AS event_tm,
    CASE WHEN regexp_full_match(s_seq, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(s_seq) AS INTEGER) END AS event_seq_nb,
    TRY_CAST(s_tp AS DECIMAL(18,6)) AS trade_pr,
    TRY_CAST(s_bp AS DECIMAL(18,6)) AS bid_pr,
    CASE WHEN regexp_full_match(s_bs, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(s_bs) AS INTEGER) END AS bid_size,
    TRY_CAST(s_ap AS DECIMAL(18,6)) AS ask_pr,
    CASE WHEN regexp_full_match(s_as, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(s_as) AS INTEGER) END AS ask_size
  FROM raw
), flagged AS (
  SELECT *,
    coalesce(trade_dt IS NOT NULL AND arrival_tm IS NOT NULL AND symbol IS NOT NULL AND event_tm IS NOT NULL
             AND event_seq_nb IS NOT NULL AND exchange IS NOT NULL, false) AS common_ok
  FROM typed
), checked AS (
  SELECT *,
    coalesce(rec_type = 'T' AND common_ok AND trade_pr IS NOT NULL, false) AS t_ok,
    coalesce(rec_type = 'Q' AND common_ok AND bid_pr IS NOT NULL AND bid_size IS NOT NULL
             AND ask_pr IS NOT NULL AND ask_size IS NOT NULL, false) AS q_ok
  FROM flagged
), events AS (
  SELECT
    CASE WHEN t_ok OR q_ok THEN trade_dt END AS trade_dt,
    CASE WHEN t_ok OR q_ok THEN rec_type END AS rec_type,
    CASE WHEN t_ok OR q_ok THEN symbol END AS symbol,
    CASE WHEN t_ok OR q_ok THEN exchange END AS exchange,
    CASE WHEN t_ok OR q_ok THEN event_tm END AS event_tm,
    CASE WHEN t_ok OR q_ok THEN event_seq_nb END AS event_seq_nb,
    CASE WHEN t_ok OR q_ok THEN arrival_tm END AS arrival_tm,
    CASE WHEN t_ok THEN trade_pr END AS trade_pr,
    CASE WHEN q_ok THEN bid_pr END AS bid_pr,
    CASE WHEN q_ok THEN bid_size END AS bid_size,
    CASE WHEN q_ok THEN ask_pr END AS ask_pr,
    CASE WHEN q_ok THEN ask_size END AS ask_size,
    CASE WHEN t_ok OR q_ok THEN rec_type ELSE 'B' END AS partition,
    CASE WHEN t_ok OR q_ok THEN NULL ELSE text END AS meta_data,
    source_file
  FROM checked
)"""

_TRADES = _EVENTS + r""", trades AS (
  SELECT trade_dt, symbol, exchange, event_seq_nb, event_tm, arrival_tm, trade_pr
  FROM events WHERE partition = 'T'
  QUALIFY arrival_tm = min(arrival_tm) OVER (PARTITION BY trade_dt, symbol, exchange, event_seq_nb, event_tm)
), quotes AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size
  FROM events WHERE partition = 'Q'
), averaged AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
    CAST(avg(trade_pr) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
         RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW) AS DOUBLE) AS mov_avg_pr
  FROM trades
), closes AS (
  SELECT CAST(trade_dt + INTERVAL 1 DAY AS DATE) AS trade_dt, symbol, exchange,
    arg_max(trade_pr, (event_seq_nb, event_tm, trade_pr)) AS last_trade_pr
  FROM trades GROUP BY trade_dt, symbol, exchange
)"""

# As-of match by brute force: every strictly earlier trade of the same book, best one kept.
_ENRICH = r""", q AS (
  SELECT row_number() OVER () AS qid, * FROM {quotes}
), enriched AS (
  SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange, q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
    a.trade_pr AS last_trade_pr, a.mov_avg_pr AS last_mov_avg_pr
  FROM q LEFT JOIN averaged a
    ON a.trade_dt = q.trade_dt AND a.symbol = q.symbol AND a.exchange = q.exchange AND a.event_tm < q.event_tm
  QUALIFY row_number() OVER (PARTITION BY q.qid
          ORDER BY a.event_tm DESC NULLS LAST, a.event_seq_nb DESC, a.trade_pr DESC) = 1
), movement AS (
  SELECT e.*, e.bid_pr - c.last_trade_pr AS bid_pr_mv, e.ask_pr - c.last_trade_pr AS ask_pr_mv
  FROM enriched e LEFT JOIN closes c USING (trade_dt, symbol, exchange)
)"""

_REDUCED = r""", reduced AS (
  SELECT * FROM quotes
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_seq_nb, event_tm
          ORDER BY arrival_tm, bid_pr DESC, ask_pr DESC, bid_size DESC, ask_size DESC) = 1
)"""

TICK_EVENTS_SQL = "WITH " + _EVENTS + " SELECT * EXCLUDE (source_file) FROM events"
QUARANTINE_SQL = "WITH " + _EVENTS + """ SELECT source_file, count(*) AS lines,
  count(*) FILTER (WHERE partition = 'T') AS trades, count(*) FILTER (WHERE partition = 'Q') AS quotes,
  count(*) FILTER (WHERE partition = 'B') AS bad, (count(*) FILTER (WHERE partition = 'B')) / count(*) AS bad_share
  FROM events GROUP BY source_file"""
CLEAN_TRADES_SQL = "WITH " + _TRADES + " SELECT * FROM trades"
QUOTE_LANDING_SQL = "WITH " + _TRADES + " SELECT * FROM quotes"
MOVING_AVERAGE_SQL = "WITH " + _TRADES + " SELECT * FROM averaged"
PRIOR_CLOSE_SQL = "WITH " + _TRADES + " SELECT * FROM closes"
QUOTE_ENRICHMENT_SQL = ("WITH " + _TRADES + _ENRICH.format(quotes="quotes")
                        + " SELECT * FROM enriched")
QUOTE_MOVEMENT_SQL = ("WITH " + _TRADES + _ENRICH.format(quotes="quotes")
                      + " SELECT * FROM movement")
END_OF_DAY_SQL = ("WITH " + _TRADES + _REDUCED + _ENRICH.format(quotes="reduced")
                  + " SELECT * FROM movement")

REDELIVERIES_SQL = "WITH " + _EVENTS + """, t AS (SELECT * FROM events WHERE partition = 'T'),
k AS (SELECT trade_dt, symbol, exchange, event_seq_nb, event_tm, count(*) AS n, min(arrival_tm) AS first
      FROM t GROUP BY ALL),
rep AS (SELECT trade_dt, symbol, exchange, count(*) AS redelivered_events FROM k WHERE n > 1 GROUP BY ALL),
dro AS (SELECT t.trade_dt, t.symbol, t.exchange, count(*) AS dropped_rows FROM t
        JOIN k USING (trade_dt, symbol, exchange, event_seq_nb, event_tm) WHERE t.arrival_tm > k.first GROUP BY ALL)
SELECT coalesce(rep.trade_dt, dro.trade_dt) AS trade_dt, coalesce(rep.symbol, dro.symbol) AS symbol,
  coalesce(rep.exchange, dro.exchange) AS exchange, coalesce(redelivered_events, 0) AS redelivered_events,
  coalesce(dropped_rows, 0) AS dropped_rows
FROM rep FULL JOIN dro ON rep.trade_dt = dro.trade_dt AND rep.symbol = dro.symbol AND rep.exchange = dro.exchange"""

LATEST_TRADES_SQL = "WITH " + _EVENTS + """ SELECT trade_dt, symbol, exchange, event_seq_nb, event_tm, arrival_tm, trade_pr
FROM events WHERE partition = 'T'
QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY trade_dt, symbol, exchange, event_seq_nb, event_tm)"""
PRICE_LAYOUT_SQL = TICK_EVENTS_SQL.replace("DECIMAL(18,6)", "DECIMAL(10,0)")
FEED_ACTIVITY_SQL = " UNION ALL ".join("SELECT * FROM (WITH " + _EVENTS.replace("FROM tick_lines", f"FROM {feed}") + f""" SELECT '{feed}' AS feed, trade_dt,
  count(*) FILTER (WHERE partition = 'T') AS trades, count(*) FILTER (WHERE partition = 'Q') AS quotes,
  count(*) FILTER (WHERE partition = 'B') AS bad FROM events GROUP BY trade_dt)""" for feed in ("tick_lines", "aligned_tick_lines"))
# The standing quote of each other exchange by brute force: of all earlier ones, the last.
TRADE_THROUGH_SQL = "WITH " + _TRADES + """, t AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM trades)),
s AS (SELECT t.id, q.bid_pr, q.ask_pr, t.trade_pr FROM t JOIN quotes q
      ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange <> t.exchange AND q.event_tm < t.event_tm
      QUALIFY row_number() OVER (PARTITION BY t.id, q.exchange ORDER BY q.event_tm DESC, q.event_seq_nb DESC, q.bid_pr DESC, q.ask_pr DESC) = 1),
g AS (SELECT id, max(greatest(trade_pr - ask_pr, bid_pr - trade_pr)) AS gap FROM s GROUP BY id)
SELECT trade_dt, symbol, exchange, count(*) AS trades, count(gap) AS compared, count(*) FILTER (WHERE gap > 0) AS through,
  100.0 * count(*) FILTER (WHERE gap > 0) / nullif(count(gap), 0) AS through_pct, max(gap) FILTER (WHERE gap > 0) AS worst_gap
FROM t LEFT JOIN g USING (id) GROUP BY ALL"""
