"""Result SQL (DuckDB dialect) for the stock price reports."""

_COLS = ["open", "high", "low", "close", "volume", "adj_close"]

DAILY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT symbol, '{c}' AS column_name, count({c}) AS non_null, avg(CAST({c} AS DOUBLE)) AS mean,
  stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
  FROM daily_bars GROUP BY symbol""" for c in _COLS)

HIGH_VOLUME_RATIO_SQL = """
SELECT symbol, date, CASE WHEN volume <> 0 THEN high / volume END AS hv_ratio FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date, open NULLS LAST, high NULLS LAST, low NULLS LAST,
  close NULLS LAST, volume NULLS LAST, adj_close NULLS LAST) <= 20"""

PEAK_DAY_SQL = """
SELECT symbol, date, high FROM daily_bars WHERE high IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY high DESC, date) = 1"""

MEAN_CLOSE_SQL = "SELECT symbol, avg(close) AS mean_close FROM daily_bars GROUP BY symbol"
VOLUME_RANGE_SQL = "SELECT symbol, min(volume) AS min_volume, max(volume) AS max_volume FROM daily_bars GROUP BY symbol"
DAYS_CLOSE_BELOW_SQL = "SELECT symbol, count(*) FILTER (WHERE close < 60) AS days FROM daily_bars GROUP BY symbol"
SHARE_HIGH_ABOVE_SQL = "SELECT symbol, (count(*) FILTER (WHERE high > 80)) / count(*) AS share FROM daily_bars GROUP BY symbol"
HIGH_VOLUME_CORR_SQL = """
SELECT symbol, CASE WHEN stddev_samp(h) > 0 AND stddev_samp(v) > 0 THEN covar_samp(h, v) / (stddev_samp(h) * stddev_samp(v)) END AS corr
FROM (SELECT symbol, CASE WHEN high IS NOT NULL AND volume IS NOT NULL THEN high END AS h,
             CASE WHEN high IS NOT NULL AND volume IS NOT NULL THEN CAST(volume AS DOUBLE) END AS v FROM daily_bars)
GROUP BY symbol"""
YEARLY_HIGH_SQL = "SELECT symbol, CAST(year(date) AS INTEGER) AS year, max(high) AS max_high FROM daily_bars GROUP BY 1, 2"
MONTHLY_MEAN_CLOSE_SQL = "SELECT symbol, CAST(month(date) AS INTEGER) AS month, avg(close) AS mean_close FROM daily_bars GROUP BY 1, 2"

_MINUTES = r"""
p AS (
  SELECT file_name, line_no, regexp_extract(file_name, '([^/]+)$', 1) AS base, string_split(line, ',') AS f
  FROM minute_bar_lines
), t AS (
  SELECT file_name, line_no,
    nullif(regexp_extract(base, '^(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 1), '') AS symbol,
    TRY_CAST(nullif(regexp_extract(base, '^(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 2), '') AS DATE) AS date,
    CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
         THEN TRY_CAST(f[1] AS TIMESTAMPTZ) END AS ts,
    TRY_CAST(f[2] AS DOUBLE) AS open, TRY_CAST(f[3] AS DOUBLE) AS high, TRY_CAST(f[4] AS DOUBLE) AS low,
    TRY_CAST(f[5] AS DOUBLE) AS close, TRY_CAST(f[6] AS DOUBLE) AS adj_close,
    CASE WHEN regexp_full_match(f[7], '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS volume,
    len(f) AS n
  FROM p
), bars AS (
  SELECT symbol, date, CAST(ts AS TIMESTAMP) AS ts, open, high, low, close, adj_close, volume FROM t
  WHERE n = 7 AND symbol IS NOT NULL AND date IS NOT NULL AND ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY file_name, line_no) = 1
)"""
MINUTE_LANDING_SQL = "WITH " + _MINUTES + " SELECT * FROM bars"
MINUTE_PREVIEW_SQL = ("WITH " + _MINUTES + " SELECT * FROM bars "
                      "QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ts) <= 5")
DAILY_FROM_MINUTES_SQL = "WITH " + _MINUTES + """
SELECT symbol, date, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
  CAST(sum(volume) AS BIGINT) AS volume, arg_max(adj_close, ts) AS adj_close, count(*) AS minutes FROM bars GROUP BY 1, 2"""
PRICE_RISK_SQL = """
WITH d AS (SELECT symbol, date, max(adj_close) AS price FROM daily_bars
           WHERE isfinite(adj_close) AND adj_close > 0 GROUP BY 1, 2),
m AS (SELECT *, year(date) AS y, lag(price) OVER (PARTITION BY symbol ORDER BY date) AS before,
        max(price) OVER (PARTITION BY symbol, year(date) ORDER BY date) AS peak FROM d)
SELECT symbol, CAST(y AS INTEGER) AS year, count(*) AS days,
  100 * (arg_max(price, date) / coalesce(arg_min_null(before, date), arg_min(price, date)) - 1) AS return_pct,
  100 * stddev_samp(price / before - 1) AS volatility_pct, 100 * max(1 - price / peak) AS max_drawdown_pct
FROM m GROUP BY 1, 2"""
MEAN_PRICES_SQL = f"SELECT symbol, {', '.join(f'avg(CAST({c} AS DOUBLE)) AS {c}' for c in _COLS)} FROM daily_bars GROUP BY 1"
