"""Stock price reports over daily bars, and the minute-bar landing job.

Per-symbol statistics are single aggregations (partial aggregation map-side, so a symbol
with a third of all rows is combined before the shuffle). "First n per group" reports
use ``row_number() <= n``, which Spark plans with a partial group limit before the
shuffle, so only n rows per symbol and task travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from tessera.functions.math import ratio
from tessera.operators.profile import column_profile
from tessera.operators.reshape import computed_once, pivot_tags
from tessera.plans.tables import table
from tessera.session import work_path
from tessera.sources.files import replace_partitions
from tessera.sources.text import read_lines

PRICE_COLUMNS = ["open", "high", "low", "close", "volume", "adj_close"]
BAR_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("date", DateType()), StructField("ts", TimestampType()),
    StructField("open", DoubleType()), StructField("high", DoubleType()), StructField("low", DoubleType()),
    StructField("close", DoubleType()), StructField("adj_close", DoubleType()), StructField("volume", LongType()),
])
BAR_COLUMNS = BAR_SCHEMA.fieldNames()


def profile(bars: DataFrame) -> DataFrame:
    """Typed summary of every numeric column per symbol (see ``column_profile``)."""
    return column_profile(bars, ["symbol"], PRICE_COLUMNS)


def first_days(bars: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` earliest rows of each symbol with ``hv_ratio`` = high / volume (NULL when
    volume is 0 or either is NULL). A repeated row may fill two places."""
    w = Window.partitionBy("symbol").orderBy(*[F.col(c).asc_nulls_last() for c in ["date", *PRICE_COLUMNS]])
    return (
        bars.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= n)
        .select("symbol", "date", ratio(F.col("high"), F.col("volume")).alias("hv_ratio"))
    )


def peak_days(bars: DataFrame) -> DataFrame:
    """Per symbol the date of the highest high (earliest date on ties) and that high."""
    best = F.min_by(F.struct("date", "high"), F.struct(-F.col("high"), F.col("date"))).alias("__p")
    return bars.where(F.col("high").isNotNull()).groupBy("symbol").agg(best).select("symbol", "__p.date", "__p.high")


def per_symbol(bars: DataFrame, *aggs: Column) -> DataFrame:
    return bars.groupBy("symbol").agg(*aggs)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL for fewer than two rows
    or a constant column instead of a division error."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


# Minute bars -------------------------------------------------------------------------

# ts text: yyyy-MM-dd HH:mm:ss with a UTC offset such as -05:00.
MINUTE_TS_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"
NUMBER_FORM = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
INT_FORM = r"^\s*[+-]?\d+\s*\z"


def _in_name(file: Column, part: int) -> Column:
    """The symbol (1) or the date (2) in the base name ``SYMBOL_yyyy-MM-dd.csv``, else an empty text."""
    return F.regexp_extract(F.regexp_extract(file, r"([^/]+)$", 1), r"^(.+)_(\d{4}-\d{2}-\d{2})\.csv\z", part)


def file_dates(lines: DataFrame, file_col: str = "file_name") -> list:
    """The dates in the names of the files that ``lines`` come from; nothing is parsed for it."""
    day = _in_name(F.col(file_col), 2)
    found = lines.select(F.when(day != "", day.try_cast("date")).alias("date")).distinct().where("date is not null")
    return sorted(r["date"] for r in found.collect())


def parse_minute_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line",
                       line_no_col: str | None = "line_no") -> DataFrame:
    """Headerless minute-bar CSV lines (file, line number, text) to typed bars.

    ``symbol`` and ``date`` come from the base name ``SYMBOL_yyyy-MM-dd.csv``; only lines
    of exactly seven fields that all parse become rows (headers, blank and truncated lines
    drop out). Copies of a file under other folders are the same file, so each
    (symbol, ts) is kept once: the copy from the first path, by an aggregate that combines
    map-side."""
    name, day = _in_name(F.col(file_col), 1), _in_name(F.col(file_col), 2)
    parts = F.split(F.col(line_col), ",", -1)

    def num(i: int) -> Column:
        s = F.get(parts, F.lit(i))
        return F.when(s.rlike(NUMBER_FORM), s.try_cast("double"))

    ts_text = F.get(parts, F.lit(0))
    vol = F.get(parts, F.lit(6))
    rows = lines.select(
        F.nullif(name, F.lit("")).alias("symbol"),
        F.when(day != "", day.try_cast("date")).alias("date"),
        F.when(ts_text.rlike(MINUTE_TS_FORM), F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))).alias("ts"),
        num(1).alias("open"), num(2).alias("high"), num(3).alias("low"), num(4).alias("close"),
        num(5).alias("adj_close"),
        F.when(vol.rlike(INT_FORM), vol.try_cast("bigint")).alias("volume"),
        F.size(parts).alias("__fields"),
        F.col(file_col).alias("__file"),
        (F.col(line_no_col) if line_no_col else F.lit(0)).alias("__line"),
    )
    ok = F.col("__fields") == 7
    for c in ("symbol", "date", "ts", "open", "high", "low", "close", "adj_close", "volume"):
        ok = ok & F.col(c).isNotNull()
    good = computed_once(rows).where(ok)
    # Copies carry the same rows; keep the one from the first file path, deterministically.
    values = [c for c in BAR_COLUMNS if c not in ("symbol", "ts")]
    pick = F.min_by(F.struct(*values), F.struct("__file", "__line")).alias("__v")
    return good.groupBy("symbol", "ts").agg(pick).select(
        "symbol", "__v.date", "ts", *[f"__v.{c}" for c in values if c != "date"]).select(*BAR_COLUMNS)


def land_minute_files(spark: SparkSession, paths: str | list[str], out: str) -> DataFrame:
    """Gather headerless minute-bar CSV files (wildcards allowed, any Hadoop filesystem)
    into the bar table at ``out``; copies of a file in other folders count once."""
    lines = read_lines(spark, paths)
    return land_minute_bars(lines, out, file_col="source_file", line_no_col=None)


def land_minute_bars(lines: DataFrame, out: str, file_col: str = "file_name",
                     line_no_col: str | None = "line_no") -> DataFrame:
    """Write parsed bars partitioned by ``date``, replacing only the dates in the files' names, and
    return the stored rows of those dates. A date whose files hold no valid line is emptied."""
    dates = file_dates(lines, file_col)
    replace_partitions(parse_minute_lines(lines, file_col=file_col, line_no_col=line_no_col), out, "date", dates)
    stored = lines.sparkSession.read.schema(BAR_SCHEMA).parquet(out)
    return stored.where(F.col("date").isin(dates)).select(*BAR_COLUMNS)


def roll_up(bars: DataFrame) -> DataFrame:
    """Minute bars to one bar per symbol and day: first open, highest high, lowest low, last close and
    adjusted close, total volume, and the number of minutes. One aggregate, combined before its shuffle."""
    first, last = (lambda c: F.min_by(c, "ts").alias(c)), (lambda c: F.max_by(c, "ts").alias(c))
    return bars.groupBy("symbol", "date").agg(
        first("open"), F.max("high").alias("high"), F.min("low").alias("low"), last("close"), F.sum("volume").alias("volume"),
        last("adj_close"), F.count(F.lit(1)).alias("minutes"))


def land_daily_bars(lines: DataFrame, root: str, file_col: str = "file_name", line_no_col: str | None = "line_no") -> DataFrame:
    """Land minute-bar lines below ``root`` as ``minute_bars`` and as ``daily_bars``, both by date, replacing
    only the dates in the files' names, and return the stored daily bars of those dates."""
    daily, dates = roll_up(land_minute_bars(lines, f"{root}/minute_bars", file_col, line_no_col)), file_dates(lines, file_col)
    replace_partitions(daily, f"{root}/daily_bars", "date", dates)
    stored = lines.sparkSession.read.schema(daily.schema).parquet(f"{root}/daily_bars")
    return stored.where(F.col("date").isin(dates)).select(*daily.columns)


def yearly_risk(bars: DataFrame) -> DataFrame:
    """Return, volatility and deepest fall of each symbol and calendar year, in percent.

    A date's price is the greatest valid ``adj_close`` among its rows, so repeated rows change nothing. Returns
    are measured from date to date, also across years. A year's return starts from the last price before
    it. Repeats are combined before the windows, which then hold one row per symbol and trading day.
    """
    price = F.col("adj_close").cast("double")
    valid = bars.where(price.isNotNull() & ~F.isnan(price) & (price > 0) & (price < float("inf")))
    daily = valid.groupBy("symbol", "date").agg(F.max(price).alias("price")).withColumn("year", F.year("date"))
    in_year = Window.partitionBy("symbol", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("date"))
    moved = daily.withColumn("before", before).withColumns({
        "change": F.col("price") / F.col("before") - 1, "fall": 1 - F.col("price") / F.max("price").over(in_year)})
    base = F.coalesce(F.min_by("before", "date"), F.min_by("price", "date"))
    return moved.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("days"), (100 * (F.max_by("price", "date") / base - 1)).alias("return_pct"),
        (100 * F.when(F.count("change") > 1, F.stddev_samp("change"))).alias("volatility_pct"), (100 * F.max("fall")).alias("max_drawdown_pct"))


def preview(bars: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest bars of each symbol and day."""
    w = Window.partitionBy("symbol", "date").orderBy("ts")
    return bars.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= n).select(*BAR_COLUMNS)


# Reports over the input tables -------------------------------------------------------

def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "daily_bars")


def daily_bar_profile(spark, tables_dir):
    """Typed summary statistics of every price column per symbol."""
    return profile(_bars(spark, tables_dir))


def high_volume_ratio(spark, tables_dir, n: int = 20):
    """High over volume for the first n days of each symbol."""
    return first_days(_bars(spark, tables_dir), n)


def peak_day(spark, tables_dir):
    """Date of each symbol's highest high (earliest on ties)."""
    return peak_days(_bars(spark, tables_dir))


def mean_close(spark, tables_dir):
    """Mean close per symbol."""
    return per_symbol(_bars(spark, tables_dir), F.avg("close").alias("mean_close"))


def volume_range(spark, tables_dir):
    """Smallest and largest daily volume per symbol."""
    return per_symbol(_bars(spark, tables_dir), F.min("volume").alias("min_volume"), F.max("volume").alias("max_volume"))


def days_close_below(spark, tables_dir, x: float = 60):
    """Days each symbol closed strictly below x."""
    return per_symbol(_bars(spark, tables_dir), F.count_if(F.col("close") < x).alias("days"))


def share_high_above(spark, tables_dir, x: float = 80):
    """Fraction of each symbol's days with a high strictly above x."""
    share = F.count_if(F.col("high") > x) / F.count(F.lit(1))
    return per_symbol(_bars(spark, tables_dir), share.alias("share"))


def high_volume_corr(spark, tables_dir):
    """Pearson correlation of high and volume per symbol."""
    return per_symbol(_bars(spark, tables_dir), pearson(F.col("high"), F.col("volume")).alias("corr"))


def yearly_high(spark, tables_dir):
    """Highest high per symbol and calendar year."""
    return (_bars(spark, tables_dir).groupBy("symbol", F.year("date").alias("year"))
            .agg(F.max("high").alias("max_high")))


def monthly_mean_close(spark, tables_dir):
    """Mean close per symbol and month number, pooled over years."""
    return (_bars(spark, tables_dir).groupBy("symbol", F.month("date").alias("month"))
            .agg(F.avg("close").alias("mean_close")))


def minute_bar_landing(spark, tables_dir):
    """Land the minute-bar lines as the bar table below the working folder."""
    return land_minute_bars(table(spark, tables_dir, "minute_bar_lines"), work_path(spark, "minute_bars"))


def minute_bar_preview(spark, tables_dir, n: int = 5):
    """The first n bars of each symbol and day."""
    return preview(parse_minute_lines(table(spark, tables_dir, "minute_bar_lines")), n)


def daily_bars_from_minutes(spark, tables_dir):
    """Daily bars rolled up from the minute-bar lines, both landed below the working folder."""
    return land_daily_bars(table(spark, tables_dir, "minute_bar_lines"), work_path(spark, "bars"))


def price_risk_report(spark, tables_dir):
    """Yearly return, volatility and deepest fall of every symbol."""
    return yearly_risk(_bars(spark, tables_dir))


def mean_price_table(spark, tables_dir):
    """The mean of every price column, one row per symbol."""
    return pivot_tags(profile(_bars(spark, tables_dir)), ["symbol"], "column_name", "mean", PRICE_COLUMNS)
