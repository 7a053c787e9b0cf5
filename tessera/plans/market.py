"""Market tick jobs: raw exchange feed lines to enriched end-of-day quotes.

Stages, each a DataFrame function:

* ``parse_feed_lines``: CSV and JSON feed lines to one typed event table; every line that
  is not a complete trade or quote is quarantined in partition ``B`` with its text.
* ``clean_trades``: drop re-delivered trades, keeping the earliest arrival (ties all stay).
* ``land_quotes``: the quote columns, not deduplicated.
* ``moving_average``: trailing 30-minute mean trade price per symbol, exchange and day.
* ``prior_closes``: each day's closing trade price, keyed to the next calendar day.
* ``enrich_quotes``: as-of join of every quote to the latest strictly earlier trade.
* ``add_movement``: quote prices minus the prior close.
* ``end_of_day``: the whole job, landing every intermediate table.

Nothing here calls Python per row; parsing is ``split``/``from_json`` plus exact-form
casts, so the ingest is one map-only stage that scales with the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType,
)

from tessera.functions.math import ratio
from tessera.functions.parse import is_flat, json_object, strict_date, strict_decimal, strict_int, strict_timestamp
from tessera.operators.asof import asof_join
from tessera.operators.dedup import keep_first, keep_one
from tessera.operators.relational import union_aligned
from tessera.operators.timekeys import choose_buckets
from tessera.operators.windows import trailing_mean
from tessera.plans.tables import table
from tessera.session import work_path
from tessera.sources.files import replace_partitions, spread, write_partitioned
from tessera.sources.tables import register

PRICE = DecimalType(18, 6)

EVENT_SCHEMA = StructType([
    StructField("trade_dt", DateType()),
    StructField("rec_type", StringType()),
    StructField("symbol", StringType()),
    StructField("exchange", StringType()),
    StructField("event_tm", TimestampNTZType()),
    StructField("event_seq_nb", IntegerType()),
    StructField("arrival_tm", TimestampNTZType()),
    StructField("trade_pr", PRICE),
    StructField("bid_pr", PRICE),
    StructField("bid_size", IntegerType()),
    StructField("ask_pr", PRICE),
    StructField("ask_size", IntegerType()),
    StructField("partition", StringType()),
    StructField("meta_data", StringType()),
])
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()
TRADE_COLUMNS = ["trade_dt", "symbol", "exchange", "event_seq_nb", "event_tm", "arrival_tm", "trade_pr"]
QUOTE_COLUMNS = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
                 "bid_pr", "bid_size", "ask_pr", "ask_size"]
AVERAGE_COLUMNS = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "mov_avg_pr"]
CLOSE_COLUMNS = ["trade_dt", "symbol", "exchange", "last_trade_pr"]
ENRICHED_COLUMNS = ["trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", "bid_pr", "bid_size",
                    "ask_pr", "ask_size", "last_trade_pr", "last_mov_avg_pr"]
MOVEMENT_COLUMNS = ENRICHED_COLUMNS + ["bid_pr_mv", "ask_pr_mv"]
# An event is identified by its day, symbol, exchange, sequence number and event time.
EVENT_KEY = ["trade_dt", "symbol", "exchange", "event_seq_nb", "event_tm"]
BOOK = ["trade_dt", "symbol", "exchange"]

# JSON feed keys, all read as text: a value may be a string or a number.
JSON_FIELDS = StructType([StructField(k, StringType()) for k in (
    "trade_dt", "file_tm", "event_type", "symbol", "event_tm", "event_seq_nb", "exchange",
    "price", "bid_pr", "bid_size", "ask_pr", "ask_size",
)])


def parse_feed_lines(lines: DataFrame, file_col: str = "source_file", line_col: str = "line",
                     keep_source: bool = False, trade_price_index: int = 8, price_type: DecimalType = PRICE) -> DataFrame:
    """Feed lines (``file_col``, ``line_col``) to the 14-column event table.

    Lines of files under ``feeds/csv/`` are comma-separated: 0 trade_dt, 1 arrival_tm,
    2 rec_type, 3 symbol, 4 event_tm, 5 event_seq_nb, 6 exchange, then for a trade (T)
    7 size (unread) and 8 price, for a quote (Q) 7 bid_pr, 8 bid_size, 9 ask_pr,
    10 ask_size. Lines under ``feeds/json/`` are one object with the same names, except
    ``file_tm``, ``event_type`` and ``price``. A trailing carriage return is dropped.

    A line is good when its type is T or Q and every field that type uses is present and
    has its exact form (see ``tessera.functions.parse``). Good lines get ``partition`` =
    their type; every other line gets ``partition = 'B'``, its text in ``meta_data`` and
    NULL elsewhere, so good plus bad rows always equal the input lines.

    Feeds that put a trade's price elsewhere name its field with ``trade_price_index``. Prices have
    ``price_type``, rounded half up; a price that does not fit it makes its line bad.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    path = F.col(file_col)
    is_csv = path.rlike(r"(^|/)feeds/csv/")
    is_json = path.rlike(r"(^|/)feeds/json/")
    # Decode once per line (CSV lines are never handed to the JSON parser and vice versa).
    decoded = lines.select(
        path.alias("__source"),
        text.alias("__text"),
        F.when(is_csv, F.split(text, ",", -1)).alias("__c"),
        F.when(is_json & is_flat(json_object(text)), F.from_json(text, JSON_FIELDS)).alias("__j"),
    )
    c = F.col("__c")
    j = F.col("__j")

    def pick(pos: int, key: str):
        return F.coalesce(F.get(c, F.lit(pos)), j[key])

    def price(pos: int, key: str):
        return strict_decimal(pick(pos, key), price_type.precision, price_type.scale)

    typed = F.struct(
        "__source", "__text",
        strict_date(pick(0, "trade_dt")).alias("trade_dt"),
        strict_timestamp(pick(1, "file_tm")).alias("arrival_tm"),
        pick(2, "event_type").alias("rec_type"),
        pick(3, "symbol").alias("symbol"),
        strict_timestamp(pick(4, "event_tm")).alias("event_tm"),
        strict_int(pick(5, "event_seq_nb")).alias("event_seq_nb"),
        pick(6, "exchange").alias("exchange"),
        price(trade_price_index, "price").alias("trade_pr"),
        price(7, "bid_pr").alias("bid_pr"),
        strict_int(pick(8, "bid_size")).alias("bid_size"),
        price(9, "ask_pr").alias("ask_pr"),
        strict_int(pick(10, "ask_size")).alias("ask_size"),
    )
    # A second operator boundary: typing and the validity checks each get their own
    # generated method, which keeps both small enough for the JVM to compile.
    fields = decoded.select(F.inline(F.array(typed)))
    common = F.lit(True)
    for name in ("trade_dt", "arrival_tm", "symbol", "event_tm", "event_seq_nb", "exchange"):
        common = common & F.col(name).isNotNull()
    trade_ok = (F.col("rec_type") == "T") & common & F.col("trade_pr").isNotNull()
    quote_ok = ((F.col("rec_type") == "Q") & common & F.col("bid_pr").isNotNull() & F.col("bid_size").isNotNull()
                & F.col("ask_pr").isNotNull() & F.col("ask_size").isNotNull())
    # The validity flags are plain columns, computed once per line; the output below only
    # refers to them.
    checked = fields.select(
        "*",
        F.coalesce(trade_ok, F.lit(False)).alias("__t_ok"),
        F.coalesce(quote_ok, F.lit(False)).alias("__q_ok"),
    ).withColumn("__good", F.col("__t_ok") | F.col("__q_ok"))
    good, trade_ok, quote_ok = F.col("__good"), F.col("__t_ok"), F.col("__q_ok")
    event = F.struct(
        *[F.when(good, F.col(n)).alias(n) for n in
          ("trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm")],
        F.when(trade_ok, F.col("trade_pr")).alias("trade_pr"),
        *[F.when(quote_ok, F.col(n)).alias(n) for n in ("bid_pr", "bid_size", "ask_pr", "ask_size")],
        F.when(good, F.col("rec_type")).otherwise(F.lit("B")).alias("partition"),
        F.when(~good, F.col("__text")).alias("meta_data"),
        *([F.col("__source").alias("source_file")] if keep_source else []),
    )
    # The one-row ``inline`` is an optimizer barrier: a later filter (say, on partition)
    # stays above it instead of being inlined into the parsing expressions, so every line
    # is decoded exactly once however the events are used.
    return checked.select(F.inline(F.array(event)))


def quarantine_by_file(lines: DataFrame) -> DataFrame:
    """Per feed file: lines read, trades, quotes, quarantined lines and their share. A
    broken or truncated delivery shows up as a file with a high ``bad_share``."""
    events = parse_feed_lines(lines, keep_source=True)
    return events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("partition") == "T").alias("trades"),
        F.count_if(F.col("partition") == "Q").alias("quotes"),
        F.count_if(F.col("partition") == "B").alias("bad"),
    ).withColumn("bad_share", F.col("bad") / F.col("lines"))


def clean_trades(events: DataFrame) -> DataFrame:
    """Trades without re-deliveries: per event key, every row with the earliest arrival."""
    trades = events.where(F.col("partition") == "T").select(*TRADE_COLUMNS)
    return keep_first(trades, EVENT_KEY, [F.col("arrival_tm")])


def latest_trades(events: DataFrame) -> DataFrame:
    """Trades as last delivered: per event key, every row with the latest arrival. For feeds whose
    re-sent lines correct earlier ones."""
    trades = events.where(F.col("partition") == "T").select(*TRADE_COLUMNS)
    return keep_first(trades, EVENT_KEY, [F.desc("arrival_tm")])


def trade_throughs(trades: DataFrame, quotes: DataFrame, bucket_minutes: int | str | None = "auto") -> DataFrame:
    """Per day, symbol and exchange: trades, those another exchange was quoting for, and those done at a worse price than
    such a quote, with the largest difference. Equal trade rows count once.

    Every trade looks up the latest strictly earlier quote of each other exchange of its day in one as-of join, so it
    is copied once per exchange and never meets a list of quotes.
    """
    quoting = quotes.groupBy("trade_dt").agg(F.collect_set("exchange").alias("quoting"))
    asked = (trades.select(*TRADE_COLUMNS).distinct().join(quoting, "trade_dt", "left").withColumnRenamed("exchange", "own")
             .withColumn("exchange", F.explode_outer(F.filter("quoting", lambda x: x != F.col("own")))).drop("quoting"))
    found = asof_join(asked, quotes, BOOK, "event_tm", {"bid": "bid_pr", "ask": "ask_pr"}, ["event_seq_nb", "bid_pr", "ask_pr"],
                      bucket_minutes=bucket_minutes)
    gap = F.greatest(F.col("trade_pr") - F.col("ask"), F.col("bid") - F.col("trade_pr"))
    each = found.groupBy("own", *(c for c in TRADE_COLUMNS if c != "exchange")).agg(F.max(gap).alias("gap"))
    through = F.col("gap") > 0
    return each.groupBy("trade_dt", "symbol", F.col("own").alias("exchange")).agg(
        F.count(F.lit(1)).alias("trades"), F.count("gap").alias("compared"), F.count_if(through).alias("through"),
        (F.lit(100.0) * ratio(F.count_if(through), F.count("gap"))).alias("through_pct"),
        F.max(F.when(through, F.col("gap"))).cast("decimal(19,6)").alias("worst_gap"))


def redelivery_report(events: DataFrame) -> DataFrame:
    """Per day, symbol and exchange with re-delivered trades: the trade events delivered
    more than once, and the rows the dedup drops (deliveries later than the event's
    earliest arrival). Two aggregations only: copies of one (event, arrival) collapse
    map-side first, so even an event delivered millions of times is a few rows by the
    time it is shuffled."""
    trades = events.where(F.col("partition") == "T")
    per_arrival = trades.groupBy(*EVENT_KEY, "arrival_tm").agg(F.count(F.lit(1)).alias("__copies"))
    per_event = per_arrival.groupBy(*EVENT_KEY).agg(
        F.sum("__copies").alias("__rows"),
        F.min_by("__copies", "arrival_tm").alias("__kept"),
    )
    return per_event.groupBy(*BOOK).agg(
        F.count_if(F.col("__rows") > 1).alias("redelivered_events"),
        F.sum(F.col("__rows") - F.col("__kept")).alias("dropped_rows"),
    ).where(F.col("redelivered_events") > 0)


def land_quotes(events: DataFrame) -> DataFrame:
    """Quote events projected to their ten columns, every row kept."""
    return events.where(F.col("partition") == "Q").select(*QUOTE_COLUMNS)


def reduce_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per event key: the earliest arrival, then the highest bid_pr, ask_pr,
    bid_size and ask_size. A partial aggregate, so hot symbols combine map-side."""
    best = [F.col("arrival_tm"), -F.col("bid_pr"), -F.col("ask_pr"), -F.col("bid_size").cast("long"), -F.col("ask_size").cast("long")]
    return keep_one(quotes.select(*QUOTE_COLUMNS), EVENT_KEY, best).select(*QUOTE_COLUMNS)


def moving_average(trades: DataFrame, span_minutes: int = 30, bucket_minutes: int | str | None = "auto") -> DataFrame:
    """``mov_avg_pr``: mean trade price over ``[event_tm - span, event_tm]`` within the same
    day, symbol and exchange (both ends and equal-time rows included)."""
    out = trailing_mean(trades, BOOK, "event_tm", "trade_pr", span_minutes, "mov_avg_pr", bucket_minutes)
    return out.select(*AVERAGE_COLUMNS)


def prior_closes(trades: DataFrame) -> DataFrame:
    """Per day D, symbol and exchange: the price of the trade with the highest sequence
    number (then latest time, then highest price), keyed to day D + 1. Calendar days:
    a Monday gets nothing from the Friday before."""
    last = F.max(F.struct("event_seq_nb", "event_tm", "trade_pr")).alias("__last")
    return trades.groupBy(*BOOK).agg(last).select(
        F.date_add("trade_dt", 1).alias("trade_dt"), "symbol", "exchange",
        F.col("__last.trade_pr").alias("last_trade_pr"),
    )


def enrich_quotes(quotes: DataFrame, averaged: DataFrame, bucket_minutes: int | str | None = "auto",
                  strict: bool = True) -> DataFrame:
    """Every quote with ``last_trade_pr`` and ``last_mov_avg_pr`` of the latest trade of the
    same day, symbol and exchange strictly before it (then highest sequence number, then
    highest price); NULL when there is none. The average is the trade's own. Unless ``strict``, a
    trade at the quote's exact time counts too."""
    out = asof_join(
        quotes, averaged, BOOK, "event_tm",
        payload={"last_trade_pr": "trade_pr", "last_mov_avg_pr": "mov_avg_pr"},
        tie_break=["event_seq_nb", "trade_pr"], strict=strict, bucket_minutes=bucket_minutes,
    )
    return out.select(*ENRICHED_COLUMNS)


def add_movement(enriched: DataFrame, closes: DataFrame) -> DataFrame:
    """``bid_pr_mv`` and ``ask_pr_mv``: quote prices minus the prior day's close; NULL
    without one. ``closes`` has one row per day, symbol and exchange, so the left join
    never multiplies quotes."""
    c = closes.select(*BOOK, F.col("last_trade_pr").alias("__close"))
    return enriched.join(c, on=BOOK, how="left").select(
        *ENRICHED_COLUMNS,
        (F.col("bid_pr") - F.col("__close")).alias("bid_pr_mv"),
        (F.col("ask_pr") - F.col("__close")).alias("ask_pr_mv"),
    )


def end_of_day(lines: DataFrame, out_root: str, dates: Sequence[str] | None = None,
               span_minutes: int = 30, bucket_minutes: int | str | None = "auto") -> DataFrame:
    """The daily market job: raw feed lines to the enriched-quote table.

    Lands ``events`` (by record type), ``trades``, ``quotes`` and ``trade_averages`` (by
    day) and ``quote_movement`` (by day) below ``out_root``; each landed table is read back, which
    also cuts the lineage, so a lost executor re-reads a table instead of re-parsing feeds.
    ``dates`` (``yyyy-MM-dd``) are the processing days, by default every day in ``lines``. Only
    their partitions are replaced, also by nothing where a day has no rows. Lines of other
    days change nothing stored; those of the day before count, with its stored trades, for the
    prior close. Any failure raises and stops the run before later stages.
    """
    spark = lines.sparkSession
    root = out_root.rstrip("/")
    seen = Observation()
    parsed = parse_feed_lines(lines).observe(seen, F.array_join(F.collect_set("trade_dt"), " ").alias("days"))
    write_partitioned(parsed, f"{root}/events", "partition")
    events = spark.read.schema(EVENT_SCHEMA).parquet(f"{root}/events")
    bucket_minutes = book_buckets(events, bucket_minutes)
    days = sorted({date.fromisoformat(str(d)) for d in (dates if dates is not None else (seen.get.get("days") or "").split())})
    today = F.col("trade_dt").isin(days)

    def land(df: DataFrame, name: str) -> DataFrame:
        replace_partitions(df, f"{root}/{name}", "trade_dt", days)
        return spark.read.schema(_schema(df.columns)).parquet(f"{root}/{name}")

    all_trades = land(clean_trades(events.where(today)), "trades")
    quotes = land(land_quotes(events.where(today)), "quotes").where(today)
    trades = all_trades.where(today)
    eve = F.col("trade_dt").isin([d - timedelta(1) for d in days]) & ~today
    late = events.where(eve & (F.col("partition") == "T")).select(*TRADE_COLUMNS)
    before = keep_first(all_trades.where(eve).select(*TRADE_COLUMNS).unionByName(late), EVENT_KEY, [F.col("arrival_tm")])

    # The averages are landed too: the as-of join reads its trade side twice (per-bucket
    # summary and main pass), and a stored table makes the second read a plain scan.
    averaged = land(moving_average(trades, span_minutes, bucket_minutes), "trade_averages").where(today)
    enriched = enrich_quotes(reduce_quotes(quotes), averaged, bucket_minutes)
    closes = prior_closes(trades.select(*TRADE_COLUMNS).unionByName(before))
    return land(add_movement(enriched, closes), "quote_movement").where(today).select(*MOVEMENT_COLUMNS)


def _schema(columns: Sequence[str]) -> StructType:
    by_name = {**{f.name: f for f in EVENT_SCHEMA.fields},
               "mov_avg_pr": StructField("mov_avg_pr", DoubleType()),
               "last_trade_pr": StructField("last_trade_pr", PRICE),
               "last_mov_avg_pr": StructField("last_mov_avg_pr", DoubleType()),
               "bid_pr_mv": StructField("bid_pr_mv", DecimalType(19, 6)),
               "ask_pr_mv": StructField("ask_pr_mv", DecimalType(19, 6))}
    return StructType([by_name[c] for c in columns])


# Reports over the input tables -------------------------------------------------------

def _events(spark: SparkSession, tables_dir: str, lines: str = "tick_lines") -> DataFrame:
    return parse_feed_lines(spread(table(spark, tables_dir, lines)))


def book_buckets(events: DataFrame, bucket_minutes: int | str | None = "auto") -> int | None:
    """Resolve the time-bucket setting for one set of events: the largest book (day,
    symbol, exchange) among trades and quotes is counted once, with one partial
    aggregate over three columns, and decides for every windowed stage of the job."""
    books = events.where(F.col("partition").isin("T", "Q")).select(*BOOK)
    return choose_buckets(bucket_minutes, [books], BOOK)


def _landed_events(spark: SparkSession, tables_dir: str, lines: str = "tick_lines") -> DataFrame:
    """Events parsed once and landed by record type, for reports that read both trades and
    quotes: each branch then reads only its own partition instead of re-parsing."""
    out = work_path(spark, "tick_events")
    write_partitioned(_events(spark, tables_dir, lines), out, "partition")
    return spark.read.schema(EVENT_SCHEMA).parquet(out)


def _landed_trades(events: DataFrame) -> DataFrame:
    """Cleaned trades stored once, for reports that use them twice."""
    out = work_path(events.sparkSession, "trades")
    clean_trades(events).write.parquet(out)
    return events.sparkSession.read.parquet(out)


def tick_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every feed line, land the events partitioned by record type (T, Q, B) and
    return the landed table."""
    out = work_path(spark, "tick_events")
    write_partitioned(_events(spark, tables_dir), out, "partition")
    return spark.read.schema(EVENT_SCHEMA).parquet(out).select(*EVENT_COLUMNS)


def tick_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each feed file were quarantined."""
    return quarantine_by_file(spread(table(spark, tables_dir, "tick_lines")))


def trade_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades delivered more than once, and the copies the dedup drops, per book and day."""
    return redelivery_report(_landed_events(spark, tables_dir))


def trade_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trades, landed by trade day and returned from storage."""
    out = work_path(spark, "trades")
    write_partitioned(clean_trades(_landed_events(spark, tables_dir)), out, "trade_dt", few_files=True)
    return spark.read.schema(_schema(TRADE_COLUMNS)).parquet(out).select(*TRADE_COLUMNS)


def trade_clean_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades as last delivered, landed by trade day and returned from storage."""
    out = work_path(spark, "latest_trades")
    write_partitioned(latest_trades(_landed_events(spark, tables_dir)), out, "trade_dt", few_files=True)
    return spark.read.schema(_schema(TRADE_COLUMNS)).parquet(out).select(*TRADE_COLUMNS)


def tick_ingest_price_layout(spark: SparkSession, tables_dir: str, trade_price_index: int = 8,
                             price_type: DecimalType = DecimalType(10, 0)) -> DataFrame:
    """The feed ingest with another price field and type, to match tables that were stored that way."""
    events = parse_feed_lines(spread(table(spark, tables_dir, "tick_lines")), trade_price_index=trade_price_index, price_type=price_type)
    out = work_path(spark, "tick_events")
    write_partitioned(events, out, "partition")
    return spark.read.schema(events.schema).parquet(out).select(*EVENT_COLUMNS)


def trade_through_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades done at a worse price than another exchange was quoting."""
    events = _landed_events(spark, tables_dir)
    return trade_throughs(clean_trades(events), land_quotes(events), book_buckets(events))


def feed_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades, quotes and bad lines per feed and day, over both feeds."""
    feeds = ("tick_lines", "aligned_tick_lines")
    events = union_aligned([_events(spark, tables_dir, name).select("trade_dt", "partition") for name in feeds], "feed", feeds)
    with register({"feed_events": events}) as session:
        return session.sql("""SELECT feed, trade_dt, count_if(partition = 'T') AS trades, count_if(partition = 'Q') AS quotes,
                                     count_if(partition = 'B') AS bad FROM feed_events GROUP BY feed, trade_dt""")


def quote_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes, landed by trade day and returned from storage."""
    out = work_path(spark, "quotes")
    write_partitioned(land_quotes(_events(spark, tables_dir)), out, "trade_dt", few_files=True)
    return spark.read.schema(_schema(QUOTE_COLUMNS)).parquet(out).select(*QUOTE_COLUMNS)


def trade_moving_average(spark: SparkSession, tables_dir: str, span_minutes: int = 30) -> DataFrame:
    """Trailing mean price of every cleaned trade."""
    events = _landed_events(spark, tables_dir)
    return moving_average(clean_trades(events), span_minutes, book_buckets(events))


def prior_day_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous calendar day's closing price per day, symbol and exchange."""
    return prior_closes(clean_trades(_landed_events(spark, tables_dir))).select(*CLOSE_COLUMNS)


def quote_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed quote with the latest strictly earlier trade and its moving average."""
    events = _landed_events(spark, tables_dir)
    buckets = book_buckets(events)
    return enrich_quotes(land_quotes(events), moving_average(clean_trades(events), bucket_minutes=buckets), buckets)


def quote_enrichment_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for the feed whose quotes and trades share a clock: a trade at the quote's exact
    time matches."""
    events = _landed_events(spark, tables_dir, "aligned_tick_lines")
    buckets = book_buckets(events)
    averaged = moving_average(clean_trades(events), bucket_minutes=buckets)
    return enrich_quotes(land_quotes(events), averaged, buckets, strict=False)


def quote_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched quotes with their movement against the prior close."""
    events = _landed_events(spark, tables_dir)
    buckets = book_buckets(events)
    trades = _landed_trades(events)
    return add_movement(enrich_quotes(land_quotes(events), moving_average(trades, bucket_minutes=buckets), buckets),
                        prior_closes(trades))


def end_of_day_quotes(spark: SparkSession, tables_dir: str, dates: Sequence[str] | None = None) -> DataFrame:
    """The whole daily job over the feed lines, landing below the working folder."""
    return end_of_day(spread(table(spark, tables_dir, "tick_lines")), work_path(spark, "end_of_day"), dates)


def end_of_day_quotes_by_date(spark: SparkSession, tables_dir: str, day: str = "2024-03-05") -> DataFrame:
    """The daily job run for one named processing day."""
    return end_of_day_quotes(spark, tables_dir, [day])
