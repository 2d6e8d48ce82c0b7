"""Jobs over landed exchange responses, backfill pages, equity bars and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.text import base_symbol as base_of, clean_symbol
from wickline.functions.timeframes import TIMEFRAME_MINUTES
from wickline.functions.timeutil import DEFAULT_ZONE, epoch_millis as to_millis, local_minute_text, to_timestamp_ms
from wickline.jobs.common import DEFAULT_AS_OF, stored_candles
from wickline.operators import ticks as TK
from wickline.operators.indicators import rsi_full
from wickline.sources import equities as EQ
from wickline.sources import exchange as EX
from wickline.sources import history as H
from wickline.session import state_dir
from wickline.sources.files import write_batch
from wickline.sources.tables import read_table


def crypto_candles(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Landed responses as candle rows with returns, UTC timestamp and local time."""
    resp = EX.distinct_responses(read_table(spark, tables_dir, "bar_responses"))
    rows = EX.response_candles(resp)
    return rows.select(*EX.RESPONSE_KEY, "open_time", *EX.BAR_FIELDS, "returns",
                       to_timestamp_ms("open_time").alias("timestamp"),
                       local_minute_text("open_time", zone).alias("local_time"))


def epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open time of every landed bar as epoch ms, values below 1e11 read as seconds."""
    resp = read_table(spark, tables_dir, "bar_responses")
    rows = resp.select(*EX.RESPONSE_KEY, F.posexplode("bars").alias("position", "bar"))
    return rows.select(*EX.RESPONSE_KEY, F.col("position").cast("int"),
                       to_millis(F.try_element_at("bar", F.lit(1))).alias("open_time"))


def base_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    syms = read_table(spark, tables_dir, "bar_responses").select("symbol").distinct()
    return syms.select("symbol", base_of("symbol").alias("base"))


def base_symbol_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bases traded under several quotes, whose candles overwrite each other when keyed by base."""
    resp = read_table(spark, tables_dir, "bar_responses")
    watch = read_table(spark, tables_dir, "watchlist")
    pairs = resp.select("symbol").unionByName(watch.select(clean_symbol("symbol").alias("symbol"))) \
                .filter(F.col("symbol").contains("/")).distinct() \
                .withColumn("base", base_of("symbol"))
    series = resp.select("symbol", "interval").distinct().groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"))
    per_pair = pairs.join(series, "symbol", "left")
    out = per_pair.groupBy("base").agg(F.sort_array(F.collect_list("symbol")).alias("pairs"),
                                       F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("series"))
    return out.filter(F.size("pairs") >= 2)


def response_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and malformed-bar count of every distinct landed response.

    Failed responses and malformed bars also go to a quarantine table.
    """
    resp = read_table(spark, tables_dir, "bar_responses")
    per = resp.groupBy(*EX.RESPONSE_KEY).agg(
        F.count(F.lit(1)).alias("deliveries"), F.first("bars").alias("bars"), F.first("error").alias("error"))
    from wickline.plans.ingest import quarantine_responses
    write_batch(quarantine_responses(per.drop("deliveries")),
                state_dir(spark, "quarantine", tables_dir) + "/responses", 0)
    good = F.filter("bars", lambda b: EX.bar_is_well_formed(b))
    n = F.when(F.col("bars").isNull(), F.lit(0)).otherwise(F.size("bars"))
    return per.select(*EX.RESPONSE_KEY, EX.response_status().alias("status"),
                      n.cast("long").alias("bars"),
                      (n - F.coalesce(F.size(good), F.lit(0))).cast("long").alias("bad_bars"),
                      F.array_max(F.transform(good, lambda b: F.element_at(b, 1).cast("long")))
                       .alias("newest_open_time"),
                      F.col("deliveries").cast("long"))


def history_backfill(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return H.backfill_history(read_table(spark, tables_dir, "history_pages"), zone)


def backfill_plan(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    return H.backfill_requests(read_table(spark, tables_dir, "history_pages"),
                               read_table(spark, tables_dir, "timeframes"), as_of)


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EQ.lowercase_columns(read_table(spark, tables_dir, "stock_bars"))


def stock_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EQ.stock_candles(read_table(spark, tables_dir, "stock_bars"))


def resolve_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EQ.resolve_datetime(read_table(spark, tables_dir, "stock_bars"))


def market_off_hours(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return EQ.market_off_hours(read_table(spark, tables_dir, "stock_bars"), zone)


def equity_rsi(spark: SparkSession, tables_dir: str, period: int = 14) -> DataFrame:
    return rsi_full(stock_candles(spark, tables_dir), period)


def union_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored crypto candles and equity candles in one frame, matched by column name."""
    return stored_candles(spark, tables_dir).unionByName(stock_candles(spark, tables_dir),
                                                         allowMissingColumns=True)


def candles_from_ticks(spark: SparkSession, tables_dir: str, intervals: list[str] | None = None) -> DataFrame:
    """OHLCV candles from raw trades; by default at every label of the timeframe table."""
    if intervals is None:
        known = F.col("interval").isin(*TIMEFRAME_MINUTES)
        unknown = F.raise_error(F.concat(F.lit("unknown timeframe label: "), "interval")).cast("string")
        labels = read_table(spark, tables_dir, "timeframes").select(F.when(known, F.col("interval")).otherwise(unknown).alias("interval"))
        intervals = sorted(r["interval"] for r in labels.distinct().collect())  # the known labels at most
    return TK.candles_from_ticks(read_table(spark, tables_dir, "trades"), intervals)


def trade_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report per market; rejected trades go to a quarantine table with their reason."""
    trades = read_table(spark, tables_dir, "trades")
    rejected = trades.withColumn("reason", TK.rejection_reason()).filter(F.col("reason").isNotNull())
    write_batch(rejected, state_dir(spark, "quarantine", tables_dir) + "/trades", 0)
    return TK.trade_quality(trades)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.approx_price_quantiles(read_table(spark, tables_dir, "trades"))


def late_trade_revisions(spark: SparkSession, tables_dir: str, intervals: tuple[str, ...] = ("1m",),
                         lateness_ms: int = 0) -> DataFrame:
    """Candles revised by trades that landed after the candle was first emitted."""
    return TK.late_revisions(TK.arrival_order(read_table(spark, tables_dir, "trades")), intervals, lateness_ms)
