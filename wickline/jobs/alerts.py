"""Alert jobs: the rules with their ledgers and outboxes, and what became of past alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.text import RSI_UNDER_30
from wickline.functions.timeframes import POLLED_TIMEFRAMES, TIMEFRAME_MINUTES
from wickline.functions.timeutil import DEFAULT_ZONE
from wickline.jobs.common import DEFAULT_AS_OF, stored_candles
from wickline.operators.indicators import adx, rsi_lookback
from wickline.operators.outcomes import HORIZONS, mean_outcomes, outcomes
from wickline.operators.stored import KEY, oversold, screen
from wickline.operators.ticks import candles_from_ticks, recent_trades
from wickline.plans import alerts as A
from wickline.plans.equities import equity_alerts as oversold_equities
from wickline.session import state_dir
from wickline.sources.tables import read_table


def alert_store(spark: SparkSession, tables_dir: str) -> A.AlertStore:
    return A.AlertStore(spark, state_dir(spark, "alerts", tables_dir))


def rsi_alerts(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
               threshold: float = 30.0, zone: str = DEFAULT_ZONE,
               bot_name: str = A.DEFAULT_BOT_NAME) -> DataFrame:
    """New oversold alerts at ``as_of``, recorded in the outbox and the ledger as one batch."""
    return A.run_rsi_alerts(spark, stored_candles(spark, tables_dir, ["rsi", "local_time"], newest=2),
                            read_table(spark, tables_dir, "alert_log"),
                            alert_store(spark, tables_dir), as_of, threshold, zone, bot_name)


def alert_outbox(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                 bot_name: str = A.DEFAULT_BOT_NAME) -> DataFrame:
    """Payloads of the alert batch at ``as_of``, one per alert and channel."""
    rsi_alerts(spark, tables_dir, as_of, bot_name=bot_name)
    return alert_store(spark, tables_dir).outbox(as_of)


def alert_ledger(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The ledger after the alert run at ``as_of``: every key once."""
    rsi_alerts(spark, tables_dir, as_of)
    store = alert_store(spark, tables_dir)
    ledger = store.ledger(read_table(spark, tables_dir, "alert_log"), upto_batch=as_of)
    return ledger.select(*KEY, "alert_type").distinct()


def _recorded(spark: SparkSession, tables_dir: str, kind: str, rule: Callable[[DataFrame], DataFrame],
              as_of: int, bot_name: str) -> DataFrame:
    """Run ``rule`` on the ledger and record its alerts as batch ``as_of``; rules keep their batches apart."""
    store = A.AlertStore(spark, state_dir(spark, kind, tables_dir))
    ledger = store.ledger(read_table(spark, tables_dir, "alert_log"), exclude_batch=as_of)
    return store.record(rule(ledger), as_of, bot_name)


def overbought_alerts(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, threshold: float = 70.0,
                      zone: str = DEFAULT_ZONE, bot_name: str = A.DEFAULT_BOT_NAME) -> DataFrame:
    """New alerts where the RSI of a series' second-newest candle is above ``threshold``."""
    stored = stored_candles(spark, tables_dir, ["rsi", "local_time"], newest=2)
    return _recorded(spark, tables_dir, "overbought_alerts",
                     lambda ledger: A.overbought_alerts(stored, ledger, as_of, threshold, zone), as_of, bot_name)


def adx_trend_alerts(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, threshold: float = 25.0,
                     zone: str = DEFAULT_ZONE, bot_name: str = A.DEFAULT_BOT_NAME) -> DataFrame:
    """New alerts where the ADX of a series' second-newest candle shows a strong trend."""
    newest_two = stored_candles(spark, tables_dir, ["local_time"], newest=2)
    trend = adx(stored_candles(spark, tables_dir, ["high", "low", "close"]))
    return _recorded(spark, tables_dir, "trend_alerts",
                     lambda ledger: A.trend_alerts(newest_two, trend, ledger, as_of, threshold, zone), as_of, bot_name)


def equity_alerts(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, period: str = "1 month",
                  threshold: float = 30.0, zone: str = DEFAULT_ZONE, bot_name: str = A.DEFAULT_BOT_NAME) -> DataFrame:
    """New oversold alerts for tracked equities, judged by the bars of the last ``period`` alone."""
    watchlist, bars = (read_table(spark, tables_dir, t) for t in ("watchlist", "stock_bars"))
    return _recorded(spark, tables_dir, "equity_alerts",
                     lambda ledger: oversold_equities(watchlist, bars, ledger, as_of, period, threshold, zone),
                     as_of, bot_name)


def alert_outcomes(spark: SparkSession, tables_dir: str, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean return and win rate after past alerts, next to the mean return after any candle.

    The outcome of every single alert is written to a table of its own.
    """
    moves = outcomes(stored_candles(spark, tables_dir, ["close"]), horizons)
    path = f"{state_dir(spark, 'alert_outcomes', tables_dir)}/horizons={'-'.join(str(h) for h in horizons)}"
    return mean_outcomes(read_table(spark, tables_dir, "alert_log"), moves, horizons, path)


def timeframe_screen(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """RSI of every symbol's latest closed candles side by side, the most widely oversold first."""
    return screen(stored_candles(spark, tables_dir, ["rsi"], newest=2), as_of, sorted(
        POLLED_TIMEFRAMES, key=list(TIMEFRAME_MINUTES).index))


def unsent_alerts(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Oversold stored candles that the landed ledger does not hold yet."""
    cand = oversold(stored_candles(spark, tables_dir, ["rsi"]), threshold)
    out = A.unsent(cand, read_table(spark, tables_dir, "alert_log"))
    return out.select(*KEY, F.lit(RSI_UNDER_30).alias("alert_type"), "rsi")


def oversold_scan_all(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                      threshold: float = 30.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Alert variant that checks every closed candle, catching those between polls."""
    return A.rsi_alerts(stored_candles(spark, tables_dir, ["rsi", "local_time"]),
                        read_table(spark, tables_dir, "alert_log"),
                        as_of, threshold, zone, scan_all=True)


def ledger_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per alert key with the batch that first recorded it, written to a new folder."""
    log = read_table(spark, tables_dir, "alert_log")
    out = log.groupBy(*KEY, "alert_type").agg(F.min("batch_id").alias("first_batch"),
                                              F.count(F.lit(1)).alias("copies"))
    newest = log.agg(F.max("batch_id")).first()[0]
    path = f"{state_dir(spark, 'ledger_compacted', tables_dir)}/upto={newest}"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tick_rsi_alerts(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                    interval: str = "1h", period: int = 14, lookback: int = 28,
                    threshold: float = 30.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The alert rule straight on raw trades: candles, 28-close RSI, second-newest closed candle."""
    # The second-newest candle's RSI looks back ``lookback`` candles and no further.
    candles = candles_from_ticks(recent_trades(read_table(spark, tables_dir, "trades"), interval, lookback + 1), [interval])
    rated = rsi_lookback(candles, period, lookback, keep=["close"]) \
        .withColumn("local_time", F.lit(None).cast("string"))
    return A.rsi_alerts(rated, read_table(spark, tables_dir, "alert_log"), as_of, threshold, zone)


def poll_replay(spark: SparkSession, tables_dir: str, period: int = 14, threshold: float = 30.0,
                zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every alert the deployed rule would have sent while the landed responses arrived."""
    from wickline.plans.replay import replay_alerts
    return replay_alerts(read_table(spark, tables_dir, "bar_responses"),
                         read_table(spark, tables_dir, "alert_log"), period, threshold, zone)
