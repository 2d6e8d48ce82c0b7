"""The poll cycle: which series are due, what the newest landed response
brings, and how it lands in the stored candle table.

A run at ``as_of`` takes, for every due series, its newest landed response
(fetched at or before ``as_of``).  The response's first good bar only serves
as the previous close, the next 14 warm the RSI up, and the rest overwrite
the stored candles under the base asset.  RSI is computed over the response's
own bars, as the poller did, with array functions on the response row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions.text import FETCH_ERROR_PREFIX, base_symbol, clean_symbol
from wickline.functions.timeframes import POLLED_TIMEFRAMES, duration_ms
from wickline.functions.timeutil import DEFAULT_ZONE, local_minute_text
from wickline.operators.indicators import prefix_rsi_array
from wickline.operators.scan import materialise
from wickline.operators.stored import latest_open_time, latest_revisions
from wickline.plans.alerts import DEFAULT_BOT_NAME, AlertStore, outbox_payloads, run_rsi_alerts
from wickline.schemas import CANDLE_COLUMNS, CANDLES
from wickline.sources.exchange import (BAR_FIELDS, RESPONSE_KEY, bar_is_well_formed, bar_struct,
                                       distinct_responses, response_status)
from wickline.sources.files import read_parquet_or_empty, write_batch

SERIES = ["symbol", "interval"]

REVISIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in BAR_FIELDS + ["rsi"]],
    T.StructField("local_time", T.StringType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("pair", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def tracked_series(watchlist: DataFrame, timeframes: list[str] = POLLED_TIMEFRAMES) -> DataFrame:
    """Every tracked symbol at each polled timeframe.

    Symbols are trimmed and upper-cased; blank ones go, repeats count once.
    A symbol listed under several asset classes keeps the smallest one.
    """
    w = watchlist.select(clean_symbol("symbol").alias("symbol"),
                         F.lower(F.trim("asset_class")).alias("asset_class")) \
                 .filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    per = w.groupBy("symbol").agg(F.min("asset_class").alias("asset_class"))
    return per.select("symbol", "asset_class",
                      F.explode(F.array(*[F.lit(t) for t in timeframes])).alias("interval"))


def due_series(tracked: DataFrame, stored: DataFrame, as_of: int, key_by_pair: bool = False) -> DataFrame:
    """Crypto series for which a new candle can exist since the newest stored one.

    Of ``stored``, only the greatest ``open_time`` of a series matters, so the
    revision log serves as well as the table folded from it.
    The stored series of a pair is its base asset's (or the pair's own with
    ``key_by_pair``); a series with nothing stored is due.
    """
    stored_key = F.col("symbol") if key_by_pair else base_symbol("symbol")
    crypto = tracked.filter(F.col("asset_class") == "crypto") \
                    .select("symbol", "interval", stored_key.alias("base"))
    latest = latest_open_time(stored).withColumnRenamed("symbol", "base")
    out = crypto.join(latest, ["base", "interval"], "left") \
                .withColumn("latest_open_time", F.coalesce("latest_open_time", F.lit(0)).cast("long"))
    due = (F.col("latest_open_time") == 0) | \
          (F.lit(as_of) - F.col("latest_open_time") >= duration_ms("interval"))
    return out.select("symbol", "interval", "base", "latest_open_time", due.alias("due"))


def newest_responses(responses: DataFrame, series: DataFrame, as_of: int) -> DataFrame:
    """For each series, its newest landed response at or before ``as_of`` (NULL fields if none)."""
    landed = distinct_responses(responses.filter(F.col("fetched_at") <= as_of)) \
        .join(series.select(*SERIES).distinct(), SERIES, "left_semi")
    newest = landed.groupBy(*SERIES).agg(
        F.max_by(F.struct("fetched_at", "bars", "error"), "fetched_at").alias("_r"))
    return series.join(newest, SERIES, "left").select(
        *series.columns, F.col("_r.fetched_at").alias("fetched_at"),
        F.col("_r.bars").alias("bars"), F.col("_r.error").alias("error"))


def poll_rows(polled: DataFrame, period: int = 14, zone: str = DEFAULT_ZONE,
              key_by_pair: bool = False) -> DataFrame:
    """Rows a usable response writes: good bars after the first, with RSI over them.

    Warm-up bars (fewer than ``period`` changes) and flat windows write nothing.
    Rows are keyed by the base asset, so pairs sharing a base overwrite each
    other, as the tracker stores them; ``key_by_pair`` keys them by the pair.
    """
    good = F.filter(F.col("bars"), lambda b: bar_is_well_formed(b))
    bars = F.array_sort(F.transform(good, lambda b: bar_struct(b)))
    # Each intermediate array is its own column, so the per-element lambdas
    # below refer to it instead of re-deriving it for every element.
    staged = polled.filter(response_status() == "ok") \
        .select("symbol", "interval", "fetched_at", bars.alias("_bars")) \
        .withColumn("_rest", F.slice("_bars", 2, F.greatest(F.size("_bars") - 1, F.lit(0)))) \
        .withColumn("_rsi", prefix_rsi_array(F.transform("_rest", lambda b: b["close"]), period))

    def with_rsi(b: Column, i: Column) -> Column:
        return F.struct(*[b[c].alias(c) for c in ["open_time"] + BAR_FIELDS],
                        F.element_at(F.col("_rsi"), i + 1).alias("rsi"))

    key = F.col("symbol") if key_by_pair else base_symbol("symbol")
    rows = staged.select(
        key.alias("base"), F.col("symbol").alias("pair"), "interval", "fetched_at",
        F.explode(F.transform("_rest", with_rsi)).alias("c"))
    return rows.filter(F.col("c.rsi").isNotNull()).select(
        F.col("base").alias("symbol"), "interval", F.col("c.open_time").alias("open_time"),
        *[F.col(f"c.{x}").alias(x) for x in BAR_FIELDS], F.col("c.rsi").alias("rsi"),
        local_minute_text(F.col("c.open_time"), zone).alias("local_time"), "fetched_at", "pair")


def fold_table(candle_log: DataFrame, revisions: DataFrame) -> DataFrame:
    """The stored table: newest revision per key, ingested rows above landed ones.

    Landed log rows rank by ingest_seq; rows ingested here rank above them by
    (batch, fetched_at, pair), so the later fetch and then the pair sorting
    last wins between pairs that share a base.
    """
    landed = candle_log.select(*CANDLE_COLUMNS, F.struct(
        F.lit(0).cast("long").alias("b"), F.col("ingest_seq").alias("s"),
        F.lit("").alias("p")).alias("_rank"))
    ours = revisions.select(*CANDLE_COLUMNS, F.struct(
        F.col("batch_id").alias("b"), F.col("fetched_at").alias("s"), F.col("pair").alias("p")).alias("_rank"))
    return latest_revisions(landed.unionByName(ours), seq="_rank")


class CandleStore:
    """Revisions ingested by poll runs, one batch folder per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def revisions(self, before: int | None = None, upto: int | None = None) -> DataFrame:
        rev = read_parquet_or_empty(self.spark, f"{self.root}/revisions", REVISIONS)
        if before is not None:
            rev = rev.filter(F.col("batch_id") < before)
        if upto is not None:
            rev = rev.filter(F.col("batch_id") <= upto)
        return rev.select(*[f.name for f in REVISIONS.fields])


def quarantine_responses(polled: DataFrame) -> DataFrame:
    """Failed or empty responses, and malformed bars of usable ones, with a reason."""
    failed = polled.filter(F.col("fetched_at").isNotNull() & (response_status() != "ok")).select(
        *RESPONSE_KEY, F.lit(None).cast("int").alias("position"),
        F.lit(None).cast(T.ArrayType(T.DoubleType())).alias("bar"),
        F.when(response_status() == "error", F.lit("failed_response"))
         .otherwise(F.lit("empty_response")).alias("reason"), "error")
    bars = polled.filter(response_status() == "ok").select(
        *RESPONSE_KEY, F.posexplode("bars").alias("position", "bar"), "error") \
        .filter(~bar_is_well_formed("bar")) \
        .select(*RESPONSE_KEY, "position", "bar", F.lit("malformed_bar").alias("reason"), "error")
    return failed.unionByName(bars)


def run_ingest(spark: SparkSession, watchlist: DataFrame, responses: DataFrame, candle_log: DataFrame,
               store: CandleStore, as_of: int, period: int = 14, zone: str = DEFAULT_ZONE,
               key_by_pair: bool = False) -> DataFrame:
    """One poll run at ``as_of``: write its revisions as batch ``as_of``, return the stored table.

    The due decision reads the table as it stood before this batch, so a
    rerun with the same ``as_of`` rewrites the same batch and changes nothing.
    """
    key = [*SERIES, "open_time"]
    before = candle_log.select(*key).unionByName(store.revisions(before=as_of).select(*key))
    due = due_series(tracked_series(watchlist), before, as_of, key_by_pair).filter("due")
    polled = materialise(newest_responses(responses, due.select(*SERIES), as_of))
    write_batch(quarantine_responses(polled), f"{store.root}/quarantine", as_of)
    rows = poll_rows(polled, period, zone, key_by_pair).withColumn("batch_id", F.lit(as_of).cast("long"))
    write_batch(rows.drop("batch_id"), f"{store.root}/revisions", as_of)
    return fold_table(candle_log, store.revisions(upto=as_of))


def launch(spark: SparkSession, watchlist: DataFrame, responses: DataFrame, candle_log: DataFrame, ledger: DataFrame,
           root: str, as_of: int, zone: str = DEFAULT_ZONE, bot_name: str = DEFAULT_BOT_NAME) -> DataFrame:
    """One launch of the tracker: poll the due series, store their candles, report failures, then alert.

    Failures are judged on the table before the polls, alerts on the whole
    table after them; a failed series keeps its older candles.  Under ``root``
    lie the polled revisions, the updated table, the messages' payloads and the
    ledger, each with a folder for ``as_of`` that a repeated run replaces.
    Failures never enter the ledger.
    """
    store = CandleStore(spark, f"{root}/ingest")
    key = [*SERIES, "open_time"]
    before = candle_log.select(*key).unionByName(store.revisions(before=as_of).select(*key))
    failed = fetch_failures(watchlist, responses, before, as_of)
    failed = spark.read.schema(failed.schema).parquet(write_batch(failed, f"{root}/failures", as_of))
    write_batch(notice_outbox(failed, bot_name), f"{root}/failures_outbox", as_of)

    table = run_ingest(spark, watchlist, responses, candle_log, store, as_of, zone=zone)
    table = spark.read.schema(CANDLES).parquet(write_batch(table, f"{root}/candles", as_of))
    alerts = run_rsi_alerts(spark, table, ledger, AlertStore(spark, f"{root}/alerts"), as_of, zone=zone, bot_name=bot_name)
    columns = ["alert_type", "symbol", "interval", "open_time", "rsi", "message"]
    return alerts.select(*columns).unionByName(failed.withColumns({
        "alert_type": F.lit("FETCH_FAILED"), "open_time": F.lit(None).cast("long"), "rsi": F.lit(None).cast("double")}).select(*columns))


def fetch_failures(watchlist: DataFrame, responses: DataFrame, stored: DataFrame, as_of: int) -> DataFrame:
    """One notice per due series whose newest landed response failed, is empty or is missing."""
    due = due_series(tracked_series(watchlist), stored, as_of).filter("due")
    polled = newest_responses(responses, due.select(*SERIES), as_of)
    failed = polled.filter(F.col("fetched_at").isNull() | (response_status() != "ok"))
    return failed.select(*SERIES, F.concat(F.lit(FETCH_ERROR_PREFIX), F.col("symbol")).alias("message"))


def notice_outbox(notices: DataFrame, bot_name: str) -> DataFrame:
    return outbox_payloads(notices, bot_name).select(*SERIES, "channel", "payload")
