"""The alert rules, their ledger and their outbox.

A rule looks at the second-newest candle of every stored series: the
newest one is usually still forming.  A candidate alerts when it has closed
by ``as_of``, its indicator is beyond the threshold and the ledger does not hold
it under the rule's alert type yet.  Alerts then go to an outbox (one payload per channel, no secrets) and to
the ledger, each as one batch folder that a retry overwrites; the ledger's are partitioned by candle day.  The current
batch is left out of the ledger lookup, so a retry recomputes the same alerts
instead of suppressing its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions.text import ADX_OVER_25, RSI_OVER_70, RSI_UNDER_30, alert_message
from wickline.functions.timeutil import DEFAULT_ZONE, local_minute_text, utc_day
from wickline.operators.scan import materialise
from wickline.operators.stored import KEY, closed, newest, nth_newest, overbought, oversold
from wickline.sources.files import read_parquet_or_empty, write_batch

CHANNELS = ["telegram", "discord"]
DEFAULT_BOT_NAME = "BOT_El_Comprador"

LEDGER = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("day", T.LongType()),
])

ALERTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("rsi", T.DoubleType()),
    T.StructField("local_time", T.StringType()),
    T.StructField("message", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def unsent(candidates: DataFrame, ledger: DataFrame, alert_type: str = RSI_UNDER_30) -> DataFrame:
    """Candidates the ledger does not hold under the same key and alert type.

    A ledger with a ``day`` column is read for the candidates' days only.  Their
    list is broadcast; it has one row per day of history at most.
    """
    sent = ledger.filter(F.col("alert_type") == alert_type)
    if "day" in ledger.columns:
        days = candidates.select(utc_day("open_time").alias("day")).distinct()
        sent = sent.join(F.broadcast(days), "day", "left_semi")
    sent = sent.select(*KEY)
    return candidates.join(sent, KEY, "left_anti")


def with_message(alerts: DataFrame, zone: str = DEFAULT_ZONE, value: str = "rsi") -> DataFrame:
    """Add the display time (stored, else derived from open_time) and the alert text."""
    local = F.coalesce(F.col("local_time"), local_minute_text("open_time", zone))
    return alerts.withColumn("local_time", local) \
                 .withColumn("message", alert_message("symbol", "interval", "local_time", value, value.upper()))


def rsi_alerts(stored: DataFrame, ledger: DataFrame, as_of: int, threshold: float = 30.0,
               zone: str = DEFAULT_ZONE, scan_all: bool = False) -> DataFrame:
    """New oversold alerts at ``as_of``.

    The second-newest candle is picked before any filter, as the rule
    requires; ``scan_all`` checks every closed candle instead.
    """
    cand = stored if scan_all else nth_newest(stored, 2)
    cand = oversold(closed(cand, as_of), threshold)
    return new_alerts(cand, ledger, RSI_UNDER_30, zone=zone)


def new_alerts(candidates: DataFrame, ledger: DataFrame, alert_type: str, values: Sequence[str] = ("rsi",),
               zone: str = DEFAULT_ZONE) -> DataFrame:
    """Candidates that the ledger doesn't hold, with type, ``values``, local time and text.

    The text names the first of ``values``.
    """
    rows = unsent(candidates, ledger, alert_type).withColumn("alert_type", F.lit(alert_type))
    return with_message(rows.select(*KEY, "alert_type", *values, "local_time"), zone, values[0])


def overbought_alerts(stored: DataFrame, ledger: DataFrame, as_of: int, threshold: float = 70.0,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """New alerts for an RSI above ``threshold``."""
    return new_alerts(overbought(closed(nth_newest(stored, 2), as_of), threshold), ledger, RSI_OVER_70, zone=zone)


def trend_alerts(newest: DataFrame, trend: DataFrame, ledger: DataFrame, as_of: int, threshold: float = 25.0,
                 zone: str = DEFAULT_ZONE) -> DataFrame:
    """New alerts for an ADX above ``threshold``, whatever the direction of the trend.

    ``newest`` holds at least each series' two newest candles, ``trend`` the
    ADX of every candle that has one.
    """
    cand = closed(nth_newest(newest, 2), as_of).join(trend, KEY)
    strong = ~F.isnan("adx") & (F.col("adx") > threshold)
    return new_alerts(cand.filter(strong), ledger, ADX_OVER_25, ["adx", "plus_di", "minus_di"], zone)


def outbox_payloads(alerts: DataFrame, bot_name: str = DEFAULT_BOT_NAME,
                    text: str = "message") -> DataFrame:
    """One payload per alert and channel: the sender needs nothing else, and no token."""
    rows = alerts.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in CHANNELS])))
    telegram = F.to_json(F.struct(F.col(text).alias("text"), F.lit("HTML").alias("parse_mode")))
    discord = F.to_json(F.struct(F.col(text).alias("content"), F.lit(bot_name).alias("username")))
    payload = F.when(F.col("channel") == "telegram", telegram).otherwise(discord)
    return rows.withColumn("payload", payload)


class AlertStore:
    """Ledger, outbox and sent-alert tables under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ledger(self, landed: DataFrame | None = None, exclude_batch: int | None = None,
               upto_batch: int | None = None) -> DataFrame:
        """Landed ledger entries plus the batches written here, with the candle's UTC ``day``.

        ``exclude_batch`` leaves one batch out (the one being retried);
        ``upto_batch`` keeps only batches written at or before it.
        """
        own = read_parquet_or_empty(self.spark, self.table("ledger"), LEDGER)
        if exclude_batch is not None:
            own = own.filter(F.col("batch_id") != exclude_batch)
        if upto_batch is not None:
            own = own.filter(F.col("batch_id") <= upto_batch)
        own = own.select(*LEDGER.fieldNames())
        return own if landed is None else landed.withColumn("day", utc_day("open_time")).select(*own.columns).unionByName(own)

    def record(self, alerts: DataFrame, batch_id: int, bot_name: str = DEFAULT_BOT_NAME) -> DataFrame:
        """Write one batch: the alerts, then the outbox, then the ledger.

        Alerts are written first and read back, so the outbox and ledger come
        from the same materialised rows.  Returns the alerts as written.
        """
        write_batch(alerts, self.table("alerts"), batch_id)
        sent = self.spark.read.schema(alerts.schema).parquet(f"{self.table('alerts')}/batch_id={int(batch_id)}")
        box = outbox_payloads(sent, bot_name).select(*[f.name for f in OUTBOX.fields])
        write_batch(box, self.table("outbox"), batch_id)
        entries = sent.select(*KEY, "alert_type", utc_day("open_time").alias("day"))
        write_batch(entries.coalesce(1), self.table("ledger"), batch_id, by=["day"])
        return sent

    def outbox(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(OUTBOX).parquet(f"{self.table('outbox')}/batch_id={int(batch_id)}")


def run_rsi_alerts(spark: SparkSession, stored: DataFrame, landed_ledger: DataFrame, store: AlertStore,
                   as_of: int, threshold: float = 30.0, zone: str = DEFAULT_ZONE,
                   bot_name: str = DEFAULT_BOT_NAME) -> DataFrame:
    """One alert run: compute, write outbox and ledger as batch ``as_of``, return the alerts."""
    ledger = store.ledger(landed_ledger, exclude_batch=as_of)
    # Two candles a series, read for the ledger's days and again for the alerts.
    alerts = rsi_alerts(materialise(newest(stored, 2)), ledger, as_of, threshold, zone)
    return store.record(alerts, as_of, bot_name)
