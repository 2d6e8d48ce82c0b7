"""Candle streams: ingest of exchange responses, live RSI and alerts.

Landed responses and candle revisions arrive as files.  ``foreachBatch`` writes
one folder per batch id: a replayed batch overwrites its own folder, so replays
change nothing.  The ingested table is the newest revision per key over all
folders; the alert stream hands each series' two newest candles from batch to batch.
The RSI stream keeps per-series state (see ``live_rsi``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions.timeutil import DEFAULT_ZONE
from wickline.operators.scan import interval_span
from wickline.operators.stored import KEY, latest_revisions, newest_revisions
from wickline.plans import alerts as A
from wickline.plans.ingest import poll_rows, quarantine_responses
from wickline.schemas import BAR_RESPONSES, CANDLE_COLUMNS, CANDLE_LOG
from wickline.sources.exchange import distinct_responses
from wickline.sources.files import read_parquet_or_empty, write_batch
from wickline.streaming.common import map_state, read_stream, run_to_end
from wickline.streaming.live_rsi import BLOCK_ROWS, RSI_OUT, LiveRsi

INGESTED = T.StructType(CANDLE_LOG.fields[:-1] + [
    T.StructField("fetched_at", T.LongType()), T.StructField("pair", T.StringType())])


#: A series' two newest candles, with the newest ``ingest_seq`` that the stream has seen.
NEWEST = T.StructType(CANDLE_LOG.fields + [T.StructField("seen_seq", T.LongType())])


def ingested_table(revisions: DataFrame) -> DataFrame:
    """Newest fetch per key wins, whatever order the responses landed in;
    at equal fetch time the pair sorting last wins."""
    return latest_revisions(revisions.withColumn("_rank", F.struct("fetched_at", "pair")), seq="_rank")


def run_ingest_stream(spark: SparkSession, source: str, root: str, period: int = 14,
                      zone: str = DEFAULT_ZONE, max_files: int | None = None) -> DataFrame:
    """Ingest landed responses as a stream; returns the stored table it builds."""
    revisions, quarantine = f"{root}/revisions", f"{root}/quarantine"

    def fold(batch: DataFrame, batch_id: int) -> None:
        responses = distinct_responses(batch)
        write_batch(quarantine_responses(responses), quarantine, batch_id)
        rows = poll_rows(responses, period, zone)
        write_batch(rows, revisions, batch_id)

    query = read_stream(spark, source, BAR_RESPONSES, max_files).writeStream \
        .foreachBatch(fold).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start()
    run_to_end(query)
    rev = read_parquet_or_empty(spark, revisions, INGESTED)
    return ingested_table(rev).select(*CANDLE_COLUMNS)


def run_rsi_stream(spark: SparkSession, source: str, root: str, period: int = 14, lookback: int = 28,
                   max_files: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Keep the ``lookback``-close RSI of every candle current as revisions stream in.

    Per-series state holds the newest revision of each candle in blocks of
    time; a batch reads and writes only the blocks it touches and their
    neighbours, however long the history.  Candles whose window contains a
    changed close are emitted again, each with a rising version.  The result
    keeps the newest version per candle and drops candles whose window no
    longer gives an RSI.
    """
    out, ckpt = f"{root}/out", f"{root}/checkpoint"
    block = F.floor(F.col("open_time") / interval_span(block_rows)).cast("long")
    stream = read_stream(spark, source, CANDLE_LOG, max_files).select(
        "symbol", "interval", "open_time", "close", "ingest_seq", block.alias("block"))
    updates = stream.groupBy("symbol", "interval").transformWithStateInPandas(
        LiveRsi(period, lookback), RSI_OUT, "append", "none")
    with map_state(spark):
        query = updates.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt) \
            .outputMode("append").trigger(availableNow=True).start()
        run_to_end(query)
    emitted = read_parquet_or_empty(spark, out, RSI_OUT)
    newest = emitted.groupBy(*KEY).agg(F.max_by("rsi", "version").alias("rsi"))
    return newest.filter(F.col("rsi").isNotNull())


def run_alert_stream(spark: SparkSession, source: str, root: str, landed_ledger: DataFrame,
                     as_of: int | None = None, threshold: float = 30.0, zone: str = DEFAULT_ZONE,
                     bot_name: str = A.DEFAULT_BOT_NAME, max_files: int | None = None) -> DataFrame:
    """Run the alert rule on every micro-batch of the candle revision stream.

    The rule looks at each series' second-newest candle.  Candles are only ever
    added, so one that has dropped below the newest two never returns there:
    every batch writes the two newest candles of all series, and the next one
    reads those and its own rows, not the history.  ``as_of`` is by default the
    newest fetch time seen so far, the run "now" of that batch.  Alerts are
    recorded under the batch id, and the ledger holds everything recorded
    before, so a candle alerts at most once across batches, restarts and
    replays.  Returns every alert recorded.
    """
    newest = f"{root}/newest"
    store = A.AlertStore(spark, f"{root}/alerts")

    def fold(batch: DataFrame, batch_id: int) -> None:
        log = batch.withColumn("seen_seq", F.col("ingest_seq"))
        if batch_id > 0:
            log = log.unionByName(spark.read.schema(NEWEST).parquet(f"{newest}/batch_id={batch_id - 1}"))
        seen = log.agg(F.max("seen_seq")).first()[0]
        two = latest_revisions(newest_revisions(log, 2), columns=[f.name for f in CANDLE_LOG.fields])
        path = write_batch(two.withColumn("seen_seq", F.lit(seen).cast("long")), newest, batch_id)
        if seen is None:
            return
        now = seen // 100 if as_of is None else as_of
        ledger = store.ledger(landed_ledger, exclude_batch=batch_id)
        alerts = A.rsi_alerts(spark.read.schema(NEWEST).parquet(path), ledger, now, threshold, zone)
        store.record(alerts, batch_id, bot_name)

    query = read_stream(spark, source, CANDLE_LOG, max_files).writeStream.foreachBatch(fold) \
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    run_to_end(query)
    return read_parquet_or_empty(spark, store.table("alerts"), A.ALERTS)
