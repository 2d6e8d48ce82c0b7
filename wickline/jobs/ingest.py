"""Poll-cycle jobs: tracked and due series, the ingest run, fetch failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.timeutil import DEFAULT_ZONE
from wickline.jobs.common import DEFAULT_AS_OF
from wickline.plans import ingest as P
from wickline.plans.alerts import DEFAULT_BOT_NAME
from wickline.session import state_dir
from wickline.sources.files import write_batch
from wickline.sources.tables import read_table


def tracked_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.tracked_series(read_table(spark, tables_dir, "watchlist"))


def due_series(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    return P.due_series(P.tracked_series(read_table(spark, tables_dir, "watchlist")),
                        read_table(spark, tables_dir, "candle_log"), as_of)


def candle_store(spark: SparkSession, tables_dir: str) -> P.CandleStore:
    return P.CandleStore(spark, state_dir(spark, "ingest", tables_dir))


def ingest_cycle(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                 period: int = 14, zone: str = DEFAULT_ZONE, key_by_pair: bool = False) -> DataFrame:
    """One poll run at ``as_of``; returns the whole stored table afterwards.

    ``key_by_pair`` stores candles under the pair instead of the base asset,
    so X/USDT and X/USDC no longer overwrite each other.
    """
    return P.run_ingest(spark, read_table(spark, tables_dir, "watchlist"),
                        read_table(spark, tables_dir, "bar_responses"),
                        read_table(spark, tables_dir, "candle_log"),
                        candle_store(spark, tables_dir), as_of, period, zone, key_by_pair)


def fetch_failure_alerts(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                         bot_name: str = DEFAULT_BOT_NAME) -> DataFrame:
    """Notices for due series whose newest response failed; also queued in an outbox batch."""
    notices = P.fetch_failures(read_table(spark, tables_dir, "watchlist"),
                               read_table(spark, tables_dir, "bar_responses"),
                               read_table(spark, tables_dir, "candle_log"), as_of)
    root = state_dir(spark, "fetch_notices", tables_dir)
    write_batch(notices, f"{root}/notices", as_of)
    written = spark.read.parquet(f"{root}/notices/batch_id={as_of}")
    write_batch(P.notice_outbox(written, bot_name), f"{root}/outbox", as_of)
    return written.select("symbol", "interval", F.col("message"))


def poll_and_alert(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE,
                   bot_name: str = DEFAULT_BOT_NAME) -> DataFrame:
    """One complete launch at ``as_of``; returns its messages, failed fetches included."""
    tables = (read_table(spark, tables_dir, t) for t in ("watchlist", "bar_responses", "candle_log", "alert_log"))
    return P.launch(spark, *tables, state_dir(spark, "launches", tables_dir), as_of, zone, bot_name)
