"""What became of alerts: price moves after them, next to those after any candle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.timeframes import TIMEFRAME_MINUTES, duration_ms
from wickline.operators.scan import materialise
from wickline.operators.stored import KEY

HORIZONS = (1, 5, 20)


def outcomes(stored: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Log return from every stored candle to the one ``horizon`` durations later.

    Both candles must be stored with a finite close above 0.  The later candle
    is found by its time, through a join on the full key, so long series spread
    over all tasks.
    """
    close = F.col("close")
    priced = materialise(stored.filter(F.col("interval").isin(*TIMEFRAME_MINUTES) & (close > 0)
                                       & (close < float("inf"))).select(*KEY, "close"))
    ahead = priced.select(*KEY, "close", F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon")) \
                  .withColumn("_then", F.col("open_time") + F.col("horizon") * duration_ms("interval"))
    later = priced.select("symbol", "interval", F.col("open_time").alias("_then"), F.col("close").alias("_later"))
    return ahead.join(later, ["symbol", "interval", "_then"]) \
                .select(*KEY, "horizon", F.log(F.col("_later") / F.col("close")).alias("outcome"))


def mean_outcomes(ledger: DataFrame, moves: DataFrame, horizons: Sequence[int], path: str) -> DataFrame:
    """Alerts, measured alerts, mean return, win rate and baseline per alert type, interval and horizon.

    ``moves`` comes from ``outcomes``.  The outcome of each alert (NULL where
    there is none) is written to ``path``.
    """
    moves = materialise(moves)
    alerts = ledger.filter(F.col("interval").isin(*TIMEFRAME_MINUTES)).select(*KEY, "alert_type").distinct() \
                   .withColumn("horizon", F.explode(F.array(*[F.lit(int(h)) for h in horizons])))
    alerts.join(moves, [*KEY, "horizon"], "left").write.mode("overwrite").parquet(path)
    baseline = moves.groupBy("interval", "horizon").agg(F.avg("outcome").alias("baseline_return"))
    per = ledger.sparkSession.read.parquet(path).groupBy("alert_type", "interval", "horizon").agg(
        F.count(F.lit(1)).alias("alerts"), F.count("outcome").alias("measured"),
        F.avg("outcome").alias("mean_return"),
        F.avg((F.col("outcome") > 0).cast("double")).alias("win_rate"))
    return per.join(baseline, ["interval", "horizon"], "left").select(
        "alert_type", "interval", "horizon", "alerts", "measured", "mean_return", "win_rate", "baseline_return")
