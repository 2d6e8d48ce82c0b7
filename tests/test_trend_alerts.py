"""Trend alerts agree with the ADX of every stored candle, and each rule records its own alerts."""

from __future__ import annotations

import duckdb
import pandas as pd

from wickline.jobs import alerts, indicators
from wickline.jobs.common import DEFAULT_AS_OF
from wickline.session import state_dir

MINUTES = {"1m": 1, "3m": 3, "5m": 5, "15m": 15, "1h": 60, "4h": 240, "1d": 1440, "1w": 10080}


def test_trend_alerts_are_the_strong_second_newest_candles(spark, sf001):
    got = alerts.adx_trend_alerts(spark, sf001).toPandas()
    trend = indicators.adx(spark, sf001).toPandas()
    keys = duckdb.sql(f"select distinct symbol, \"interval\", open_time from '{sf001}/candle_log.parquet'").df()
    sent = duckdb.sql(f"""select distinct symbol, "interval", open_time from '{sf001}/alert_log.parquet'
                          where alert_type = 'ADX_OVER_25'""").df()
    second = keys.sort_values("open_time", ascending=False).groupby(["symbol", "interval"]).nth(1)
    want = second.merge(trend, on=["symbol", "interval", "open_time"])
    want = want[(want.adx > 25) & (want.open_time + want.interval.map(MINUTES) * 60_000 <= DEFAULT_AS_OF)]
    want = want.merge(sent, how="left", indicator=True).query("_merge == 'left_only'")
    order = ["symbol", "interval"]
    pd.testing.assert_frame_equal(
        got.sort_values(order)[[*order, "open_time", "adx", "plus_di", "minus_di"]].reset_index(drop=True),
        want.sort_values(order)[[*order, "open_time", "adx", "plus_di", "minus_di"]].reset_index(drop=True), rtol=1e-9)
    assert len(got) > 0 and set(got.alert_type) == {"ADX_OVER_25"}
    first = got.iloc[0]
    assert first.message == f"⚠️ ADX {first.symbol} {first.interval}\n{first.local_time}\nADX = {first.adx:.2f}"


def test_rerun_records_the_same_batch(spark, odd):
    first = alerts.overbought_alerts(spark, odd).toPandas()
    again = alerts.overbought_alerts(spark, odd).toPandas()
    root = state_dir(spark, "overbought_alerts", odd)
    assert sorted(first.message.dropna()) == sorted(again.message.dropna())
    assert spark.read.parquet(f"{root}/ledger").count() == len(first)
    assert spark.read.parquet(f"{root}/outbox").count() == 2 * len(first)
