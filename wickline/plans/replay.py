"""Replaying landed responses as the poller would have seen them.

Responses are replayed one at a time in fetch order (then pair, then
interval).  Each usable one overwrites its rows in the stored table, and
after every response, usable or not, the alert rule runs over the whole
table at that fetch time.  The replay is set-based, not a loop:

* every response gets its global sequence number (a bucketed ranking);
* within one stored series the successive table versions are replayed in a
  grouped pandas function: only that series' own rows are involved, two per
  response (no other row of a response can be among the two newest candles),
  and each version yields its second-newest candle and how long it lasts;
* a candidate of version v alerts at the first run, from v's own run on and
  before the series' next version, whose time has reached the candle's end;
  that first run comes from a suffix minimum over runs and candle ends
  merged in time order;
* a candle alerts once: its earliest qualifying run wins, and candles already
  in the landed ledger never alert.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions.text import RSI_UNDER_30
from wickline.functions.timeframes import duration_ms
from wickline.functions.timeutil import DEFAULT_ZONE
from wickline.operators.scan import materialise, running, trailing
from wickline.plans.ingest import poll_rows
from wickline.sources.exchange import distinct_responses

MINUTE = 60_000
VERSIONS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()), T.StructField("rsi", T.DoubleType()),
    T.StructField("seq", T.LongType()), T.StructField("next_seq", T.LongType()),
])


def _second_newest_per_version(threshold: float):
    def versions(pdf: pd.DataFrame) -> pd.DataFrame:
        # Self-contained: runs in Python workers that need not import this package.
        pdf = pdf.sort_values(["seq", "open_time"], kind="stable")
        # Candles are only ever added, so one that drops below the newest two
        # never comes back: the table needs only its two newest candles.
        table, out = {}, []
        for seq, rows in pdf.groupby("seq", sort=True):
            for t, r in zip(rows["open_time"].tolist(), rows["rsi"].tolist()):
                table[t] = r
            for t in sorted(table)[:-2]:
                del table[t]
            if len(table) >= 2:
                second = min(table)
                out.append((int(second), table[second], int(seq)))
            else:
                out.append((None, None, int(seq)))
        res = pd.DataFrame(out, columns=["open_time", "rsi", "seq"])
        res["next_seq"] = res["seq"].shift(-1).astype("Int64")
        res = res[res["open_time"].notna() & res["rsi"].notna() & (res["rsi"] < threshold)]
        res.insert(0, "interval", pdf["interval"].iloc[0])
        res.insert(0, "symbol", pdf["symbol"].iloc[0])
        res["open_time"] = res["open_time"].astype("int64")
        return res[["symbol", "interval", "open_time", "rsi", "seq", "next_seq"]]
    return versions


def replay_alerts(responses: DataFrame, landed_ledger: DataFrame, period: int = 14,
                  threshold: float = 30.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every alert the deployed rule would have sent while the responses landed."""
    resp = distinct_responses(responses)
    # Runs are numbered minute by minute, so a task sees at most one response per
    # series; written once, as the replay, its timeline and the result all need them.
    runs = materialise(trailing(resp.select("symbol", "interval", "fetched_at"), [], "fetched_at", span=F.lit(MINUTE),
                                tiebreak=["symbol", "interval"])
                       .select("symbol", "interval", "fetched_at", F.col("_pos").alias("seq")))
    rows = poll_rows(resp, period, zone)
    # Only a response's two newest rows can ever be among a series' two newest
    # candles, so the per-series replay receives two rows per response.
    per_response = Window.partitionBy("pair", "interval", "fetched_at").orderBy(F.col("open_time").desc())
    rows = rows.withColumn("_r", F.row_number().over(per_response)).filter(F.col("_r") <= 2).drop("_r")
    rows = rows.join(runs.withColumnRenamed("symbol", "pair"), ["pair", "interval", "fetched_at"])
    cands = materialise(rows.select("symbol", "interval", "open_time", "rsi", "seq")
                        .groupBy("symbol", "interval").applyInPandas(_second_newest_per_version(threshold), VERSIONS))
    cid = ["symbol", "interval", "open_time", "seq"]
    timeline = runs.select(F.col("fetched_at").alias("_time"), F.lit(1).alias("_kind"),
                           F.col("seq").alias("_run"), *[F.lit(None).cast(t).alias(f"_c_{c}") for c, t in
                                                         zip(cid, ["string", "string", "long", "long"])]) \
        .unionByName(cands.select((F.col("open_time") + duration_ms("interval")).alias("_time"),
                                  F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_run"),
                                  *[F.col(c).alias(f"_c_{c}") for c in cid]))
    first_run = running(timeline, [], ["_time", "_kind"], F.floor(F.col("_time") / MINUTE),
                        "_run", how="min", reverse=True, out="_first", span=F.floor(F.col("_bucket") / 1440)) \
        .filter(F.col("_kind") == 0).select(*[F.col(f"_c_{c}").alias(c) for c in cid], "_first")
    return _finish(cands.join(first_run, cid), runs, landed_ledger)


def _finish(cands: DataFrame, runs: DataFrame, landed_ledger: DataFrame) -> DataFrame:
    at = cands.withColumn("_alert", F.greatest("seq", "_first"))
    at = at.filter(F.col("_first").isNotNull() &
                   (F.col("next_seq").isNull() | (F.col("_alert") < F.col("next_seq"))))
    sent = landed_ledger.filter(F.col("alert_type") == RSI_UNDER_30).select("symbol", "interval", "open_time")
    at = at.join(sent, ["symbol", "interval", "open_time"], "left_anti")
    first = at.groupBy("symbol", "interval", "open_time").agg(
        F.min_by(F.struct("rsi", "_alert"), "_alert").alias("_a"))
    return first.join(runs.select(F.col("seq").alias("_seq"), F.col("fetched_at").alias("alerted_at")),
                      F.col("_a._alert") == F.col("_seq")) \
        .select("symbol", "interval", "open_time", F.col("_a.rsi").alias("rsi"), "alerted_at")
