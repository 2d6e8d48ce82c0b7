"""The stored indicator table, brought up to date from where the last run ended.

Beside every candle's indicators, runs save each series' state after every
time bucket.  A new run reads the rows fetched since, finds the first candle
of each series that they touch, and recomputes from the start of its bucket:
older buckets are neither read nor written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.operators.indicators import AVERAGES, PANEL_COLUMNS, TREND, continued_panel, panel_state
from wickline.operators.scan import interval_span, materialise
from wickline.operators.stored import KEY, SERIES, latest_revisions
from wickline.sources.snapshots import Snapshots

_BUCKET = ["interval", "bucket"]
_VALUES = ["high", "low", "close", "ingest_seq"]


def _struct(**fields: str | T.DataType) -> T.StructType:
    return reduce(lambda s, f: s.add(*f), fields.items(), T.StructType())


_CLOSES = T.ArrayType(_struct(at="long", close="double"))
CANDLES = _struct(symbol="string", open_time="long", high="double", low="double", close="double", ingest_seq="long",
                  **{c: "boolean" if c == "is_local_min" else "double" for c in [*PANEL_COLUMNS[1:], *AVERAGES, *TREND]},
                  interval="string", bucket="long")
STATE = _struct(symbol="string", any=_CLOSES, closes=_CLOSES, bar=_struct(at="long", high="double", low="double", close="double"),
                n_closes="long", n_bars="long", averages=_struct(**dict.fromkeys(AVERAGES, "double")),
                trend=_struct(**dict.fromkeys(TREND, "double")), interval="string", bucket="long")


class IndicatorStore:
    """Indicators and states under one folder; a run is named after the fetch time up to which rows are in it."""

    def __init__(self, spark: SparkSession, root: str):
        self.candles = Snapshots(spark, f"{root}/candles", CANDLES, _BUCKET)
        self.states = Snapshots(spark, f"{root}/states", STATE, _BUCKET)

    def table(self, run: int | None = None) -> DataFrame:
        """The indicator table as the newest run, or ``run``, left it."""
        return self.candles.read(self.states.newest() if run is None else run).select(*KEY, *PANEL_COLUMNS)

    def advance(self, log: DataFrame, before: int | None, run: int) -> DataFrame | None:
        """Add the revisions in ``log`` to the table of run ``before`` and save it as ``run``.

        Returns the indicators of every candle from each series' first revised
        one on, or None if there are no revisions.
        """
        bucket = F.floor(F.col("open_time") / interval_span()).cast("long")
        fresh = materialise(latest_revisions(log.select(*KEY, *_VALUES), columns=[*KEY, *_VALUES]).withColumn("bucket", bucket))
        touched = materialise(fresh.groupBy(*SERIES).agg(F.min("open_time").alias("since"), F.min("bucket").alias("first")))
        # One row per interval label: the scan lists only partitions from the first touched bucket on.
        firsts = [(r[0], r[1]) for r in touched.groupBy("interval").agg(F.min("first")).collect()]
        if not firsts:
            return None
        new = reduce(lambda a, b: a | b, [(F.col("interval") == i) & (F.col("bucket") >= b) for i, b in firsts])
        again = F.col("first").isNotNull() & (F.col("bucket") >= F.col("first"))

        stored = self.candles.read(before).where(new).join(touched, SERIES, "left")
        redone = latest_revisions(stored.where(again).select(*KEY, *_VALUES).unionByName(fresh.select(*KEY, *_VALUES)),
                                  columns=[*KEY, *_VALUES])
        saved = (self.states.read(before).join(touched, SERIES).where(F.col("bucket") < F.col("first")).groupBy(*SERIES)
                 .agg(F.max_by(F.struct(*[f.name for f in STATE.fields if f.name not in SERIES]), "bucket").alias("s"))
                 .select(*SERIES, "s.*"))
        saved = None if before is None else materialise(saved)
        panel = materialise(continued_panel(materialise(redone), saved).withColumn("bucket", bucket))

        others = self.states.read(before).where(new).join(touched, SERIES, "left").where(~again | F.col("first").isNull())
        self.candles.replace(stored.where(~again | F.col("first").isNull()).select(*CANDLES.fieldNames())
                             .unionByName(panel.select(*CANDLES.fieldNames())), before, run)
        self.states.replace(others.select(*STATE.fieldNames()).unionByName(panel_state(panel, saved)), before, run)
        return panel.join(touched, SERIES).where("open_time >= since").select(*KEY, *PANEL_COLUMNS)


def refresh_indicators(log: DataFrame, store: IndicatorStore, since: int) -> DataFrame:
    """Update the indicator table with the rows of ``log`` fetched at or after ``since``.

    ``ingest_seq`` is the fetch time in milliseconds times 100, plus a position.  Rows fetched
    before ``since`` that no earlier run has handled are added first.  A
    repeated run writes the same table again.
    """
    base = store.states.newest(since)
    fetched = F.col("ingest_seq")
    if store.advance(log.where((fetched < since * 100) & (fetched >= (base or 0) * 100)), base, since) is not None:
        base = since
    new = log.where(fetched >= since * 100)
    end = new.agg(F.max("ingest_seq")).first()[0]
    changed = None if end is None else store.advance(new, base, end // 100 + 1)
    return store.table(base).where(F.lit(False)) if changed is None else changed
