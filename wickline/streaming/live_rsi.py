"""State of the live RSI: each series' closes in blocks, of which a batch touches only a few."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Candles in a block, about.
BLOCK_ROWS = 256
RSI_OUT = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("interval", T.StringType()),
    T.StructField("open_time", T.LongType()), T.StructField("rsi", T.DoubleType()),
    T.StructField("version", T.LongType()),
])
_INDEX = T.StructType([T.StructField("blocks", T.ArrayType(T.LongType())), T.StructField("version", T.LongType())])
_KEY = T.StructType([T.StructField("block", T.LongType())])
_BLOCK = T.StructType([T.StructField("open_time", T.ArrayType(T.LongType())), T.StructField("close", T.ArrayType(T.DoubleType())),
                       T.StructField("seq", T.ArrayType(T.LongType()))])

#: One block: the close (None if missing) and revision of every candle, by open time.
Block = dict[int, tuple[float | None, int]]


def window_rsi(closes: np.ndarray, first: int, period: int, lookback: int) -> np.ndarray:
    """RSI of ``closes[first:]``, each over its newest ``lookback`` closes; NaN where that gives none."""
    padded = np.concatenate([np.full(lookback - 1, np.nan), closes])
    changes = np.diff(np.lib.stride_tricks.sliding_window_view(padded, lookback)[first:], axis=1)
    gain, loss = np.full(len(changes), np.nan), np.full(len(changes), np.nan)
    for x in changes.T:  # NaN before the first change of a short history
        up, down = np.maximum(x, 0.0), np.maximum(-x, 0.0)
        gain = np.where(np.isnan(gain), up, gain * (1 - 1 / period) + up / period)
        loss = np.where(np.isnan(loss), down, loss * (1 - 1 / period) + down / period)
    total = gain + loss
    known = ((~np.isnan(changes)).sum(axis=1) >= period) & (total > 0)
    return np.where(known, 100.0 * gain / np.where(known, total, 1.0), np.nan)


class LiveRsi(StatefulProcessor):
    """Emits the RSI of every candle whose window of closes a batch has changed."""

    def __init__(self, period: int, lookback: int):
        self.period, self.lookback = period, lookback

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.index = handle.getValueState("index", _INDEX)
        self.blocks = handle.getMapState("blocks", _KEY, _BLOCK)

    def close(self) -> None:
        pass

    def _load(self, block: int, held: dict[int, Block]) -> Block:
        if block not in held:
            found = self.blocks.getValue((block,)) if self.blocks.containsKey((block,)) else ([], [], [])
            held[block] = {t: (c, s) for t, c, s in zip(*found)}
        return held[block]

    def _present(self, block: int, held: dict[int, Block]) -> list[tuple[int, float]]:
        return sorted((t, c) for t, (c, _) in self._load(block, held).items() if c is not None)

    def _around(self, block: int, times: set[int], order: list[int], held: dict[int, Block]) -> Iterator[tuple[int, float | None]]:
        """New RSI values after the closes at ``times`` of one block have changed."""
        at, near = bisect_left(order, block), self._present(block, held)
        before, k = sum(t < min(times) for t, _ in near), at
        while before < self.lookback - 1 and k > 0:
            k -= 1
            some = self._present(order[k], held)
            near, before = some + near, before + len(some)
        after, k = sum(t > max(times) for t, _ in near), at
        while after < self.lookback - 1 and k < len(order) - 1:
            k += 1
            some = self._present(order[k], held)
            near, after = near + some, after + len(some)
        last = len(near) - max(0, after - self.lookback + 1)
        if before < last:
            rsi = window_rsi(np.array([c for _, c in near[:last]]), before, self.period, self.lookback)
            yield from ((t, None if np.isnan(x) else float(x)) for (t, _), x in zip(near[before:last], rsi))
        yield from ((t, None) for t in times if held[block][t][0] is None)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        order, version = self.index.get() if self.index.exists() else ([], 0)
        order, held, changed, touched = list(order), {}, {}, set()
        for pdf in rows:
            for block, t, c, seq in zip(*[pdf[n].tolist() for n in ("block", "open_time", "close", "ingest_seq")]):
                if block not in held and (not order or (i := bisect_left(order, block)) == len(order) or order[i] != block):
                    insort(order, block)
                candles = self._load(block, held)
                old, c = candles.get(t), None if c is None or np.isnan(c) else c
                if old is None or seq > old[1]:
                    candles[t] = (c, seq)
                    touched.add(block)
                    if old is None or old[0] != c:
                        changed.setdefault(block, set()).add(t)
        self.index.update((order, version + 1))
        for block in touched:
            candles = sorted(held[block].items())
            self.blocks.updateValue((block,), ([t for t, _ in candles], [c for _, (c, _) in candles], [s for _, (_, s) in candles]))
        found = {t: rsi for block, times in changed.items() for t, rsi in self._around(block, times, order, held)}
        if found:
            yield pd.DataFrame({"symbol": key[0], "interval": key[1], "open_time": list(found),
                                "rsi": pd.array(list(found.values()), dtype="Float64"), "version": version + 1})
