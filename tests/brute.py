"""Plain-Python versions of the recursive and sequential rules, row by row.

They restate the definitions the jobs implement, one series at a time, so
tests can compare the distributed results with a direct reading of them.
"""

from __future__ import annotations

import math

DURATION_MS = {"1m": 60_000, "3m": 180_000, "5m": 300_000, "15m": 900_000, "1h": 3_600_000,
               "4h": 14_400_000, "1d": 86_400_000, "1w": 604_800_000}


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def seeded_rsi(closes: list[float], period: int = 14) -> float | None:
    """RSI over a whole window of closes, seeded with its first change."""
    if len(closes) - 1 < period:
        return None
    a = 1.0 - 1.0 / period
    g = l = None
    for prev, cur in zip(closes, closes[1:]):
        d = cur - prev
        gain, loss = max(d, 0.0), max(-d, 0.0)
        if g is None:
            g, l = gain, loss
        else:
            g, l = g * a + gain / period, l * a + loss / period
    return None if g + l <= 0 else 100.0 * g / (g + l)


def adx(rows: list[tuple[float, float, float]], n: int = 14) -> list[tuple[float, float, float]]:
    """(adx, plus_di, minus_di) per row of (high, low, close)."""
    a = 1.0 - 1.0 / n
    out = []
    s_tr = s_p = s_m = 0.0
    dx = []
    adx_v = 0.0
    for t, (h, lo, c) in enumerate(rows):
        if t == 0:
            out.append((0.0, 0.0, 0.0))
            continue
        ph, pl, pc = rows[t - 1]
        tr = max(h, pc) - min(lo, pc)
        up, down = h - ph, pl - lo
        pdm = up if (up > down and up > 0) else 0.0
        mdm = down if (down > up and down > 0) else 0.0
        if t <= n:
            s_tr, s_p, s_m = s_tr + tr, s_p + pdm, s_m + mdm
        else:
            s_tr, s_p, s_m = s_tr * a + tr, s_p * a + pdm, s_m * a + mdm
        p = m = 0.0
        if t >= n:
            p = 0.0 if s_tr == 0 else 100.0 * s_p / s_tr
            m = 0.0 if s_tr == 0 else 100.0 * s_m / s_tr
            dx.append(0.0 if p + m == 0 else 100.0 * abs(p - m) / (p + m))
        if t == 2 * n - 1:
            adx_v = sum(dx[: n]) / n
        elif t >= 2 * n:
            adx_v = (adx_v * (n - 1) + dx[-1]) / n
        out.append((adx_v if t >= 2 * n - 1 else 0.0, p if t >= n + 1 else 0.0, m if t >= n + 1 else 0.0))
    return out


def response_rows(bars, period: int = 14):
    """Rows one usable response writes: (open_time, open, high, low, close, volume, rsi)."""
    good = sorted(([int(b[0])] + list(b[1:6])) for b in bars
                  if b is not None and len(b) >= 6 and not any(missing(x) for x in b))
    rest = good[1:]
    closes = [b[4] for b in rest]
    out = []
    for j, b in enumerate(rest):
        r = seeded_rsi(closes[: j + 1], period)
        if r is not None:
            out.append((*b, r))
    return out


def usable(error, bars) -> bool:
    return error is None and bars is not None and len(bars) > 0
