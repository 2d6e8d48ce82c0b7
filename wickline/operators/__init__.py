"""DataFrame -> DataFrame operators over candle series.

A *series* is one (symbol, interval).  Operators take the series keys as an
argument and never assume one series fits in one task: row-order work goes
through ``wickline.operators.scan``, which splits series into time buckets.
"""
