"""wickline: market-candle analytics on Spark.

Normalises landed exchange and equity data into candles, keeps a keyed candle
table and a date-partitioned Parquet lake, computes technical indicators
(log returns, RSI variants, Wilder averages, ADX, Bollinger bands, rolling
minima, quantiles) for every series at once, and produces de-duplicated
oversold alerts in batch and with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected on the driver.
"""

__version__ = "0.1.0"
