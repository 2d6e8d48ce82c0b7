"""Column expressions: time conversions, timeframe lookups, symbol and message
text, and NaN handling.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""
