"""Readers and writers: landed tables, exchange responses, backfill pages,
equity downloads and the Parquet candle lake."""
