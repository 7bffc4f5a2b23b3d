"""Readers and writers: Parquet tables, candle payloads, vector lines, CSV files, graph documents."""
