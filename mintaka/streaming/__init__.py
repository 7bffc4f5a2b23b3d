"""Structured Streaming ingestion of landed candle payloads."""
