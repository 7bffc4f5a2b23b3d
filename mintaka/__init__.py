"""mintaka: PySpark jobs for market candles, price backtests, income classification, k-means, dashboard statistics and graph statistics."""
