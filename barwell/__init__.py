"""barwell: daily OHLCV market bars on Spark.

Turns landed provider responses into one table of daily open/high/low/close/volume
bars, picks one provider per symbol, keeps stored price and signal tables current
through incremental runs, backfills and idempotent upserts, and computes
moving-average crossover signals for every symbol at once.
"""

__all__ = ["schemas", "session"]
