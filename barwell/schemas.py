"""Fixed schemas of the stored and landed tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "load_ts"]
PREDICTION_COLUMNS = [
    "symbol", "as_of", "fast_ma", "slow_ma", "signal", "next_day_signal", "model_version", "load_ts",
]
BAR_COLUMNS = [
    "symbol", "provider", "page", "fetched_at", "date",
    "open", "high", "low", "close", "adj_close", "volume",
]
PAYLOAD_COLUMNS = ["symbol", "provider", "page", "http_status", "body", "fetched_at"]

PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("load_ts", T.TimestampType()),
])

PREDICTIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("fast_ma", T.DoubleType()),
    T.StructField("slow_ma", T.DoubleType()),
    T.StructField("signal", T.StringType()),
    T.StructField("next_day_signal", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("load_ts", T.TimestampType()),
])

PAYLOADS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

BACKFILL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("symbols", T.StringType()),
    T.StructField("fast_ma", T.IntegerType()),
    T.StructField("slow_ma", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

PROVIDER_SETTINGS = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
])

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

TABLES = {
    "price_bars": PRICES,
    "signal_history": PREDICTIONS,
    "payloads": PAYLOADS,
    "backfill_requests": BACKFILL_REQUESTS,
    "watchlists": WATCHLISTS,
    "provider_settings": PROVIDER_SETTINGS,
}
