"""Fetch plans, provider fallback, upserts and affected prediction rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwell import schemas
from barwell.operators import merge, planning

D = dt.date


def _prices(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICES)


def test_fetch_plan_golden(spark):
    universe = spark.createDataFrame([("AAPL",), ("BTC-USD",), ("TSLA",), ("MSFT",)], "symbol string")
    prices = _prices(spark, [
        ("TSLA", D(2024, 1, 9), 1.0, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 9)),
        ("msft ", D(2024, 1, 10), 1.0, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 10)),
    ])
    plan = {r["symbol"]: r for r in planning.fetch_plan(universe, prices, "2024-01-10").collect()}
    assert plan["AAPL"]["start_date"] == D(2015, 1, 1) and not plan["AAPL"]["up_to_date"]
    assert plan["BTC-USD"]["start_date"] == D(2017, 1, 1) and plan["BTC-USD"]["asset_class"] == "crypto"
    assert plan["TSLA"]["start_date"] == D(2024, 1, 10) and not plan["TSLA"]["up_to_date"]
    assert plan["MSFT"]["start_date"] == D(2024, 1, 11) and plan["MSFT"]["up_to_date"]
    overridden = universe.where("symbol = 'MSFT'").withColumn("start_override", F.lit("2023-06-01").cast("date"))
    row = planning.fetch_plan(overridden, prices, "2024-01-10").first()
    assert row["start_date"] == D(2023, 6, 1) and not row["up_to_date"]


def _ranged(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, asset_class string, provider string, date date, close double"
    )


SETTINGS = [
    ("alphavantage_crypto", "crypto", 1, True), ("candle_api", "crypto", 2, False),
    ("binance", "crypto", 3, True), ("yahoo", "crypto", 4, True),
    ("stooq", "equity", 1, True), ("yahoo", "equity", 2, True), ("alphavantage_equity", "equity", 3, True),
]


def test_first_provider_with_bars_supplies_the_whole_batch(spark):
    settings = spark.createDataFrame(SETTINGS, schemas.PROVIDER_SETTINGS)
    ranged = _ranged(spark, [
        ("AAPL", "equity", "stooq", D(2024, 1, 2), 1.0),
        *[("AAPL", "equity", "yahoo", D(2024, 1, d), 2.0) for d in range(2, 7)],
        ("BTC-USD", "crypto", "candle_api", D(2024, 1, 2), 3.0),
        ("BTC-USD", "crypto", "binance", D(2024, 1, 3), 4.0),
        ("BTC-USD", "crypto", "unlisted", D(2024, 1, 3), 5.0),
    ])
    out = sorted((r["symbol"], r["provider"], r["date"]) for r in planning.provider_fallback(ranged, settings).collect())
    assert out == [("AAPL", "stooq", D(2024, 1, 2)), ("BTC-USD", "binance", D(2024, 1, 3))]


def test_upsert_replaces_matched_keys_and_is_idempotent(spark):
    ts = dt.datetime(2024, 1, 5)
    target = _prices(spark, [
        ("AAA", D(2024, 1, 2), None, None, None, 10.0, 10.0, None, ts),
        ("AAA", D(2024, 1, 3), None, None, None, 11.0, 11.0, None, ts),
        ("AAA", D(2024, 1, 3), None, None, None, 11.0, 11.0, None, ts),
    ])
    batch = _prices(spark, [
        ("AAA", D(2024, 1, 3), None, None, None, None, None, None, ts),
        ("AAA", D(2024, 1, 4), None, None, None, 12.0, 12.0, None, ts),
    ])
    once = merge.upsert(target, batch, "date")
    closes = sorted((r["date"], r["close"]) for r in once.collect())
    assert closes == [(D(2024, 1, 2), 10.0), (D(2024, 1, 3), None), (D(2024, 1, 4), 12.0)]
    twice = merge.upsert(once, batch, "date")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_batches_with_null_or_repeated_keys_are_refused(spark):
    ts = dt.datetime(2024, 1, 5)
    dup = _prices(spark, [("AAA", D(2024, 1, 3), None, None, None, 1.0, 1.0, None, ts)] * 2)
    with pytest.raises(merge.BatchKeyError):
        merge.check_batch(dup, "date")
    null = _prices(spark, [("AAA", None, None, None, None, 1.0, 1.0, None, ts)])
    with pytest.raises(merge.BatchKeyError):
        merge.check_batch(null, "date")


def test_affected_rows_span_one_before_to_reach_after(spark):
    series = spark.createDataFrame([("AAA", D(2024, 1, 1) + dt.timedelta(days=i)) for i in range(20)],
                                   "symbol string, date date")
    changed = spark.createDataFrame([("AAA", D(2024, 1, 6)), ("AAA", D(2024, 1, 8))], "symbol string, date date")
    rows = sorted(r["as_of"] for r in merge.affected_rows(series, changed, 4).collect())
    assert rows[0] == D(2024, 1, 5) and rows[-1] == D(2024, 1, 11) and len(rows) == 7
    edge = spark.createDataFrame([("AAA", D(2024, 1, 20))], "symbol string, date date")
    rows = sorted(r["as_of"] for r in merge.affected_rows(series, edge, 50).collect())
    assert rows == [D(2024, 1, 19), D(2024, 1, 20)]


def test_backfill_requests_validation(spark):
    rows = [
        (1, " aapl", "2024-1-5", None, dt.datetime(2024, 1, 1)),
        (2, "AAPL", "2024/01/05", "", dt.datetime(2024, 1, 1)),
        (3, "AAPL", "2024-01-05", "20240301", dt.datetime(2024, 1, 1)),
        (4, "AAPL", "2024-03-01", "2024-01-05", dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schemas.BACKFILL_REQUESTS)
    out = {r["request_id"]: r for r in planning.validate_backfill_requests(df).collect()}
    assert (out[1]["symbol"], out[1]["start_date"], out[1]["end_date"], out[1]["status"]) == (
        "AAPL", D(2024, 1, 5), None, "ok")
    assert out[2]["status"] == "error" and out[2]["message"] == planning.INVALID_DATE_MESSAGE
    assert out[3]["status"] == "error" and out[3]["start_date"] is None
    assert out[4]["status"] == "ok"


def test_one_provider_wins_among_equal_priorities(spark):
    ranged = spark.createDataFrame(
        [("AAA", "equity", p, d) for p in ("yahoo", "stooq") for d in (1, 2)], "symbol string, asset_class string, provider string, day int")
    settings = spark.createDataFrame(
        [("yahoo", "equity", 1, True), ("stooq", "equity", 1, True)], "provider string, asset_class string, priority int, enabled boolean")
    rows = planning.provider_fallback(ranged, settings).collect()
    assert [(r["provider"], r["day"]) for r in sorted(rows, key=lambda r: r["day"])] == [("stooq", 1), ("stooq", 2)]
