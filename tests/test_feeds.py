"""Feed readers on small made-up responses, including malformed records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwell.operators import pages, payloads as landing
from barwell.plans import landed
from barwell.sources import feeds

TS = dt.datetime(2024, 1, 3, 22, 0, 0)
DAY = dt.date(2024, 1, 2)

# Response bodies below are made up for the test, in the shape each feed lands.
STOOQ_OK = "Date,Open,High,Low,Close,Volume\r\n2024-01-02,10,12,9,11,1000\r\n\r\n2024-13-01,1,1,1,1,1\n2024-01-03,N/A,1,1,1,2.5\n"
YAHOO_OK = "Date,Open,High,Low,Close,Adj Close,Volume\n2024-01-02,10,12,9,11,10.5,1000\n2024-01-04,1,2,3\n"
CANDLE_OK = '{"s": "ok", "t": [1704153600, 1.5], "o": [10], "h": [12], "l": [9], "c": [11]}'
AV_CRYPTO = (
    '{"Time Series (Digital Currency Daily)": {'
    '"2024-01-02": {"1a. open (USD)": "10", "2a. high (USD)": "12", "3a. low (USD)": "9", "4a. close (USD)": "11", "5. volume": "2.5"},'
    '"2024-01-03": {"1a. open (USD)": "-", "2a. high (USD)": "12", "3a. low (USD)": "9", "4a. close (USD)": "11", "5. volume": "2"},'
    '"2024-01-04": "not a day",'
    '"2024-01-05": {"2a. high (USD)": "12", "3a. low (USD)": null, "4a. close (USD)": "11", "5. volume": "2"},'
    '"2024-01-06": {"4a. close (USD)": 11.5}}}'
)
AV_EQUITY = (
    '{"Meta Data": {}, "Time Series (Daily)": {'
    '"2024-01-02": {"1. open": "10", "2. high": "12", "3. low": "9", "4. close": "11", "5. adjusted close": "10.5", "6. volume": "1000"},'
    '"2024-01-03": {"1. open": "10", "2. high": "12", "3. low": "9", "4. close": "11", "6. volume": "1000"}}}'
)
BINANCE = '[[1704153600000, "10", "12", "9", "11", "2.5", 1704239999999], [1704240000000, "1", "2"], [1704240000000, "1", "2", "3", "nan", "1"]]'


def _payloads(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, provider string, page int, http_status int, body string, fetched_at timestamp"
    )


def _bars(spark, provider, body, status=200, symbol=" aapl "):
    df = _payloads(spark, [(symbol, provider, 1, status, body, TS)])
    return [r.asDict() for r in feeds.bars(feeds.parse_payloads(df)).orderBy("date").collect()]


def test_stooq_lines_and_junk(spark):
    bars = _bars(spark, "stooq", STOOQ_OK)
    assert [(b["symbol"], b["date"], b["open"], b["close"], b["adj_close"], b["volume"]) for b in bars] == [
        ("AAPL", DAY, 10.0, 11.0, 11.0, 1000),
        ("AAPL", dt.date(2024, 1, 3), None, 1.0, 1.0, 2),
    ]


def test_yahoo_keeps_adjusted_close_and_drops_short_lines(spark):
    bars = _bars(spark, "yahoo", YAHOO_OK)
    assert [(b["date"], b["close"], b["adj_close"], b["volume"]) for b in bars] == [(DAY, 11.0, 10.5, 1000)]


def test_wrong_header_or_status_yields_nothing(spark):
    assert _bars(spark, "stooq", YAHOO_OK) == []
    assert _bars(spark, "stooq", STOOQ_OK, status=429) == []
    assert _bars(spark, "stooq", "No data") == []


def test_candle_api_without_volume(spark):
    bars = _bars(spark, "candle_api", CANDLE_OK, symbol="btc-usd")
    assert [(b["symbol"], b["date"], b["open"], b["close"], b["volume"]) for b in bars] == [
        ("BTC-USD", DAY, 10.0, 11.0, None)
    ]
    assert _bars(spark, "candle_api", '{"s": "no_data"}') == []


def test_alphavantage_crypto_defaults_and_drops(spark):
    bars = _bars(spark, "alphavantage_crypto", AV_CRYPTO, symbol="BTC-USD")
    got = [(b["date"], b["open"], b["high"], b["close"], b["adj_close"], b["volume"]) for b in bars]
    assert got == [
        (DAY, 10.0, 12.0, 11.0, 11.0, 2),
        (dt.date(2024, 1, 6), 0.0, 0.0, 11.5, 11.5, 0),
    ]


def test_alphavantage_equity_adjusted_close_falls_back_to_close(spark):
    bars = _bars(spark, "alphavantage_equity", AV_EQUITY)
    assert [(b["date"], b["close"], b["adj_close"]) for b in bars] == [
        (DAY, 11.0, 10.5), (dt.date(2024, 1, 3), 11.0, 11.0),
    ]


def test_binance_drops_short_and_junk_klines(spark):
    bars = _bars(spark, "binance", BINANCE, symbol="BTC-USD")
    assert [(b["date"], b["open"], b["close"], b["volume"]) for b in bars] == [(DAY, 10.0, 11.0, 2)]


def test_exact_repeats_count_once_and_usability_reasons(spark, tmp_path):
    rows = [
        ("AAPL", "stooq", 1, 200, STOOQ_OK, TS),
        ("AAPL", "stooq", 1, 200, STOOQ_OK, TS),
        ("AAPL", "stooq", 1, 200, "Date,Open,High,Low,Close,Volume\n", TS),
        ("AAPL", "yahoo", 1, 500, None, TS),
        ("AAPL", "nobody", 1, 200, "x", TS),
        ("AAPL", "binance", 1, 200, "{}", TS),
    ]
    payloads = _payloads(spark, rows)
    parsed = feeds.parse_payloads(payloads)
    assert feeds.bars(parsed).count() == 4
    reasons = sorted((r["provider"], r["reason"]) for r in landing.usable_payloads(parsed).collect())
    assert reasons == [("binance", "no_series"), ("nobody", "no_series"), ("stooq", "no_bars"),
                       ("stooq", "ok"), ("yahoo", "status")]
    counts = sorted((r["records"], r["kept"], r["dropped"]) for r in landing.drop_malformed_bars(parsed).collect())
    assert counts == [(0, 0, 0), (3, 2, 1)]
    once = landed.distinct_responses(payloads.withColumn("place", F.monotonically_increasing_id()), str(tmp_path))
    assert sorted(map(str, once.collect())) == sorted(map(str, payloads.distinct().collect()))
    parsed = feeds.parse_payloads(once)
    assert feeds.bars(parsed).count() == 2
    quarantined = [(r["position"], r["date_text"]) for r in landing.bad_record_quarantine(parsed).collect()]
    assert quarantined == [(2, "2024-13-01")]


def test_field_defaults_count_absent_fields(spark):
    parsed = feeds.parse_payloads(_payloads(spark, [("BTC-USD", "alphavantage_crypto", 1, 200, AV_CRYPTO, TS)]))
    got = sorted((r["date"], r["absent_fields"], r["outcome"]) for r in landing.field_defaults(parsed).collect())
    assert got == [
        (DAY, 0, "kept"), (dt.date(2024, 1, 3), 0, "dropped"), (dt.date(2024, 1, 5), 1, "dropped"),
        (dt.date(2024, 1, 6), 4, "kept"),
    ]


def test_pages_after_a_failed_page_are_dropped_and_latest_fetch_wins(spark):
    later = TS + dt.timedelta(hours=1)
    page1 = '[[1704153600000, "10", "12", "9", "11", "2.5", 0]]'
    page3 = '[[1704240000000, "10", "12", "9", "11", "2.5", 0]]'
    revised = '[[1704153600000, "10", "12", "9", "11.5", "2.5", 0]]'
    rows = [
        ("BTC-USD", "binance", 1, 200, page1, TS),
        ("BTC-USD", "binance", 2, 502, None, TS),
        ("BTC-USD", "binance", 3, 200, page3, TS),
        ("BTC-USD", "binance", 1, 200, revised, later),
    ]
    df = _payloads(spark, rows)
    combined = pages.combine_pages(feeds.parse_payloads(df)).collect()
    assert [(r["date"], r["close"], r["fetched_at"]) for r in combined] == [(DAY, 11.5, later)]
    shuffled = pages.combine_pages(feeds.parse_payloads(df.repartition(3))).collect()
    assert [(r["date"], r["close"]) for r in shuffled] == [(DAY, 11.5)]


def test_text_that_is_no_single_json_document_is_no_series(spark):
    bodies = {
        "candle_api": [CANDLE_OK + " trailing", CANDLE_OK.replace('"', "'"), CANDLE_OK + CANDLE_OK],
        "alphavantage_equity": [AV_EQUITY + "}", AV_EQUITY + ",{}"],
        "alphavantage_crypto": [AV_CRYPTO[:-1]],
        "binance": [BINANCE + "x", '[{"code": -1}]', "[1, 2]"],
    }
    rows = [("A", p, i, 200, body, TS) for p, all_bodies in bodies.items() for i, body in enumerate(all_bodies)]
    parsed = feeds.parse_payloads(_payloads(spark, rows))
    assert {r["accepted"] for r in parsed.collect()} == {False}
    padded = [("A", "binance", 1, 200, f"  {BINANCE}\n", TS), ("A", "binance", 2, 200, "[]", TS)]
    assert {r["accepted"] for r in feeds.parse_payloads(_payloads(spark, padded)).collect()} == {True}


def test_a_line_break_after_a_number_makes_it_junk(spark):
    body = '[[1704153600000, "10\\n", "12", "9", "11", "2.5"]]'
    assert not _bars(spark, "binance", body)
