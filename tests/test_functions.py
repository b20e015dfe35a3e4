"""Scalar rules: numbers, volumes, dates, symbols and lineage stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barwell.functions import dates, lineage, numbers, symbols


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_volume_rounds_half_to_even(spark):
    texts = ["0.5", "1.5", "2.5", "-2.5", "1e3", "x", "", "nan", "1.2e+06", " 5", "1,234.50", "N/A", "-"]
    assert _one_col(spark, texts, numbers.to_volume) == [
        0, 2, 2, -2, 1000, None, None, None, 1200000, None, None, None, None,
    ]


def test_whole_volume_text_is_exact_above_2_53(spark):
    assert _one_col(spark, ["9007199254740993", "9223372036854775807", "9223372036854775808"],
                    numbers.to_volume) == [9007199254740993, 9223372036854775807, None]


def test_numbers_reject_junk_and_infinity(spark):
    texts = ["10", "-1.25", ".5", "5.", "1e999", "Infinity", "NaN", "12d", "0x10", "1 ", None]
    assert _one_col(spark, texts, numbers.to_double) == [
        10.0, -1.25, 0.5, 5.0, None, None, None, None, None, None, None,
    ]


def test_iso_dates_are_strict(spark):
    texts = ["2024-01-02", "2023-02-30", "2024-1-5", "2024/01/05", " 2024-01-05", "0000-01-01", "2024-02-29"]
    assert _one_col(spark, texts, dates.iso_date) == [
        dt.date(2024, 1, 2), None, None, None, None, None, dt.date(2024, 2, 29),
    ]


def test_request_dates_allow_single_digits(spark):
    texts = ["2024-1-5", "2024-01-05", "2024/01/05", " 2024-01-05", "2023-02-30", "2024-01-05T00:00:00", "yesterday"]
    assert _one_col(spark, texts, dates.request_date) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None,
    ]


def test_epoch_dates_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one_col(spark, ["1704153600", "1704153599", "1.5", "-1"], dates.epoch_seconds_date) == [
            dt.date(2024, 1, 2), dt.date(2024, 1, 1), None, dt.date(1969, 12, 31),
        ]
        assert _one_col(spark, ["1704153600000", "1704239999999"], dates.epoch_ms_date) == [
            dt.date(2024, 1, 2), dt.date(2024, 1, 2),
        ]
        df = spark.createDataFrame([(dt.date(2024, 1, 2),)], "d date")
        row = df.select(dates.epoch_seconds(F.col("d")), dates.epoch_ms(F.col("d"))).first()
        assert tuple(row) == (1704153600, 1704153600000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_symbols_normalise_and_slug(spark):
    assert _one_col(spark, ["  btc-usd ", "AAPL", "brk_w"], symbols.normalize) == ["BTC-USD", "AAPL", "BRK_W"]
    assert _one_col(spark, ["BTC-USD", " BRK_W "], symbols.slug) == ["btc_usd", "brk_w"]
    assert _one_col(spark, ["btc-usd", "XYZ-USD", "AAPL"], symbols.asset_class) == ["crypto", "equity", "equity"]


def test_symbol_items_split_trim_and_drop_blanks(spark):
    out = _one_col(spark, [" aapl , ,MSFT,aapl,", None], symbols.symbol_items)
    assert out == [["AAPL", "MSFT"], None]


def test_model_version_and_stamp(spark):
    df = spark.range(1).select(
        lineage.model_version(20, 50).alias("v"), lineage.run_stamp("2025-07-01T00:00:00+00:00").alias("t")
    )
    row = df.first()
    assert row["v"] == "ma_20_50_v1"
    assert row["t"] == dt.datetime(2025, 7, 1)
