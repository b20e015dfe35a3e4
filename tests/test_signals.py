"""Moving-average signals: golden cases and order independence."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from barwell.operators import signals

D0 = dt.date(2024, 1, 2)


def _series(spark, closes, symbol="AAA", dates=None):
    dates = dates or [D0 + dt.timedelta(days=i) for i in range(len(closes))]
    rows = [(symbol, d, None, None, None, c, c, None, None) for d, c in zip(dates, closes)]
    return spark.createDataFrame(
        rows,
        "symbol string, date date, open double, high double, low double, close double, "
        "adj_close double, volume bigint, load_ts timestamp",
    )


def _scored(spark, closes, fast, slow, **kw):
    out = signals.with_signals(_series(spark, closes, **kw), fast, slow).orderBy("date").collect()
    return [(r["fast_ma"], r["slow_ma"], r["signal"], r["next_day_signal"]) for r in out]


def test_golden_signals_two_three(spark):
    got = _scored(spark, [10.0, 11.0, 12.0, 9.0, 8.0, 13.0], 2, 3)
    expected = [
        (10, 10, "SELL", "SELL"), (10.5, 10.5, "SELL", "BUY"), (11.5, 11, "BUY", "SELL"),
        (10.5, 32 / 3, "SELL", "SELL"), (8.5, 29 / 3, "SELL", "BUY"), (10.5, 10, "BUY", "BUY"),
    ]
    for g, e in zip(got, expected):
        assert g[0] == pytest.approx(e[0]) and g[1] == pytest.approx(e[1]) and g[2:] == e[2:]


def test_missing_closes_take_a_slot_but_are_skipped(spark):
    got = _scored(spark, [None, 10.0, float("nan"), None, 14.0, 16.0, 20.0], 2, 3)
    fast = [g[0] for g in got]
    slow = [g[1] for g in got]
    assert fast == [None, 10, 10, None, 14, 15, 18]
    assert slow[:6] == [None, 10, 10, 10, 14, 15] and slow[6] == pytest.approx(50 / 3)
    assert [g[2] for g in got] == ["SELL"] * 6 + ["BUY"]


def test_one_row_has_null_next_signal(spark):
    assert _scored(spark, [13.0], 20, 50) == [(13.0, 13.0, "SELL", None)]


def test_flat_prices_are_never_buy(spark):
    got = _scored(spark, [100.1] * 100, 20, 50)
    assert {g[2] for g in got} == {"SELL"}


def test_signal_does_not_depend_on_input_order_or_other_symbols(spark):
    closes = [float(x % 17) + 0.1 * (x % 5) for x in range(120)]
    base = signals.with_signals(_series(spark, closes), 5, 9).select("date", "signal", "next_day_signal")
    other = _series(spark, [1.0] * 30, symbol="BBB")
    mixed = _series(spark, closes).unionByName(other).repartition(7).orderBy(F.rand(3))
    again = signals.with_signals(mixed, 5, 9).where("symbol = 'AAA'").select("date", "signal", "next_day_signal")
    assert sorted(base.collect()) == sorted(again.collect())


def test_window_lengths_must_be_positive(spark):
    with pytest.raises(ValueError):
        signals.with_signals(_series(spark, [1.0]), 0, 50)


def test_running_sum_signals_equal_window_signals(spark):
    closes = [float((x * 37) % 23) + 0.01 * x for x in range(90)]
    series = _series(spark, closes)
    targets = spark.createDataFrame([(1, "AAA", 5, 9), (2, "AAA", 9, 5), (3, "AAA", 1, 30)],
                                    "target int, symbol string, fast int, slow int")
    scored = signals.signals_for_lengths(series, targets)
    for target, fast, slow in [(1, 5, 9), (2, 9, 5), (3, 1, 30)]:
        want = signals.with_signals(series, fast, slow).orderBy("date").collect()
        got = scored.where(F.col("target") == target).orderBy("as_of").collect()
        assert [r["signal"] for r in got] == [r["signal"] for r in want]
        assert [r["next_day_signal"] for r in got] == [r["next_day_signal"] for r in want]
        for g, w in zip(got, want):
            assert g["fast_ma"] == pytest.approx(w["fast_ma"], rel=1e-12)
            assert g["slow_ma"] == pytest.approx(w["slow_ma"], rel=1e-12)


def test_repair_uses_following_day_and_own_signal_last(spark):
    rows = [
        ("AAA", D0, 1.0, 1.0, "SELL", None, "ma_20_50_v1", dt.datetime(2024, 1, 1)),
        ("AAA", D0, 1.0, 1.0, "SELL", None, "ma_20_50_v1", dt.datetime(2024, 1, 1)),
        ("AAA", D0 + dt.timedelta(days=1), 1.0, 1.0, "SELL", None, "ma_20_50_v1", dt.datetime(2024, 1, 1)),
        ("AAA", D0 + dt.timedelta(days=1), 1.0, 1.0, "BUY", None, "ma_20_50_v1", dt.datetime(2024, 1, 1)),
        ("BBB", D0, 1.0, 1.0, "BUY", "SELL", "ma_20_50_v1", dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(
        rows, "symbol string, as_of date, fast_ma double, slow_ma double, signal string, "
        "next_day_signal string, model_version string, load_ts timestamp",
    )
    out = sorted((r["symbol"], r["as_of"], r["signal"], r["next_day_signal"])
                 for r in signals.repair_next_day_signal(df).collect())
    assert out == [
        ("AAA", D0, "SELL", "BUY"),
        ("AAA", D0 + dt.timedelta(days=1), "BUY", "BUY"),
        ("AAA", D0 + dt.timedelta(days=1), "SELL", "SELL"),
        ("BBB", D0, "BUY", "BUY"),
    ]


@pytest.mark.parametrize("scale", [3e9, 1e11, 1.0, 1e-6])
def test_signals_are_exact_at_any_price_level(spark, scale):
    closes = [scale * (1 + (7 * i % 11) / 16) for i in range(70)] + [scale] * 60
    exact = [Fraction(round(Fraction(c) * 10**8), 10**8) for c in closes]

    def mean(i, n):
        window = exact[max(0, i - n + 1):i + 1]
        return sum(window) / len(window)

    got = _scored(spark, closes, 20, 50)
    assert [g[2] for g in got] == ["BUY" if mean(i, 20) > mean(i, 50) else "SELL" for i in range(len(closes))]
    targets = spark.createDataFrame([(1, "AAA", 20, 50)], "target int, symbol string, fast int, slow int")
    rows = signals.signals_for_lengths(_series(spark, closes), targets).orderBy("as_of").collect()
    assert [r["signal"] for r in rows] == [g[2] for g in got]
    assert [r["fast_ma"] for r in rows] == pytest.approx([g[0] for g in got], rel=1e-9)
