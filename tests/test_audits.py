"""Holes in stored history and the predictions a backfill reaches, on small made-up series."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from barwell import jobs
from barwell.operators import audits, merge
from barwell.sources import tables
from tests.conftest import data_dir

MONDAY = dt.date(2024, 3, 4)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def test_gaps_are_the_days_on_which_most_symbols_traded(spark):
    week = [0, 1, 2, 3, 4, 7, 8]
    held = {"AAAA": week, "BBBB": [0, 1, 4, 7, 8], "CCCC": [0, 3, 8], "BTC-USD": [4, 7], "LATE": [7, 8]}
    bars = [(symbol, day(n), 1.0) for symbol, days in held.items() for n in days]
    bars += [("BBBB", day(2), None), ("BBBB", day(3), float("nan"))]
    series = spark.createDataFrame(bars, "symbol string, date date, close double")
    landed = [("BBBB", "stooq", 2, 1.0), ("BBBB", "yahoo", 2, 1.0), ("BBBB", "off", 3, 1.0), ("CCCC", "stooq", 4, None), ("BTC-USD", "stooq", 5, 1.0), ("BTC-USD", "binance", 6, 1.0)]
    combined = spark.createDataFrame([(s, p, day(n), c) for s, p, n, c in landed], "symbol string, provider string, date date, close double")
    settings = spark.createDataFrame(
        [("equity", "stooq", 1, True), ("equity", "yahoo", 2, True), ("equity", "off", 3, False), ("crypto", "binance", 1, True)],
        "asset_class string, provider string, priority int, enabled boolean")
    found = {tuple(row) for row in audits.gap_backfill_plan(series, combined, settings).collect()}
    # Of three equities only AAAA has a bar on day 2, so it is no trading day; on days 1, 3, 4 and 7 two or more have one.
    assert found == {
        ("BBBB", day(3), day(3), 1, 0),
        ("CCCC", day(1), day(1), 1, 0),
        ("CCCC", day(4), day(7), 2, 0),
        ("BTC-USD", day(5), day(6), 2, 1),
    }


def test_suspect_bars_name_their_reasons(spark):
    nan, high = float("nan"), 1000.0
    closes = {"AAAA": [10.0, 10.5, 14.0, nan, 10.2, 6.9, 10.0], "BBBB": [10.0, 20.0, 20.0], "CCCC": [5.0, 0.0, 5.0]}
    bars = [(s, day(n), c, high, 0.1, c) for s, row in closes.items() for n, c in enumerate(row)]
    bars += [("DDDD", day(0), 4.0, 3.0, 2.0, 2.5), ("DDDD", day(1), None, 2.0, 3.0, None), ("DDDD", day(2), None, None, 2.0, 2.5)]
    series = spark.createDataFrame(bars, "symbol string, date date, open double, high double, low double, close double")
    found = {(r.symbol, r.date): (r.previous_close, r.next_close, r.reasons) for r in audits.suspect_bars(series).collect()}
    # The doubled price of BBBB stays, as after a merger of shares, and is no spike.
    assert found == {
        ("AAAA", day(2)): (10.5, 10.2, "spike"),
        ("AAAA", day(5)): (10.2, 10.0, "spike"),
        ("CCCC", day(1)): (None, None, "not_positive,outside_range"),
        ("DDDD", day(0)): (None, 2.5, "outside_range"),
        ("DDDD", day(1)): (None, None, "outside_range"),
    }


def test_gap_plan_reads_whole_tables(spark):
    for folder in ("odd", "sf0.001"):
        rows = jobs.gap_backfill_plan(spark, data_dir(folder)).collect()
        assert all(row.start_date <= row.end_date and 0 <= row.landed_days <= row.missing_days for row in rows)
        assert len({(row.symbol, row.start_date) for row in rows}) == len(rows)


def test_predictions_between_far_changes_stay(spark):
    series = spark.createDataFrame(
        [("AAAA", day(n), float(n % 7)) for n in range(100)], "symbol string, date date, close double")
    changed = spark.createDataFrame([("AAAA", day(10)), ("AAAA", day(60))], "symbol string, date date")

    def days(whole_span):
        fresh = merge.predictions_around(series, changed, 2, 5, "2025-07-01", whole_span)
        return sorted((row.as_of - MONDAY).days for row in fresh.collect())

    assert days(whole_span=True) == list(range(9, 65))
    assert days(whole_span=False) == [*range(9, 15), *range(59, 65)]


def test_small_slugs_are_exported_to_one_file(spark):
    exported = jobs.per_symbol_export(spark, data_dir("sf0.001"))
    assert len(exported.inputFiles()) == exported.select("slug").distinct().count()


def test_backfill_replaces_only_the_predictions_it_reaches(spark):
    root = data_dir("sf0.001")
    store = jobs._after_backfill(spark, root, "backfill_test")
    loaded = spark.read.parquet(f"{store.root.removesuffix('/store')}/run/batch")
    changed = {(row.symbol, row.date) for row in loaded.collect()}
    before = [(row.symbol.strip().upper(), *row[1:]) for row in tables.signal_history(spark, root).collect()]
    known = {row[:2] for row in before}
    dates = defaultdict(set)
    for row in store.prices.read().where("date is not null").collect():
        dates[row.symbol.strip().upper()].add(row.date)
    reached = set()
    for symbol, own in dates.items():
        own = sorted(own)
        for i, date in enumerate(own):
            if (symbol, date) in changed or (symbol, date) not in known:
                reached.update((symbol, d) for d in own[max(i - 1, 0):i + 50])
    after = [(row.symbol.strip().upper(), *row[1:]) for row in store.predictions.read().collect()]
    assert changed and reached
    assert Counter(row[:2] for row in after if row[:2] in reached) == Counter(reached)
    assert Counter(map(repr, (r for r in after if r[:2] not in reached))) == Counter(map(repr, (r for r in before if r[:2] not in reached)))
