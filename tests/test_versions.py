"""Versions of landed bars and signals as known at the time, against plain recomputation.

Responses are made up for the test: two providers send overlapping, revised and late bars.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barwell import jobs, schemas
from barwell.operators import pages, versions
from barwell.sources import feeds, tables
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

FIRST = dt.date(2024, 1, 1)
HEADER = "Date,Open,High,Low,Close,Volume"
SETTINGS = [("stooq", "equity", 2, True), ("yahoo", "equity", 1, True), ("binance", "equity", 0, False)]


def responses(days=40, seed=5):
    """Fetches at any hour of the day, each with some of the last dates and now and then without a close."""
    draw, rows = random.Random(seed), []
    for symbol in ("AAAA", "BBBB"):
        for n in range(days):
            for provider in ("stooq", "yahoo"):
                if draw.random() < 0.6:
                    continue
                at = dt.datetime.combine(FIRST, dt.time()) + dt.timedelta(days=n, hours=draw.choice([0, 9, 23]))
                dates = [n - back for back in range(12) if n >= back and draw.random() < 0.5]
                adjusted = provider == "yahoo"
                lines = [HEADER.replace("Volume", "Adj Close,Volume") if adjusted else HEADER]
                for day in dates:
                    close = draw.choice(["N/A", *"34567"])
                    lines.append(f"{FIRST + dt.timedelta(days=day)},1,9,1,{close},{'2,' if adjusted else ''}10")
                rows.append((symbol, provider, 1, 200, "\n".join(lines), at))
    return rows


@pytest.fixture(scope="module")
def landed(spark):
    payloads = spark.createDataFrame(responses(), schemas.PAYLOADS)
    return payloads, pages.surviving_bars(feeds.parse_payloads(payloads)).checkpoint()


def test_versions_of_one_bar(spark):
    closes = [5, 5, 6, None, 5, 5, 5]
    rows = [("AAAA", "stooq", 1, 200, f"{HEADER}\n2024-01-02,1,9,1,{close},10" if close else f"{HEADER}\n2024-01-03,1,9,1,1,1",
             dt.datetime(2024, 1, 3 + n)) for n, close in enumerate(closes)]
    found = versions.bar_versions(pages.surviving_bars(feeds.parse_payloads(spark.createDataFrame(rows + rows[:2], schemas.PAYLOADS))))
    day = lambda n: dt.datetime(2024, 1, n)
    got = found.where("date = '2024-01-02'").orderBy("valid_from").select("valid_from", "valid_to", "close", "fetches").collect()
    assert [tuple(row) for row in got] == [(day(3), day(5), 5.0, 2), (day(5), day(7), 6.0, 1), (day(7), None, 5.0, 3)]


@pytest.mark.parametrize("folder", ["made up", "sf0.001", "odd"])
def test_versions_hold_what_was_known_at_any_moment(spark, landed, folder):
    payloads = landed[0] if folder == "made up" else tables.payloads(spark, data_dir(folder))
    found = versions.bar_versions(pages.surviving_bars(feeds.parse_payloads(payloads))).checkpoint()
    moments = sorted(r[0] for r in payloads.select("fetched_at").distinct().collect())
    columns = [*versions.KEY, *versions.VALUES]
    for moment in (moments[0], moments[len(moments) // 3], moments[len(moments) // 2], moments[-1]):
        known = pages.combine_pages(feeds.parse_payloads(payloads.where(F.col("fetched_at") <= F.lit(moment))))
        assert_same_rows(spark_rows(versions.versions_at(found, moment).select(columns))[1], spark_rows(known.select(columns))[1])
    assert found.count() == found.select(*versions.KEY, "valid_from").distinct().count()


def known_then(bars, symbol, day):
    """Close of each date as known before the next midnight; yahoo comes before stooq."""
    midnight, best = dt.datetime.combine(day + dt.timedelta(days=1), dt.time()), {}
    for row in bars:
        if row.symbol == symbol and row.fetched_at < midnight and row.date <= day:
            key = (row.provider == "yahoo", row.fetched_at, row.position)
            if row.date not in best or key > best[row.date][0]:
                best[row.date] = (key, row.close)
    return {date: close for date, (_, close) in best.items()}


def signal(closes, day, fast, slow):
    series = [closes[date] for date in sorted(closes) if date <= day]
    means = []
    for n in (fast, slow):
        values = [close for close in series[-n:] if close is not None]
        means.append((sum(values), len(values)))
    (fast_sum, fast_n), (slow_sum, slow_n) = means
    return "BUY" if fast_n and slow_n and fast_sum * slow_n > slow_sum * fast_n else "SELL"


@pytest.mark.parametrize("fast,slow", [(2, 5), (6, 3), (20, 50)])
def test_signals_as_known_that_evening(spark, landed, fast, slow):
    bars = landed[1].collect()
    settings = spark.createDataFrame(SETTINGS, schemas.PROVIDER_SETTINGS)
    closes = versions.known_closes(landed[1], settings)
    found = {(r.symbol, r.as_of): tuple(r)[2:] for r in versions.signal_revisions(closes, fast, slow).collect()}
    expected = {}
    for symbol in ("AAAA", "BBBB"):
        now = known_then(bars, symbol, FIRST + dt.timedelta(days=400))
        for day in now:
            then = known_then(bars, symbol, day)
            if day in then:
                pair = signal(then, day, fast, slow), signal(now, day, fast, slow)
                expected[symbol, day] = (then[day], now[day], *pair, then[day] != now[day] or pair[0] != pair[1])
    assert found == expected
    assert {revised for *_, revised in expected.values()} == {True, False}


def test_large_closes_add_up_exactly(spark):
    """Closes with more digits than a machine word holds once they are scaled."""
    day = lambda n: FIRST + dt.timedelta(days=n)
    closes = [("AAAA", day(n), day(n), close) for n, close in enumerate([2.0 ** 60, -2.0 ** 62, 2.0 ** 60 + 256, 2.0 ** 60 + 512])]
    rows = versions.signal_revisions(spark.createDataFrame(closes, "symbol string, date date, known date, close double"), 1, 2).collect()
    assert {(r.as_of - FIRST).days: r.signal_then for r in rows} == {0: "SELL", 1: "SELL", 2: "BUY", 3: "BUY"}
    assert not any(r.revised for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_responses_change_no_earlier_evening(spark, folder):
    root = data_dir(folder)
    payloads, settings = tables.payloads(spark, root), tables.provider_settings(spark, root)
    fetched = defaultdict(int)
    for row in payloads.select(F.to_date("fetched_at")).collect():
        fetched[row[0]] += 1
    end = sorted(fetched)[len(fetched) // 2]
    before = payloads.where(F.to_date("fetched_at") <= F.lit(end))
    closes = versions.known_closes(pages.surviving_bars(feeds.parse_payloads(before)), settings)
    columns = ["symbol", "as_of", "close_then", "signal_then"]
    early = versions.signal_revisions(closes).where(F.col("as_of") <= F.lit(end)).select(columns)
    whole = jobs.signal_revisions(spark, root).where(F.col("as_of") <= F.lit(end)).select(columns)
    assert_same_rows(spark_rows(whole)[1], spark_rows(early)[1])
