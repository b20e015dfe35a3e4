"""Alerts and equity curves of watchlists, recomputed from the lists' signals."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from barwell import jobs
from barwell.operators import lists, planning, reports, signals
from barwell.sources import tables
from tests.compare import Num, assert_same_rows, spark_rows
from tests.conftest import data_dir


def latest(watchlists, lineage, series):
    """The last signal of each list and symbol, taken from all of its signals."""
    found = {}
    for row in reports.watchlist_signals(watchlists, series, lineage).collect():
        key = row.list_id, row.symbol
        found[key] = max(found.get(key, (row.as_of, row.signal)), (row.as_of, row.signal))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_are_the_changed_latest_signals(spark, folder):
    root = data_dir(folder)
    watchlists = tables.watchlists(spark, root)
    lineage = planning.lineage_columns(watchlists, "2025-07-01T00:00:00+00:00")
    before = latest(watchlists, lineage, signals.price_series(tables.price_bars(spark, root)))
    merged = signals.price_series(jobs.upsert_prices(spark, root))
    after = latest(watchlists, lineage, merged)
    closes = {(row.symbol, row.date): row.close for row in merged.collect()}
    expected = {
        (*key, *before.get(key, (None, None)), *now, closes[key[1], now[0]])
        for key, now in after.items() if key not in before or before[key][1] != now[1]
    }
    found = jobs.watchlist_alerts(spark, root).collect()
    assert {tuple(map(repr, row)) for row in found} == {tuple(map(repr, row)) for row in expected}
    assert expected and len(found) == len(expected)


def curve(steps_of):
    """Rows of one list from the trading rows ``(date, price, signal)`` of each of its symbols."""
    values, best, rows = {}, 0.0, []
    days = defaultdict(list)
    for symbol, steps in steps_of.items():
        values[symbol] = (1.0, 1.0)
        for before, (date, price, _) in zip([None, *steps], steps):
            days[date].append((symbol, price / before[1] if before else 1.0, bool(before) and before[2] == "BUY"))
    for date in sorted(days):
        for symbol, gain, held in days[date]:
            strategy, hold = values[symbol]
            values[symbol] = strategy * (gain if held else 1.0), hold * gain
        strategy, hold = (sum(value[i] for value in values.values()) / len(values) for i in (0, 1))
        best = max(best, strategy)
        rows.append((date, len(values), strategy, hold, strategy / best))
    return rows


@pytest.mark.parametrize("parts", [500, 1])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equity_curves_step_by_step(spark, monkeypatch, folder, parts):
    monkeypatch.setattr(reports, "LISTS_PER_PART", parts)
    root = data_dir(folder)
    prices = {(r.symbol, r.date): r.adj_close for r in jobs._traded_series(spark, root).collect()}
    traded = defaultdict(lambda: defaultdict(list))
    for row in sorted(jobs.watchlist_signals(spark, root).collect(), key=lambda row: row.as_of):
        price = prices[row.symbol, row.as_of]
        if price is not None and 0 < price < math.inf:
            traded[row.list_id][row.symbol].append((row.as_of, price, row.signal))
    expected = [
        (list_id, date.isoformat(), n, *map(Num, values))
        for list_id, steps in traded.items() for date, n, *values in curve(steps)
    ]
    assert expected
    assert_same_rows(spark_rows(jobs.watchlist_equity_curve(spark, root))[1], expected)
