"""Run laws on the smallest data folder: splits, replays, crash recovery and backfills."""

from __future__ import annotations

import dataclasses
import uuid

import pytest
from pyspark.sql import functions as F

from barwell import schemas
from barwell.operators import merge, planning, signals
from barwell.plans import catch_up, runs
from barwell.plans.store import Store
from barwell.sources import tables
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

CFG = runs.RunConfig()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def _work(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/tests-{uuid.uuid4().hex}"


def _seeded(spark, root):
    work = _work(spark)
    store = Store(spark, f"{work}/store")
    store.import_tables(tables.price_bars(spark, root), tables.signal_history(spark, root))
    return store, work


def _inputs(spark, root):
    return (tables.payloads(spark, root), tables.watchlists(spark, root), tables.provider_settings(spark, root))


def _daily_run(spark, store, payloads, watchlists, settings, cfg, work):
    return runs.incremental_run(spark, store, runs.landed_bars(payloads, settings), watchlists, settings, cfg, work)


def _rows(df):
    return spark_rows(df.drop("load_ts"))[1]


def test_history_scope_matches_full_recompute_on_affected_rows(spark, root):
    store, work = _seeded(spark, root)
    result = _daily_run(spark, store, *_inputs(spark, root), CFG, f"{work}/run")
    batch = result.batch
    assert batch.count() > 0
    full = signals.ma_predictions(signals.price_series(store.prices.read()), CFG.fast, CFG.slow, CFG.run_ts)
    stored = store.predictions.read()
    touched = batch.select("symbol").distinct()
    got = stored.join(batch.select("symbol", F.col("date").alias("as_of")), ["symbol", "as_of"], "left_semi")
    want = full.join(batch.select("symbol", F.col("date").alias("as_of")), ["symbol", "as_of"], "left_semi")
    assert_same_rows(_rows(got), _rows(want))
    assert touched.count() >= 1


def test_second_run_changes_no_predictions(spark, root):
    store, work = _seeded(spark, root)
    _daily_run(spark, store, *_inputs(spark, root), CFG, f"{work}/run1")
    first = _rows(store.predictions.read())
    _daily_run(spark, store, *_inputs(spark, root), CFG, f"{work}/run2")
    second = _rows(store.predictions.read())
    assert_same_rows(second, first)


def test_split_between_runs_equals_one_run(spark, root):
    payloads, watchlists, settings = _inputs(spark, root)
    store, work = _seeded(spark, root)
    _daily_run(spark, store, payloads, watchlists, settings, CFG, f"{work}/run")
    whole_prices, whole_preds = _rows(store.prices.read()), _rows(store.predictions.read())

    universe = planning.symbol_universe(watchlists).orderBy("symbol").collect()
    halves = [[r["symbol"] for r in universe[::2]], [r["symbol"] for r in universe[1::2]]]
    store2, work2 = _seeded(spark, root)
    for i, part in enumerate(halves):
        lists = spark.createDataFrame([(i, ",".join(part), None, None, None)], schemas.WATCHLISTS)
        _daily_run(spark, store2, payloads, lists, settings, CFG, f"{work2}/run{i}")
    assert_same_rows(_rows(store2.prices.read()), whole_prices)
    assert_same_rows(_rows(store2.predictions.read()), whole_preds)


def test_rerun_after_stop_between_writes_equals_clean_run(spark, root):
    payloads, watchlists, settings = _inputs(spark, root)
    clean, work = _seeded(spark, root)
    _daily_run(spark, clean, payloads, watchlists, settings, CFG, f"{work}/run")

    crashed, work2 = _seeded(spark, root)
    batch = runs.run_batch(runs.landed_bars(payloads), watchlists, settings, crashed.prices.read(), CFG)
    frozen = crashed.prices.read().limit(0).unionByName(merge.conform_prices(batch, CFG.stamp()))
    frozen = frozen.checkpoint(eager=True)
    crashed.prices.merge(frozen, f"{work2}/prices-staging")
    _daily_run(spark, crashed, payloads, watchlists, settings, CFG, f"{work2}/rerun")
    assert_same_rows(_rows(crashed.prices.read()), _rows(clean.prices.read()))
    assert_same_rows(_rows(crashed.predictions.read()), _rows(clean.predictions.read()))


def test_backfill_equals_requests_merged_one_after_another(spark, root):
    payloads, _, settings = _inputs(spark, root)
    requests = tables.backfill_requests(spark, root)
    store, work = _seeded(spark, root)
    runs.backfill_run(spark, store, payloads, requests, settings, CFG, f"{work}/run")

    combined = runs.combined_bars(payloads)
    plan = runs.backfill_requests_plan(requests, CFG).orderBy("requested_at", "request_id").collect()
    expected = tables.price_bars(spark, root)
    for row in plan:
        one = spark.createDataFrame([row], runs.backfill_requests_plan(requests, CFG).schema)
        batch = runs.chosen_batch(combined, one, settings, key="request_id")
        expected = merge.upsert(expected, merge.conform_prices(batch, CFG.stamp()), "date").checkpoint(eager=True)
    assert_same_rows(_rows(store.prices.read()), _rows(expected))


def test_many_overlapping_requests_leave_what_running_them_in_order_does(spark):
    import datetime as dt
    import random

    draw = random.Random(4)
    day = lambda i: dt.date(2020, 1, 1) + dt.timedelta(days=i)
    held = {(p, i) for p in ("stooq", "yahoo") for i in draw.sample(range(900), 500 if p == "yahoo" else 60)}
    bars = spark.createDataFrame(
        [("AAA", p, 1, dt.datetime(2023, 1, 1), day(i), 1.0, 1.0, 1.0, float(i), 1.0, 1) for p, i in held], schemas.BARS)
    asked = [(i, "aaa", *sorted(draw.sample(range(900), 2))) for i in range(10_000)]
    asked += [(10_000 + i, "aaa", x, x) for i, x in enumerate(draw.sample(range(900), 300))]
    at = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame([(i, s, str(day(a)), str(day(b)), at) for i, s, a, b in asked], schemas.BACKFILL_REQUESTS)
    settings = spark.createDataFrame([("stooq", "equity", 1, True), ("yahoo", "equity", 2, True)], schemas.PROVIDER_SETTINGS)

    expected, seen = {}, set()
    for _, _, a, b in asked:
        if (a, b) not in seen:
            seen.add((a, b))
            found = {p: [i for i in range(a, b + 1) if (p, i) in held] for p in ("stooq", "yahoo")}
            winner = "stooq" if found["stooq"] else "yahoo"
            expected.update({i: winner for i in found[winner]})
    batch = runs.backfill_batch(bars, requests, settings, CFG)
    assert {(r.date, r.provider) for r in batch.collect()} == {(day(i), p) for i, p in expected.items()}


def test_failing_symbols_are_reported_and_the_others_complete(spark):
    """A batch made up with a repeated date for one symbol and too large a close for another."""
    import datetime as dt

    work = _work(spark)
    store = Store(spark, f"{work}/store")
    store.ensure()
    day = [dt.date(2024, 1, i) for i in range(1, 4)]
    rows = [("GOOD", day[0], 1.0), ("GOOD", day[1], 2.0), ("TWICE", day[0], 1.0), ("TWICE", day[0], 2.0),
            ("HUGE", day[0], 2e20), ("HUGE", day[1], 1.0), ("NODAY", None, 1.0)]
    batch = spark.createDataFrame(
        [(s, "stooq", 1, dt.datetime(2024, 1, 5), d, c, c, c, c, c, 1) for s, d, c in rows], schemas.BARS)
    universe = spark.createDataFrame([(s,) for s in ("GOOD", "TWICE", "HUGE", "NODAY", "NONE")], "symbol string")
    result = runs.merge_batch(spark, store, batch, CFG, f"{work}/run", universe)
    assert {r.symbol: (r.prices, r.predictions, r.error) for r in result.summary.collect()} == {
        "GOOD": (2, 2, None), "NONE": (0, 0, None), "HUGE": (0, 0, "close too large for exact signals"),
        "TWICE": (0, 0, "null or repeated date in batch"), "NODAY": (0, 0, "null or repeated date in batch")}
    assert {(r.symbol, r.date, r.close) for r in store.prices.read().collect()} == {("GOOD", day[0], 1.0), ("GOOD", day[1], 2.0)}
    assert {(r.symbol, r.as_of, r.signal) for r in store.predictions.read().collect()} == {
        ("GOOD", day[0], "SELL"), ("GOOD", day[1], "SELL")}


def test_backfill_report_counts_each_request_as_a_batch_of_its_own(spark, root):
    payloads, _, settings = _inputs(spark, root)
    requests = tables.backfill_requests(spark, root)
    combined = runs.combined_bars(payloads)
    checked = planning.validate_backfill_requests(requests)
    batches = runs.chosen_batch(
        combined, planning.request_plan(checked, CFG.today, CFG.crypto), settings, key="request_id"
    )
    loaded = {r["request_id"]: r["count"] for r in batches.groupBy("request_id").count().collect()}
    report = runs.backfill_report(combined, requests, settings, CFG).collect()
    assert len(report) == requests.count() and loaded
    for row in report:
        assert row["prices"] == (loaded.get(row["request_id"], 0) if row["status"] == "completed" else None)


def test_batch_scope_uses_the_batch_alone(spark, root):
    store, work = _seeded(spark, root)
    cfg = dataclasses.replace(CFG, scope="batch")
    result = _daily_run(spark, store, *_inputs(spark, root), cfg, f"{work}/run")
    want = signals.ma_predictions(signals.price_series(result.batch), cfg.fast, cfg.slow, cfg.run_ts)
    got = store.predictions.read().join(want.select("symbol", "as_of"), ["symbol", "as_of"], "left_semi")
    assert_same_rows(_rows(got), _rows(want))


def plain_replay(bars, providers, start, today):
    """Day after day: the first provider with bars after the last stored date gives all of them."""
    import datetime as dt

    loaded, last, day = {}, start - dt.timedelta(days=1), start
    while day <= today:
        seen = {}
        for b in sorted(bars, key=lambda b: (b.fetched_at, b.page, b.position)):
            if b.fetched_at.date() <= day and last < b.date <= day:
                seen.setdefault(b.provider, {})[b.date] = b
        for provider in providers:
            if provider in seen:
                loaded.update({date: (provider, day, b.close) for date, b in seen[provider].items()})
                last = max(seen[provider])
                break
        day += dt.timedelta(days=1)
    return loaded


def test_missed_runs_are_made_up_day_by_day(spark, root):
    from collections import defaultdict

    payloads, watchlists, settings = _inputs(spark, root)
    store, work = _seeded(spark, root)
    n_before = store.prices.read().count()
    plans = runs.watchlist_plan(watchlists, store.prices.read(), CFG).collect()
    landed = defaultdict(list)
    for b in runs.landed_bars(payloads).collect():
        landed[b.symbol].append(b)
    order = defaultdict(list)
    for s in sorted(settings.where("enabled").collect(), key=lambda s: (s.priority, s.provider)):
        order[s.asset_class].append(s.provider)
    expected = {
        (p.symbol, date): values for p in plans
        for date, values in plain_replay(landed[p.symbol], order[p.asset_class], p.start_date, CFG.today).items()}

    found = catch_up.replay_missed_runs(spark, store, payloads, watchlists, settings, CFG, f"{work}/run").collect()
    assert {(r.symbol, r.date): (r.provider, r.run_date, r.close) for r in found} == expected
    assert len(found) == len(expected) > 0 and len({r.run_date for r in found}) > 2
    prices = store.prices.read()
    assert prices.count() == n_before + len(expected)
    assert prices.where("load_ts > '2025-07-01'").count() == 0
    # A load for one symbol since then hides no missed run of another.
    other, work2 = _seeded(spark, root)
    one = max(found, key=lambda r: r.date).symbol
    newest = spark.createDataFrame([(one, CFG.today, 1.0, 1.0, 1.0, 1.0, 1.0, 1, CFG.run_ts)], schemas.PRICES)
    other.prices.merge(newest, f"{work2}/newest")
    again = catch_up.replay_missed_runs(spark, other, payloads, watchlists, settings, CFG, f"{work2}/run").collect()
    assert {(r.symbol, r.date) for r in again} == {key for key in expected if key[0] != one}
