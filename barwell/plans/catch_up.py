"""Making up the daily runs that each symbol missed.

A daily run knows only what landed by the end of its day, and starts after the symbol's
last stored date. Missed runs are therefore made up symbol by symbol: what was loaded for
one symbol since says nothing about another. Which day's run takes which bar
depends on the runs before it, so a small function steps through the days of a symbol. It sees
one row for each provider and date, the day from which that bar was known; prices
stay in Spark.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwell.functions import dates
from barwell.operators import pages, planning
from barwell.plans import runs
from barwell.plans.store import Store, stage

RUN_DAYS = "symbol string, provider string, date date, run_date date"


def run_days(known: np.ndarray, date: np.ndarray, rank: np.ndarray, last_stored: int, today: int) -> np.ndarray:
    """The day whose run loads each bar, as days since 1970; 0 for bars that none loads.

    ``known`` is the day from which a run can see the bar, never before its ``date``, and
    ``rank`` the place of its provider in the order of trial. Each run takes all bars after
    the last stored date of the first provider that has any.
    """
    loaded = np.zeros(len(date), np.int64)
    day = known.min(initial=today + 1)
    while day <= today:
        left = date > last_stored
        seen = left & (known <= day)
        if seen.any():
            taken = seen & (rank == rank[seen].min())
            loaded[taken] = day
            last_stored = date[taken].max()
            day += 1  # another provider may have later dates already
        else:
            day = known[left].min(initial=today + 1)
    return loaded


def plan_runs(landed: DataFrame, plan: DataFrame, settings: DataFrame, today: dt.date) -> DataFrame:
    """``symbol, provider, date, run_date`` of every bar that the missed runs load.

    ``plan`` has each symbol's first open date as ``start_date``. A symbol has at most one row
    for each provider and calendar day, which bounds the group that a task holds.
    """
    ranged = planning.provider_candidates(planning.date_range_filter(landed, plan, carry=["start_date"]), settings)
    known = F.greatest(F.min(dates.utc_date(F.col("fetched_at"))), F.col("date")).alias("known")
    bars = ranged.groupBy("symbol", "provider", "priority", "start_date", "date").agg(known)
    days = {name: F.unix_date(name).cast("bigint").alias(name) for name in ("known", "date", "start_date")}
    last_day = (today - dt.date(1970, 1, 1)).days

    def step(table: pa.Table) -> pa.Table:
        columns = {name: table.column(name).to_numpy() for name in ("known", "date", "priority", "start_date")}
        order = {key: i for i, key in enumerate(sorted(set(zip(columns["priority"], table.column("provider").to_pylist()))))}
        rank = np.array([order[key] for key in zip(columns["priority"], table.column("provider").to_pylist())])
        found = run_days(columns["known"], columns["date"], rank, columns["start_date"][0] - 1, last_day)
        as_date = lambda values: pa.array(values.astype("datetime64[D]"))
        out = [table.column("symbol"), table.column("provider"), as_date(columns["date"]), as_date(found)]
        return pa.table(out, names=["symbol", "provider", "date", "run_date"]).filter(pa.array(found > 0))

    return bars.select("symbol", "provider", "priority", *days.values()).groupBy("symbol").applyInArrow(step, RUN_DAYS)


def replay_missed_runs(spark: SparkSession, store: Store, payloads: DataFrame, watchlists: DataFrame,
                       settings: DataFrame, cfg: runs.RunConfig, work_dir: str) -> DataFrame:
    """Load what each watchlist symbol's missed daily runs would have loaded, up to ``cfg.today``.

    Returns the loaded bars with their ``run_date``. Each has the values known at the end of
    that day: later runs neither refresh a loaded bar nor fill dates before the last stored
    one. Prices are stamped with the midnight after their run. All runs are merged at once: a
    run only adds dates after those stored, so the predictions are those that
    the runs would leave one after another.
    """
    store.ensure()
    plan = runs.watchlist_plan(watchlists, store.prices.read(), cfg)
    bars = runs.landed_bars(payloads, settings)
    bars = stage(spark, bars, f"{work_dir}/landed", bars.schema)
    chosen = plan_runs(bars, plan, settings, cfg.today)
    seen = bars.join(chosen, ["symbol", "provider", "date"]).where(dates.utc_date(F.col("fetched_at")) <= F.col("run_date"))
    loaded = pages.latest_bars(seen, carry=("run_date",))
    frozen = stage(spark, loaded, f"{work_dir}/loaded", loaded.schema)
    midnight = F.timestamp_seconds(F.unix_date(F.date_add("run_date", 1)).cast("bigint") * 86400)
    runs.merge_batch(spark, store, frozen, cfg, work_dir, frozen.select("symbol").distinct(), stamp=midnight)
    return frozen
