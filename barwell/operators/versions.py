"""What was known when: versions of landed bars, and signals as they stood on the evening of their day."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwell.functions import dates, symbols
from barwell.operators import planning, signals

KEY = ["symbol", "provider", "date"]
VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
# A fetch's bar of a date comes from its highest page, there from the last record.
PLACE_IN_FETCH = ["page", "position", "body_hash", "body_length"]
HALF = 10 ** 14  # scaled closes have up to 28 digits and are summed in two halves
SUMS = [f"{window}_{part}" for window in ("fast", "slow") for part in ("high", "low", "count")]


def bar_versions(landed: DataFrame) -> DataFrame:
    """Every version of each landed bar with the time it held, from the bars of all fetches.

    The fetches of a bar form a history in the order of ``fetched_at``. A version starts
    where a value changes, also back to an earlier one, and holds until the next starts;
    the last has no ``valid_to``. A fetch that lacks the bar ends nothing. Bars move
    once, by symbol, provider and date; a fetch has one bar of each, so combining before the
    exchange would save nothing. All windows use the order of that one sort.
    """
    bar = F.struct(*VALUES)
    fetched = landed.repartition(*KEY).groupBy(*KEY, "fetched_at").agg(
        F.max(F.struct(*PLACE_IN_FETCH, bar.alias("bar"))).getField("bar").alias("bar")
    )
    by_fetch = Window.partitionBy(*KEY).orderBy("fetched_at")
    changed = ~F.col("bar").eqNullSafe(F.lag("bar").over(by_fetch))
    starts = fetched.select(
        *KEY, "fetched_at", "bar", changed.alias("changed"), F.row_number().over(by_fetch).alias("nth"),
        F.count(F.lit(1)).over(Window.partitionBy(*KEY)).alias("all"),
    ).where("changed")
    next_nth = F.coalesce(F.lead("nth").over(by_fetch), F.col("all") + 1)
    return starts.select(
        *KEY, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_fetch).alias("valid_to"),
        "bar.*", (next_nth - F.col("nth")).cast("bigint").alias("fetches"),
    )


def versions_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The bars as they were known at ``moment``: those that combining all earlier fetches would give."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def known_closes(landed: DataFrame, settings: DataFrame, crypto: tuple[str, ...] = symbols.CRYPTO_SYMBOLS) -> DataFrame:
    """``symbol, date, known, close``: each close of a date, with the day from whose end on it was the known one.

    Of the providers that have a date, the first by priority, then by name, supplies it. Once one
    is known, later fetches of those behind it change nothing. ``known`` is never before ``date``.
    """
    by_priority = Window.partitionBy("asset_class").orderBy("priority", "provider")
    places = planning.enabled_providers(settings).withColumn("place", F.row_number().over(by_priority)).drop("priority")
    bars = planning.with_asset_class(landed, crypto).join(planning.bounded_broadcast(places), ["asset_class", "provider"])
    latest = F.max(F.struct((-F.col("place")).alias("before"), "fetched_at", *PLACE_IN_FETCH, "close")).alias("b")
    known = F.greatest(dates.utc_date(F.col("fetched_at")), F.col("date"))
    daily = bars.groupBy("symbol", "date", known.alias("known")).agg(latest)
    by_day = Window.partitionBy("symbol", "date").orderBy("known")
    first = daily.withColumn("first", F.max("b.before").over(by_day)).where(F.col("b.before") == F.col("first"))
    closes = first.select("symbol", "date", "known", F.struct("b.close").alias("c"))
    changed = ~F.col("c").eqNullSafe(F.lag("c").over(by_day))
    return closes.withColumn("changed", changed).where("changed").select("symbol", "date", "known", "c.close")


def window_sums(date: np.ndarray, known: np.ndarray, parts: np.ndarray, fast: int, slow: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows were known by the end of their own date, and the window sums of ``parts`` as known then.

    Rows come in the order of ``known``. A window ends at the row's date and counts the dates
    known by that evening; of the closes of a date it takes the one known last.
    """
    place = np.unique(date, return_inverse=True)[1]
    current, seen = np.zeros_like(parts), np.zeros(len(parts), bool)
    rows = np.flatnonzero(known == date)
    sums, done = np.zeros((len(rows), 2 * parts.shape[1]), np.int64), 0
    for i, (row, upto) in enumerate(zip(rows, np.searchsorted(known, date[rows], side="right"))):
        current[place[done:upto]], seen[place[done:upto]], done = parts[done:upto], True, upto
        window = np.flatnonzero(seen[:place[row] + 1])[-max(fast, slow):]
        sums[i] = np.concatenate([current[window[-n:]].sum(axis=0) for n in (fast, slow)])
    return rows, sums


def evening_signals(closes: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """``symbol, date, close, signal`` of each date as known when it ended.

    ``closes`` comes from ``known_closes``. A task holds the closes of one symbol, at most one for each
    date and day on which it changed. It adds up whole numbers; Spark compares the means.
    """
    signals.check_lengths(fast, slow)
    whole = signals.quantized(F.col("close"))
    low = whole % F.lit(HALF)
    rows = closes.select(
        "symbol", "close", F.unix_date("date").cast("bigint").alias("date"), F.unix_date("known").cast("bigint").alias("known"),
        F.coalesce(((whole - low) / F.lit(HALF)).cast("bigint"), F.lit(0)).alias("high"),
        F.coalesce(low.cast("bigint"), F.lit(0)).alias("low"), whole.isNotNull().cast("bigint").alias("count"),
    )

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("known")
        date, known, *parts = (table.column(name).to_numpy() for name in ("date", "known", "high", "low", "count"))
        found, sums = window_sums(date, known, np.stack(parts, axis=1), fast, slow)
        kept = table.select(["symbol", "date", "close"]).take(pa.array(found))
        return pa.table([*kept.columns, *[pa.array(column) for column in sums.T]], names=["symbol", "date", "close", *SUMS])

    summed = rows.groupBy("symbol").applyInArrow(
        add_up, "symbol string, date bigint, close double, " + ", ".join(f"{name} bigint" for name in SUMS))

    def total(window: str) -> F.Column:
        return F.col(f"{window}_high").cast("decimal(20,0)") * F.lit(HALF) + F.col(f"{window}_low")

    buys = signals.exceeds(total("fast"), F.col("fast_count"), total("slow"), F.col("slow_count"))
    return summed.select(
        "symbol", F.date_from_unix_date(F.col("date").cast("int")).alias("date"), "close",
        F.when(buys, signals.BUY).otherwise(signals.SELL).alias("signal"),
    )


def signal_revisions(closes: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Each day's close and signal as known that evening, beside those from all that has landed since.

    ``closes`` comes from ``known_closes``. Days whose bar landed later have no row.
    """
    then = evening_signals(closes, fast, slow)
    latest = closes.groupBy("symbol", "date").agg(F.max(F.struct("known", "close")).getField("close").alias("close"))
    now = signals.with_signals(latest, fast, slow).select(
        "symbol", "date", F.col("close").alias("close_now"), F.col("signal").alias("signal_now"))
    same = F.col("close").eqNullSafe(F.col("close_now")) & (F.col("signal") == F.col("signal_now"))
    return then.join(now, ["symbol", "date"]).select(
        "symbol", F.col("date").alias("as_of"), F.col("close").alias("close_then"), "close_now",
        F.col("signal").alias("signal_then"), "signal_now", (~same).alias("revised"),
    )
