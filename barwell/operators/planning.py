"""Run planning: which symbols to load, over which dates, from which provider.

The single-symbol control flow of a daily run (read the last stored date, work
out the range, try providers in turn) becomes joins and grouped aggregates over
all symbols at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwell.functions import dates, lineage, symbols

INVALID_DATE_MESSAGE = "Invalid date format. Use YYYY-MM-DD."


def _as_date(value: dt.date | str) -> F.Column:
    return F.lit(str(value)).cast("date")


def symbol_universe(watchlists: DataFrame) -> DataFrame:
    """Distinct symbols named by all watchlists, with the number of lists naming each.

    Items are split on commas, trimmed and upper-cased; blank items, repeats
    inside a list and null lists add nothing.
    """
    items = watchlists.where(F.col("symbols").isNotNull()).select(
        "list_id", F.explode(symbols.symbol_items(F.col("symbols"))).alias("symbol")
    )
    return items.groupBy("symbol").agg(F.count_distinct("list_id").alias("lists"))


def with_asset_class(df: DataFrame, crypto: tuple[str, ...] = symbols.CRYPTO_SYMBOLS) -> DataFrame:
    """Add ``asset_class`` and ``default_start`` from the symbol."""
    asset = symbols.asset_class(F.col("symbol"), crypto)
    return df.withColumn("asset_class", asset).withColumn(
        "default_start", symbols.default_start(F.col("asset_class"))
    )


def default_start(universe: DataFrame, crypto: tuple[str, ...] = symbols.CRYPTO_SYMBOLS) -> DataFrame:
    """Asset class and first-load start date per symbol."""
    return with_asset_class(universe.select("symbol"), crypto).select("symbol", "asset_class", "default_start")


def high_water_mark(prices: DataFrame) -> DataFrame:
    """Latest stored date and stored row count per normalised symbol."""
    keyed = prices.withColumn("symbol", symbols.normalize(F.col("symbol")))
    return (
        keyed.groupBy("symbol")
        .agg(F.max("date").alias("last_date"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("last_date").isNotNull())
    )


def fetch_plan(
    universe: DataFrame,
    prices: DataFrame | None,
    today: dt.date | str,
    crypto: tuple[str, ...] = symbols.CRYPTO_SYMBOLS,
    ignore_stored: bool = False,
) -> DataFrame:
    """Date range the next run fetches per symbol, and whether it is up to date.

    ``start_date`` is the day after the last stored date, else the default
    start of the asset class; ``end_date`` is ``today``. Optional per-symbol
    ``start_override`` / ``end_override`` columns on ``universe`` take
    precedence. With ``ignore_stored`` the stored dates are not consulted.
    """
    plan = with_asset_class(universe, crypto)
    if prices is not None and not ignore_stored:
        marks = high_water_mark(prices).select("symbol", "last_date")
        plan = plan.join(marks, "symbol", "left")
    else:
        plan = plan.withColumn("last_date", F.lit(None).cast("date"))
    start = F.coalesce(F.date_add(F.col("last_date"), 1), F.col("default_start"))
    end = _as_date(today)
    if "start_override" in plan.columns:
        start = F.coalesce(F.col("start_override"), start)
    if "end_override" in plan.columns:
        end = F.coalesce(F.col("end_override"), end)
    return (
        plan.withColumn("start_date", start)
        .withColumn("end_date", end)
        .withColumn("up_to_date", F.col("start_date") > F.col("end_date"))
    )


def plan_columns(plan: DataFrame) -> DataFrame:
    return plan.select("symbol", "asset_class", "last_date", "start_date", "end_date", "up_to_date")


def date_range_filter(bars: DataFrame, plan: DataFrame, key: str = "symbol",
                      carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Bars inside their symbol's planned range, both bounds inclusive.

    Up-to-date plans and symbols without a plan drop out. The plan may hold
    several rows per symbol (one per request, named by ``key``); each bar then
    appears once per plan row covering it, tagged with ``key``, the plan's
    ``asset_class`` and any ``carry`` columns of the plan.
    """
    extra = ([] if key == "symbol" else [key]) + list(carry)
    open_plans = plan.where(~F.col("up_to_date")).select(
        "symbol", *extra, "asset_class", F.col("start_date").alias("_start"), F.col("end_date").alias("_end")
    )
    return (
        bars.join(open_plans, "symbol")
        .where(F.col("date").between(F.col("_start"), F.col("_end")))
        .drop("_start", "_end")
    )


def enabled_providers(settings: DataFrame) -> DataFrame:
    """Enabled ``(asset_class, provider, priority)`` rows; the table is small and fixed."""
    return (
        settings.where(F.col("enabled"))
        .select("asset_class", "provider", "priority")
        .dropDuplicates(["asset_class", "provider"])
    )


# Most rows of an enabled-provider table that joins broadcast to every task.
BROADCAST_ROW_LIMIT = 10_000


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when it holds at most ``limit`` rows, else unchanged.

    The check counts at most ``limit + 1`` rows, so it stays cheap on any input;
    a larger table is left to the planner, which then shuffles both sides.
    """
    rows = small.limit(int(limit) + 1).count()
    return F.broadcast(small) if rows <= int(limit) else small


def provider_candidates(ranged: DataFrame, settings: DataFrame) -> DataFrame:
    """Ranged bars of enabled providers of the plan's asset class, with their priority.

    The enabled-provider table normally has a handful of rows and is broadcast
    once its size is checked.
    """
    return ranged.join(bounded_broadcast(enabled_providers(settings)), ["asset_class", "provider"])


def provider_fallback(ranged: DataFrame, settings: DataFrame, key: str = "symbol") -> DataFrame:
    """The whole batch of the first provider by priority that has bars, per ``key``.

    Providers are never mixed by date: the winner supplies all its bars and
    every other provider's bars are dropped, even on dates the winner lacks.
    Of providers with equal priority the first by name wins. Disabled or unlisted
    providers never win. Rows per key are bounded by the calendar times the
    provider count, so the window over the key cannot skew.
    """
    candidates = provider_candidates(ranged, settings)
    best = F.min(F.struct("priority", "provider")).over(Window.partitionBy(key))
    return candidates.withColumn("_best", best).where(F.col("provider") == F.col("_best.provider")).drop("_best")


def range_counts(combined: DataFrame, plan: DataFrame, settings: DataFrame) -> DataFrame:
    """The winning provider in each ``symbol, start_date, end_date`` of a plan, and its bars there.

    ``n`` counts them, and ``first`` and ``last`` are their places among all bars of the symbol
    and provider by date. Bars are counted once by date, and each range reads the running count at its two
    ends, so no bar is copied however many ranges cover it. Ranges without bars are left out.
    """
    ranges = plan.where(~F.col("up_to_date")).select("symbol", "asset_class", "start_date", "end_date").distinct()
    tried = ranges.join(bounded_broadcast(enabled_providers(settings)), "asset_class").drop("asset_class")
    ends = F.array(
        F.struct(F.date_sub("start_date", 1).alias("date"), F.lit(-1).alias("sign")),
        F.struct(F.col("end_date").alias("date"), F.lit(1).alias("sign")),
    )
    marks = tried.select("*", F.inline(ends))
    bars = combined.select("symbol", "provider", "date", F.lit(1).alias("bars"))
    up_to_here = Window.partitionBy("symbol", "provider").orderBy("date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = bars.unionByName(marks, allowMissingColumns=True).withColumn(
        "held", F.coalesce(F.sum("bars").over(up_to_here), F.lit(0))
    )
    per_provider = counted.where(F.col("sign").isNotNull()).groupBy(
        "symbol", "start_date", "end_date", "priority", "provider"
    ).agg(F.min("held").alias("before"), F.max("held").alias("last"))
    n = F.col("last") - F.col("before")
    best = F.min(F.struct("priority", "provider", n.alias("n"), (F.col("before") + 1).alias("first"), "last")).alias("best")
    return per_provider.where(n > 0).groupBy("symbol", "start_date", "end_date").agg(best).select(
        "symbol", "start_date", "end_date", "best.provider", "best.n", "best.first", "best.last"
    )


def latest_ranges(ranges: DataFrame, longest: int) -> DataFrame:
    """``symbol, provider, place, order``: the greatest ``order`` of the ranges that hold each place.

    ``ranges`` go from ``first`` to ``last`` and hold at most ``longest`` places. Two blocks of the greatest power of two that fits
    cover a range, so equal blocks of many ranges become one row before anything else.
    Blocks are then halved down to single places, and equal halves become one row again. The work
    grows with the places of a series, however many ranges overlap.
    """
    level = F.floor(F.log2(F.col("last") - F.col("first") + 1)).cast("int")
    starts = F.array(F.col("first"), F.col("last") + 1 - F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level")))
    key = ["symbol", "provider", "level", "place"]
    order = F.max("order").alias("order")
    blocks = ranges.withColumn("level", level).select("symbol", "provider", "level", "order", F.explode(starts).alias("place"))
    # One exchange by series serves all the halving below.
    blocks = blocks.groupBy(*key).agg(order).repartition("symbol", "provider")
    for size in range(max(longest, 1).bit_length() - 1, 0, -1):
        here, place = F.col("level") == size, F.col("place")
        halves = F.when(here, F.array(place, place + (1 << (size - 1)))).otherwise(F.array(place))
        blocks = blocks.select(
            "symbol", "provider", F.when(here, size - 1).otherwise(F.col("level")).alias("level"), "order",
            F.explode(halves).alias("place"),
        ).groupBy(*key).agg(order)
    return blocks.drop("level")


def provider_choice(universe: DataFrame, ranged: DataFrame, settings: DataFrame) -> DataFrame:
    """Per symbol: the winning provider and priority, its bar count and the candidate count."""
    per_provider = provider_candidates(ranged, settings).groupBy("symbol", "provider", "priority").agg(
        F.count(F.lit(1)).alias("bars")
    )
    summary = per_provider.groupBy("symbol").agg(
        F.min(F.struct("priority", "provider", "bars")).alias("w"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return (
        universe.select("symbol")
        .join(summary, "symbol", "left")
        .select(
            "symbol",
            F.col("w.provider").alias("provider"),
            F.col("w.priority").alias("priority"),
            F.coalesce(F.col("w.bars"), F.lit(0)).cast("bigint").alias("bars"),
            F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        )
    )


def epoch_bounds(plan: DataFrame) -> DataFrame:
    """Request bounds of each open plan as epoch seconds and milliseconds of UTC midnight."""
    return plan.where(~F.col("up_to_date")).select(
        "symbol",
        dates.epoch_seconds(F.col("start_date")).alias("start_s"),
        dates.epoch_seconds(F.col("end_date")).alias("end_s"),
        dates.epoch_ms(F.col("start_date")).alias("start_ms"),
        dates.epoch_ms(F.col("end_date")).alias("end_ms"),
    )


def validate_backfill_requests(requests: DataFrame) -> DataFrame:
    """Check each request's dates; invalid ones get an error and null dates.

    ``start`` must be ``year-month-day`` with a four-digit year and one- or
    two-digit month and day, and a real day; ``end`` follows the same rule
    unless null or empty, which means no end. End before start is not an error.
    """
    start = dates.request_date(F.col("start"))
    end_given = F.col("end").isNotNull() & (F.col("end") != "")
    end = F.when(end_given, dates.request_date(F.col("end")))
    valid = start.isNotNull() & (~end_given | end.isNotNull())
    return requests.select(
        "request_id",
        symbols.normalize(F.col("symbol")).alias("symbol"),
        F.when(valid, start).alias("start_date"),
        F.when(valid, end).alias("end_date"),
        F.when(valid, "ok").otherwise("error").alias("status"),
        F.when(valid, F.lit(None).cast("string")).otherwise(F.lit(INVALID_DATE_MESSAGE)).alias("message"),
        "requested_at",
    )


def request_plan(valid_requests: DataFrame, today: dt.date | str,
                 crypto: tuple[str, ...] = symbols.CRYPTO_SYMBOLS) -> DataFrame:
    """Fetch plan of each valid request: its own range, ending today when open-ended."""
    plan = with_asset_class(valid_requests.where(F.col("status") == "ok"), crypto)
    return (
        plan.withColumn("end_date", F.coalesce(F.col("end_date"), _as_date(today)))
        .withColumn("last_date", F.lit(None).cast("date"))
        .withColumn("up_to_date", F.col("start_date") > F.col("end_date"))
    )


def lineage_columns(watchlists: DataFrame, run_ts: dt.datetime | str) -> DataFrame:
    """Per watchlist: effective window lengths, model version, validity and load stamp."""
    fast = F.coalesce(F.col("fast_ma"), F.lit(lineage.DEFAULT_FAST)).cast("int")
    slow = F.coalesce(F.col("slow_ma"), F.lit(lineage.DEFAULT_SLOW)).cast("int")
    return watchlists.select(
        "list_id", fast.alias("fast"), slow.alias("slow"),
    ).select(
        "list_id", "fast", "slow",
        lineage.model_version(F.col("fast"), F.col("slow")).alias("model_version"),
        ((F.col("fast") >= 1) & (F.col("slow") >= 1)).alias("valid"),
        lineage.run_stamp(run_ts).alias("load_ts"),
    )
