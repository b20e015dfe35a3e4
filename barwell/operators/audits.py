"""Checks of stored history: wrong signals, holes to backfill, and what the signals would have earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwell.functions import symbols
from barwell.operators import planning, signals
from barwell.schemas import PREDICTION_COLUMNS

MODEL_VERSION = r"^ma_([0-9]+)_([0-9]+)_v1\z"
LONGEST_WINDOW = 10 ** 9  # a longer one holds the same rows
FAST_LENGTHS = (5, 10, 20, 50)
SLOW_LENGTHS = (30, 50, 100, 200)
SPIKE = 0.3  # by how much a close must leave both neighbours
CALM = 0.1  # by how much these may differ


def window_length(model_version: Column, part: int) -> Column:
    """One of the two window lengths named by a model version; null if it names none of at least 1."""
    digits = F.regexp_replace(F.regexp_extract(model_version, MODEL_VERSION, part), "^0+", "")
    return F.when(F.length(digits) > 9, F.lit(LONGEST_WINDOW)).when(F.length(digits) > 0, digits.try_cast("int"))


def stored_signal_audit(signal_history: DataFrame, series: DataFrame) -> DataFrame:
    """Each distinct stored signal beside what the stored prices give under its own model version.

    ``status`` is ``unknown_model``, ``no_price`` where the series lacks the date,
    ``wrong_signal`` or ``ok``; averages that differ do not make a row wrong. Signals
    are computed once per symbol and pair of window lengths.
    """
    fast, slow = (window_length(F.col("model_version"), part) for part in (1, 2))
    rows = signal_history.select(*PREDICTION_COLUMNS).dropDuplicates().select(
        symbols.normalize(F.col("symbol")).alias("symbol"), "as_of", "model_version", "load_ts", "fast_ma", "slow_ma",
        "signal", F.when(slow.isNotNull(), fast).alias("fast"), F.when(fast.isNotNull(), slow).alias("slow"),
    )
    lengths = rows.where(F.col("fast").isNotNull()).select("symbol", "fast", "slow").distinct()
    targets = lengths.select(F.struct("fast", "slow").alias("target"), "symbol", "fast", "slow")
    expected = signals.signals_for_lengths(series, targets).select(
        "symbol", "as_of", F.col("target.fast").alias("fast"), F.col("target.slow").alias("slow"),
        F.col("fast_ma").alias("expected_fast_ma"), F.col("slow_ma").alias("expected_slow_ma"),
        F.col("signal").alias("expected_signal"),
    )
    status = (
        F.when(F.col("fast").isNull(), "unknown_model")
        .when(F.col("expected_signal").isNull(), "no_price")
        .when(~F.col("signal").eqNullSafe(F.col("expected_signal")), "wrong_signal")
        .otherwise("ok")
    )
    return rows.join(expected, ["symbol", "as_of", "fast", "slow"], "left").select(
        "symbol", "as_of", "model_version", "load_ts", "fast_ma", "slow_ma", "signal",
        "expected_fast_ma", "expected_slow_ma", "expected_signal", status.alias("status"),
    )


def equity_trading_days(bars: DataFrame) -> DataFrame:
    """Dates on which at least half of the equities whose history spans them have a bar.

    Equities are counted as their histories open and close, so the running count
    goes over one row per calendar date, however many equities there are.
    """
    spans = bars.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    edges = spans.select(F.inline(F.array(*[
        F.struct(date.alias("date"), F.lit(0).alias("bars"), F.lit(opened).alias("opened"))
        for date, opened in ((F.col("first"), 1), (F.date_add("last", 1), -1))
    ])))
    daily = bars.select("date", F.lit(1).alias("bars"), F.lit(0).alias("opened")).unionByName(edges).groupBy("date").agg(
        F.sum("bars").alias("bars"), F.sum("opened").alias("opened")
    )
    spanning = daily.withColumn("spanning", F.sum("opened").over(Window.orderBy("date")))
    return spanning.where((F.col("bars") > 0) & (2 * F.col("bars") >= F.col("spanning"))).select("date")


def gap_backfill_plan(series: DataFrame, combined: DataFrame, settings: DataFrame,
                      crypto: tuple[str, ...] = symbols.CRYPTO_SYMBOLS) -> DataFrame:
    """Date ranges missing inside each symbol's stored history, which daily runs never fetch again.

    Crypto trades every day, equities on the days most of them have bars. Of the
    ``missing_days`` of a range, ``landed_days`` have a landed bar of an enabled
    provider already; the others need a new fetch.
    """
    close = F.col("close")
    known = series.where(close.isNotNull() & ~F.isnan(close)).select("symbol", "date")
    bars = planning.with_asset_class(known, crypto).drop("default_start")
    following = F.lead("date").over(Window.partitionBy("symbol").orderBy("date"))
    holes = bars.withColumn("until", following).where(F.datediff("until", "date") > 1)
    days = holes.select(
        "symbol", "asset_class", F.col("date").alias("after"),
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("until", 1))).alias("date"),
    )
    traded = equity_trading_days(bars.where(F.col("asset_class") == "equity")).withColumn("traded", F.lit(True))
    missing = days.join(traded, "date", "left").where((F.col("asset_class") == "crypto") | F.col("traded"))
    landed = planning.with_asset_class(combined.where(close.isNotNull()).select("symbol", "provider", "date"), crypto)
    landed = landed.join(planning.enabled_providers(settings), ["asset_class", "provider"]).select("symbol", "date")
    landed = landed.distinct().withColumn("landed", F.lit(True))
    return missing.join(landed, ["symbol", "date"], "left").groupBy("symbol", "after").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("missing_days"), F.count("landed").alias("landed_days"),
    ).drop("after")


def tradable(price: Column) -> Column:
    """Whether a price is a number from which growth can be computed."""
    return F.coalesce((price > 0) & ~F.isnan(price) & (price < float("inf")), F.lit(False))


def suspect_bars(series: DataFrame, spike: float = SPIKE, calm: float = CALM) -> DataFrame:
    """Stored bars with prices that can hardly be right, to be looked up and backfilled.

    ``reasons`` lists, joined by commas: ``not_positive``, a price of 0 or less;
    ``outside_range``, an open or close outside the day's low and high, or a low above the
    high; ``spike``, a close that leaves the closes before and after it in the same direction
    by more than ``spike``, while these differ by ``calm`` at most. Missing prices are no
    reason, and closes that are missing or not positive are no neighbours.
    """
    prices = {name: F.when(~F.isnan(name), F.col(name)) for name in ("open", "high", "low", "close")}
    bars = series.select("symbol", "date", *[price.alias(name) for name, price in prices.items()])
    bars = bars.withColumn("usable", tradable(F.col("close")))
    steps = Window.partitionBy("symbol", "usable").orderBy("date")
    bars = bars.select("*", *[
        F.when(F.col("usable"), beside("close").over(steps)).alias(name)
        for name, beside in (("previous_close", F.lag), ("next_close", F.lead))
    ])
    close, low, high = F.col("close"), F.col("low"), F.col("high")
    neighbours = F.col("previous_close"), F.col("next_close")
    tests = {
        "not_positive": [F.col(name) <= 0 for name in prices],
        "outside_range": [low > high, *[test for name in ("open", "close") for test in (F.col(name) > high, F.col(name) < low)]],
        "spike": [
            (F.abs(neighbours[1] / neighbours[0] - 1) <= calm)
            & ((close > F.greatest(*neighbours) * (1 + spike)) | (close < F.least(*neighbours) * (1 - spike)))
        ],
    }
    reasons = F.concat_ws(",", *[
        F.when(F.array_contains(F.array(*[F.coalesce(test, F.lit(False)) for test in found]), True), reason)
        for reason, found in tests.items()
    ])
    return bars.select(
        "symbol", "date", "open", "high", "low", "close", "previous_close", "next_close", reasons.alias("reasons")
    ).where(F.col("reasons") != "")


def window_backtest(series: DataFrame, fasts: tuple[int, ...] = FAST_LENGTHS,
                    slows: tuple[int, ...] = SLOW_LENGTHS) -> DataFrame:
    """Growth from holding a symbol only while its signal is BUY, for every pair of window lengths.

    A step leads from one row with a usable adjusted close to the next, and is held
    when the signal of its first row is BUY, so no later price decides it.
    ``hold_growth`` is the growth from holding throughout. One exchange by symbol
    serves the windows of all lengths and the totals.
    """
    pairs = [(fast, slow) for fast in fasts for slow in slows if fast < slow]
    by_date = Window.partitionBy("symbol").orderBy("date")
    sums = []
    for n in sorted({n for pair in pairs for n in pair}):
        frame = by_date.rowsBetween(1 - n, 0)
        sums += [F.sum("whole").over(frame).alias(f"sum_{n}"), F.count("whole").over(frame).alias(f"count_{n}")]
    buys = F.array(*[
        signals.exceeds(*[F.col(f"{what}_{n}") for n in pair for what in ("sum", "count")]) for pair in pairs
    ])
    price = F.col("adj_close")
    rows = series.withColumn("whole", signals.quantized(F.col("close"))).select("symbol", "date", "adj_close", *sums)
    rows = rows.select("symbol", "date", "adj_close", tradable(price).alias("usable"), buys.alias("buys"))
    steps = Window.partitionBy("symbol", "usable").orderBy("date")
    rows = rows.select(
        "symbol", "buys", F.lag("buys").over(steps).alias("before"),
        F.when(F.col("usable"), F.lead("adj_close").over(steps) / price).alias("gain"),
    )
    totals = []
    for i, (fast, slow) in enumerate(pairs):
        held = F.col("gain").isNotNull() & F.get("buys", F.lit(i))
        entered = held & ~F.coalesce(F.get("before", F.lit(i)), F.lit(False))
        totals.append(F.struct(
            F.lit(fast).alias("fast"), F.lit(slow).alias("slow"), F.count("gain").alias("steps"),
            F.count_if(held).alias("held_steps"), F.count_if(entered).alias("entries"),
            F.coalesce(F.product(F.when(held, F.col("gain"))), F.lit(1.0)).alias("strategy_growth"),
            F.coalesce(F.product("gain"), F.lit(1.0)).alias("hold_growth"),
        ))
    return rows.groupBy("symbol").agg(F.array(*totals).alias("totals")).select("symbol", F.inline("totals"))
