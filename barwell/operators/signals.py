"""Daily price series and moving-average crossover signals.

A series holds one row per ``(symbol, date)``. Windows count rows, not days:
the window of ``n`` rows is the row and up to ``n - 1`` rows before it in date
order within the symbol, and gaps are not filled. Means skip null and NaN closes
and are null when nothing is left.

The BUY/SELL state compares the two means exactly. Closes are rounded to
``10**-SCALE_DIGITS`` and summed as integers; ``fast > slow`` is decided by
cross-multiplying sums and counts in decimal arithmetic, so the result never
depends on summation order and flat prices are always SELL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwell.functions import lineage, symbols
from barwell.schemas import PREDICTION_COLUMNS, PRICE_COLUMNS

SCALE_DIGITS = 8
BUY, SELL = "BUY", "SELL"


def _by_symbol(key: str | list[str] = "symbol", order: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def close_rank(close: Column) -> Column:
    """Ordering key of a close where null sorts below NaN and NaN below every number."""
    return F.when(close.isNull(), 0).when(F.isnan(close), 1).otherwise(2)


TIES = ("open", "high", "low", "adj_close", "volume")


def price_series(prices: DataFrame, ties: tuple[str, ...] = TIES) -> DataFrame:
    """One row per (normalised symbol, date) of a stored price table.

    Rows with a null date are dropped. Among rows sharing a key the latest
    ``load_ts`` wins, then the larger close (null, then NaN, smallest); the
    columns of ``ties`` break any further tie in turn, so the choice is deterministic.
    The grouping aggregates map-side first, so repeated copies collapse before
    the shuffle.
    """
    cleaned = prices.where(F.col("date").isNotNull()).withColumn(
        "symbol", symbols.normalize(F.col("symbol"))
    )
    best = F.max(
        F.struct(
            F.col("load_ts"),
            close_rank(F.col("close")).alias("_rank"),
            F.when(F.isnan("close"), None).otherwise(F.col("close")).alias("_close"),
            *[F.col(c) for c in ties],
            F.col("close"),
        )
    ).alias("best")
    return cleaned.groupBy("symbol", "date").agg(best).select(
        "symbol", "date",
        *[F.col(f"best.{c}").alias(c) for c in ["open", "high", "low", "close", "adj_close", "volume", "load_ts"]],
    ).select(*PRICE_COLUMNS)


def quantized(close: Column, digits: int = SCALE_DIGITS) -> Column:
    """Close rounded to ``digits`` decimals as a scaled whole decimal; NaN and closes of 1e20 or more give null.

    Sums of the result over any series keep all digits, and so do their products
    with row counts.
    """
    rounded = F.when(~F.isnan(close), close).try_cast(f"decimal({20 + digits},{digits})")
    return (rounded * F.lit(10 ** digits)).cast(f"decimal({20 + digits},0)")


def _mean_input(close: Column) -> Column:
    return F.when(~F.isnan(close), close)


def exceeds(fast_sum: Column, fast_n: Column, slow_sum: Column, slow_n: Column) -> Column:
    """Exact ``fast_sum / fast_n > slow_sum / slow_n``; false when either count is zero."""
    lhs = fast_sum.cast("decimal(38,0)") * slow_n.cast("decimal(38,0)")
    rhs = slow_sum.cast("decimal(38,0)") * fast_n.cast("decimal(38,0)")
    return F.coalesce((fast_n > 0) & (slow_n > 0) & (lhs > rhs), F.lit(False))


def check_lengths(fast: int, slow: int) -> None:
    if int(fast) < 1 or int(slow) < 1:
        raise ValueError(f"window lengths must be at least 1, got fast={fast} slow={slow}")


def with_signals(series: DataFrame, fast: int = 20, slow: int = 50, key: str | list[str] = "symbol",
                 order: str = "date") -> DataFrame:
    """Add ``seq, fast_ma, slow_ma, signal, next_day_signal`` to a series.

    ``key`` is a column name or a list of them. One hash exchange on ``key``
    and one sort serve every window here.
    ``next_day_signal`` is the next row's signal; the last row takes its own,
    except in a one-row series, where it is null.

    The exact sums of a window are differences of running sums, so a row costs the
    same under any length. Means of doubles are taken over each window anew, as
    differences would change their last bits.
    """
    check_lengths(fast, slow)
    w = _by_symbol(key, order)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    # Closes are converted once per row here, not once per window that holds them.
    inputs = series.select("*", quantized(F.col("close")).alias("_q"), _mean_input(F.col("close")).alias("_v"))
    staged = inputs.select(
        "*",
        F.row_number().over(w).alias("seq"),
        F.avg("_v").over(w.rowsBetween(1 - int(fast), 0)).alias("fast_ma"),
        F.avg("_v").over(w.rowsBetween(1 - int(slow), 0)).alias("slow_ma"),
        F.coalesce(F.sum("_q").over(so_far), F.lit(0).cast("decimal(38,0)")).alias("_sum"),
        F.count("_q").over(so_far).alias("_n"),
    )

    def within(running: str, length: int) -> Column:
        return F.col(running) - F.coalesce(F.lag(running, int(length)).over(w), F.lit(0))

    staged = staged.select(
        "*", within("_sum", fast).alias("_fs"), within("_n", fast).alias("_fn"),
        within("_sum", slow).alias("_ss"), within("_n", slow).alias("_sn"),
    )
    signal = F.when(exceeds(F.col("_fs"), F.col("_fn"), F.col("_ss"), F.col("_sn")), BUY).otherwise(SELL)
    staged = staged.withColumn("signal", signal).drop("_q", "_v", "_sum", "_n", "_fs", "_fn", "_ss", "_sn")
    next_signal = F.coalesce(
        F.lead("signal").over(w), F.when(F.col("seq") > 1, F.col("signal"))
    )
    return staged.withColumn("next_day_signal", next_signal)


def ma_predictions(series: DataFrame, fast: int = 20, slow: int = 50,
                   run_ts: dt.datetime | str = "2025-07-01T00:00:00+00:00") -> DataFrame:
    """Predictions for every row of a series, in the stored prediction schema."""
    scored = with_signals(series, fast, slow)
    return conform_predictions(
        scored.withColumnRenamed("date", "as_of")
        .withColumn("model_version", lineage.model_version(int(fast), int(slow)))
        .withColumn("load_ts", lineage.run_stamp(run_ts))
    )


def conform_predictions(df: DataFrame) -> DataFrame:
    """Prediction schema and column order; the three text columns as nullable strings."""
    return df.select(
        F.col("symbol").cast("string"),
        F.col("as_of").cast("date"),
        F.col("fast_ma").cast("double"),
        F.col("slow_ma").cast("double"),
        F.col("signal").cast("string"),
        F.col("next_day_signal").cast("string"),
        F.col("model_version").cast("string"),
        F.col("load_ts").cast("timestamp"),
    ).select(*PREDICTION_COLUMNS)


def stored_predictions(signal_history: DataFrame) -> DataFrame:
    """Stored signals with normalised symbols, in the prediction schema; repeats kept."""
    return conform_predictions(signal_history.withColumn("symbol", symbols.normalize(F.col("symbol"))))


def repair_next_day_signal(predictions: DataFrame) -> DataFrame:
    """Reset ``next_day_signal`` from each following stored row.

    Exact repeats collapse to one row. Per symbol in ``as_of`` order,
    ``next_day_signal`` becomes the signal at the next later ``as_of``; where a
    date has several rows the one with the latest ``load_ts`` speaks for it,
    then BUY before SELL. Without a later date the row keeps its own signal,
    one-row symbols included. Other columns stay as stored.
    """
    rows = conform_predictions(predictions).dropDuplicates().withColumn(
        "_key", symbols.normalize(F.col("symbol"))
    )
    per_day = rows.groupBy("_key", "as_of").agg(
        F.max(F.struct(F.col("load_ts"), (F.col("signal") == BUY).alias("_buy"), F.col("signal"))).alias("_best")
    )
    w = Window.partitionBy("_key").orderBy("as_of")
    following = per_day.select("_key", "as_of", F.lead(F.col("_best.signal")).over(w).alias("_next"))
    return (
        rows.drop("next_day_signal")
        .join(following, ["_key", "as_of"], "left")
        .withColumn("next_day_signal", F.coalesce(F.col("_next"), F.col("signal")))
        .select(*PREDICTION_COLUMNS)
    )


def with_run_lengths(scored: DataFrame) -> DataFrame:
    """Add ``previous_signal``, ``changed`` and, on each row, the run of equal signals ending there."""
    w = _by_symbol()
    prev = F.lag("signal").over(w)
    staged = scored.withColumn("previous_signal", prev).withColumn(
        "changed", F.col("previous_signal").isNotNull() & (F.col("previous_signal") != F.col("signal"))
    )
    run_start = F.max(F.when(F.col("changed") | (F.col("seq") == 1), F.col("seq"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    return staged.withColumn("run_length", (F.col("seq") - run_start + 1).cast("bigint"))


def latest_signals(scored: DataFrame) -> DataFrame:
    """Each symbol's most recent signal, its averages and how long it has held."""
    runs = with_run_lengths(scored)
    last = Window.partitionBy("symbol")
    return (
        runs.withColumn("_n", F.max("seq").over(last))
        .where(F.col("seq") == F.col("_n"))
        .select(
            "symbol", F.col("date").alias("as_of"), "close", "fast_ma", "slow_ma", "signal", "run_length"
        )
    )


def signal_changes(scored: DataFrame) -> DataFrame:
    """Dates where a symbol's signal flips; a symbol's first row is never a change."""
    return (
        with_run_lengths(scored)
        .where(F.col("changed"))
        .select("symbol", F.col("date").alias("as_of"), "signal", "previous_signal", "close")
    )


def chronological_order(series: DataFrame) -> DataFrame:
    """1-based position of each series row in its symbol's date order."""
    w = _by_symbol()
    return series.select("symbol", "date", "close", F.row_number().over(w).cast("int").alias("seq"))


def prefix_sums(series: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Running sums and counts of each series for windows of lengths known only per row.

    ``_pq``/``_pn`` are the exact running sum and count of quantized closes,
    ``_pd`` the running decimal sum of closes that are neither null nor NaN and
    ``_pv`` their running count. The window ending at row ``i`` of length ``n``
    is the difference of the running values at ``i`` and ``i - n``.
    """
    w = _by_symbol().rowsBetween(Window.unboundedPreceding, 0)
    q = quantized(F.col("close"))
    v = _mean_input(F.col("close"))
    return series.select(
        "symbol", "date", "close",
        F.row_number().over(_by_symbol()).alias("seq"),
        F.coalesce(F.sum(q).over(w), F.lit(0).cast("decimal(38,0)")).alias("_pq"),
        F.count(q).over(w).alias("_pn"),
        F.coalesce(F.sum(v.cast("decimal(38,18)")).over(w), F.lit(0).cast("decimal(38,18)")).alias("_pd"),
        F.count(v).over(w).alias("_pv"),
        *carry,
    )


def signals_for_lengths(series: DataFrame, targets: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Signals of each series under per-target window lengths.

    ``targets`` has ``target`` (any key), ``symbol``, ``fast`` and ``slow``; a
    symbol may appear under many targets with different lengths. Window sums
    come from running sums: the value at row ``i`` minus the value at row
    ``i - n``, fetched with an equi-join on ``(symbol, seq)``, so no window
    frame needs a literal length. Output: ``target, symbol, as_of, fast_ma,
    slow_ma, signal, next_day_signal, seq`` and the series columns named by ``carry``.
    """
    sums = prefix_sums(series, carry)
    rows = sums.join(targets, "symbol")

    def lagged(prefix: str) -> DataFrame:
        return sums.select(
            "symbol",
            F.col("seq").alias(f"{prefix}_seq"),
            F.col("_pq").alias(f"{prefix}_pq"),
            F.col("_pn").alias(f"{prefix}_pn"),
            F.col("_pd").alias(f"{prefix}_pd"),
            F.col("_pv").alias(f"{prefix}_pv"),
        )

    fast_back = lagged("f")
    slow_back = lagged("s")
    rows = rows.withColumn("f_seq", F.col("seq") - F.col("fast")).withColumn(
        "s_seq", F.col("seq") - F.col("slow")
    )
    rows = rows.join(fast_back, ["symbol", "f_seq"], "left").join(slow_back, ["symbol", "s_seq"], "left")

    def window_values(prefix: str) -> tuple[Column, Column, Column, Column]:
        zero = F.lit(0)
        q = F.col("_pq") - F.coalesce(F.col(f"{prefix}_pq"), zero.cast("decimal(38,0)"))
        n = F.col("_pn") - F.coalesce(F.col(f"{prefix}_pn"), zero)
        d = F.col("_pd") - F.coalesce(F.col(f"{prefix}_pd"), zero.cast("decimal(38,18)"))
        m = F.col("_pv") - F.coalesce(F.col(f"{prefix}_pv"), zero)
        return q, n, d, m

    fq, fn, fd, fm = window_values("f")
    sq, sn, sd, sm = window_values("s")
    scored = rows.select(
        "target", "symbol", F.col("date").alias("as_of"), "seq",
        F.when(fm > 0, fd.cast("double") / fm).alias("fast_ma"),
        F.when(sm > 0, sd.cast("double") / sm).alias("slow_ma"),
        F.when(exceeds(fq, fn, sq, sn), BUY).otherwise(SELL).alias("signal"), *carry,
    )
    w = Window.partitionBy("target", "symbol").orderBy("as_of")
    return scored.withColumn(
        "next_day_signal",
        F.coalesce(F.lead("signal").over(w), F.when(F.col("seq") > 1, F.col("signal"))),
    )
