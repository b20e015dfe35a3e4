"""What watchlists are told: signals that a run changed, and what following them would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwell.functions import symbols
from barwell.operators import audits, merge, reports, signals


def prices_around(prices: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The series of the symbols in ``batch`` before and after it is merged into the stored prices."""
    touched = batch.select("symbol").distinct()
    stored = prices.withColumn("symbol", symbols.normalize(F.col("symbol"))).join(touched, "symbol", "left_semi")
    return signals.price_series(stored), signals.price_series(merge.upsert(stored, batch, "date"))


def watchlist_alerts(watchlists: DataFrame, lineage: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Symbols whose latest signal differs between two states of the prices, for each list that names them.

    A symbol that has prices only ``after`` counts too. Signals follow the list's own window
    lengths and are computed once for each symbol and pair of lengths, from no more rows
    than the longer window reaches.
    """
    members = reports.list_members(watchlists, lineage)
    newest_first = Window.partitionBy("symbol", "after").orderBy(F.desc("date"))
    both = before.withColumn("after", F.lit(False)).unionByName(after.withColumn("after", F.lit(True)))
    rows = both.select(
        "symbol", "after", "date", "close", signals.quantized(F.col("close")).alias("whole"),
        F.row_number().over(newest_first).alias("back"),
    )
    lengths = members.select("symbol", "fast", "slow").distinct()
    reached = rows.join(lengths, "symbol").where(F.col("back") <= F.greatest("fast", "slow"))

    def current(side: F.Column) -> tuple[F.Column, F.Column]:
        """Date and signal of the latest row."""
        date = F.max(F.when(side, F.col("date")))
        inside = [F.when(side & (F.col("back") <= F.col(n)), F.col("whole")) for n in ("fast", "slow")]
        buys = signals.exceeds(*[total(values) for values in inside for total in (F.sum, F.count)])
        return date, F.when(date.isNotNull(), F.when(buys, signals.BUY).otherwise(signals.SELL))

    previous_as_of, previous_signal = current(~F.col("after"))
    as_of, signal = current(F.col("after"))
    latest = reached.groupBy("symbol", "fast", "slow").agg(
        previous_as_of.alias("previous_as_of"), previous_signal.alias("previous_signal"), as_of.alias("as_of"),
        signal.alias("signal"), F.max(F.when(F.col("after") & (F.col("back") == 1), F.col("close"))).alias("close"),
    )
    changed = latest.where(~F.col("signal").eqNullSafe(F.col("previous_signal")))
    return members.join(changed, ["symbol", "fast", "slow"]).select(
        "list_id", "symbol", "previous_as_of", "previous_signal", "as_of", "signal", "close")


def equity_curves(series: DataFrame, targets: DataFrame) -> DataFrame:
    """Growth up to each trading row of a symbol, following its signals and holding throughout.

    ``targets`` is as in ``signals.signals_for_lengths``. ``until`` is the date of the next trading
    row, null for the last; ``first`` marks the first.
    """
    scored = signals.signals_for_lengths(series, targets, carry=("adj_close",))
    by_date = Window.partitionBy("target", "symbol").orderBy("as_of")
    before = F.lag("adj_close").over(by_date)
    steps = scored.where(audits.tradable(F.col("adj_close"))).select(
        "target", "symbol", "as_of", F.lead("as_of").over(by_date).alias("until"), before.isNull().alias("first"),
        F.coalesce(F.col("adj_close") / before, F.lit(1.0)).alias("gain"),
        (F.lag("signal").over(by_date) == signals.BUY).alias("held"),
    )
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "target", "symbol", "as_of", "until", "first", F.product("gain").over(so_far).alias("hold"),
        F.product(F.when(F.col("held"), F.col("gain")).otherwise(1.0)).over(so_far).alias("strategy"),
    )


def watchlist_equity_curve(watchlists: DataFrame, series: DataFrame, lineage: DataFrame) -> DataFrame:
    """Day by day, the mean growth of a list's symbols when following their signals and when holding them.

    Stakes are equal at the start and never rebalanced. A symbol counts as 1 before its first
    trading row and keeps its last value. ``of_peak`` tells how far the list is below its best day.

    A symbol's value is added to each day on which it holds. Its last value is added once,
    and a running sum over the list's dates carries it on; the same is done for symbols yet to start.
    """
    members, lengths = reports.dealt_lists(watchlists, lineage)
    targets = lengths.select(F.struct("fast", "slow", "parts").alias("target"), "symbol", "fast", "slow")
    curves = equity_curves(series, targets).select(
        "symbol", "target.fast", "target.slow", F.explode(F.sequence(F.lit(0), F.col("target.parts") - 1)).alias("part"),
        "as_of", "until", "first", "strategy", "hold",
    )
    days = F.sequence("as_of", F.coalesce(F.date_sub("until", 1), F.col("as_of")))
    values = members.join(curves, ["symbol", "fast", "slow", "part"]).select(
        "list_id", "as_of", "first", F.col("until").isNull().alias("last"), "strategy", "hold", F.explode(days).alias("date"))
    trades = F.col("date") == F.col("as_of")
    daily = values.groupBy("list_id", "date").agg(
        F.count_if(trades).alias("trades"), F.count_if(trades & F.col("first")).alias("started"),
        *[F.sum(F.when(F.col("last") == ended, F.col(name)).otherwise(0.0)).alias(f"{name}_{when}")
          for name in ("strategy", "hold") for ended, when in ((False, "now"), (True, "ended"))],
    ).where(F.col("trades") > 0)
    whole = Window.partitionBy("list_id")
    so_far = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("started").over(whole)
    waiting = total - F.sum("started").over(so_far)
    means = daily.select("list_id", "date", total.alias("symbols"), *[
        ((F.col(f"{name}_now") + F.sum(f"{name}_ended").over(so_far) + waiting) / total).alias(f"{name}_value")
        for name in ("strategy", "hold")
    ])
    return means.withColumn("of_peak", F.col("strategy_value") / F.max("strategy_value").over(so_far))
