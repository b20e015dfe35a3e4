"""Reporting views over landed bars, stored prices and stored signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwell.functions import symbols
from barwell.operators import planning, signals

# Lists that share a symbol and window lengths and are served by one task, about.
LISTS_PER_PART = 500


def provider_coverage(combined: DataFrame) -> DataFrame:
    """Per symbol and provider: landed bar dates, their span and the latest fetch."""
    return combined.groupBy("symbol", "provider").agg(
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def provider_price_disagreement(combined: DataFrame) -> DataFrame:
    """Where two or more providers quote a symbol on a day, the spread of their closes."""
    quoted = combined.where(F.col("close").isNotNull() & ~F.isnan("close"))
    agg = quoted.groupBy("symbol", "date").agg(
        F.count_distinct("provider").cast("bigint").alias("providers"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return agg.where(F.col("providers") >= 2).withColumn(
        "spread",
        F.when(F.col("min_close") > 0, (F.col("max_close") - F.col("min_close")) / F.col("min_close")),
    )


def adj_close_fallback(combined_with_source: DataFrame) -> DataFrame:
    """Where each combined bar's adjusted close comes from: the feed or the close."""
    return combined_with_source.select("symbol", "provider", "date", "close", "adj_close", "adj_source")


def stored_duplicate_bars(prices: DataFrame) -> DataFrame:
    """Stored price keys held by more than one row, and whether their rows conflict.

    Rows are compared on every column, null equal to null and NaN equal to NaN
    (Spark's grouping semantics), with the symbol as stored.
    """
    keyed = prices.where(F.col("date").isNotNull()).withColumn("_key", symbols.normalize(F.col("symbol")))
    per_row = keyed.groupBy(
        "_key", "date", "symbol", "open", "high", "low", "close", "adj_close", "volume", "load_ts"
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("_key", "date").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
    )
    return per_key.where(F.col("rows") >= 2).select(
        F.col("_key").alias("symbol"), "date", "rows", "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def model_version_mix(predictions: DataFrame) -> DataFrame:
    """Model versions the stored signals carry per symbol, with row counts and date spans."""
    keyed = predictions.withColumn("symbol", symbols.normalize(F.col("symbol")))
    return keyed.groupBy("symbol", "model_version").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("as_of").alias("first_as_of"),
        F.max("as_of").alias("last_as_of"),
    )


def prediction_freshness(universe: DataFrame, series: DataFrame, marks: DataFrame,
                         predictions: DataFrame) -> DataFrame:
    """Per symbol: last price date, last signal date, series dates lacking a signal, lag in days."""
    keyed = predictions.withColumn("symbol", symbols.normalize(F.col("symbol")))
    last_pred = keyed.groupBy("symbol").agg(F.max("as_of").alias("last_prediction_date"))
    have = keyed.select("symbol", F.col("as_of").alias("date")).distinct()
    missing = (
        series.select("symbol", "date")
        .join(have, ["symbol", "date"], "left_anti")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("missing_predictions"))
    )
    return (
        universe.select("symbol")
        .join(marks.select("symbol", F.col("last_date").alias("last_price_date")), "symbol", "left")
        .join(last_pred, "symbol", "left")
        .join(missing, "symbol", "left")
        .select(
            "symbol", "last_price_date", "last_prediction_date",
            F.coalesce(F.col("missing_predictions"), F.lit(0)).cast("bigint").alias("missing_predictions"),
            F.datediff("last_price_date", "last_prediction_date").cast("int").alias("lag_days"),
        )
    )


def slug_collisions(symbol_sets: list[DataFrame]) -> DataFrame:
    """Symbols whose export slug is shared with another distinct symbol."""
    names = None
    for df in symbol_sets:
        part = df.select(symbols.normalize(F.col("symbol")).alias("symbol"))
        names = part if names is None else names.unionByName(part)
    distinct = names.where(F.col("symbol") != "").distinct().withColumn("slug", symbols.slug(F.col("symbol")))
    shared = distinct.groupBy("slug").agg(F.count(F.lit(1)).cast("bigint").alias("symbols_sharing"))
    return distinct.join(shared.where(F.col("symbols_sharing") > 1), "slug").select(
        "symbol", "slug", "symbols_sharing"
    )


def price_signal_view(series: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Each series bar beside its moving averages and signal."""
    return signals.with_signals(series, fast, slow).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "fast_ma", "slow_ma", "signal"
    )


def list_members(watchlists: DataFrame, lineage: DataFrame) -> DataFrame:
    """The symbols of every valid watchlist, with the list's window lengths and model version."""
    valid = lineage.where(F.col("valid")).select("list_id", "fast", "slow", "model_version")
    return watchlists.where(F.col("symbols").isNotNull()).select(
        "list_id", F.explode(symbols.symbol_items(F.col("symbols"))).alias("symbol")
    ).join(valid, "list_id")


def dealt_lists(watchlists: DataFrame, lineage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """List members dealt into a ``part`` each, and the ``parts`` of each distinct (symbol, fast, slow).

    A part has about ``LISTS_PER_PART`` lists, as the output for a popular symbol is far
    larger than its series.
    """
    members = list_members(watchlists, lineage)
    settings = members.groupBy("symbol", "fast", "slow").agg(
        F.ceil(F.count(F.lit(1)) / LISTS_PER_PART).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("list_id"), F.col("parts")).cast("int")
    return members.join(settings, ["symbol", "fast", "slow"]).withColumn("part", part), settings


def watchlist_signals(watchlists: DataFrame, series: DataFrame, lineage: DataFrame) -> DataFrame:
    """Signals of every valid watchlist's symbols under the list's own window lengths.

    The windows run once per distinct (symbol, fast, slow), however many lists
    share those settings; only the final join fans rows out to the lists, part by part.
    """
    dealt, settings = dealt_lists(watchlists, lineage)
    targets = settings.select(
        F.struct("fast", "slow", "parts").alias("target"), "symbol", "fast", "slow"
    )
    scored = signals.signals_for_lengths(series, targets).select(
        "symbol", F.col("target.fast").alias("fast"), F.col("target.slow").alias("slow"),
        F.explode(F.sequence(F.lit(0), F.col("target.parts") - 1)).alias("part"),
        "as_of", "fast_ma", "slow_ma", "signal", "next_day_signal",
    )
    return dealt.join(scored, ["symbol", "fast", "slow", "part"]).select(
        "list_id", "symbol", "as_of", "fast_ma", "slow_ma", "signal", "next_day_signal", "model_version",
    )


def export_rows(prices: DataFrame) -> DataFrame:
    """Stored rows with their export slug, leaving out slugs shared by distinct symbols.

    Symbols are upper-cased and trimmed; repeats stay. Colliding slugs are
    refused rather than merged into one folder (see ``slug_collisions``).
    """
    keyed = prices.withColumn("symbol", symbols.normalize(F.col("symbol"))).withColumn(
        "slug", symbols.slug(F.col("symbol"))
    )
    shared = (
        keyed.select("slug", "symbol").distinct().groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return keyed.join(shared.select("slug"), "slug", "left_anti")


def signal_agreement(combined: DataFrame, settings: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """How often each provider's crossover signal agrees with the chosen provider's, per symbol.

    Every provider's landed closes form their own series, scored with the same
    ``fast``/``slow`` signal as the predictions. The chosen provider of a symbol
    is the enabled provider of its asset class with the best priority that has
    bars, as in the fallback. Each other provider is compared with it on the
    dates both quote: ``common_dates``, ``agreeing_dates`` and their ratio.
    Symbols whose landed bars come from one provider only give no rows.

    All windows and the final grouping are keyed by ``symbol`` first, so a single
    hash exchange on ``symbol`` serves them all; rows per symbol are bounded by
    the calendar times the provider count.
    """
    bars = planning.with_asset_class(combined).drop("default_start")
    enabled = planning.bounded_broadcast(planning.enabled_providers(settings))
    ranked = bars.join(enabled, ["asset_class", "provider"], "left")
    by_symbol = Window.partitionBy("symbol")
    ranked = ranked.withColumn("_best", F.min("priority").over(by_symbol))
    ranked = ranked.withColumn(
        "_chosen", F.min(F.when(F.col("priority") == F.col("_best"), F.col("provider"))).over(by_symbol)
    )
    scored = signals.with_signals(ranked, fast, slow, key=["symbol", "provider"])
    by_day = Window.partitionBy("symbol", "date")
    reference = F.max(F.when(F.col("provider") == F.col("_chosen"), F.col("signal"))).over(by_day)
    compared = scored.withColumn("_reference", reference).where(
        (F.col("provider") != F.col("_chosen")) & F.col("_reference").isNotNull()
    )
    agreed = F.col("signal") == F.col("_reference")
    return compared.groupBy("symbol", "provider").agg(
        F.max("_chosen").alias("chosen_provider"),
        F.count(F.lit(1)).cast("bigint").alias("common_dates"),
        F.count(F.when(agreed, True)).cast("bigint").alias("agreeing_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(
        "symbol", "chosen_provider", "provider", "common_dates", "agreeing_dates",
        (F.col("agreeing_dates") / F.col("common_dates")).alias("agreement"),
        "first_date", "last_date",
    )
