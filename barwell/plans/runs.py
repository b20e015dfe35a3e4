"""Runs over all symbols at once: daily incremental loads, backfills and repairs.

Each run is a chain of lazy DataFrame plans with a few actions at the writes:
plan the fetch per symbol, choose one provider's batch, freeze it in a
run-scoped staging folder, merge it into the price table, then recompute and
merge the predictions it affects.

Predictions are recomputed over the stored history (``scope="history"``): for
each symbol whose prices changed, the rows from one before the first change to
``max(fast, slow) - 1`` after the last are rewritten from the merged series, so
any split of the data into runs gives the same table as one full run. Rows with
no stored prediction count as changed, which also completes a run stopped
between its price and prediction writes. ``scope="batch"`` computes signals on
the batch alone, as a plain daily scheduler would.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwell import schemas
from barwell.functions import lineage, symbols
from barwell.operators import merge, pages, planning, signals
from barwell.plans.store import Store, stage
from barwell.sources import feeds


@dataclass(frozen=True)
class RunConfig:
    """Clock and model settings of a run; the clock is always explicit."""

    today: dt.date = dt.date(2025, 6, 30)
    run_ts: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    fast: int = lineage.DEFAULT_FAST
    slow: int = lineage.DEFAULT_SLOW
    crypto: tuple[str, ...] = field(default=symbols.CRYPTO_SYMBOLS)
    scope: str = "history"

    @property
    def reach(self) -> int:
        return max(int(self.fast), int(self.slow))

    def stamp(self) -> F.Column:
        return lineage.run_stamp(self.run_ts)


@dataclass
class RunResult:
    summary: DataFrame
    batch: DataFrame
    store: Store


def combined_bars(payloads: DataFrame) -> DataFrame:
    """One bar per (symbol, provider, date) from every landed response."""
    return pages.combine_pages(feeds.parse_payloads(payloads))


def landed_bars(payloads: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Bars of every landed fetch, before any choice between fetches.

    With ``settings``, responses of providers that are nowhere enabled are not parsed.
    """
    parsed = feeds.parse_payloads(payloads)
    if settings is not None:
        enabled = planning.enabled_providers(settings).select("provider").distinct()
        parsed = parsed.join(planning.bounded_broadcast(enabled), "provider", "left_semi")
    return pages.surviving_bars(parsed)


def planned_bars(landed: DataFrame, plan: DataFrame) -> DataFrame:
    """One bar per (symbol, provider, date) inside each symbol's planned range, with its ``asset_class``.

    The range comes before the choice between fetches, so a daily run aggregates
    only the bars of its few open dates and not all landed history.
    """
    return pages.latest_bars(planning.date_range_filter(landed, plan), carry=("asset_class",))


def chosen_batch(combined: DataFrame, plan: DataFrame, settings: DataFrame, key: str = "symbol") -> DataFrame:
    """The winning provider's bars inside each plan's range."""
    ranged = planning.date_range_filter(combined, plan, key)
    return planning.provider_fallback(ranged, settings, key)


def watchlist_plan(watchlists: DataFrame, prices: DataFrame | None, cfg: RunConfig,
                   ignore_stored: bool = False) -> DataFrame:
    universe = planning.symbol_universe(watchlists)
    return planning.fetch_plan(universe, prices, cfg.today, cfg.crypto, ignore_stored=ignore_stored)


def run_batch(landed: DataFrame, watchlists: DataFrame, settings: DataFrame, prices: DataFrame,
              cfg: RunConfig) -> DataFrame:
    """Bars the next daily run would submit: after the last stored date, one provider per symbol."""
    plan = watchlist_plan(watchlists, prices, cfg)
    return planning.provider_fallback(planned_bars(landed, plan), settings)


def summarize(universe: DataFrame, submitted: DataFrame, errors: DataFrame | None = None) -> DataFrame:
    """Per symbol: price and prediction rows submitted, and the error of a failed symbol.

    Predictions are counted for the batch's own dates, so both counts agree;
    a failed symbol reports ``(0, 0)`` with its error text.
    """
    counts = submitted.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    out = universe.select("symbol").join(counts, "symbol", "left")
    if errors is not None:
        out = out.join(errors.select("symbol", "error"), "symbol", "left")
    else:
        out = out.withColumn("error", F.lit(None).cast("string"))
    n = F.when(F.col("error").isNull(), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return out.select("symbol", n.alias("prices"), n.alias("predictions"), F.col("error").cast("string"))


def failing_symbols(batch: DataFrame) -> DataFrame:
    """Symbols whose batch cannot be merged, with the reason: null or repeated keys, or prices
    too large for the exact signal comparison."""
    keyed = batch.withColumn("_q", signals.quantized(F.col("close")))
    too_large = keyed.where(F.col("close").isNotNull() & ~F.isnan("close") & F.col("_q").isNull()).select(
        symbols.normalize(F.col("symbol")).alias("symbol"), F.lit("close too large for exact signals").alias("error")
    )
    keys = merge.bad_keys(batch, "date").select(
        "symbol", F.lit("null or repeated date in batch").alias("error")
    )
    return keys.unionByName(too_large).groupBy("symbol").agg(F.min("error").alias("error"))


def of_symbols(df: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of ``df`` whose normalised symbol is in ``touched``; symbols stay as stored."""
    return (
        df.withColumn("_key", symbols.normalize(F.col("symbol")))
        .join(touched.select(F.col("symbol").alias("_key")), "_key", "left_semi")
        .drop("_key")
    )


def changed_keys(prices: DataFrame, batch_keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys whose predictions must be recomputed: the batch's, and stored prices lacking one.

    Only key columns of the whole tables are compared; the windows then run
    over the symbols these keys name, not over every stored symbol.
    """
    price_keys = prices.where(F.col("date").isNotNull()).select(
        symbols.normalize(F.col("symbol")).alias("symbol"), "date"
    ).distinct()
    return merge.changed_rows(price_keys, batch_keys, stored)


def refresh_predictions(spark: SparkSession, store: Store, batch: DataFrame, cfg: RunConfig,
                        work_dir: str, whole_span: bool = True) -> DataFrame:
    """Recompute and merge the predictions a price merge affects; returns the rows written."""
    if cfg.scope == "batch":
        fresh = signals.ma_predictions(
            signals.price_series(batch), cfg.fast, cfg.slow, cfg.run_ts
        )
    else:
        prices = store.prices.read()
        stored = store.predictions.read()
        changed = changed_keys(prices, batch.select("symbol", "date"), stored)
        touched = changed.select("symbol").distinct()
        series = signals.price_series(of_symbols(prices, touched))
        fresh = merge.predictions_around(series, changed, cfg.fast, cfg.slow, cfg.run_ts, whole_span)
    frozen = stage(spark, fresh, f"{work_dir}/predictions-batch", schemas.PREDICTIONS)
    store.predictions.merge(frozen, f"{work_dir}/predictions-staging")
    return frozen


def merge_batch(spark: SparkSession, store: Store, batch: DataFrame, cfg: RunConfig, work_dir: str,
                universe: DataFrame, whole_span: bool = True, stamp: F.Column | None = None) -> RunResult:
    """Freeze, validate and merge a chosen batch, then refresh predictions and write the summary.

    Prices carry the run's stamp, or ``stamp`` where it is given.
    """
    conformed = merge.conform_prices(batch, cfg.stamp() if stamp is None else stamp)
    frozen = stage(spark, conformed, f"{work_dir}/batch", schemas.PRICES)
    errors = failing_symbols(frozen)
    errors = stage(spark, errors, f"{work_dir}/errors", "symbol string, error string")
    good = frozen.join(errors.select("symbol"), "symbol", "left_anti")
    store.prices.merge(good, f"{work_dir}/prices-staging")
    refresh_predictions(spark, store, good, cfg, work_dir, whole_span)
    summary = summarize(universe, good, errors)
    summary.write.mode("overwrite").parquet(f"{work_dir}/summary")
    return RunResult(
        summary=spark.read.schema("symbol string, prices bigint, predictions bigint, error string").parquet(
            f"{work_dir}/summary"
        ),
        batch=frozen,
        store=store,
    )


def incremental_run(spark: SparkSession, store: Store, landed: DataFrame, watchlists: DataFrame,
                    settings: DataFrame, cfg: RunConfig, work_dir: str) -> RunResult:
    """Daily run for every watchlist symbol.

    ``landed`` has the bars of landed fetches, from ``landed_bars`` or from a kept table of
    them, which spares a run from parsing what earlier runs have parsed. Up-to-date symbols fetch nothing; each other symbol takes the winning
    provider's bars after its last stored date. The batch is frozen before any
    write, merged into prices, and the affected predictions are recomputed
    and merged. The run summary is written beside the batch.
    """
    store.ensure()
    universe = planning.symbol_universe(watchlists)
    prices = store.prices.read()
    batch = run_batch(landed, watchlists, settings, prices, cfg)
    return merge_batch(spark, store, batch, cfg, work_dir, universe)


def initial_load_batch(landed: DataFrame, watchlists: DataFrame, settings: DataFrame,
                       prices: DataFrame, cfg: RunConfig) -> DataFrame:
    """Full-history batch of watchlist symbols with no stored prices."""
    universe = planning.symbol_universe(watchlists)
    stored = planning.high_water_mark(prices).select("symbol")
    fresh = universe.join(stored, "symbol", "left_anti")
    plan = planning.fetch_plan(fresh, None, cfg.today, cfg.crypto)
    return planning.provider_fallback(planned_bars(landed, plan), settings)


def initial_history_load(spark: SparkSession, store: Store, payloads: DataFrame, watchlists: DataFrame,
                         settings: DataFrame, cfg: RunConfig, work_dir: str) -> RunResult:
    """First load of full history for watchlist symbols that have no stored prices."""
    store.ensure()
    universe = planning.symbol_universe(watchlists)
    batch = initial_load_batch(landed_bars(payloads, settings), watchlists, settings, store.prices.read(), cfg)
    return merge_batch(spark, store, batch, cfg, work_dir, universe)


def backfill_requests_plan(requests: DataFrame, cfg: RunConfig) -> DataFrame:
    """Valid requests as fetch plans, one per distinct (symbol, start, end), with their run order.

    Repeats of a request run once, at the first time it was asked for.
    """
    valid = planning.validate_backfill_requests(requests).where(F.col("status") == "ok")
    first = Window.partitionBy("symbol", "start_date", "end_date").orderBy("requested_at", "request_id")
    once = valid.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
    return planning.request_plan(once, cfg.today, cfg.crypto)


def backfill_batch(combined: DataFrame, requests: DataFrame, settings: DataFrame, cfg: RunConfig) -> DataFrame:
    """Bars of all backfill requests as if run one after another.

    Each request picks its own provider over its own range; where requests
    share a date, the later request (by ``requested_at``, then id) wins, which
    is what merging them in order leaves behind. Of the requests that take the same
    provider only the latest counts on a date, so each bar meets one row.
    """
    plan = backfill_requests_plan(requests, cfg)
    held = planning.range_counts(combined, plan, settings)
    ranges = plan.join(held, ["symbol", "start_date", "end_date"]).select(
        "symbol", "provider", "first", "last", F.struct("requested_at", "request_id").alias("order")
    )
    longest = combined.groupBy("symbol", "provider").count().agg(F.max("count")).first()[0] or 0
    place = F.row_number().over(Window.partitionBy("symbol", "provider").orderBy("date")).cast("bigint")
    loaded = combined.withColumn("place", place).join(
        planning.latest_ranges(ranges, longest), ["symbol", "provider", "place"]
    )
    latest = F.max(F.struct("order", *schemas.BAR_COLUMNS)).alias("b")
    return loaded.groupBy("symbol", "date").agg(latest).select(
        *[F.col(f"b.{c}").alias(c) for c in schemas.BAR_COLUMNS]
    )


def backfill_report(combined: DataFrame, requests: DataFrame, settings: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per request: ``completed`` with the bars of its own batch, or ``error`` for bad dates.

    Repeated requests report the same counts; start after end gives zero.
    """
    checked = planning.validate_backfill_requests(requests)
    plan = planning.request_plan(checked, cfg.today, cfg.crypto)
    counts = planning.range_counts(combined, plan, settings).withColumnRenamed("end_date", "_end")
    ok = F.col("status") == "ok"
    n = F.coalesce(F.col("n"), F.lit(0))
    ranged = checked.withColumn("_end", F.coalesce("end_date", F.lit(cfg.today.isoformat()).cast("date")))
    return ranged.join(counts.drop("provider"), ["symbol", "start_date", "_end"], "left").select(
        "request_id", "symbol",
        F.when(ok, "completed").otherwise("error").alias("status"),
        F.when(ok, n).cast("bigint").alias("prices"),
        F.when(ok, n).cast("bigint").alias("predictions"),
        "message",
    )


def backfill_run(spark: SparkSession, store: Store, payloads: DataFrame, requests: DataFrame,
                 settings: DataFrame, cfg: RunConfig, work_dir: str) -> tuple[RunResult, DataFrame]:
    """Re-load the ranges of all valid backfill requests, ignoring the last stored dates.

    Returns the run result and the per-request report; invalid requests are
    reported as errors and never run. Predictions between the ranges that no loaded
    bar reaches stay as stored, as if each request had run by itself.
    """
    store.ensure()
    combined = stage(spark, combined_bars(payloads), f"{work_dir}/combined", schemas.BARS)
    report = stage(
        spark, backfill_report(combined, requests, settings, cfg), f"{work_dir}/report",
        "request_id bigint, symbol string, status string, prices bigint, predictions bigint, message string",
    )
    batch = backfill_batch(combined, requests, settings, cfg)
    universe = batch.select("symbol").distinct()
    return merge_batch(spark, store, batch, cfg, work_dir, universe, whole_span=False), report


def recompute_all_predictions(spark: SparkSession, store: Store, cfg: RunConfig) -> DataFrame:
    """Overwrite the whole prediction table from the stored prices under ``cfg``'s lengths."""
    fresh = signals.ma_predictions(signals.price_series(store.prices.read()), cfg.fast, cfg.slow, cfg.run_ts)
    store.predictions.overwrite(fresh)
    return store.predictions.read()


def missing_prediction_rows(prices: DataFrame, stored: DataFrame, cfg: RunConfig) -> DataFrame:
    """Predictions for stored prices lacking one, with the rows around them they affect."""
    no_batch = prices.select(symbols.normalize(F.col("symbol")).alias("symbol"), "date").limit(0)
    changed = changed_keys(prices, no_batch, stored)
    touched = changed.select("symbol").distinct()
    series = signals.price_series(of_symbols(prices, touched))
    return merge.predictions_around(series, changed, cfg.fast, cfg.slow, cfg.run_ts)


def recover_missing_predictions(spark: SparkSession, store: Store, cfg: RunConfig, work_dir: str) -> DataFrame:
    """Fill in predictions for stored prices that have none; returns the rows merged."""
    rows = missing_prediction_rows(store.prices.read(), store.predictions.read(), cfg)
    frozen = stage(spark, rows, f"{work_dir}/recovered", schemas.PREDICTIONS)
    store.predictions.merge(frozen, f"{work_dir}/predictions-staging")
    return frozen


def late_corrections(combined: DataFrame, watchlists: DataFrame, settings: DataFrame, prices: DataFrame,
                     cfg: RunConfig) -> DataFrame:
    """Landed bars of the chosen provider that differ from, or are missing in, stored history.

    The provider is chosen over all landed bars from the default start to
    today, ignoring the last stored date; only dates up to that last date
    count as corrections. Values compare null-equal-null and NaN-equal-NaN.
    """
    plan = watchlist_plan(watchlists, None, cfg, ignore_stored=True)
    chosen = chosen_batch(combined, plan, settings)
    marks = planning.high_water_mark(prices).select("symbol", "last_date")
    series = signals.price_series(prices).select(
        "symbol", "date", *[F.col(c).alias(f"s_{c}") for c in ["open", "high", "low", "close", "adj_close", "volume"]],
        F.lit(True).alias("_stored"),
    )
    candidates = chosen.join(marks, "symbol").where(F.col("date") <= F.col("last_date"))
    joined = candidates.join(series, ["symbol", "date"], "left")
    same = F.lit(True)
    for c in ["open", "high", "low", "close", "adj_close", "volume"]:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    return joined.where(F.col("_stored").isNull() | ~same).select(
        *schemas.BAR_COLUMNS, F.col("s_close").alias("stored_close")
    )


def late_bar_correction(spark: SparkSession, store: Store, payloads: DataFrame, watchlists: DataFrame,
                        settings: DataFrame, cfg: RunConfig, work_dir: str) -> DataFrame:
    """List corrections of stored bars by later landed ones, then merge them and refresh predictions."""
    store.ensure()
    corrections = late_corrections(combined_bars(payloads), watchlists, settings, store.prices.read(), cfg)
    frozen = stage(spark, corrections, f"{work_dir}/corrections",
                   "symbol string, provider string, page int, fetched_at timestamp, date date, open double, "
                   "high double, low double, close double, adj_close double, volume bigint, stored_close double")
    universe = frozen.select("symbol").distinct()
    merge_batch(spark, store, frozen.select(*schemas.BAR_COLUMNS), cfg, work_dir, universe)
    return frozen.select(
        "symbol", "date", "stored_close", F.col("close").alias("landed_close"), "provider", "fetched_at"
    )
