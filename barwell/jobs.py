"""Jobs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the landed and stored tables as ``<name>.parquet``: payloads,
price_bars, signal_history, watchlists, provider_settings and
backfill_requests. Jobs that write keep everything in a new run folder under
the session's checkpoint location and return what they read back from it.

Defaults of every job: today 2025-06-30, run stamp 2025-07-01 00:00:00 UTC,
windows of 20 and 50 rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwell import schemas, session
from barwell.functions import symbols
from barwell.operators import audits, lists, merge, pages, payloads as landing, planning, reports, signals, versions
from barwell.plans import catch_up, compaction, landed, runs, store as storage
from barwell.sources import feeds, tables
from barwell.streaming.bars import LandedBars, landed_files

CONFIG = runs.RunConfig()
SCAN_SYMBOL = "BTC-USD"
UPSERT_PREDICTIONS_FROM = dt.date(2025, 6, 1)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.parse_payloads(tables.payloads(spark, root))


def _distinct(spark: SparkSession, root: str, *providers: str) -> DataFrame:
    """Landed responses without exact repeats, of some providers or all."""
    placed = tables.placed_payloads(spark, root)
    if providers:
        placed = placed.where(F.col("provider").isin(*providers))
    return landed.distinct_responses(placed, session.new_run_dir(spark, "distinct_responses"))


def _combined(spark: SparkSession, root: str, keep_source: bool = False) -> DataFrame:
    return pages.combine_pages(_parsed(spark, root), keep_source)


def _series(spark: SparkSession, root: str) -> DataFrame:
    return signals.price_series(tables.price_bars(spark, root))


def _universe(spark: SparkSession, root: str) -> DataFrame:
    return planning.symbol_universe(tables.watchlists(spark, root))


def _plan(spark: SparkSession, root: str) -> DataFrame:
    return planning.fetch_plan(_universe(spark, root), tables.price_bars(spark, root), CONFIG.today, CONFIG.crypto)


def _ranged(spark: SparkSession, root: str) -> DataFrame:
    return runs.planned_bars(runs.landed_bars(tables.payloads(spark, root)), _plan(spark, root))


def _batch(spark: SparkSession, root: str) -> DataFrame:
    settings = tables.provider_settings(spark, root)
    landed = runs.landed_bars(tables.payloads(spark, root), settings)
    return planning.provider_fallback(runs.planned_bars(landed, _plan(spark, root)), settings)


def _store(spark: SparkSession, run_dir: str, root: str, with_predictions: bool = True) -> storage.Store:
    """A store in the run folder seeded with the folder's stored tables."""
    st = storage.Store(spark, f"{run_dir}/store")
    st.import_tables(
        tables.price_bars(spark, root),
        tables.signal_history(spark, root) if with_predictions else None,
    )
    return st


def _feed(provider: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return feeds.bars(feeds.parse_payloads(_distinct(spark, root, provider)))

    job.__name__ = f"{provider}_bars"
    job.__doc__ = f"Bars of the landed {provider} responses, one row per valid record."
    return job


stooq_bars = _feed(feeds.STOOQ)
yahoo_bars = _feed(feeds.YAHOO)
candle_api_bars = _feed(feeds.CANDLE_API)
alphavantage_crypto_bars = _feed(feeds.ALPHAVANTAGE_CRYPTO)
alphavantage_equity_bars = _feed(feeds.ALPHAVANTAGE_EQUITY)
binance_bars = _feed(feeds.BINANCE)


def landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """All bars of all six feeds, before any choice between fetches or providers."""
    return feeds.bars(feeds.parse_payloads(_distinct(spark, root)))


def combine_pages(spark: SparkSession, root: str) -> DataFrame:
    """One bar per symbol, provider and date from all landed pages and fetches."""
    return _combined(spark, root)


def usable_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Usability of each distinct landed response, with the reason."""
    return landing.usable_payloads(_parsed(spark, root))


def drop_malformed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Records kept and dropped per usable response."""
    return landing.drop_malformed_bars(_parsed(spark, root))


def bad_record_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every dropped record, written to a quarantine table and read back."""
    run_dir = session.new_run_dir(spark, "quarantine")
    rows = landing.bad_record_quarantine(feeds.parse_payloads(_distinct(spark, root)))
    rows.write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{run_dir}/quarantine")


def bar_date(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's raw date texts and the UTC dates they stand for."""
    return landing.bar_dates(_parsed(spark, root))


def coerce_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw CSV volume texts and their whole-number values."""
    return landing.volume_texts(_parsed(spark, root))


def field_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Absent fields and survival of each Alpha Vantage day entry."""
    return landing.field_defaults(
        feeds.parse_payloads(_distinct(spark, root, feeds.ALPHAVANTAGE_CRYPTO, feeds.ALPHAVANTAGE_EQUITY))
    )


def adj_close_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Where each combined bar's adjusted close comes from."""
    return reports.adj_close_fallback(_combined(spark, root, keep_source=True))


def dedup_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed responses."""
    return _distinct(spark, root)


def provider_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar dates and span per symbol and provider."""
    return reports.provider_coverage(_combined(spark, root))


def payload_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily landing health per provider."""
    return landing.payload_status_report(_parsed(spark, root))


def provider_health(spark: SparkSession, root: str) -> DataFrame:
    """Monthly usability of each provider's responses."""
    return landing.provider_health(_parsed(spark, root))


def provider_price_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Close spreads where several providers quote a symbol on a day."""
    return reports.provider_price_disagreement(_combined(spark, root))


def signal_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of each provider's 20/50 signal with the chosen provider's, per symbol."""
    return reports.signal_agreement(
        _combined(spark, root), tables.provider_settings(spark, root), CONFIG.fast, CONFIG.slow
    )


def symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct watchlist symbols."""
    return _universe(spark, root)


def default_start(spark: SparkSession, root: str) -> DataFrame:
    """Asset class and first-load date per watchlist symbol."""
    return planning.default_start(_universe(spark, root), CONFIG.crypto)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored price date per symbol."""
    return planning.high_water_mark(tables.price_bars(spark, root))


def fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Range the next daily run fetches per watchlist symbol."""
    return planning.plan_columns(_plan(spark, root))


def date_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Combined bars inside each symbol's planned range."""
    return _ranged(spark, root).select(*schemas.BAR_COLUMNS)


def provider_fallback(spark: SparkSession, root: str) -> DataFrame:
    """The batch of the first provider by priority with bars in range, per symbol."""
    return _batch(spark, root).select(*schemas.BAR_COLUMNS)


def epoch_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Request bounds of each open fetch plan in epoch seconds and milliseconds."""
    return planning.epoch_bounds(_plan(spark, root))


def provider_choice(spark: SparkSession, root: str) -> DataFrame:
    """Winning provider, its bar count and the number of candidates per watchlist symbol."""
    return planning.provider_choice(_universe(spark, root), _ranged(spark, root), tables.provider_settings(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Price and prediction rows the next daily run submits per watchlist symbol."""
    return runs.summarize(_universe(spark, root), _batch(spark, root))


def conform_prices(spark: SparkSession, root: str) -> DataFrame:
    """The run's chosen bars in the stored price schema."""
    return merge.conform_prices(_batch(spark, root), CONFIG.stamp())


def validate_backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """Date checks of each backfill request."""
    return planning.validate_backfill_requests(tables.backfill_requests(spark, root)).drop("requested_at")


def lineage_columns(spark: SparkSession, root: str) -> DataFrame:
    """Model version and load stamp per watchlist."""
    return planning.lineage_columns(tables.watchlists(spark, root), CONFIG.run_ts)


def slug_collision_check(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose export folder names collide."""
    return reports.slug_collisions([tables.price_bars(spark, root), _universe(spark, root)])


def ma_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: 20/50 moving averages and BUY/SELL per symbol and date, written as a prediction table."""
    run_dir = session.new_run_dir(spark, "ma_predictions")
    table = storage.Table(spark, f"{run_dir}/predictions", storage.PREDICTION_SPEC)
    fresh = signals.ma_predictions(_series(spark, root), CONFIG.fast, CONFIG.slow, CONFIG.run_ts)
    table.overwrite(fresh, staged=False)
    return table.read()


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return signals.with_signals(_series(spark, root), CONFIG.fast, CONFIG.slow)


def fast_ma(spark: SparkSession, root: str) -> DataFrame:
    """Fast moving average of close."""
    return _scored(spark, root).select("symbol", "date", "close", "fast_ma")


def slow_ma(spark: SparkSession, root: str) -> DataFrame:
    """Slow moving average of close."""
    return _scored(spark, root).select("symbol", "date", "close", "slow_ma")


def crossover_signal(spark: SparkSession, root: str) -> DataFrame:
    """BUY/SELL state per symbol and date."""
    return _scored(spark, root).select("symbol", "date", "signal")


def next_day_signal(spark: SparkSession, root: str) -> DataFrame:
    """Each row's next-row signal."""
    return _scored(spark, root).select("symbol", "date", "signal", "next_day_signal")


def chronological_order(spark: SparkSession, root: str) -> DataFrame:
    """Position of each stored bar in its symbol's date order."""
    return signals.chronological_order(_series(spark, root))


def latest_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest signal and how long it has held."""
    return signals.latest_signals(_scored(spark, root))


def signal_changes(spark: SparkSession, root: str) -> DataFrame:
    """Dates where a symbol's signal flips."""
    return signals.signal_changes(_scored(spark, root))


def price_signal_view(spark: SparkSession, root: str) -> DataFrame:
    """Each stored bar beside its averages and signal."""
    return reports.price_signal_view(_series(spark, root), CONFIG.fast, CONFIG.slow)


def watchlist_signals(spark: SparkSession, root: str) -> DataFrame:
    """Signals for every valid watchlist under its own window lengths."""
    lists = tables.watchlists(spark, root)
    lineage = planning.lineage_columns(lists, CONFIG.run_ts)
    return reports.watchlist_signals(lists, _series(spark, root), lineage)


def repair_next_day_signal(spark: SparkSession, root: str) -> DataFrame:
    """The stored signal table with next-day labels reset from following rows, rewritten in place."""
    run_dir = session.new_run_dir(spark, "repair_next_day_signal")
    st = storage.Store(spark, f"{run_dir}/store")
    st.predictions.overwrite(tables.signal_history(spark, root), staged=False)
    st.predictions.overwrite(signals.repair_next_day_signal(st.predictions.read()))
    return st.predictions.read()


def conform_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored signals in the prediction schema, symbols normalised."""
    return signals.stored_predictions(tables.signal_history(spark, root))


def model_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Model versions of stored signals per symbol."""
    return reports.model_version_mix(tables.signal_history(spark, root))


def prediction_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How far stored signals lag stored prices per watchlist symbol."""
    prices = tables.price_bars(spark, root)
    return reports.prediction_freshness(
        _universe(spark, root), signals.price_series(prices), planning.high_water_mark(prices),
        tables.signal_history(spark, root),
    )


def stored_duplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored price keys held by more than one row."""
    return reports.stored_duplicate_bars(tables.price_bars(spark, root))


def scan_symbol(spark: SparkSession, root: str, symbol: str = SCAN_SYMBOL) -> DataFrame:
    """One symbol's stored rows, matched without regard to case or surrounding spaces."""
    prices = tables.price_bars(spark, root)
    return prices.where(symbols.normalize(F.col("symbol")) == symbols.normalize(F.lit(symbol)))


def batch_scope_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Signals of the run's batch alone, ignoring stored history."""
    batch = merge.conform_prices(_batch(spark, root), CONFIG.stamp())
    return signals.ma_predictions(signals.price_series(batch), CONFIG.fast, CONFIG.slow, CONFIG.run_ts)


def price_table(spark: SparkSession, root: str) -> DataFrame:
    """Ensure the stored price table exists; an existing one is returned unchanged."""
    table = storage.Table(spark, tables.table_path(root, "price_bars"), storage.PRICE_SPEC)
    if table.exists():
        return tables.price_bars(spark, root).select(*table.columns)
    table.ensure()
    return table.read()


def prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """Ensure the stored prediction table exists; an existing one is returned unchanged."""
    table = storage.Table(spark, tables.table_path(root, "signal_history"), storage.PREDICTION_SPEC)
    if table.exists():
        return tables.signal_history(spark, root).select(*table.columns)
    table.ensure()
    return table.read()


def staged_load(spark: SparkSession, root: str) -> DataFrame:
    """The run's conformed batch, staged at a run-scoped folder and read back frozen."""
    run_dir = session.new_run_dir(spark, "staged_load")
    st = _store(spark, run_dir, root, with_predictions=False)
    batch = merge.conform_prices(_batch(spark, root), CONFIG.stamp())
    staging = f"{run_dir}/staging"
    frozen = storage.stage(spark, batch, staging, schemas.PRICES).checkpoint(eager=True)
    st.prices.merge(frozen, f"{run_dir}/prices-staging")
    storage.remove_own(spark, staging)
    return frozen


def per_symbol_export(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices exported to one folder per slug; colliding slugs are refused and reported."""
    run_dir = session.new_run_dir(spark, "per_symbol_export")
    out = f"{run_dir}/export"
    prices = tables.price_bars(spark, root)
    reports.slug_collisions([prices]).write.mode("errorifexists").parquet(f"{run_dir}/refused_slugs")
    # Rows of a slug come together, so a small one is one file; a slug with very many rows is split.
    exported = reports.export_rows(prices).hint("rebalance", F.col("slug"))
    exported.write.mode("errorifexists").partitionBy("slug").parquet(out)
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in schemas.PRICES.fields] + ["slug string"]
    )
    return spark.read.schema(schema).parquet(out).select("slug", *schemas.PRICE_COLUMNS)


def upsert_prices(spark: SparkSession, root: str) -> DataFrame:
    """The stored price table after merging the run's chosen bars; batch rows per symbol are reported."""
    run_dir = session.new_run_dir(spark, "upsert_prices")
    st = _store(spark, run_dir, root, with_predictions=False)
    batch = merge.conform_prices(_batch(spark, root), CONFIG.stamp())
    frozen = storage.stage(spark, batch, f"{run_dir}/batch", schemas.PRICES)
    st.prices.merge(frozen, f"{run_dir}/prices-staging")
    frozen.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
        f"{run_dir}/batch_rows"
    )
    return st.prices.read()


def upsert_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The stored signal table after merging freshly computed recent signals."""
    run_dir = session.new_run_dir(spark, "upsert_predictions")
    st = storage.Store(spark, f"{run_dir}/store")
    st.predictions.overwrite(tables.signal_history(spark, root), staged=False)
    fresh = signals.ma_predictions(_series(spark, root), CONFIG.fast, CONFIG.slow, CONFIG.run_ts).where(
        F.col("as_of") >= F.lit(UPSERT_PREDICTIONS_FROM.isoformat()).cast("date")
    )
    frozen = storage.stage(spark, fresh, f"{run_dir}/batch", schemas.PREDICTIONS)
    st.predictions.merge(frozen, f"{run_dir}/predictions-staging")
    return st.predictions.read()


def affected_prediction_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored prediction rows that merging the run's batch changes."""
    prices = tables.price_bars(spark, root)
    batch = merge.conform_prices(_batch(spark, root), CONFIG.stamp())
    series = signals.price_series(merge.upsert(prices, batch, "date"))
    changed = merge.changed_rows(series, batch.select("symbol", "date"), tables.signal_history(spark, root))
    return merge.affected_rows(series, changed, CONFIG.reach)


def _after_daily_run(spark: SparkSession, root: str, name: str) -> runs.RunResult:
    """A daily run on the table of landed bars, which parses only what landed since it was last extended."""
    run_dir = session.new_run_dir(spark, name)
    table = LandedBars(spark, f"{run_dir}/landed")
    table.extend(landed_files(root))
    return runs.incremental_run(
        spark, _store(spark, run_dir, root), table.bars(), tables.watchlists(spark, root),
        tables.provider_settings(spark, root), CONFIG, f"{run_dir}/run",
    )


def incremental_run(spark: SparkSession, root: str) -> DataFrame:
    """The prediction table after a daily run over all watchlist symbols."""
    return _after_daily_run(spark, root, "incremental_run").store.predictions.read()


def multi_symbol_run(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol counts or errors of a daily run over all watchlist symbols."""
    return _after_daily_run(spark, root, "multi_symbol_run").summary


def _after_backfill(spark: SparkSession, root: str, name: str) -> storage.Store:
    run_dir = session.new_run_dir(spark, name)
    st = _store(spark, run_dir, root)
    runs.backfill_run(
        spark, st, tables.payloads(spark, root), tables.backfill_requests(spark, root),
        tables.provider_settings(spark, root), CONFIG, f"{run_dir}/run",
    )
    return st


def backfill_run(spark: SparkSession, root: str) -> DataFrame:
    """The price table after re-loading every valid backfill request's range."""
    return _after_backfill(spark, root, "backfill_run").prices.read()


def backfill_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The prediction table after a backfill: new signals wherever re-loaded prices reach."""
    return _after_backfill(spark, root, "backfill_predictions").predictions.read()


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per backfill request: counts loaded or an error."""
    return runs.backfill_report(
        _combined(spark, root), tables.backfill_requests(spark, root), tables.provider_settings(spark, root), CONFIG
    )


def initial_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Rows a first full-history load adds for watchlist symbols with no stored prices."""
    run_dir = session.new_run_dir(spark, "initial_history_load")
    st = _store(spark, run_dir, root)
    result = runs.initial_history_load(
        spark, st, tables.payloads(spark, root), tables.watchlists(spark, root),
        tables.provider_settings(spark, root), CONFIG, f"{run_dir}/run",
    )
    return result.batch


def recompute_all_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The prediction table rebuilt from stored prices."""
    run_dir = session.new_run_dir(spark, "recompute_all_predictions")
    st = _store(spark, run_dir, root)
    return runs.recompute_all_predictions(spark, st, CONFIG)


def recover_missing_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predictions filled in for stored prices that have none, and merged."""
    run_dir = session.new_run_dir(spark, "recover_missing_predictions")
    st = _store(spark, run_dir, root)
    return runs.recover_missing_predictions(spark, st, CONFIG, f"{run_dir}/run")


def late_bar_correction(spark: SparkSession, root: str) -> DataFrame:
    """Corrections of stored bars by later landed ones, applied to the tables."""
    run_dir = session.new_run_dir(spark, "late_bar_correction")
    st = _store(spark, run_dir, root)
    return runs.late_bar_correction(
        spark, st, tables.payloads(spark, root), tables.watchlists(spark, root),
        tables.provider_settings(spark, root), CONFIG, f"{run_dir}/run",
    )


def _after_catch_up(spark: SparkSession, root: str, name: str) -> DataFrame:
    run_dir = session.new_run_dir(spark, name)
    return catch_up.replay_missed_runs(
        spark, _store(spark, run_dir, root), tables.payloads(spark, root), tables.watchlists(spark, root),
        tables.provider_settings(spark, root), CONFIG, f"{run_dir}/run",
    )


def missed_run_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every bar that each symbol's missed daily runs load, with the day whose run loads it."""
    return _after_catch_up(spark, root, "missed_run_replay").select(
        "symbol", "date", "run_date", "provider", "open", "high", "low", "close", "adj_close", "volume"
    )


def daily_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """How many bars each missed daily run loads, by day and symbol."""
    loaded = _after_catch_up(spark, root, "daily_catch_up")
    return loaded.groupBy("run_date", "symbol", "provider").agg(F.count(F.lit(1)).alias("prices"))


def stored_signal_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every stored signal checked against the prices stored now."""
    return audits.stored_signal_audit(tables.signal_history(spark, root), _series(spark, root))


def gap_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges missing inside stored price history, to be backfilled."""
    return audits.gap_backfill_plan(
        _series(spark, root), _combined(spark, root), tables.provider_settings(spark, root), CONFIG.crypto
    )


def suspect_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars with prices that can hardly be right, and why."""
    return audits.suspect_bars(_series(spark, root))


def _traded_series(spark: SparkSession, root: str) -> DataFrame:
    return signals.price_series(tables.price_bars(spark, root), ("adj_close", "open", "high", "low", "volume"))


def window_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What following the signal would have earned under many window lengths, beside holding."""
    return audits.window_backtest(_traded_series(spark, root))


def watchlist_equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """What each watchlist would have earned day by day by following its signals, beside holding."""
    watchlists = tables.watchlists(spark, root)
    lineage = planning.lineage_columns(watchlists, CONFIG.run_ts)
    return lists.watchlist_equity_curve(watchlists, _traded_series(spark, root), lineage)


def watchlist_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose signal the daily run changed, for each watchlist that names them."""
    run_dir = session.new_run_dir(spark, "watchlist_alerts")
    batch = merge.conform_prices(_batch(spark, root), CONFIG.stamp())
    frozen = storage.stage(spark, batch, f"{run_dir}/batch", schemas.PRICES)
    watchlists = tables.watchlists(spark, root)
    return lists.watchlist_alerts(
        watchlists, planning.lineage_columns(watchlists, CONFIG.run_ts),
        *lists.prices_around(tables.price_bars(spark, root), frozen),
    )


def bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every landed bar with the time it held, written as a table."""
    run_dir = session.new_run_dir(spark, "bar_versions")
    found = versions.bar_versions(pages.surviving_bars(_parsed(spark, root)))
    return storage.stage(spark, found, f"{run_dir}/bar_versions", found.schema)


def signal_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each day's signal as known that evening, beside the one from all that has landed since."""
    run_dir = session.new_run_dir(spark, "signal_revisions")
    settings = tables.provider_settings(spark, root)
    closes = versions.known_closes(runs.landed_bars(tables.payloads(spark, root), settings), settings, CONFIG.crypto)
    frozen = storage.stage(spark, closes, f"{run_dir}/known_closes", closes.schema)
    return versions.signal_revisions(frozen, CONFIG.fast, CONFIG.slow)


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landed responses that still supply bars; they and the others are written as two tables."""
    run_dir = session.new_run_dir(spark, "compact_landing")
    current, _, kept = compaction.compact_landing(
        tables.payloads(spark, root), _distinct(spark, root), f"{run_dir}/landing", run_dir)
    return compaction.current_responses(current, kept)
