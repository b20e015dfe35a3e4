"""Structured Streaming jobs over landed responses.

Responses land as Parquet files; a file stream with a checkpoint processes
each file once, and ``foreachBatch`` turns every micro-batch into table
writes. Neither job keeps keyed state in the streaming engine: the state is
in tables, so results do not depend on micro-batch boundaries, restarts or
replays of the same batch.

* ``PriceIngest`` adds each batch's bars to the compact table of landed bars
  (``barwell.streaming.bars``), then, for the symbols the batch touched, re-chooses
  the provider over their bars from the default start to today and rebuilds those
  symbols' prices and predictions from the base tables. Late and revised bars
  therefore replace stored ones. After a stop between the price and the
  prediction write, the replay of the batch goes on with its predictions.
* ``LandingReport`` appends each batch's classified responses to a state
  table and recomputes the daily counts of the landing days it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwell import schemas, session
from barwell.functions import dates, symbols
from barwell.operators import merge, payloads as landing, planning, signals
from barwell.plans import runs
from barwell.plans.store import Store, exists, mark, stage
from barwell.sources import feeds, tables
from barwell.streaming.bars import LandedBars, landed_files, payload_stream

BATCH = "batch_id"


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own partition; a replay replaces it."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


class PriceIngest:
    """Keeps the price and prediction tables current as responses land.

    ``work_dir`` holds the base tables (the stored tables as they were when
    the stream started), the landed state and the current tables.
    """

    def __init__(self, spark: SparkSession, work_dir: str, watchlists: DataFrame, settings: DataFrame,
                 cfg: runs.RunConfig = runs.RunConfig()):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.watchlists = watchlists
        self.settings = settings
        self.cfg = cfg
        self.store = Store(spark, f"{self.work_dir}/current")
        self.base = Store(spark, f"{self.work_dir}/base")
        self.landed = LandedBars(spark, f"{self.work_dir}/landed")
        self.checkpoint = f"{self.work_dir}/checkpoint"

    def setup(self, prices: DataFrame, predictions: DataFrame) -> None:
        """Seed base and current tables once; a restarted stream keeps what it has."""
        marker = f"{self.work_dir}/base/_seeded"
        if exists(self.spark, marker):
            return
        self.base.import_tables(prices, predictions)
        self.store.import_tables(self.base.prices.read(), self.base.predictions.read())
        # Rows without predictions are completed once for every stored symbol.
        recovered = runs.recover_missing_predictions(self.spark, self.store, self.cfg, f"{self.work_dir}/setup")
        recovered.count()
        self.spark.createDataFrame([(1,)], "seeded int").write.mode("overwrite").parquet(marker)

    # Steps of one micro-batch, in order.
    def write_state(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch's bars to those landed before; returns touched symbols."""
        self.landed.add(feeds.parse_payloads(batch), batch_id)
        universe = planning.symbol_universe(self.watchlists).select("symbol")
        touched = self.landed.symbols_of(batch_id).join(universe, "symbol")
        return stage(self.spark, touched, f"{self.work_dir}/batches/{batch_id}/touched", "symbol string")

    def chosen(self, touched: DataFrame) -> DataFrame:
        """The chosen provider's bars of touched symbols over everything landed so far."""
        plan = planning.fetch_plan(touched, None, self.cfg.today, self.cfg.crypto, ignore_stored=True)
        return planning.provider_fallback(runs.planned_bars(self.landed.bars(touched), plan), self.settings)

    def write_prices(self, touched: DataFrame, batch_id: int) -> DataFrame:
        """Rebuild touched symbols' prices: base rows merged with the chosen batch."""
        chosen = self.chosen(touched)
        # Stamp each symbol's rows with the latest landing time of its batch, which
        # does not depend on how the landed files were split into micro-batches.
        as_of = F.max("fetched_at").over(Window.partitionBy("symbol"))
        batch = merge.conform_prices(chosen.withColumn("_as_of", as_of), F.col("_as_of"))
        frozen = stage(self.spark, batch, f"{self.work_dir}/batches/{batch_id}/prices", schemas.PRICES)
        merge.check_batch(frozen, "date")
        merged = merge.upsert(runs.of_symbols(self.base.prices.read(), touched), frozen, "date")
        rebuilt = stage(self.spark, merged, f"{self.work_dir}/batches/{batch_id}/rebuilt", schemas.PRICES)
        current = runs.of_symbols(self.store.prices.read(), touched)
        self.store.prices.replace_rows(current, rebuilt, f"{self.work_dir}/batches/{batch_id}/prices-staging")
        return frozen

    def write_predictions(self, touched: DataFrame, frozen: DataFrame, batch_id: int) -> None:
        """Rebuild touched symbols' predictions from base predictions under the incremental rule."""
        series = stage(
            self.spark, signals.price_series(runs.of_symbols(self.store.prices.read(), touched)),
            f"{self.work_dir}/batches/{batch_id}/series", schemas.PRICES,
        )
        base_predictions = self.base.predictions.read()
        changed = merge.changed_rows(series, frozen.select("symbol", "date"), base_predictions)
        fresh = stage(
            self.spark, merge.predictions_around(series, changed, self.cfg.fast, self.cfg.slow, self.cfg.run_ts),
            f"{self.work_dir}/batches/{batch_id}/fresh", schemas.PREDICTIONS,
        )
        affected = fresh.select("symbol", "as_of")
        kept = (
            runs.of_symbols(base_predictions, touched)
            .withColumn("_key", symbols.normalize(F.col("symbol")))
            .join(affected.withColumnRenamed("symbol", "_key"), ["_key", "as_of"], "left_anti")
            .drop("_key")
        )
        rows = stage(self.spark, kept.unionByName(fresh), f"{self.work_dir}/batches/{batch_id}/predictions",
                     schemas.PREDICTIONS)
        current = runs.of_symbols(self.store.predictions.read(), touched)
        self.store.predictions.replace_rows(current, rows, f"{self.work_dir}/batches/{batch_id}/predictions-staging")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch; one that was stopped after its price write only lacks its predictions.

        The sign of a finished price write lies in the checkpoint, which also fixes the
        files of each batch. Without the checkpoint a batch is processed in full.
        """
        written = f"{self.checkpoint}/prices-written/{batch_id}"
        if exists(self.spark, written):
            staged = f"{self.work_dir}/batches/{batch_id}"
            touched = self.spark.read.schema("symbol string").parquet(f"{staged}/touched")
            frozen = self.spark.read.schema(schemas.PRICES).parquet(f"{staged}/prices")
        else:
            touched = self.write_state(batch, batch_id)
            frozen = self.write_prices(touched, batch_id)
            mark(self.spark, written)
        self.write_predictions(touched, frozen, batch_id)

    def run(self, source: str, files_per_trigger: int | None = None) -> None:
        """Process everything landed so far, then stop; rerunning resumes from the checkpoint."""
        query = (
            payload_stream(self.spark, source, files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


class LandingReport:
    """Keeps the daily landing-health report current as responses land."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.state_path = f"{self.work_dir}/state/classified"
        self.report_path = f"{self.work_dir}/report"
        self.checkpoint = f"{self.work_dir}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = landing.classified(feeds.parse_payloads(batch)).withColumn(
            "fetch_date", dates.utc_date(F.col("fetched_at"))
        )
        _write_batch_partition(rows, self.state_path, batch_id)
        # The schema is given, as a first file without rows leaves none to read.
        held = self.spark.read.schema(rows.withColumn(BATCH, F.lit(0)).schema).parquet(self.state_path)
        days = held.where(F.col(BATCH) == int(batch_id)).select("fetch_date").distinct()
        state = held.join(days, "fetch_date", "left_semi")
        counts = landing.status_counts(state.dropDuplicates(feeds.IDENTITY))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "fetch_date"
        ).parquet(self.report_path)

    def run(self, source: str, files_per_trigger: int | None = None) -> None:
        query = (
            payload_stream(self.spark, source, files_per_trigger)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            "provider string, responses bigint, ok bigint, status_errors bigint, no_series bigint, "
            "no_bars bigint, fetch_date date"
        ).parquet(self.report_path).select(
            "provider", "fetch_date", "responses", "ok", "status_errors", "no_series", "no_bars"
        )


def streaming_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The price table after streaming every payload file of ``root`` into the tables."""
    work = session.new_run_dir(spark, "streaming_ingest")
    job = PriceIngest(spark, work, tables.watchlists(spark, root), tables.provider_settings(spark, root))
    job.setup(tables.price_bars(spark, root), tables.signal_history(spark, root))
    job.run(landed_files(root))
    return job.store.prices.read()


def streaming_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily landing-health report after streaming every payload file of ``root``."""
    work = session.new_run_dir(spark, "streaming_landing_report")
    job = LandingReport(spark, work)
    job.run(landed_files(root))
    return job.read()
