"""Streaming jobs end where their batch definitions do."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from barwell import jobs, schemas
from barwell.operators import merge, planning
from barwell.plans import runs
from barwell.sources import tables
from barwell.streaming import ingest
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

CFG = runs.RunConfig()


def test_landing_report_stream_equals_batch_report(spark):
    root = data_dir("sf0.001")
    streamed = ingest.streaming_landing_report(spark, root)
    batch = jobs.payload_status_report(spark, root).select(*streamed.columns)
    assert_same_rows(spark_rows(streamed)[1], spark_rows(batch)[1])


def test_price_stream_equals_stored_prices_merged_with_full_choice(spark):
    root = data_dir("sf0.001")
    streamed = ingest.streaming_ingest(spark, root).drop("load_ts")
    plan = planning.fetch_plan(planning.symbol_universe(tables.watchlists(spark, root)), None, CFG.today,
                               ignore_stored=True)
    chosen = runs.chosen_batch(runs.combined_bars(tables.payloads(spark, root)), plan,
                               tables.provider_settings(spark, root))
    expected = merge.upsert(tables.price_bars(spark, root), merge.conform_prices(chosen, CFG.stamp()), "date")
    assert_same_rows(spark_rows(streamed)[1], spark_rows(expected.drop("load_ts"))[1])


def test_stopped_batch_goes_on_with_its_predictions(spark):
    work = f"{spark.sparkContext.getCheckpointDir()}/tests-{uuid.uuid4().hex}"
    now = dt.datetime(2025, 6, 27, 22)

    def table(schema, **values):
        return spark.createDataFrame([tuple(values.get(name) for name in schema.names)], schema)

    # Invented prices of an invented symbol.
    body = "Date,Open,High,Low,Close,Volume\n2025-06-26,1,2,1,2,5\n2025-06-27,2,3,2,3,6\n"
    table(schemas.PAYLOADS, symbol="AAAA", provider="stooq", page=1, http_status=200, body=body,
          fetched_at=now).write.parquet(f"{work}/landing")
    done = []

    class Stopping(ingest.PriceIngest):
        def write_state(self, batch, batch_id):
            done.append("state")
            return super().write_state(batch, batch_id)

        def write_predictions(self, touched, frozen, batch_id):
            done.append("predictions")
            if done.count("predictions") == 1:
                raise RuntimeError("stopped")
            super().write_predictions(touched, frozen, batch_id)

    job = Stopping(
        spark, f"{work}/ingest", table(schemas.TABLES["watchlists"], list_id=1, symbols="AAAA", updated_at=now),
        table(schemas.TABLES["provider_settings"], asset_class="equity", provider="stooq", priority=1, enabled=True),
    )
    job.setup(spark.createDataFrame([], schemas.PRICES), spark.createDataFrame([], schemas.PREDICTIONS))
    with pytest.raises(Exception, match="stopped"):
        job.run(f"{work}/landing")
    assert job.store.prices.read().count() == 2 and job.store.predictions.read().count() == 0
    job.run(f"{work}/landing")
    assert done == ["state", "predictions", "predictions"]
    assert {str(r["as_of"]) for r in job.store.predictions.read().collect()} == {"2025-06-26", "2025-06-27"}
