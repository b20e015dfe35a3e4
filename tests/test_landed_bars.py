"""The kept table of landed bars: parsed once, whatever lands in which order."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barwell.operators import pages
from barwell.plans import runs
from barwell.plans.store import Store
from barwell.sources import feeds, tables
from barwell.streaming.bars import LandedBars
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

PAYLOADS = "symbol string, provider string, page int, http_status int, body string, fetched_at timestamp"


def kline(day, close):
    stamp = int(dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return f'[{stamp}, "1", "2", "1", "{close}", "5", 0]'


def test_any_order_of_landing_gives_the_combined_bars(spark, tmp_path):
    """Pages and failures of the same fetches land in different batches, some of them twice."""
    draw, rows = random.Random(3), []
    for fetch in range(12):
        at = dt.datetime(2024, 2, 1) + dt.timedelta(hours=fetch)
        for page in range(1, 5):
            failed = draw.random() < 0.2
            body = None if failed else "[" + ",".join(kline(draw.randint(1, 9), fetch + page / 10) for _ in range(3)) + "]"
            rows.append((draw.choice(["BTC-USD", "btc-usd ", "ETH-USD"]), "binance", page, 502 if failed else 200, body, at))
    expected = pages.combine_pages(feeds.parse_payloads(spark.createDataFrame(rows, PAYLOADS)))
    for turn in range(2):
        draw.shuffle(rows)
        table = LandedBars(spark, f"{tmp_path}/{turn}", fold_every=2)
        for batch_id, start in enumerate(range(0, len(rows), 12)):
            parsed = feeds.parse_payloads(spark.createDataFrame(rows[start:start + 12], PAYLOADS))
            for _ in range(1 + (batch_id == 2)):
                table.add(parsed, batch_id)
        assert len(table.folders()) == 1
        assert_same_rows(spark_rows(pages.latest_bars(table.bars()))[1], spark_rows(expected)[1])
        only = table.bars(spark.createDataFrame([("ETH-USD",)], "symbol string"))
        assert {r.symbol for r in only.select("symbol").distinct().collect()} == {"ETH-USD"}


def test_second_run_parses_only_what_landed_since(spark, tmp_path):
    """After the first run its files hold other bars, which would show if they were read again."""
    root = data_dir("sf0.001")
    payloads = tables.payloads(spark, root)
    last = payloads.agg(F.max("fetched_at")).first()[0].replace(hour=0, minute=0, second=0, microsecond=0)
    old, new = payloads.where(F.col("fetched_at") < last), payloads.where(F.col("fetched_at") >= last)
    assert old.count() and new.count()
    table, seen = LandedBars(spark, f"{tmp_path}/landed"), f"{tmp_path}/in"
    old.write.parquet(f"{seen}/day-1")
    table.extend(f"{seen}/day-*")
    for file in (tmp_path / "in" / "day-1").glob("*.parquet"):
        file.write_bytes(b"no longer a table")
    new.write.parquet(f"{seen}/day-2")
    table.extend(f"{seen}/day-*")
    assert_same_rows(spark_rows(pages.latest_bars(table.bars()))[1], spark_rows(runs.combined_bars(payloads))[1])

    stores = []
    for name, landed in (("kept", table.bars()), ("parsed", runs.landed_bars(payloads))):
        store = Store(spark, f"{tmp_path}/{name}")
        store.import_tables(tables.price_bars(spark, root), tables.signal_history(spark, root))
        runs.incremental_run(spark, store, landed, tables.watchlists(spark, root), tables.provider_settings(spark, root),
                             runs.RunConfig(), f"{tmp_path}/{name}-run")
        stores.append(store)
    kept, parsed = stores
    assert_same_rows(spark_rows(kept.prices.read())[1], spark_rows(parsed.prices.read())[1])
    assert_same_rows(spark_rows(kept.predictions.read())[1], spark_rows(parsed.predictions.read())[1])
