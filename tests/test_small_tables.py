"""Planning, table and load jobs on a small folder whose results are written out here.

Symbols, prices and responses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from barwell import jobs, schemas, session
from barwell.functions import lineage
from barwell.operators import merge
from barwell.sources import tables

HEADER = "Date,Open,High,Low,Close,Volume\n"
LANDED = dt.datetime(2025, 6, 28, 6, 0)
LOADED = dt.datetime(2025, 6, 26)
RUN = dt.datetime(2025, 7, 1)


def day(n):
    return dt.date(2025, 6, n)


PRICES = [
    ("AAA", day(24), 9.0, 11.0, 8.0, 10.0, 10.0, 100, LOADED),
    ("AAA", day(25), 10.0, 12.0, 9.0, 11.0, 11.0, None, LOADED),
]
SIGNALS = [("AAA", day(24), 10.0, 10.0, "SELL", None, "ma_20_50_v1", LOADED)]
PAYLOADS = [
    # A later close for a stored day, one new day, and a line without a number for its close.
    ("aaa", "stooq", 1, 200, HEADER + "2025-06-24,9,11,8,10.5,100\n2025-06-26,11,13,10,12,1.5e2\n2025-06-27,12,14,11,N/A,\n", LANDED),
    ("AAA", "yahoo", 1, 200, "Date,Open,High,Low,Close,Adj Close,Volume\n2025-06-27,1,1,1,1,1,1\n", LANDED),
    ("BBB", "stooq", 1, 200, "No data", LANDED),
    ("BBB", "yahoo", 1, 200, "Date,Open,High,Low,Close,Adj Close,Volume\n2025-06-26,5,6,4,5,4.5,7\n2025-06-27,5,7,5,6,5.5,8\n", LANDED),
    ("CCC", "alphavantage_equity", 1, 200, '{"Time Series (Daily)": {"2025-06-26": {"4. close": "3"}}}', LANDED),
]
WATCHLISTS = [(1, " aaa ,BBB", None, None, RUN), (2, "CCC,,aaa", 5, 10, RUN)]
SETTINGS = [("stooq", "equity", 1, True), ("yahoo", "equity", 2, True), ("alphavantage_equity", "equity", 3, False)]

BATCH = {
    ("AAA", day(26), 11.0, 13.0, 10.0, 12.0, 12.0, 150, RUN),
    ("AAA", day(27), 12.0, 14.0, 11.0, None, None, None, RUN),
    ("BBB", day(26), 5.0, 6.0, 4.0, 5.0, 4.5, 7, RUN),
    ("BBB", day(27), 5.0, 7.0, 5.0, 6.0, 5.5, 8, RUN),
}


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for name, values in {
        "price_bars": PRICES, "signal_history": SIGNALS, "payloads": PAYLOADS, "watchlists": WATCHLISTS, "provider_settings": SETTINGS,
    }.items():
        spark.createDataFrame(values, schemas.TABLES[name]).write.parquet(tables.table_path(folder, name))
    return folder


def test_run_summary(spark, root):
    expected = {("AAA", 2, 2, None), ("BBB", 2, 2, None), ("CCC", 0, 0, None)}
    assert rows(jobs.run_summary(spark, root)) == expected
    assert rows(jobs.multi_symbol_run(spark, root)) == expected


def test_provider_choice(spark, root):
    assert rows(jobs.provider_choice(spark, root)) == {
        ("AAA", "stooq", 1, 2, 2), ("BBB", "yahoo", 2, 2, 1), ("CCC", None, None, 0, 0)}


def test_conformed_batch(spark, root):
    batch = jobs.conform_prices(spark, root)
    assert batch.columns == schemas.PRICE_COLUMNS and rows(batch) == BATCH
    with pytest.raises(ValueError, match="close"):
        merge.conform_prices(batch.drop("close"), lineage.run_stamp(RUN))


def test_staged_batch_outlives_its_staging_folder(spark, root):
    runs = Path(session.checkpoint_root(spark).removeprefix("file:")) / "runs"
    before = set(runs.glob("staged_load-*"))
    assert rows(jobs.staged_load(spark, root)) == BATCH
    run, = set(runs.glob("staged_load-*")) - before
    assert (run / "store" / "prices").exists() and not (run / "staging").exists()


def test_existing_tables_are_left_alone_and_missing_ones_created(spark, root, tmp_path):
    assert rows(jobs.price_table(spark, root)) == set(PRICES)
    assert rows(jobs.prediction_table(spark, root)) == set(SIGNALS)
    for job, name, schema in ((jobs.price_table, "price_bars", schemas.PRICES), (jobs.prediction_table, "signal_history", schemas.PREDICTIONS)):
        for _ in range(2):
            table = job(spark, str(tmp_path))
            assert table.schema == schema and table.count() == 0
        assert Path(tables.table_path(str(tmp_path), name)).exists()


def test_initial_load_takes_only_symbols_without_prices(spark, root):
    assert rows(jobs.initial_history_load(spark, root)) == {row for row in BATCH if row[0] == "BBB"}


def test_late_corrections_name_the_old_and_the_new_close(spark, root):
    assert rows(jobs.late_bar_correction(spark, root)) == {("AAA", day(24), 10.0, 10.5, "stooq", LANDED)}


def test_backfill_predictions_have_the_new_averages(spark, root):
    """A request for the stored day with a later close changes the averages from that day on."""
    asked = [(1, "aaa", "2025-06-24", "2025-06-24", RUN), (2, "aaa", "tomorrow", None, RUN)]
    spark.createDataFrame(asked, schemas.BACKFILL_REQUESTS).write.parquet(tables.table_path(root, "backfill_requests"))
    assert rows(jobs.backfill_predictions(spark, root)) == {
        ("AAA", day(24), 10.5, 10.5, "SELL", "SELL", "ma_20_50_v1", RUN),
        ("AAA", day(25), 10.75, 10.75, "SELL", "SELL", "ma_20_50_v1", RUN)}
