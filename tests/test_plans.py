"""Plan shape: one exchange for the signal windows, one payload scan, no Python UDFs."""

from __future__ import annotations

import datetime as dt

import pytest

from barwell import jobs
from barwell.plans import store as storage
from barwell.sources import tables
from barwell.operators import signals
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_signal_windows_share_one_exchange(spark):
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(days=i), None, None, None, float(i), float(i), None, None)
            for i in range(30)]
    series = spark.createDataFrame(
        rows, "symbol string, date date, open double, high double, low double, close double, "
        "adj_close double, volume bigint, load_ts timestamp")
    plan = _plan(signals.ma_predictions(series))
    assert plan.count("Exchange hashpartitioning") == 1


def test_feed_readers_scan_payloads_once(spark):
    plan = _plan(jobs.landed_bars(spark, data_dir("sf0.001")))
    assert plan.count("payloads.parquet") == 1


@pytest.mark.parametrize("name", ["stooq_bars", "landed_bars", "field_defaults"])
def test_bars_are_not_shuffled_to_drop_repeated_responses(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan[:plan.index("Generate")]


def test_store_reads_prune_year_partitions_and_columns(spark, tmp_path):
    table = storage.Table(spark, str(tmp_path / "prices"), storage.PRICE_SPEC)
    table.overwrite(tables.price_bars(spark, data_dir("sf0.001")))
    plan = _plan(table.read([2024]).select("symbol", "close"))
    assert "PartitionFilters: [isnotnull(year" in plan and "2024" in plan
    assert "ReadSchema: struct<symbol:string,close:double>" in plan


@pytest.mark.parametrize("name", [
    "ma_predictions", "landed_bars", "combine_pages", "provider_fallback", "watchlist_signals",
    "usable_payloads", "backfill_report", "prediction_freshness", "affected_prediction_rows",
])
def test_no_python_udfs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_provider_table_is_broadcast_only_below_the_row_bound(spark):
    from barwell.operators import planning

    def plan(side):
        return spark.range(100).join(side, "id")._jdf.queryExecution().optimizedPlan().toString()

    small = spark.range(5)
    big = spark.range(20)
    assert "broadcast" in plan(planning.bounded_broadcast(small, limit=10)).lower()
    assert "broadcast" not in plan(planning.bounded_broadcast(big, limit=10)).lower()
