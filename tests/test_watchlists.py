"""Watchlist signals equal a window computation per list, list by list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barwell import jobs
from barwell.functions import symbols
from barwell.operators import planning, reports, signals
from barwell.sources import tables
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def test_lists_dealt_into_parts_get_the_same_signals(spark, monkeypatch):
    root = data_dir("sf0.001")
    whole = spark_rows(jobs.watchlist_signals(spark, root))[1]
    monkeypatch.setattr(reports, "LISTS_PER_PART", 1)
    assert_same_rows(spark_rows(jobs.watchlist_signals(spark, root))[1], whole)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_watchlist_signals_match_per_list_windows(spark, folder):
    root = data_dir(folder)
    got = jobs.watchlist_signals(spark, root)
    lists = tables.watchlists(spark, root)
    series = signals.price_series(tables.price_bars(spark, root))
    expected = None
    for row in planning.lineage_columns(lists, "2025-07-01T00:00:00+00:00").where("valid").collect():
        members = lists.where(F.col("list_id") == row["list_id"]).select(
            F.explode(symbols.symbol_items(F.col("symbols"))).alias("symbol")
        )
        scored = signals.with_signals(series.join(members, "symbol", "left_semi"), row["fast"], row["slow"])
        part = scored.select(
            F.lit(row["list_id"]).cast("bigint").alias("list_id"), "symbol", F.col("date").alias("as_of"),
            "fast_ma", "slow_ma", "signal", "next_day_signal", F.lit(row["model_version"]).alias("model_version"),
        )
        expected = part if expected is None else expected.unionByName(part)
    assert expected is not None
    assert_same_rows(spark_rows(got)[1], spark_rows(expected.select(*got.columns))[1])
