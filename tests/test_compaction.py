"""The compacted landing table gives the same bars, and no response is lost."""

from __future__ import annotations

import pytest

from barwell import jobs
from barwell.operators import pages
from barwell.plans import compaction, landed
from barwell.sources import feeds, tables
from barwell.session import new_run_dir
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compaction_keeps_bars_and_responses(spark, folder):
    root = data_dir(folder)
    payloads = tables.payloads(spark, root)
    run_dir = new_run_dir(spark, "compaction_test")
    distinct = landed.distinct_responses(tables.placed_payloads(spark, root), f"{run_dir}/repeats")
    current, archived, kept = compaction.compact_landing(payloads, distinct, f"{run_dir}/landing", run_dir)
    assert current.count() and archived.count()
    before = pages.combine_pages(feeds.parse_payloads(payloads))
    after = pages.combine_pages(feeds.parse_payloads(current))
    assert_same_rows(spark_rows(after)[1], spark_rows(before)[1])
    assert_same_rows(spark_rows(current.unionByName(archived))[1], spark_rows(payloads.distinct())[1])

    report = jobs.compact_landing(spark, root)
    rows = report.collect()
    assert len(rows) == current.count()
    assert sum(row.current_bars for row in rows) == before.count()
    assert sorted(row.body_bytes for row in rows) == sorted(len(row.body.encode()) for row in current.collect())

    again, moved, _ = compaction.compact_landing(current, current, f"{run_dir}/again", f"{run_dir}/second")
    assert moved.count() == 0 and again.count() == len(rows)
