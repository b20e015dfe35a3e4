"""Every job with a DuckDB statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from barwell import jobs
from barwell.oracles import all_sql
from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.conftest import data_dir

TABLES = ["payloads", "price_bars", "signal_history", "watchlists", "provider_settings", "backfill_requests"]


def duckdb_rows(root: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    frame = pd.DataFrame.from_records(cursor.fetchall(), columns=names)
    assert sorted(names) == sorted(columns), (names, columns)
    return rows_of(frame, columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(all_sql()))
def test_job_matches_duckdb(spark, name, folder):
    root = data_dir(folder)
    columns, actual = spark_rows(getattr(jobs, name)(spark, root))
    expected = duckdb_rows(root, all_sql()[name], columns)
    assert_same_rows(actual, expected)
