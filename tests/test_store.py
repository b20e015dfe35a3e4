"""Which year partitions a replacement of rows rewrites."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from barwell import schemas
from barwell.plans.store import PRICE_SPEC, Table

LOADED = dt.datetime(2025, 7, 1)


def _bar(symbol: str, date: dt.date, close: float, loaded: dt.datetime = LOADED) -> tuple:
    return symbol, date, close, close, close, close, close, 1, loaded


def _files(path: str) -> dict[str, set[str]]:
    folder = Path(path.removeprefix("file:"))
    return {year.name: {f.name for f in year.glob("*.parquet")} for year in folder.glob("year=*")}


def test_replacement_leaves_unchanged_years_alone(spark):
    work = f"{spark.sparkContext.getCheckpointDir()}/tests-{uuid.uuid4().hex}"
    table = Table(spark, f"{work}/prices", PRICE_SPEC)
    rows = [_bar(s, dt.date(year, 6, 2), 10.0) for s in ("AAAA", "BBBB") for year in (2023, 2024, 2025)]
    table.overwrite(spark.createDataFrame(rows, schemas.PRICES), staged=False)
    before = _files(table.path)

    later = dt.datetime(2025, 7, 2)
    new = [_bar("AAAA", dt.date(2023, 6, 2), 10.0, later), _bar("AAAA", dt.date(2024, 6, 2), 10.0, later),
           _bar("AAAA", dt.date(2025, 6, 2), 11.0, later), _bar("AAAA", dt.date(2025, 6, 3), 12.0, later)]
    table.replace_rows(
        table.read().where(F.col("symbol") == "AAAA"), spark.createDataFrame(new, schemas.PRICES), f"{work}/staging"
    )

    after = _files(table.path)
    assert [year for year in before if before[year] != after[year]] == ["year=2025"]
    closes = {(r["symbol"], r["date"].isoformat(), r["close"]) for r in table.read().where(F.year("date") == 2025).collect()}
    assert closes == {("AAAA", "2025-06-02", 11.0), ("AAAA", "2025-06-03", 12.0), ("BBBB", "2025-06-02", 10.0)}
    assert table.read().count() == 7
