"""Lineage stamps on stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FAST = 20
DEFAULT_SLOW = 50


def model_version(fast: Column | int, slow: Column | int) -> Column:
    """``ma_<fast>_<slow>_v1`` with the window lengths in plain decimal."""
    f = fast if isinstance(fast, Column) else F.lit(fast)
    s = slow if isinstance(slow, Column) else F.lit(slow)
    return F.concat(F.lit("ma_"), f.cast("string"), F.lit("_"), s.cast("string"), F.lit("_v1"))


def utc_datetime(value: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime; naive values and ISO text are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def run_stamp(run_ts: dt.datetime | str) -> Column:
    """One load timestamp for every row a run writes, independent of the session zone."""
    instant = utc_datetime(run_ts)
    micros = (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
