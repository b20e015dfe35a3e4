"""Order-insensitive comparison of job results with expected rows.

Rows are compared as multisets. Non-float values must be equal; floats match
within a relative tolerance of 1e-9, since window sums may add in another order.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pandas as pd

REL_TOL = 1e-9


class Num:
    """A float cell compared with tolerance; NaN equals NaN."""

    __slots__ = ("v",)

    def __init__(self, v: float):
        self.v = v

    def __repr__(self) -> str:
        return repr(self.v)


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float):
        return Num(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _cell(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def _split(row: tuple) -> tuple[tuple, tuple]:
    exact = tuple("<num>" if isinstance(v, Num) else v for v in row)
    nums = tuple(v.v for v in row if isinstance(v, Num))
    return exact, nums


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)


def _sort_key(nums: tuple) -> tuple:
    return tuple((1, 0.0) if math.isnan(x) else (0, x) for x in nums)


def assert_same_rows(actual: list[tuple], expected: list[tuple], limit: int = 5) -> None:
    groups_a: dict[tuple, list] = defaultdict(list)
    groups_e: dict[tuple, list] = defaultdict(list)
    for row in actual:
        key, nums = _split(row)
        groups_a[key].append(nums)
    for row in expected:
        key, nums = _split(row)
        groups_e[key].append(nums)
    problems = []
    for key in set(groups_a) | set(groups_e):
        a = sorted(groups_a.get(key, []), key=_sort_key)
        e = sorted(groups_e.get(key, []), key=_sort_key)
        if len(a) != len(e):
            problems.append((key, f"{len(a)} rows, expected {len(e)}"))
            continue
        for x, y in zip(a, e):
            if not all(_close(p, q) for p, q in zip(x, y)):
                problems.append((key, f"{x} != {y}"))
                break
    assert not problems, f"{len(problems)} differing row groups, e.g. {problems[:limit]}"
