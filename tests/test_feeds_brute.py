"""Spark feed jobs against a plain-Python reading of every landed response."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from barwell import jobs
from tests import brute_feeds as brute
from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]
BAR_COLS = ["symbol", "provider", "page", "fetched_at", "date", "open", "high", "low", "close", "adj_close", "volume"]


def _norm(symbol):
    return None if symbol is None else symbol.strip().upper()


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


@pytest.fixture(scope="module", params=FOLDERS)
def landed(request):
    root = data_dir(request.param)
    frame = pd.read_parquet(f"{root}/payloads.parquet")
    rows = []
    for r in frame.itertuples(index=False):
        status = _none(r.http_status)
        rows.append((r.symbol, r.provider, int(r.page), None if status is None else int(status), _none(r.body),
                     r.fetched_at))
    parsed = []
    for symbol, provider, page, status, body, fetched_at in rows:
        ok = status == 200 and body is not None
        accepted, records = brute.read(provider, body) if ok else (False, [])
        parsed.append(dict(symbol=symbol, provider=provider, page=page, status=status, body=body,
                           fetched_at=fetched_at, ok=ok, accepted=accepted, records=records))
    distinct = {}
    for p in parsed:
        distinct.setdefault((p["symbol"], p["provider"], p["page"], p["status"], p["body"], p["fetched_at"]), p)
    return root, parsed, list(distinct.values())


def _frame(records, columns):
    return rows_of(pd.DataFrame.from_records(records, columns=columns), columns)


def _bar(p, rec):
    v = rec.values
    return (_norm(p["symbol"]), p["provider"], p["page"], p["fetched_at"], rec.date, v.get("open"),
            v.get("high"), v.get("low"), v.get("close"), v.get("adj_close"), v.get("volume"))


def test_landed_bars(spark, landed):
    root, _, distinct = landed
    expected = [_bar(p, rec) for p in distinct for rec in p["records"] if rec.kept]
    columns, actual = spark_rows(jobs.landed_bars(spark, root))
    assert_same_rows(actual, _frame(expected, BAR_COLS))


def _reason(p):
    if not p["ok"]:
        return "status"
    if not p["accepted"]:
        return "no_series"
    if not any(r.kept for r in p["records"]):
        return "no_bars"
    return "ok"


def test_usable_payloads(spark, landed):
    root, _, distinct = landed
    expected = [(_norm(p["symbol"]), p["provider"], p["page"], p["fetched_at"], p["status"], _reason(p) == "ok",
                 _reason(p)) for p in distinct]
    cols = ["symbol", "provider", "page", "fetched_at", "http_status", "usable", "reason"]
    columns, actual = spark_rows(jobs.usable_payloads(spark, root).select(*cols))
    assert_same_rows(actual, _frame(expected, cols))


def test_drop_malformed_bars(spark, landed):
    root, _, distinct = landed
    expected = []
    for p in distinct:
        if _reason(p) in ("ok", "no_bars"):
            n, kept = len(p["records"]), sum(r.kept for r in p["records"])
            expected.append((_norm(p["symbol"]), p["provider"], p["page"], p["fetched_at"], n, kept, n - kept))
    cols = ["symbol", "provider", "page", "fetched_at", "records", "kept", "dropped"]
    columns, actual = spark_rows(jobs.drop_malformed_bars(spark, root).select(*cols))
    assert_same_rows(actual, _frame(expected, cols))


def test_bad_record_quarantine(spark, landed):
    root, _, distinct = landed
    expected = [(_norm(p["symbol"]), p["provider"], p["page"], p["fetched_at"], r.position, r.date_text)
                for p in distinct for r in p["records"] if not r.kept]
    cols = ["symbol", "provider", "page", "fetched_at", "position", "date_text"]
    columns, actual = spark_rows(jobs.bad_record_quarantine(spark, root).select(*cols))
    assert_same_rows(actual, _frame(expected, cols))


def test_bar_date(spark, landed):
    root, _, distinct = landed
    seen = {}
    for p in distinct:
        for r in p["records"]:
            if r.date_text is not None:
                seen[(p["provider"], r.date_text)] = r.date
    expected = [(k[0], k[1], v) for k, v in seen.items()]
    cols = ["provider", "date_text", "date"]
    columns, actual = spark_rows(jobs.bar_date(spark, root).select(*cols))
    assert_same_rows(actual, _frame(expected, cols))


def test_coerce_volume(spark, landed):
    root, _, distinct = landed
    texts = {r.volume_text for p in distinct if p["provider"] in ("stooq", "yahoo")
             for r in p["records"] if r.shape_ok}
    expected = [(t, brute.to_volume(t)) for t in texts]
    cols = ["volume_text", "volume"]
    columns, actual = spark_rows(jobs.coerce_volume(spark, root).select(*cols))
    assert_same_rows(actual, _frame(expected, cols))


def test_field_defaults(spark, landed):
    root, _, distinct = landed
    expected = [(_norm(p["symbol"]), p["provider"], p["fetched_at"], p["page"], r.date, r.absent,
                 "kept" if r.kept else "dropped")
                for p in distinct if p["provider"] in brute.AV for r in p["records"] if r.entry_ok]
    cols = ["symbol", "provider", "fetched_at", "page", "date", "absent_fields", "outcome"]
    columns, actual = spark_rows(jobs.field_defaults(spark, root).select(*cols))
    assert_same_rows(actual, _frame(expected, cols))


def brute_combined(parsed):
    """Latest bar per (symbol, provider, date), as (bar, adj_source), and the keys whose winner is a tie."""
    failed = {}
    for p in parsed:
        if p["status"] != 200:
            key = (_norm(p["symbol"]), p["provider"], p["fetched_at"])
            failed[key] = min(failed.get(key, p["page"]), p["page"])
    best, values = {}, {}
    for p in parsed:
        limit = failed.get((_norm(p["symbol"]), p["provider"], p["fetched_at"]))
        if limit is not None and p["page"] > limit:
            continue
        for r in p["records"]:
            if not r.kept:
                continue
            key = (_norm(p["symbol"]), p["provider"], r.date)
            rank = (p["fetched_at"], p["page"], r.position)
            bar = (_bar(p, r), r.adj_source)
            if key not in best or rank > best[key]:
                best[key], values[key] = rank, {bar}
            elif rank == best[key]:
                values[key].add(bar)
    ambiguous = {k for k, v in values.items() if len(v) > 1}
    return {k: next(iter(v)) for k, v in values.items() if k not in ambiguous}, ambiguous


def _without(rows, ambiguous, at=(0, 1, 4)):
    keys = {(k[0], k[1], k[2].isoformat()) for k in ambiguous}
    return [row for row in rows if tuple(row[i] for i in at) not in keys]


def test_combine_pages(spark, landed):
    root, parsed, _ = landed
    combined, ambiguous = brute_combined(parsed)
    columns, actual = spark_rows(jobs.combine_pages(spark, root))
    assert_same_rows(_without(actual, ambiguous), _frame([bar for bar, _ in combined.values()], BAR_COLS))


def test_adj_close_fallback(spark, landed):
    root, parsed, _ = landed
    combined, ambiguous = brute_combined(parsed)
    expected = [(b[0], b[1], b[4], b[8], b[9], src) for b, src in combined.values()]
    cols = ["symbol", "provider", "date", "close", "adj_close", "adj_source"]
    columns, actual = spark_rows(jobs.adj_close_fallback(spark, root).select(*cols))
    assert_same_rows(_without(actual, ambiguous, at=(0, 1, 2)), _frame(expected, cols))


def test_provider_coverage(spark, landed):
    root, parsed, _ = landed
    combined, ambiguous = brute_combined(parsed)
    groups = {}
    for (symbol, provider, date), (bar, _) in combined.items():
        g = groups.setdefault((symbol, provider), [0, date, date, bar[3]])
        g[0] += 1
        g[1], g[2], g[3] = min(g[1], date), max(g[2], date), max(g[3], bar[3])
    for symbol, provider, date in ambiguous:
        g = groups.setdefault((symbol, provider), [0, date, date, None])
    expected = [(k[0], k[1], g[0], g[1], g[2], g[3]) for k, g in groups.items()]
    cols = ["symbol", "provider", "bars", "first_date", "last_date", "last_fetched_at"]
    columns, actual = spark_rows(jobs.provider_coverage(spark, root).select(*cols))
    if ambiguous:
        touched = {(k[0], k[1]) for k in ambiguous}
        actual = [r for r in actual if (r[0], r[1]) not in touched]
        expected = [r for r in expected if (r[0], r[1]) not in touched]
    assert_same_rows(actual, _frame(expected, cols))


def test_provider_price_disagreement(spark, landed):
    root, parsed, _ = landed
    combined, ambiguous = brute_combined(parsed)
    groups = {}
    for (symbol, provider, date), (bar, _) in combined.items():
        close = bar[8]
        if close is None or (isinstance(close, float) and math.isnan(close)):
            continue
        groups.setdefault((symbol, date), []).append(close)
    expected = []
    for (symbol, date), closes in groups.items():
        if len(closes) >= 2:
            lo, hi = min(closes), max(closes)
            expected.append((symbol, date, len(closes), lo, hi, (hi - lo) / lo if lo > 0 else None))
    cols = ["symbol", "date", "providers", "min_close", "max_close", "spread"]
    columns, actual = spark_rows(jobs.provider_price_disagreement(spark, root).select(*cols))
    touched = {(k[0], k[2].isoformat()) for k in ambiguous}
    actual = [r for r in actual if (r[0], r[1]) not in touched]
    expected = [r for r in _frame(expected, cols) if (r[0], r[1]) not in touched]
    assert_same_rows(actual, expected)


def test_provider_health(spark, landed):
    root, _, distinct = landed
    groups = {}
    for p in distinct:
        ts = p["fetched_at"].tz_convert("UTC") if p["fetched_at"].tzinfo else p["fetched_at"]
        key = (p["provider"], ts.date().replace(day=1))
        g = groups.setdefault(key, [0, 0, []])
        g[0] += 1
        if _reason(p) == "ok":
            g[1] += 1
            g[2].append(sum(r.kept for r in p["records"]))
    expected = [(k[0], k[1], g[0], g[1], g[1] / g[0], (sum(g[2]) / len(g[2])) if g[2] else None)
                for k, g in groups.items()]
    cols = ["provider", "month", "responses", "usable", "usable_share", "bars_per_usable"]
    columns, actual = spark_rows(jobs.provider_health(spark, root).select(*cols))
    assert_same_rows(actual, _frame(expected, cols))


def _plan(root):
    import datetime as dt

    lists = pd.read_parquet(f"{root}/watchlists.parquet")
    universe = set()
    for text in lists["symbols"]:
        if isinstance(text, str):
            universe |= {item.strip().upper() for item in text.split(",") if item.strip()}
    prices = pd.read_parquet(f"{root}/price_bars.parquet")
    last = {}
    for symbol, date in zip(prices["symbol"], prices["date"]):
        if date is None or (isinstance(date, float) and math.isnan(date)):
            continue
        key = _norm(symbol)
        d = pd.Timestamp(date).date()
        last[key] = max(last.get(key, d), d)
    today = dt.date(2025, 6, 30)
    plan = {}
    for symbol in universe:
        crypto = symbol == "BTC-USD"
        start = last[symbol] + dt.timedelta(days=1) if symbol in last else (
            dt.date(2017, 1, 1) if crypto else dt.date(2015, 1, 1))
        plan[symbol] = ("crypto" if crypto else "equity", start, today)
    return plan


def test_date_range_filter_and_provider_fallback(spark, landed):
    root, parsed, _ = landed
    combined, ambiguous = brute_combined(parsed)
    plan = _plan(root)
    ranged = {k: v for k, v in combined.items()
              if k[0] in plan and plan[k[0]][1] <= plan[k[0]][2] and plan[k[0]][1] <= k[2] <= plan[k[0]][2]}
    settings = pd.read_parquet(f"{root}/provider_settings.parquet")
    priority = {(r.asset_class, r.provider): int(r.priority) for r in settings.itertuples() if r.enabled}
    winners = {}
    for (symbol, provider, _), _bar in ranged.items():
        p = priority.get((plan[symbol][0], provider))
        if p is not None and (symbol not in winners or p < winners[symbol][0]):
            winners[symbol] = (p, provider)
    chosen = [bar for (symbol, provider, _), (bar, _) in ranged.items()
              if symbol in winners and winners[symbol][1] == provider]
    touched = {k[0] for k in ambiguous}
    columns, actual = spark_rows(jobs.date_range_filter(spark, root))
    assert_same_rows([r for r in actual if r[0] not in touched],
                     [r for r in _frame([b for b, _ in ranged.values()], BAR_COLS) if r[0] not in touched])
    columns, actual = spark_rows(jobs.provider_fallback(spark, root))
    assert_same_rows([r for r in actual if r[0] not in touched],
                     [r for r in _frame(chosen, BAR_COLS) if r[0] not in touched])
