"""A plain-Python reading of landed responses, one response at a time.

It restates the feed rules directly with ``json`` and regular expressions so
the Spark readers can be compared with an independent implementation on the
test tables. It is slow and only meant for small folders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re
from dataclasses import dataclass, field

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
EPOCH = dt.date(1970, 1, 1)
BIGINT = 2 ** 63

STOOQ_HEADER = "Date,Open,High,Low,Close,Volume"
YAHOO_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"
AV = {
    "alphavantage_crypto": ("Time Series (Digital Currency Daily)", [
        ("open", "1a. open (USD)"), ("high", "2a. high (USD)"), ("low", "3a. low (USD)"),
        ("close", "4a. close (USD)"), ("volume", "5. volume"),
    ]),
    "alphavantage_equity": ("Time Series (Daily)", [
        ("open", "1. open"), ("high", "2. high"), ("low", "3. low"), ("close", "4. close"),
        ("adj_close", "5. adjusted close"), ("volume", "6. volume"),
    ]),
}


def as_text(value):
    """A JSON value as the text a string-typed reader sees."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    return json.dumps(value)


def to_double(text):
    if text is None or not NUMBER.match(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def to_volume(text):
    if text is None:
        return None
    if INTEGER.match(text):
        value = int(text)
        return value if -BIGINT <= value < BIGINT else None
    if to_double(text) is None:
        return None
    value = int(decimal.Decimal(text).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))
    return value if -BIGINT <= value < BIGINT else None


def iso_date(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def epoch_date(text, unit):
    if text is None or not INTEGER.match(text):
        return None
    days = math.floor(int(text) / unit)
    try:
        return EPOCH + dt.timedelta(days=days)
    except OverflowError:
        return None


@dataclass
class Record:
    position: int
    date_text: str | None
    date: dt.date | None = None
    values: dict = field(default_factory=dict)
    kept: bool = False
    adj_source: str = "close"
    volume_text: str | None = None
    shape_ok: bool = False
    entry_ok: bool = False
    absent: int | None = None


def _pairs(text):
    return json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs))


def _is_obj(value):
    return isinstance(value, tuple) and len(value) == 2 and value[0] == "obj"


def _first(pairs, key):
    for k, v in pairs:
        if k == key:
            return True, v
    return False, None


def _csv(body, header, n):
    lines = [line[:-1] if line.endswith("\r") else line for line in body.split("\n")]
    lines = [line for line in lines if line.strip() != ""]
    if not lines or lines[0] != header:
        return False, []
    out = []
    for i, line in enumerate(lines[1:], start=1):
        f = line.split(",")
        rec = Record(i, f[0])
        rec.shape_ok = len(f) == n
        rec.date = iso_date(f[0])
        get = (lambda k: f[k] if k < len(f) else None)
        close = to_double(get(4))
        rec.values = {
            "open": to_double(get(1)), "high": to_double(get(2)), "low": to_double(get(3)), "close": close,
            "adj_close": to_double(get(5)) if n == 7 else close, "volume": to_volume(get(n - 1)),
        }
        rec.adj_source = "feed" if n == 7 else "close"
        rec.volume_text = get(n - 1) if rec.shape_ok else None
        rec.kept = rec.shape_ok and rec.date is not None
        out.append(rec)
    return True, out


def _candle(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return False, []
    if not isinstance(doc, dict) or doc.get("s") != "ok":
        return False, []
    arrays = {k: doc.get(k) for k in "tohlc"}
    if any(not isinstance(v, list) for v in arrays.values()):
        return False, []
    v = doc.get("v") if isinstance(doc.get("v"), list) else None
    out = []
    for i, t in enumerate(arrays["t"], start=1):
        at = (lambda arr: as_text(arr[i - 1]) if arr is not None and i - 1 < len(arr) else None)
        rec = Record(i, as_text(t))
        rec.date = epoch_date(as_text(t), 86400)
        close = to_double(at(arrays["c"]))
        rec.values = {
            "open": to_double(at(arrays["o"])), "high": to_double(at(arrays["h"])),
            "low": to_double(at(arrays["l"])), "close": close, "adj_close": close,
            "volume": to_volume(at(v)),
        }
        rec.kept = rec.date is not None
        out.append(rec)
    return True, out


def _alphavantage(body, series_key, fields):
    try:
        doc = _pairs(body)
    except ValueError:
        return False, []
    if not _is_obj(doc):
        return False, []
    found, series = _first(doc[1], series_key)
    if not found or not _is_obj(series):
        return False, []
    out = []
    for i, (key, value) in enumerate(series[1], start=1):
        rec = Record(i, key)
        rec.date = iso_date(key)
        rec.entry_ok = rec.date is not None and _is_obj(value)
        if rec.entry_ok:
            values, present_cols, bad, absent = {}, set(), False, 0
            for col, name in fields:
                present, raw = _first(value[1], name)
                if not present:
                    absent += 1
                    continue
                text = None if raw is None else ("{}" if _is_obj(raw) else as_text(raw))
                if to_double(text) is None:
                    bad = True
                values[col] = to_volume(text) if col == "volume" else to_double(text)
                present_cols.add(col)
            for col in ("open", "high", "low", "close"):
                if col not in present_cols:
                    values[col] = 0.0
            if "volume" not in present_cols:
                values["volume"] = 0
            if "adj_close" not in present_cols:
                values["adj_close"] = values["close"]
            rec.adj_source = "feed" if "adj_close" in present_cols else "close"
            rec.values = values
            rec.absent = absent
            rec.kept = not bad
        out.append(rec)
    return True, out


def _binance(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return False, []
    if not isinstance(doc, list):
        return False, []
    out = []
    for i, kline in enumerate(doc, start=1):
        if not isinstance(kline, list):
            out.append(Record(i, None))
            continue
        items = [as_text(x) for x in kline]
        rec = Record(i, items[0] if items else None)
        rec.date = epoch_date(rec.date_text, 86400000)
        numeric = len(items) >= 6 and all(to_double(items[k]) is not None for k in range(1, 6))
        if len(items) >= 6:
            close = to_double(items[4])
            rec.values = {
                "open": to_double(items[1]), "high": to_double(items[2]), "low": to_double(items[3]),
                "close": close, "adj_close": close, "volume": to_volume(items[5]),
            }
        rec.kept = numeric and rec.date is not None
        out.append(rec)
    return True, out


def read(provider, body):
    """``(accepted, records)`` of one response body of a provider."""
    if provider == "stooq":
        return _csv(body, STOOQ_HEADER, 6)
    if provider == "yahoo":
        return _csv(body, YAHOO_HEADER, 7)
    if provider == "candle_api":
        return _candle(body)
    if provider in AV:
        key, fields = AV[provider]
        return _alphavantage(body, key, fields)
    if provider == "binance":
        return _binance(body)
    return False, []
