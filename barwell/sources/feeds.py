"""Readers for the six landed provider feeds.

Each landed response is one ``payloads`` row: ``symbol, provider, page,
http_status, body, fetched_at``. A reader decides whether it accepts the shape
of a body and turns it into records, one per CSV line, array position, series
entry or kline. A record is *kept* when it makes a valid bar; the others are the
malformed records that the readers drop.

All six readers are column expressions chosen by ``provider`` inside one
projection, so the payload table is scanned once and each body is parsed once,
by the reader of its own provider. The records of a body come out as an array
of structs that a single ``explode`` turns into rows.

Feed shapes:

* ``stooq``: CSV ``Date,Open,High,Low,Close,Volume``.
* ``yahoo``: CSV ``Date,Open,High,Low,Close,Adj Close,Volume``.
* ``candle_api``: JSON object of parallel arrays ``t, o, h, l, c`` and an
  optional ``v``, with ``s`` equal to ``ok``; ``t`` is epoch seconds.
* ``alphavantage_crypto``: JSON with the series under
  ``Time Series (Digital Currency Daily)``.
* ``alphavantage_equity``: JSON with the series under ``Time Series (Daily)``.
* ``binance``: JSON array of klines ``[open_ms, o, h, l, c, v, close_ms, ...]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwell.functions import dates, numbers, symbols
from barwell.schemas import BAR_COLUMNS

STOOQ = "stooq"
YAHOO = "yahoo"
CANDLE_API = "candle_api"
ALPHAVANTAGE_CRYPTO = "alphavantage_crypto"
ALPHAVANTAGE_EQUITY = "alphavantage_equity"
BINANCE = "binance"
PROVIDERS = (STOOQ, YAHOO, CANDLE_API, ALPHAVANTAGE_CRYPTO, ALPHAVANTAGE_EQUITY, BINANCE)

# Exact CSV header lines of the two CSV feeds.
STOOQ_HEADER = "Date,Open,High,Low,Close,Volume"
YAHOO_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"

# Series keys of the two Alpha Vantage feeds.
AV_CRYPTO_SERIES = "Time Series (Digital Currency Daily)"
AV_EQUITY_SERIES = "Time Series (Daily)"
# Field names per bar column; None means the column copies close.
AV_CRYPTO_FIELDS = {
    "open": "1a. open (USD)",
    "high": "2a. high (USD)",
    "low": "3a. low (USD)",
    "close": "4a. close (USD)",
    "adj_close": None,
    "volume": "5. volume",
}
AV_EQUITY_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "adj_close": "5. adjusted close",
    "volume": "6. volume",
}

CANDLE_SCHEMA = (
    "struct<s:string,t:array<string>,o:array<string>,h:array<string>,"
    "l:array<string>,c:array<string>,v:array<string>>"
)

# Identity of one landed response: equal identities are exact repeats.
IDENTITY = ["symbol_raw", "provider", "page", "http_status", "fetched_at", "body_hash", "body_length"]

_RECORD_FIELDS = [
    "position", "date_text", "date", "open", "high", "low", "close", "adj_close", "volume",
    "adj_source", "volume_text", "shape_ok", "entry_ok", "absent_fields", "kept",
]


def _record(
    position: Column,
    date_text: Column,
    date: Column,
    open_: Column,
    high: Column,
    low: Column,
    close: Column,
    adj_close: Column,
    volume: Column,
    adj_source: Column,
    volume_text: Column,
    shape_ok: Column,
    entry_ok: Column,
    absent_fields: Column,
    kept: Column,
) -> Column:
    values = [
        position.cast("int"), date_text.cast("string"), date, open_.cast("double"),
        high.cast("double"), low.cast("double"), close.cast("double"), adj_close.cast("double"),
        volume.cast("bigint"), adj_source.cast("string"), volume_text.cast("string"),
        shape_ok.cast("boolean"), entry_ok.cast("boolean"), absent_fields.cast("int"),
        kept.cast("boolean"),
    ]
    return F.struct(*[v.alias(n) for v, n in zip(values, _RECORD_FIELDS)])


def _null() -> Column:
    return F.lit(None)


def _non_blank_lines(body: Column) -> Column:
    lines = F.transform(F.split(body, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))
    return F.filter(lines, lambda line: ~line.rlike(r"^\s*$"))


def _csv_reader(lines: Column, header: str, with_adj_close: bool) -> tuple[Column, Column]:
    """Accepted flag and records of a CSV body's non-blank lines, given its exact header."""
    n_fields = 7 if with_adj_close else 6
    accepted = F.coalesce(F.try_element_at(lines, F.lit(1)) == F.lit(header), F.lit(False))
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    fields = F.transform(rest, lambda line: F.split(line, ",", -1))

    def to_record(f: Column, i: Column) -> Column:
        shape_ok = F.size(f) == n_fields
        date_text = F.try_element_at(f, F.lit(1))
        date = dates.iso_date(date_text)
        close = numbers.to_double(F.try_element_at(f, F.lit(5)))
        vol_text = F.try_element_at(f, F.lit(n_fields))
        if with_adj_close:
            adj = numbers.to_double(F.try_element_at(f, F.lit(6)))
            source = F.lit("feed")
        else:
            adj = close
            source = F.lit("close")
        return _record(
            i + 1, date_text, date,
            numbers.to_double(F.try_element_at(f, F.lit(2))),
            numbers.to_double(F.try_element_at(f, F.lit(3))),
            numbers.to_double(F.try_element_at(f, F.lit(4))),
            close, adj, numbers.to_volume(vol_text), source,
            F.when(shape_ok, vol_text), shape_ok, _null(), _null(),
            shape_ok & date.isNotNull(),
        )

    records = F.when(accepted, F.transform(fields, to_record))
    return accepted, records


def _document(body: Column, kind: str) -> Column:
    """The JSON document that the whole body is; null where anything else stands before or after it.

    The parser stops at the end of the first document, so the body is read as the only
    item of an array.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def _candle_reader(parsed: Column) -> tuple[Column, Column]:
    """Accepted flag and records of a parsed candle_api object."""
    t, o, h, lo, c, v = (parsed.getField(k) for k in ("t", "o", "h", "l", "c", "v"))
    accepted = F.coalesce(
        (parsed.getField("s") == "ok")
        & t.isNotNull() & o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull(),
        F.lit(False),
    )

    def to_record(ts: Column, i: Column) -> Column:
        at = i + 1
        date = dates.epoch_seconds_date(ts)
        close = numbers.to_double(F.try_element_at(c, at))
        return _record(
            at, ts, date,
            numbers.to_double(F.try_element_at(o, at)),
            numbers.to_double(F.try_element_at(h, at)),
            numbers.to_double(F.try_element_at(lo, at)),
            close, close,
            numbers.to_volume(F.try_element_at(v, at)),
            F.lit("close"), _null(), _null(), _null(), _null(),
            date.isNotNull(),
        )

    records = F.when(accepted, F.transform(t, to_record))
    return accepted, records


def _av_reader(series: Column, fields: dict[str, str | None]) -> tuple[Column, Column]:
    """Accepted flag and records of an Alpha Vantage series object given as JSON text."""
    accepted = F.coalesce(series.startswith("{"), F.lit(False))
    entries = F.map_entries(F.from_json(series, "map<string,string>"))
    parsed = F.transform(
        entries,
        lambda e: F.struct(
            e.getField("key").alias("k"),
            e.getField("value").alias("v"),
            F.when(
                e.getField("value").startswith("{"),
                F.from_json(e.getField("value"), "map<string,string>"),
            ).alias("m"),
        ),
    )

    def to_record(e: Column, i: Column) -> Column:
        key, m = e.getField("k"), e.getField("m")
        date = dates.iso_date(key)
        entry_ok = date.isNotNull() & m.isNotNull()
        present = {}
        text = {}
        for col, name in fields.items():
            if name is None:
                continue
            present[col] = F.coalesce(F.map_contains_key(m, F.lit(name)), F.lit(False))
            text[col] = F.try_element_at(m, F.lit(name))
        value = {
            col: F.when(present[col], numbers.to_double(text[col])).otherwise(F.lit(0.0))
            for col in present if col != "volume"
        }
        if "adj_close" in present:
            adj = F.when(present["adj_close"], value["adj_close"]).otherwise(value["close"])
            source = F.when(present["adj_close"], "feed").otherwise("close")
        else:
            adj = value["close"]
            source = F.lit("close")
        volume = F.when(present["volume"], numbers.to_volume(text["volume"])).otherwise(F.lit(0))
        bad = F.lit(False)
        for col in present:
            bad = bad | (present[col] & ~F.coalesce(numbers.is_number(text[col]), F.lit(False)))
        absent = sum((F.when(present[col], 0).otherwise(1) for col in present), F.lit(0))
        return _record(
            i + 1, key, date, value["open"], value["high"], value["low"], value["close"],
            adj, volume, source, _null(), _null(), entry_ok,
            F.when(entry_ok, absent), entry_ok & ~bad,
        )

    records = F.when(accepted, F.transform(parsed, to_record))
    return accepted, records


def _binance_reader(items: Column) -> tuple[Column, Column]:
    """Accepted flag and records of a JSON array of klines, each given as JSON text."""
    # An array that holds no kline at all, such as one error object, is no series.
    accepted = F.coalesce((F.size(items) == 0) | F.exists(items, lambda k: k.startswith("[")), F.lit(False))
    klines = F.transform(items, lambda k: F.from_json(k, "array<string>"))

    def to_record(k: Column, i: Column) -> Column:
        item = [F.try_element_at(k, F.lit(n + 1)) for n in range(6)]
        date = dates.epoch_ms_date(item[0])
        numeric = F.lit(True)
        for n in range(1, 6):
            numeric = numeric & F.coalesce(numbers.is_number(item[n]), F.lit(False))
        close = numbers.to_double(item[4])
        return _record(
            i + 1, item[0], date,
            numbers.to_double(item[1]), numbers.to_double(item[2]), numbers.to_double(item[3]),
            close, close, numbers.to_volume(item[5]),
            F.lit("close"), _null(), _null(), _null(), _null(),
            F.coalesce(F.size(k) >= 6, F.lit(False)) & date.isNotNull() & numeric,
        )

    records = F.when(accepted, F.transform(klines, to_record))
    return accepted, records


def _reader_columns() -> tuple[list[Column], Column, Column]:
    """The staging projection, the accepted flag and the record array, as column expressions.

    They name input columns only, so one set of expressions serves every
    DataFrame of a session; building them is the costly part of planning, so
    ``parse_payloads`` keeps them per Spark context.
    """
    body = F.col("body")
    provider = F.col("provider")
    status_ok = F.coalesce((F.col("http_status") == 200) & body.isNotNull(), F.lit(False))
    readable = status_ok & provider.isin(*PROVIDERS)

    # Each container is parsed once per body, only for the provider that needs it.
    staging = [
        F.col("symbol").alias("symbol_raw"),
        symbols.normalize(F.col("symbol")).alias("symbol"),
        provider, F.col("page"), F.col("http_status"), F.col("fetched_at"),
        F.xxhash64(body).alias("body_hash"),
        F.length(body).alias("body_length"),
        status_ok.alias("status_ok"),
        readable.alias("_readable"),
        F.when(readable & provider.isin(STOOQ, YAHOO), _non_blank_lines(body)).alias("_lines"),
        F.when(readable & (provider == CANDLE_API), _document(body, CANDLE_SCHEMA)).alias("_candle"),
        F.when(
            readable & (provider == ALPHAVANTAGE_CRYPTO),
            _document(body, f"struct<`{AV_CRYPTO_SERIES}`:string>").getField(AV_CRYPTO_SERIES),
        ).alias("_av_crypto"),
        F.when(
            readable & (provider == ALPHAVANTAGE_EQUITY),
            _document(body, f"struct<`{AV_EQUITY_SERIES}`:string>").getField(AV_EQUITY_SERIES),
        ).alias("_av_equity"),
        F.when(readable & (provider == BINANCE), _document(body, "array<string>")).alias("_klines"),
    ]
    lines = F.col("_lines")
    readers = {
        STOOQ: _csv_reader(lines, STOOQ_HEADER, with_adj_close=False),
        YAHOO: _csv_reader(lines, YAHOO_HEADER, with_adj_close=True),
        CANDLE_API: _candle_reader(F.col("_candle")),
        ALPHAVANTAGE_CRYPTO: _av_reader(F.col("_av_crypto"), AV_CRYPTO_FIELDS),
        ALPHAVANTAGE_EQUITY: _av_reader(F.col("_av_equity"), AV_EQUITY_FIELDS),
        BINANCE: _binance_reader(F.col("_klines")),
    }
    accepted = None
    records = None
    for name, (acc, recs) in readers.items():
        is_provider = provider == name
        accepted = F.when(is_provider, acc) if accepted is None else accepted.when(is_provider, acc)
        records = F.when(is_provider, recs) if records is None else records.when(is_provider, recs)
    readable_col = F.col("_readable")
    empty = F.array().cast(f"array<{RECORD_TYPE}>")
    accepted_col = F.coalesce(F.when(readable_col, accepted), F.lit(False)).alias("accepted")
    records_col = F.coalesce(F.when(readable_col, records), empty).alias("records")
    return staging, accepted_col, records_col


_COLUMN_CACHE: dict[int, tuple[list[Column], Column, Column]] = {}


def _cached_reader_columns() -> tuple[list[Column], Column, Column]:
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = id(sc)
    if key not in _COLUMN_CACHE:
        _COLUMN_CACHE.clear()
        _COLUMN_CACHE[key] = _reader_columns()
    return _COLUMN_CACHE[key]


def spread(df: DataFrame) -> DataFrame:
    """Spread an input of fewer partitions than cores (one small file) over all cores.

    Large inputs already scan as many partitions and pass through untouched,
    so their bodies are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One row per landed response with its reader's decision and records.

    Columns: the identity (``symbol_raw, provider, page, http_status, fetched_at,
    body_hash, body_length``), ``symbol`` (normalised), ``status_ok``,
    ``accepted`` and ``records`` (array of record structs; empty when the
    response is not readable).
    """
    staging, accepted, records = _cached_reader_columns()
    staged = spread(payloads).select(*staging)
    return staged.select(*IDENTITY, "symbol", "status_ok", accepted, records)


# DDL type of one record struct.
RECORD_TYPE = (
    "struct<position:int,date_text:string,date:date,open:double,high:double,low:double,"
    "close:double,adj_close:double,volume:bigint,adj_source:string,volume_text:string,"
    "shape_ok:boolean,entry_ok:boolean,absent_fields:int,kept:boolean>"
)


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record of every readable response, with its response's identity.

    Responses without records give one row of null record fields, which every
    consumer filters out. The outer form keeps the optimizer from inferring a
    ``size(records) > 0`` filter, which would copy the whole reader expression
    below the projection and parse every body twice.
    """
    return parsed.select(
        *IDENTITY, "symbol", "accepted", F.explode_outer("records").alias("r")
    ).select(*IDENTITY, "symbol", "accepted", "r.*")


def bar_rows(parsed: DataFrame) -> DataFrame:
    """Kept records as bars, with identity columns kept for repeat removal."""
    return (
        explode_records(parsed)
        .where(F.coalesce(F.col("kept"), F.lit(False)))
        .select(
            *IDENTITY, "symbol", "position", "date", "open", "high", "low", "close",
            "adj_close", "volume", "adj_source",
        )
    )


def bars(parsed: DataFrame) -> DataFrame:
    """One row per kept record of each response; a response given twice counts twice."""
    return bar_rows(parsed).select(*BAR_COLUMNS)
