"""DuckDB SQL stating what some jobs return, over the tables registered as views.

Each constant is a complete query over the views ``price_bars``,
``signal_history``, ``watchlists``, ``provider_settings`` and
``backfill_requests``. They follow the same rules as the Spark jobs with
independent SQL, so the tests can compare the two. The exact signal uses the
same operation order: closes rounded to eight decimals as integers, summed,
and compared by cross-multiplying sums and counts.
"""

from __future__ import annotations

# Normalised symbol: surrounding white space removed, upper-cased.
_NORM = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

RUN_TS = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
TODAY = "DATE '2025-06-30'"

SERIES_CTE = f"""
series AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume, load_ts FROM (
    SELECT {_NORM.format(c='symbol')} AS symbol, date, open, high, low, close, adj_close, volume, load_ts,
      row_number() OVER (
        PARTITION BY {_NORM.format(c='symbol')}, date
        ORDER BY load_ts DESC NULLS LAST,
          CASE WHEN close IS NULL THEN 0 WHEN isnan(close) THEN 1 ELSE 2 END DESC,
          CASE WHEN isnan(close) THEN NULL ELSE close END DESC NULLS LAST,
          open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
          adj_close DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST
      ) AS rn
    FROM price_bars WHERE date IS NOT NULL
  ) WHERE rn = 1
)"""


def _scored_cte(fast: int = 20, slow: int = 50) -> str:
    return f"""
windows AS (
  SELECT *,
    row_number() OVER w AS seq,
    avg(CASE WHEN isnan(close) THEN NULL ELSE close END)
      OVER (w ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW) AS fast_ma,
    avg(CASE WHEN isnan(close) THEN NULL ELSE close END)
      OVER (w ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW) AS slow_ma,
    sum(q) OVER (w ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW)::HUGEINT AS fs,
    count(q) OVER (w ROWS BETWEEN {fast - 1} PRECEDING AND CURRENT ROW)::HUGEINT AS fn,
    sum(q) OVER (w ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW)::HUGEINT AS ss,
    count(q) OVER (w ROWS BETWEEN {slow - 1} PRECEDING AND CURRENT ROW)::HUGEINT AS sn
  FROM (SELECT *, TRY_CAST(CASE WHEN isnan(close) THEN NULL ELSE round(close * 1e8) END AS BIGINT) AS q
        FROM series)
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
scored AS (
  SELECT *, CASE WHEN fn > 0 AND sn > 0 AND fs * sn > ss * fn THEN 'BUY' ELSE 'SELL' END AS signal
  FROM windows
),
labelled AS (
  SELECT *, coalesce(lead(signal) OVER (PARTITION BY symbol ORDER BY date),
                     CASE WHEN seq > 1 THEN signal END) AS next_day_signal
  FROM scored
)"""


SCORED = f"WITH {SERIES_CTE},{_scored_cte()}"

MA_PREDICTIONS = f"""{SCORED}
SELECT symbol, date AS as_of, fast_ma, slow_ma, signal, next_day_signal,
       'ma_20_50_v1' AS model_version, {RUN_TS} AS load_ts
FROM labelled"""

FAST_MA = f"{SCORED}\nSELECT symbol, date, close, fast_ma FROM labelled"
SLOW_MA = f"{SCORED}\nSELECT symbol, date, close, slow_ma FROM labelled"
CROSSOVER_SIGNAL = f"{SCORED}\nSELECT symbol, date, signal FROM labelled"
NEXT_DAY_SIGNAL = f"{SCORED}\nSELECT symbol, date, signal, next_day_signal FROM labelled"
CHRONOLOGICAL_ORDER = f"{SCORED}\nSELECT symbol, date, close, seq::INTEGER AS seq FROM labelled"
PRICE_SIGNAL_VIEW = (
    f"{SCORED}\nSELECT symbol, date, open, high, low, close, volume, fast_ma, slow_ma, signal FROM labelled"
)

SIGNAL_CHANGES = f"""{SCORED},
flips AS (SELECT *, lag(signal) OVER (PARTITION BY symbol ORDER BY date) AS previous_signal FROM labelled)
SELECT symbol, date AS as_of, signal, previous_signal, close
FROM flips WHERE previous_signal IS NOT NULL AND previous_signal <> signal"""

LATEST_SIGNALS = f"""{SCORED},
flips AS (
  SELECT *, CASE WHEN lag(signal) OVER (PARTITION BY symbol ORDER BY date) IS DISTINCT FROM signal
                 THEN seq END AS start_seq
  FROM labelled
),
runs AS (
  SELECT *, max(start_seq) OVER (PARTITION BY symbol ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start,
         max(seq) OVER (PARTITION BY symbol) AS n
  FROM flips
)
SELECT symbol, date AS as_of, close, fast_ma, slow_ma, signal, (seq - run_start + 1)::BIGINT AS run_length
FROM runs WHERE seq = n"""

RECOMPUTE_ALL_PREDICTIONS = MA_PREDICTIONS

UNIVERSE_CTE = f"""
universe AS (
  SELECT symbol, count(DISTINCT list_id)::BIGINT AS lists FROM (
    SELECT list_id, {_NORM.format(c='item')} AS symbol
    FROM watchlists, unnest(string_split(symbols, ',')) AS t(item)
    WHERE symbols IS NOT NULL
  ) WHERE symbol <> '' GROUP BY symbol
)"""

SYMBOL_UNIVERSE = f"WITH {UNIVERSE_CTE}\nSELECT symbol, lists FROM universe"

DEFAULT_START = f"""WITH {UNIVERSE_CTE}
SELECT symbol,
       CASE WHEN symbol = 'BTC-USD' THEN 'crypto' ELSE 'equity' END AS asset_class,
       CASE WHEN symbol = 'BTC-USD' THEN DATE '2017-01-01' ELSE DATE '2015-01-01' END AS default_start
FROM universe"""

HIGH_WATER_MARK = f"""
SELECT {_NORM.format(c='symbol')} AS symbol, max(date) AS last_date, count(*)::BIGINT AS rows
FROM price_bars GROUP BY 1 HAVING max(date) IS NOT NULL"""

PLAN_CTE = f"""{UNIVERSE_CTE},
marks AS ({HIGH_WATER_MARK}),
plan AS (
  SELECT u.symbol,
         CASE WHEN u.symbol = 'BTC-USD' THEN 'crypto' ELSE 'equity' END AS asset_class,
         m.last_date,
         coalesce(m.last_date + 1,
                  CASE WHEN u.symbol = 'BTC-USD' THEN DATE '2017-01-01' ELSE DATE '2015-01-01' END) AS start_date,
         {TODAY} AS end_date
  FROM universe u LEFT JOIN marks m USING (symbol)
)"""

FETCH_PLAN = f"""WITH {PLAN_CTE}
SELECT symbol, asset_class, last_date, start_date, end_date, start_date > end_date AS up_to_date FROM plan"""

EPOCH_BOUNDS = f"""WITH {PLAN_CTE}
SELECT symbol,
       (start_date - DATE '1970-01-01')::BIGINT * 86400 AS start_s,
       (end_date - DATE '1970-01-01')::BIGINT * 86400 AS end_s,
       (start_date - DATE '1970-01-01')::BIGINT * 86400000 AS start_ms,
       (end_date - DATE '1970-01-01')::BIGINT * 86400000 AS end_ms
FROM plan WHERE start_date <= end_date"""

LINEAGE_COLUMNS = f"""
SELECT list_id, fast, slow, 'ma_' || fast || '_' || slow || '_v1' AS model_version,
       fast >= 1 AND slow >= 1 AS valid, {RUN_TS} AS load_ts
FROM (SELECT list_id, coalesce(fast_ma, 20)::INTEGER AS fast, coalesce(slow_ma, 50)::INTEGER AS slow
      FROM watchlists)"""

_REQUEST_DATE = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
  AND split_part({c}, '-', 1) <> '0000'
  THEN TRY_CAST(printf('%s-%02d-%02d', split_part({c}, '-', 1), split_part({c}, '-', 2)::INTEGER,
                       split_part({c}, '-', 3)::INTEGER) AS DATE) END"""

VALIDATE_BACKFILL_REQUESTS = f"""
WITH checked AS (
  SELECT request_id, {_NORM.format(c='symbol')} AS symbol,
         {_REQUEST_DATE.format(c='start')} AS s,
         "end" IS NOT NULL AND "end" <> '' AS has_end,
         {_REQUEST_DATE.format(c='"end"')} AS e
  FROM backfill_requests
)
SELECT request_id, symbol,
       CASE WHEN ok THEN s END AS start_date,
       CASE WHEN ok THEN e END AS end_date,
       CASE WHEN ok THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN ok THEN NULL ELSE 'Invalid date format. Use YYYY-MM-DD.' END AS message
FROM (SELECT *, s IS NOT NULL AND (NOT has_end OR e IS NOT NULL) AS ok FROM checked)"""

MODEL_VERSION_MIX = f"""
SELECT {_NORM.format(c='symbol')} AS symbol, model_version, count(*)::BIGINT AS rows,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM signal_history GROUP BY 1, 2"""

STORED_DUPLICATE_BARS = f"""
WITH per_row AS (
  SELECT {_NORM.format(c='symbol')} AS key, date, count(*) AS n
  FROM price_bars WHERE date IS NOT NULL
  GROUP BY key, date, symbol, open, high, low, close, adj_close, volume, load_ts
)
SELECT key AS symbol, date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, count(*) > 1 AS conflicting
FROM per_row GROUP BY key, date HAVING sum(n) >= 2"""

SCAN_SYMBOL = f"""
SELECT * FROM price_bars WHERE {_NORM.format(c='symbol')} = 'BTC-USD'"""

CONFORM_PREDICTIONS = f"""
SELECT {_NORM.format(c='symbol')} AS symbol, as_of, fast_ma, slow_ma, signal, next_day_signal, model_version, load_ts
FROM signal_history"""

DEDUP_PAYLOADS = "SELECT DISTINCT symbol, provider, page, http_status, body, fetched_at FROM payloads"

PREDICTION_FRESHNESS = f"""WITH {SERIES_CTE}, {UNIVERSE_CTE},
marks AS ({HIGH_WATER_MARK}),
preds AS (SELECT {_NORM.format(c='symbol')} AS symbol, as_of FROM signal_history),
last_pred AS (SELECT symbol, max(as_of) AS last_prediction_date FROM preds GROUP BY symbol),
missing AS (
  SELECT s.symbol, count(*) AS n FROM series s
  WHERE NOT EXISTS (SELECT 1 FROM preds p WHERE p.symbol = s.symbol AND p.as_of = s.date)
  GROUP BY s.symbol
)
SELECT u.symbol, m.last_date AS last_price_date, lp.last_prediction_date,
       coalesce(mi.n, 0)::BIGINT AS missing_predictions,
       (m.last_date - lp.last_prediction_date)::INTEGER AS lag_days
FROM universe u
LEFT JOIN marks m USING (symbol)
LEFT JOIN last_pred lp USING (symbol)
LEFT JOIN missing mi USING (symbol)"""

SLUG_COLLISION_CHECK = f"""WITH {UNIVERSE_CTE},
names AS (
  SELECT DISTINCT symbol FROM (
    SELECT {_NORM.format(c='symbol')} AS symbol FROM price_bars UNION ALL SELECT symbol FROM universe
  ) WHERE symbol <> ''
),
slugged AS (SELECT symbol, replace(lower(symbol), '-', '_') AS slug FROM names),
shared AS (SELECT slug, count(*)::BIGINT AS symbols_sharing FROM slugged GROUP BY slug HAVING count(*) > 1)
SELECT symbol, slug, symbols_sharing FROM slugged JOIN shared USING (slug)"""

PER_SYMBOL_EXPORT = f"""
WITH keyed AS (
  SELECT replace(lower({_NORM.format(c='symbol')}), '-', '_') AS slug, {_NORM.format(c='symbol')} AS symbol,
         date, open, high, low, close, adj_close, volume, load_ts
  FROM price_bars
),
shared AS (SELECT slug FROM (SELECT DISTINCT slug, symbol FROM keyed) GROUP BY slug HAVING count(*) > 1)
SELECT * FROM keyed WHERE slug NOT IN (SELECT slug FROM shared)"""

REPAIR_NEXT_DAY_SIGNAL = f"""
WITH rows AS (SELECT DISTINCT * FROM signal_history),
days AS (
  SELECT {_NORM.format(c='symbol')} AS key, as_of,
         arg_max(signal, (load_ts, signal = 'BUY')) AS day_signal
  FROM rows GROUP BY 1, 2
),
following AS (
  SELECT key, as_of, lead(day_signal) OVER (PARTITION BY key ORDER BY as_of) AS next_signal FROM days
)
SELECT r.symbol, r.as_of, r.fast_ma, r.slow_ma, r.signal, coalesce(f.next_signal, r.signal) AS next_day_signal,
       r.model_version, r.load_ts
FROM rows r JOIN following f ON f.key = {_NORM.format(c='r.symbol')} AND f.as_of = r.as_of"""

UPSERT_PREDICTIONS = f"""WITH {SERIES_CTE},{_scored_cte()},
batch AS (
  SELECT symbol, date AS as_of, fast_ma, slow_ma, signal, next_day_signal,
         'ma_20_50_v1' AS model_version, {RUN_TS} AS load_ts
  FROM labelled WHERE date >= DATE '2025-06-01'
)
SELECT * FROM signal_history t
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.symbol = {_NORM.format(c='t.symbol')} AND b.as_of = t.as_of)
UNION ALL SELECT * FROM batch"""

RECOVER_MISSING_PREDICTIONS = f"""{SCORED},
flagged AS (
  SELECT l.*, NOT EXISTS (
    SELECT 1 FROM signal_history p WHERE {_NORM.format(c='p.symbol')} = l.symbol AND p.as_of = l.date
  ) AS changed
  FROM labelled l
),
bounds AS (
  SELECT *, min(CASE WHEN changed THEN seq END) OVER (PARTITION BY symbol) AS lo,
            max(CASE WHEN changed THEN seq END) OVER (PARTITION BY symbol) AS hi
  FROM flagged
)
SELECT symbol, date AS as_of, fast_ma, slow_ma, signal, next_day_signal,
       'ma_20_50_v1' AS model_version, {RUN_TS} AS load_ts
FROM bounds WHERE lo IS NOT NULL AND seq BETWEEN lo - 1 AND hi + 49"""

_REAL = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

STORED_SIGNAL_AUDIT = f"""WITH {SERIES_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS seq, {_REAL.format(c='close')} AS v,
    TRY_CAST(round({_REAL.format(c='close')} * 1e8) AS BIGINT)::HUGEINT AS q
  FROM series
),
stored AS (
  SELECT *, CASE WHEN regexp_full_match(model_version, 'ma_[0-9]+_[0-9]+_v1') THEN split_part(model_version, '_', 2)::BIGINT END AS fast,
    CASE WHEN regexp_full_match(model_version, 'ma_[0-9]+_[0-9]+_v1') THEN split_part(model_version, '_', 3)::BIGINT END AS slow
  FROM (SELECT DISTINCT * FROM signal_history)
),
expected AS (
  SELECT w.symbol, w.as_of, w.fast, w.slow, avg(p.v) FILTER (n.seq - p.seq < w.fast) AS fast_ma, avg(p.v) FILTER (n.seq - p.seq < w.slow) AS slow_ma,
    coalesce(sum(p.q) FILTER (n.seq - p.seq < w.fast)::HUGEINT * count(p.q) FILTER (n.seq - p.seq < w.slow)
      > sum(p.q) FILTER (n.seq - p.seq < w.slow)::HUGEINT * count(p.q) FILTER (n.seq - p.seq < w.fast), false) AS buy
  FROM (SELECT DISTINCT {_NORM.format(c='symbol')} AS symbol, as_of, fast, slow FROM stored WHERE fast > 0 AND slow > 0) w
  JOIN numbered n ON n.symbol = w.symbol AND n.date = w.as_of
  JOIN numbered p ON p.symbol = w.symbol AND p.seq BETWEEN n.seq - greatest(w.fast, w.slow) + 1 AND n.seq
  GROUP BY ALL
)
SELECT {_NORM.format(c='s.symbol')} AS symbol, s.as_of, s.model_version, s.load_ts, s.fast_ma, s.slow_ma, s.signal,
  e.fast_ma AS expected_fast_ma, e.slow_ma AS expected_slow_ma,
  CASE WHEN e.buy THEN 'BUY' WHEN NOT e.buy THEN 'SELL' END AS expected_signal,
  CASE WHEN s.fast > 0 AND s.slow > 0 THEN CASE WHEN e.buy IS NULL THEN 'no_price'
    WHEN s.signal IS DISTINCT FROM CASE WHEN e.buy THEN 'BUY' ELSE 'SELL' END THEN 'wrong_signal' ELSE 'ok' END
    ELSE 'unknown_model' END AS status
FROM stored s LEFT JOIN expected e
  ON e.symbol = {_NORM.format(c='s.symbol')} AND e.as_of = s.as_of AND e.fast = s.fast AND e.slow = s.slow"""

WINDOW_BACKTEST = f"""WITH {SERIES_CTE.replace('          open DESC', '          adj_close DESC NULLS LAST, open DESC')},
pairs AS (
  SELECT f::INTEGER AS fast, s::INTEGER AS slow FROM unnest([5, 10, 20, 50]) a(f), unnest([30, 50, 100, 200]) b(s) WHERE f < s
),
sums AS (
  SELECT *, sum(q) OVER (w ROWS BETWEEN fast - 1 PRECEDING AND CURRENT ROW)::HUGEINT * count(q) OVER (w ROWS BETWEEN slow - 1 PRECEDING AND CURRENT ROW)
    > sum(q) OVER (w ROWS BETWEEN slow - 1 PRECEDING AND CURRENT ROW)::HUGEINT * count(q) OVER (w ROWS BETWEEN fast - 1 PRECEDING AND CURRENT ROW) AS buy
  FROM (SELECT *, TRY_CAST(round({_REAL.format(c='close')} * 1e8) AS BIGINT) AS q FROM series), pairs
  WINDOW w AS (PARTITION BY symbol, fast, slow ORDER BY date)
),
steps AS (
  SELECT symbol, fast, slow, lead(adj_close) OVER w / adj_close AS gain, coalesce(buy, false) AS held, coalesce(lag(buy) OVER w, false) AS before
  FROM sums WHERE adj_close > 0 AND isfinite(adj_close) WINDOW w AS (PARTITION BY symbol, fast, slow ORDER BY date)
)
SELECT k.symbol, k.fast, k.slow, count(gain) AS steps, count(gain) FILTER (held) AS held_steps, count(gain) FILTER (held AND NOT before) AS entries,
  coalesce(product(gain) FILTER (held), 1) AS strategy_growth, coalesce(product(gain), 1) AS hold_growth
FROM (SELECT DISTINCT symbol, fast, slow FROM series, pairs) k LEFT JOIN steps USING (symbol, fast, slow) GROUP BY ALL"""

SUSPECT_BARS = f"""WITH {SERIES_CTE},
bars AS (
  SELECT symbol, date, {', '.join(f"{_REAL.format(c=c)} AS {c}" for c in ('open', 'high', 'low', 'close'))} FROM series
),
beside AS (
  SELECT symbol, date, lag(close) OVER w AS previous_close, lead(close) OVER w AS next_close
  FROM bars WHERE close > 0 AND isfinite(close) WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
judged AS (
  SELECT *, concat_ws(',',
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'not_positive' END,
    CASE WHEN low > high OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'outside_range' END,
    CASE WHEN abs(next_close / previous_close - 1) <= 0.1::DOUBLE AND (
      (close > previous_close * 1.3::DOUBLE AND close > next_close * 1.3::DOUBLE)
      OR (close < previous_close * 0.7::DOUBLE AND close < next_close * 0.7::DOUBLE)) THEN 'spike' END) AS reasons
  FROM bars LEFT JOIN beside USING (symbol, date)
)
SELECT symbol, date, open, high, low, close, previous_close, next_close, reasons FROM judged WHERE reasons <> ''"""

BY_JOB = {
    "suspect_bars": SUSPECT_BARS,
    "stored_signal_audit": STORED_SIGNAL_AUDIT,
    "window_backtest": WINDOW_BACKTEST,
    "ma_predictions": MA_PREDICTIONS,
    "fast_ma": FAST_MA,
    "slow_ma": SLOW_MA,
    "crossover_signal": CROSSOVER_SIGNAL,
    "next_day_signal": NEXT_DAY_SIGNAL,
    "chronological_order": CHRONOLOGICAL_ORDER,
    "price_signal_view": PRICE_SIGNAL_VIEW,
    "signal_changes": SIGNAL_CHANGES,
    "latest_signals": LATEST_SIGNALS,
    "recompute_all_predictions": RECOMPUTE_ALL_PREDICTIONS,
    "symbol_universe": SYMBOL_UNIVERSE,
    "default_start": DEFAULT_START,
    "high_water_mark": HIGH_WATER_MARK,
    "fetch_plan": FETCH_PLAN,
    "epoch_bounds": EPOCH_BOUNDS,
    "lineage_columns": LINEAGE_COLUMNS,
    "validate_backfill_requests": VALIDATE_BACKFILL_REQUESTS,
    "model_version_mix": MODEL_VERSION_MIX,
    "stored_duplicate_bars": STORED_DUPLICATE_BARS,
    "scan_symbol": SCAN_SYMBOL,
    "conform_predictions": CONFORM_PREDICTIONS,
    "dedup_payloads": DEDUP_PAYLOADS,
    "prediction_freshness": PREDICTION_FRESHNESS,
    "slug_collision_check": SLUG_COLLISION_CHECK,
    "per_symbol_export": PER_SYMBOL_EXPORT,
    "repair_next_day_signal": REPAIR_NEXT_DAY_SIGNAL,
    "upsert_predictions": UPSERT_PREDICTIONS,
    "recover_missing_predictions": RECOVER_MISSING_PREDICTIONS,
}
