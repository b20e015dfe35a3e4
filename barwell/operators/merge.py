"""Key-based merges of a batch into a stored table, and the prediction rows a merge affects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwell.functions import symbols
from barwell.schemas import BAR_COLUMNS, PRICE_COLUMNS


class BatchKeyError(ValueError):
    """A batch holds a null or repeated key and cannot be merged."""


def bad_keys(batch: DataFrame, date_col: str) -> DataFrame:
    """Keys of ``batch`` that are null or held by more than one row."""
    keyed = batch.select(symbols.normalize(F.col("symbol")).alias("symbol"), F.col(date_col).alias("day"))
    counts = keyed.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("symbol").isNull() | F.col("day").isNull() | (F.col("rows") > 1))


def check_batch(batch: DataFrame, date_col: str) -> None:
    """Refuse a batch with null or repeated ``(symbol, date_col)`` keys."""
    found = bad_keys(batch, date_col).limit(1).collect()
    if found:
        row = found[0]
        raise BatchKeyError(
            f"batch key ({row['symbol']}, {row['day']}) is null or repeated ({row['rows']} rows)"
        )


def upsert(target: DataFrame, batch: DataFrame, date_col: str) -> DataFrame:
    """Every target row whose (normalised symbol, date) is not in the batch, plus the batch.

    A matched key's stored rows, repeats included, are all replaced by the
    batch row, even where batch values are null; nothing else is removed.
    Applying the same batch again changes nothing.
    """
    keys = batch.select(symbols.normalize(F.col("symbol")).alias("_key"), F.col(date_col)).distinct()
    kept = (
        target.withColumn("_key", symbols.normalize(F.col("symbol")))
        .join(keys, ["_key", date_col], "left_anti")
        .select(*target.columns)
    )
    return kept.unionByName(batch.select(*target.columns))


def conform_prices(bars: DataFrame, load_ts: F.Column) -> DataFrame:
    """Stored price schema and column order for chosen bars, stamped with ``load_ts``.

    A bar table lacking any price column is an error rather than a partial result.
    """
    missing = [c for c in BAR_COLUMNS if c not in bars.columns and c not in ("provider", "page", "fetched_at")]
    if missing:
        raise ValueError(f"bars lack price columns: {missing}")
    return bars.select(
        F.col("symbol").cast("string"),
        F.col("date").cast("date"),
        *[F.col(c).cast("double") for c in ["open", "high", "low", "close", "adj_close"]],
        F.col("volume").cast("bigint"),
        load_ts.cast("timestamp").alias("load_ts"),
    ).select(*PRICE_COLUMNS)


def changed_rows(series: DataFrame, batch_keys: DataFrame, stored_predictions: DataFrame) -> DataFrame:
    """Series keys that need new predictions.

    Those are the rows whose key the batch wrote, and the rows without a stored
    prediction of the same (normalised symbol, as_of), such as those left by a
    run stopped between the price and the prediction writes.
    """
    have = stored_predictions.select(
        symbols.normalize(F.col("symbol")).alias("symbol"), F.col("as_of").alias("date")
    ).distinct()
    lacking = series.select("symbol", "date").join(have, ["symbol", "date"], "left_anti")
    written = batch_keys.select(symbols.normalize(F.col("symbol")).alias("symbol"), "date")
    return written.unionByName(lacking).distinct()


def affected_rows(series: DataFrame, changed: DataFrame, reach: int) -> DataFrame:
    """Series rows whose predictions a change touches, per symbol.

    From one row before the first changed row (its next-day label moves) to
    ``reach - 1`` rows after the last (their windows see the change), counted
    in rows of the series and clipped to it. Output: ``symbol, as_of``.
    """
    flagged = series.select("symbol", "date").join(
        changed.select("symbol", "date").withColumn("_changed", F.lit(True)), ["symbol", "date"], "left"
    )
    w = Window.partitionBy("symbol").orderBy("date")
    whole = Window.partitionBy("symbol")
    marked = flagged.withColumn("_seq", F.row_number().over(w))
    marked = marked.withColumn("_lo", F.min(F.when(F.col("_changed"), F.col("_seq"))).over(whole)).withColumn(
        "_hi", F.max(F.when(F.col("_changed"), F.col("_seq"))).over(whole)
    )
    return marked.where(
        F.col("_lo").isNotNull() & F.col("_seq").between(F.col("_lo") - 1, F.col("_hi") + int(reach) - 1)
    ).select("symbol", F.col("date").alias("as_of"))


def predictions_around(series: DataFrame, changed: DataFrame, fast: int, slow: int,
                       run_ts, whole_span: bool = True) -> DataFrame:
    """Fresh predictions for the rows a change affects, in one pass over the series.

    The change flags join the series on its key, and the signal windows and
    the per-symbol span of changes share one partitioning by symbol, so the
    series is shuffled once. Rows that no window or label of that span reads are
    left out before anything is scored. Rows run from one before the first changed row
    to ``max(fast, slow) - 1`` after the last, as in ``affected_rows``. Without
    ``whole_span``, rows between changes that no change reaches are left out.
    """
    from barwell.functions import lineage
    from barwell.operators import signals

    reach = max(int(fast), int(slow))
    flagged = series.join(
        changed.select("symbol", "date").distinct().withColumn("_changed", F.lit(True)), ["symbol", "date"], "left"
    )
    whole = Window.partitionBy("symbol")
    ordered = whole.orderBy("date")

    def with_span(rows: DataFrame, frame: Window) -> DataFrame:
        place = F.when(F.col("_changed"), F.col("_place"))
        return rows.withColumns({"_lo": F.min(place).over(frame), "_hi": F.max(place).over(frame)})

    placed = with_span(flagged.withColumn("_place", F.row_number().over(ordered)), whole)
    read = placed.where(F.col("_place").between(F.col("_lo") - reach, F.col("_hi") + reach))
    scored = signals.with_signals(read, fast, slow)
    if not whole_span:
        scored = with_span(scored, ordered.rowsBetween(1 - reach, 1))
    spanned = scored.where(
        F.col("_lo").isNotNull() & F.col("_place").between(F.col("_lo") - 1, F.col("_hi") + reach - 1)
    )
    return signals.conform_predictions(
        spanned.withColumnRenamed("date", "as_of")
        .withColumn("model_version", lineage.model_version(int(fast), int(slow)))
        .withColumn("load_ts", lineage.run_stamp(run_ts))
    )
