"""Landing health: repeats, usability, dropped records and per-record diagnostics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwell.functions import dates, numbers
from barwell.sources import feeds

REASONS = ("ok", "status", "no_series", "no_bars")


def classified(parsed: DataFrame) -> DataFrame:
    """One row per distinct response with record counts and its usability reason.

    ``reason`` is ``status`` for a failed request or missing body, ``no_series``
    when the provider's reader does not accept the body (unknown providers
    included), ``no_bars`` when it keeps no record, else ``ok``. Exact repeats
    are removed on the response identity; the record arrays are counted before
    the shuffle, so only small rows move.
    """
    kept = F.size(F.filter("records", lambda r: r.getField("kept")))
    reason = (
        F.when(~F.col("status_ok"), "status")
        .when(~F.col("accepted"), "no_series")
        .when(F.col("kept") == 0, "no_bars")
        .otherwise("ok")
    )
    return (
        parsed.select(*feeds.IDENTITY, "symbol", "status_ok", "accepted",
                      F.size("records").cast("bigint").alias("records"), kept.cast("bigint").alias("kept"))
        .dropDuplicates(feeds.IDENTITY)
        .withColumn("reason", reason)
    )


def usable_payloads(parsed: DataFrame) -> DataFrame:
    """Usability of each distinct landed response, with the reason."""
    return classified(parsed).select(
        "symbol", "provider", "page", "fetched_at", "http_status",
        (F.col("reason") == "ok").alias("usable"), "reason",
    )


def drop_malformed_bars(parsed: DataFrame) -> DataFrame:
    """Per distinct usable-shaped response: records, records kept and records dropped."""
    return (
        classified(parsed)
        .where(F.col("reason").isin("ok", "no_bars"))
        .select(
            "symbol", "provider", "page", "fetched_at", "records", "kept",
            (F.col("records") - F.col("kept")).alias("dropped"),
        )
    )


def bad_record_quarantine(parsed: DataFrame) -> DataFrame:
    """Every record a feed reader drops, by its 1-based place in its response."""
    rejected = feeds.explode_records(parsed).where(F.col("position").isNotNull() & ~F.col("kept"))
    return rejected.select("symbol", "provider", "page", "fetched_at", "position", "date_text")


def bar_dates(parsed: DataFrame) -> DataFrame:
    """Each feed's distinct raw date texts and the UTC calendar date they stand for."""
    return (
        feeds.explode_records(parsed)
        .where(F.col("date_text").isNotNull())
        .select("provider", "date_text", "date")
        .dropDuplicates(["provider", "date_text"])
    )


def volume_texts(parsed: DataFrame) -> DataFrame:
    """Distinct Volume texts of well-shaped CSV lines and the whole numbers they give."""
    return (
        feeds.explode_records(parsed)
        .where(F.col("provider").isin(feeds.STOOQ, feeds.YAHOO) & F.coalesce(F.col("shape_ok"), F.lit(False)))
        .select("volume_text")
        .dropDuplicates()
        .select("volume_text", numbers.to_volume(F.col("volume_text")).alias("volume"))
    )


def field_defaults(parsed: DataFrame) -> DataFrame:
    """Per Alpha Vantage day entry: expected fields absent and whether the entry survives."""
    entries = feeds.explode_records(parsed).where(
        F.col("provider").isin(feeds.ALPHAVANTAGE_CRYPTO, feeds.ALPHAVANTAGE_EQUITY)
        & F.coalesce(F.col("entry_ok"), F.lit(False))
    )
    return entries.select(
        "symbol", "provider", "fetched_at", "page", "date", "absent_fields",
        F.when(F.col("kept"), "kept").otherwise("dropped").alias("outcome"),
    )


def payload_status_report(parsed: DataFrame) -> DataFrame:
    """Responses per provider and UTC landing day, by usability reason."""
    rows = classified(parsed).withColumn("fetch_date", dates.utc_date(F.col("fetched_at")))
    return status_counts(rows)


def status_counts(rows: DataFrame) -> DataFrame:
    """Counts of classified responses per provider and landing day."""
    def n(reason: str) -> Column:
        return F.count_if(F.col("reason") == reason).cast("bigint")

    return rows.groupBy("provider", "fetch_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        n("ok").alias("ok"),
        n("status").alias("status_errors"),
        n("no_series").alias("no_series"),
        n("no_bars").alias("no_bars"),
    )


def provider_health(parsed: DataFrame) -> DataFrame:
    """Per provider and UTC landing month: responses, usable share and bars per usable response.

    Helps choose the provider order: a provider whose responses are often
    unusable, or thin when usable, should not be tried first.
    """
    rows = classified(parsed).withColumn(
        "month", F.trunc(dates.utc_date(F.col("fetched_at")), "month")
    )
    usable = F.col("reason") == "ok"
    return rows.groupBy("provider", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(usable).cast("bigint").alias("usable"),
        (F.count_if(usable) / F.count(F.lit(1))).alias("usable_share"),
        F.avg(F.when(usable, F.col("kept"))).alias("bars_per_usable"),
    )
