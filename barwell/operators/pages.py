"""Combining landed pages and repeated fetches into one bar per symbol, provider and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwell.schemas import BAR_COLUMNS
from barwell.sources import feeds

FETCH = ["symbol", "provider", "fetched_at"]
VALUES = ["open", "high", "low", "close", "adj_close", "volume", "adj_source"]


def failed_pages(parsed: DataFrame) -> DataFrame:
    """Per fetch, the first page whose response failed (null or non-200 status)."""
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True))
    return parsed.where(failed).groupBy(*FETCH).agg(F.min("page").alias("failed_page"))


def interrupted_fetches(parsed: DataFrame) -> DataFrame:
    """The first failed page of each fetch that has landed pages after it.

    Most failed fetches have a single page and drop nothing, so few rows are left
    to join with the bars. A page without a number counts as a later one.
    """
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True))
    page = F.coalesce("page", F.lit(2**31 - 1))
    fetches = parsed.where(failed | (page > 1)).groupBy(*FETCH).agg(
        F.min(F.when(failed, F.col("page"))).alias("failed_page"), F.max(F.when(~failed, page)).alias("_last")
    )
    return fetches.where(F.col("_last") > F.col("failed_page")).drop("_last")


def surviving_bars(parsed: DataFrame) -> DataFrame:
    """Bars of every fetch, without the pages that follow a failed page of the same fetch.

    A fetch is ``(symbol, provider, fetched_at)``. Pages before the failed one
    stay, as a client paging forward would have stopped there. The failure
    table has one small row per interrupted fetch; the planner broadcasts it while it
    fits the broadcast threshold and sort-merge joins it beyond that.
    """
    bars = feeds.bar_rows(parsed)
    return bars.join(interrupted_fetches(parsed), FETCH, "left").where(
        F.col("failed_page").isNull() | (F.col("page") <= F.col("failed_page"))
    ).drop("failed_page")


def latest_bars(bars: DataFrame, keep_source: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One bar per (symbol, provider, date): the latest fetch wins.

    ``carry`` names further columns to keep, each with one value per symbol.

    Ties go to the higher page, then to the record later in the body; the
    remaining values break any further tie, so the result does not depend on
    input order. Exact repeats of a response give identical bars and need no
    separate pass. The choice is a grouped maximum, which aggregates map-side
    before the shuffle, so frequently polled symbols collapse early.
    """
    order = [c for c in ["fetched_at", "page", "position", "body_hash", "body_length"] if c in bars.columns]
    best = F.max(F.struct(*order, *VALUES)).alias("b")
    combined = bars.groupBy("symbol", "provider", "date", *carry).agg(best).select(
        "symbol", "provider", F.col("b.page").alias("page"), F.col("b.fetched_at").alias("fetched_at"),
        "date", *[F.col(f"b.{c}").alias(c) for c in VALUES], *carry,
    )
    columns = [*BAR_COLUMNS, "adj_source"] if keep_source else BAR_COLUMNS
    return combined.select(*columns, *carry)


def combine_pages(parsed: DataFrame, keep_source: bool = False) -> DataFrame:
    """One bar per (symbol, provider, date) from every landed page and fetch."""
    return latest_bars(surviving_bars(parsed), keep_source)
