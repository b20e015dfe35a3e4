"""Shrinking the table of landed responses to those that still supply a bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwell import schemas
from barwell.functions import symbols
from barwell.operators import pages
from barwell.plans.store import stage
from barwell.sources import feeds

RESPONSE = feeds.IDENTITY
ORDER = ["fetched_at", "page", "position", "body_hash", "body_length", "symbol_raw", "http_status"]
CURRENT, ARCHIVED = "current", "archived"


def suppliers(parsed: DataFrame) -> DataFrame:
    """The responses whose bars win their date, with the number of those bars as ``current_bars``."""
    best = F.max(F.struct(*ORDER)).alias("b")
    bars = pages.surviving_bars(parsed).groupBy("symbol", "provider", "date").agg(best).select("provider", "b.*")
    return bars.groupBy(*RESPONSE).agg(F.count(F.lit(1)).alias("current_bars"))


def identified(responses: DataFrame) -> DataFrame:
    """Landed responses with the columns that tell them apart without their bodies."""
    return responses.withColumns({
        "symbol_raw": F.col("symbol"), "body_hash": F.xxhash64("body"), "body_length": F.length("body")})


def compact_landing(payloads: DataFrame, distinct: DataFrame, out: str, work_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Divide landed responses into the table that still supplies bars and an archive.

    ``payloads`` are all landed rows and ``distinct`` the same without exact repeats. Returns the
    compacted table, the archive and, for each row of the compacted one, ``current_bars`` beside
    its identity. Combining pages over the compacted table gives the same bars as before.

    Both tables are parts of the new folder ``out`` and are committed by one write, whose success
    marker comes last. Until then, and if the job stops midway, the landing
    table is the one to read; this function never changes or deletes it.
    """
    found = suppliers(feeds.parse_payloads(payloads))
    kept = stage(payloads.sparkSession, found, f"{work_dir}/suppliers", found.schema)
    # Only responses with status 200 supply bars, so no key column of a match is null.
    marked = identified(distinct).join(kept, RESPONSE, "left")
    state = F.when(F.col("current_bars").isNull(), ARCHIVED).otherwise(CURRENT)
    marked.select(*schemas.PAYLOAD_COLUMNS, state.alias("state")).write.mode("errorifexists").partitionBy("state").parquet(out)
    schema = T.StructType([*schemas.PAYLOADS.fields, T.StructField("state", T.StringType())])
    both = payloads.sparkSession.read.schema(schema).parquet(out)
    current, archived = (both.where(F.col("state") == name).drop("state") for name in (CURRENT, ARCHIVED))
    return current, archived, kept


def current_responses(current: DataFrame, kept: DataFrame) -> DataFrame:
    """What each response of the compacted table still supplies, and the size of its body."""
    return identified(current).join(kept, RESPONSE).select(
        symbols.normalize(F.col("symbol")).alias("symbol"), "provider", "page", "fetched_at", "current_bars",
        F.octet_length("body").cast("bigint").alias("body_bytes"))
