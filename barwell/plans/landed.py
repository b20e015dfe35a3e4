"""Landed responses and their bars, each kept once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwell.plans.store import stage
from barwell.schemas import PAYLOAD_COLUMNS


def response_ids(body: str = "body") -> dict[str, F.Column]:
    """Two hashes of all columns of a response, 128 bits together; nulls count as values of their own."""
    values = [F.col(c) for c in PAYLOAD_COLUMNS if c != "body"]
    every = [*values, *[v.isNull() for v in values], F.col(body), F.col(body).isNull()]
    return {"_id": F.xxhash64(*every), "_other_id": F.xxhash64(F.lit(1), *every)}


def distinct_responses(placed: DataFrame, work_dir: str) -> DataFrame:
    """Landed responses without exact repeats, of which the one that is first by ``place`` stays.

    ``placed`` has the payload columns and ``place``, which tells rows apart in every scan. One
    pass hashes all responses and writes, for each that has repeats, where the first one is.
    A second pass leaves the others out before anything is parsed, so neither bodies nor
    bars are shuffled as long as the planner can broadcast that list.
    """
    ids = response_ids()
    copies = placed.select("place", *[value.alias(name) for name, value in ids.items()]).groupBy(*ids).agg(
        F.min("place").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    repeated = copies.where(F.col("_n") > 1).drop("_n")
    first = stage(placed.sparkSession, repeated, f"{work_dir}/repeated-responses", repeated.schema)
    return placed.withColumns(ids).join(first, list(ids), "left").where(
        F.col("_first").isNull() | (F.col("_first") == F.col("place"))
    ).select(*PAYLOAD_COLUMNS)
