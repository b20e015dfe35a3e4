"""Reading the landed and stored tables of a data folder with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwell import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its fixed schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payloads")


def placed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The landed responses with ``place``: the file and row that hold them."""
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    return payloads(spark, root).select("*", place)


def price_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def signal_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "signal_history")


def watchlists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlists")


def provider_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "provider_settings")


def backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "backfill_requests")
