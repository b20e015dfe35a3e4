"""Stored price and prediction tables as year-partitioned Parquet.

A table is a folder partitioned by ``year`` of its date column. A merge
rewrites only the years its batch touches: the merged rows of those years (all
symbols) are first written to a run-scoped staging folder, then swapped in
with a dynamic partition overwrite, so no write reads the files it replaces.
One writer per table at a time; the swap is per year, not across years.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwell import schemas
from barwell.functions import symbols
from barwell.operators import merge

YEAR = "year"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty folder as a sign that a step is done."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write was committed, in order."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(name for name in names if exists(spark, f"{path}/{name}/_SUCCESS"))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging); never called on input paths."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def with_year(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(YEAR, T.IntegerType())])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    date_col: str


PRICE_SPEC = TableSpec("prices", schemas.PRICES, "date")
PREDICTION_SPEC = TableSpec("predictions", schemas.PREDICTIONS, "as_of")


class Table:
    """One year-partitioned table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.spec.schema.fields]

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def ensure(self) -> bool:
        """Create the table empty if absent; an existing table is left alone. True if created."""
        if self.exists():
            return False
        empty = self.spark.createDataFrame([], with_year(self.spec.schema))
        empty.write.mode("errorifexists").partitionBy(YEAR).parquet(self.path)
        return True

    def read(self, years: list[int] | None = None) -> DataFrame:
        """Rows in the fixed schema; ``years`` prunes partitions."""
        df = self.spark.read.schema(with_year(self.spec.schema)).parquet(self.path)
        if years is not None:
            df = df.where(F.col(YEAR).isin(list(years)))
        return df.select(*self.columns)

    def add_year(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns).withColumn(YEAR, F.year(F.col(self.spec.date_col)).cast("int"))

    def overwrite(self, df: DataFrame, staged: bool = True) -> None:
        """Replace the whole table with ``df``.

        ``df`` is staged first so it may read this very table; with
        ``staged=False`` (for rows from elsewhere) it is written directly.
        """
        if not staged:
            self.add_year(df).write.mode("overwrite").partitionBy(YEAR).parquet(self.path)
            return
        staging = f"{self.path}-staging-{uuid.uuid4().hex}"
        self.add_year(df).write.mode("overwrite").partitionBy(YEAR).parquet(staging)
        staged = self.spark.read.schema(with_year(self.spec.schema)).parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(YEAR).parquet(
            self.path
        )
        remove_own(self.spark, staging)

    def write_years(self, df: DataFrame, staging: str) -> None:
        """Replace the year partitions present in ``df`` with its rows.

        ``df`` must hold the complete content of each year it touches. It is
        written to ``staging`` first and read back from there, so it may be
        derived from this very table.
        """
        self.add_year(df).write.mode("overwrite").partitionBy(YEAR).parquet(staging)
        staged = self.spark.read.schema(with_year(self.spec.schema)).parquet(staging)
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(YEAR).parquet(
            self.path
        )

    def years_of(self, df: DataFrame) -> list[int]:
        """Distinct years of ``df``'s dates; at most one per calendar year."""
        rows = df.select(F.year(F.col(self.spec.date_col)).alias("y")).distinct().collect()
        return sorted(r["y"] for r in rows if r["y"] is not None)

    def profile(self, batch: DataFrame) -> tuple[int, list[int], int]:
        """Row count, distinct years and number of null or repeated keys of a batch, in one pass."""
        keyed = batch.select(
            symbols.normalize(F.col("symbol")).alias("_k"), F.col(self.spec.date_col).alias("_d")
        )
        per_key = keyed.groupBy("_k", "_d").agg(F.count(F.lit(1)).alias("_n"))
        row = per_key.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
            F.collect_set(F.year("_d")).alias("years"),
            F.count_if(F.col("_k").isNull() | F.col("_d").isNull() | (F.col("_n") > 1)).alias("bad"),
        ).first()
        return int(row["rows"]), sorted(row["years"]), int(row["bad"])

    def merge(self, batch: DataFrame, staging: str) -> int:
        """Upsert a frozen batch by (normalised symbol, date); returns the batch row count.

        Refuses null or repeated batch keys. Rewrites only the touched years,
        and removes its staging folder once the swap is done.
        """
        rows, years, bad = self.profile(batch)
        if bad:
            merge.check_batch(batch, self.spec.date_col)
        if not years:
            return rows
        current = self.read(years)
        merged = merge.upsert(current, batch.select(*self.columns), self.spec.date_col)
        self.write_years(merged, staging)
        remove_own(self.spark, staging)
        return rows

    def differing_years(self, old: DataFrame, new: DataFrame) -> list[int]:
        """Years in which two sets of rows differ in more than their load stamps.

        Each year's rows are compared by their number and the sums of two 64-bit hashes
        of each row, so only a few sums per year are shuffled.
        """
        values = [F.col(c) for c in self.columns if c != "load_ts"]
        every = [*values, *[v.isNull() for v in values]]
        hashes = [F.xxhash64(*every), F.xxhash64(F.lit(1), *every)]

        def signed(rows: DataFrame, sign: int) -> DataFrame:
            parts = [F.lit(1), *hashes]
            return rows.select(
                F.year(self.spec.date_col).alias("y"),
                *[(part.cast("decimal(20,0)") * sign).alias(f"_{i}") for i, part in enumerate(parts)],
            )

        sums = signed(old, 1).unionByName(signed(new, -1)).groupBy("y").agg(
            *[F.sum(f"_{i}").alias(f"_{i}") for i in range(3)]
        )
        differ = sums.where((F.col("_0") != 0) | (F.col("_1") != 0) | (F.col("_2") != 0))
        return sorted(r["y"] for r in differ.collect() if r["y"] is not None)

    def replace_rows(self, old: DataFrame, rows: DataFrame, staging: str) -> None:
        """Put ``rows`` in the place of ``old``, all stored rows of some symbols.

        Only years in which the two differ are rewritten; in the others the stored
        rows stay with their load stamps.
        """
        date_col = self.spec.date_col
        years = self.differing_years(old, rows)
        if not years:
            return
        current = self.read(years).withColumn("_key", symbols.normalize(F.col("symbol")))
        drop = old.select(symbols.normalize(F.col("symbol")).alias("_key")).distinct()
        kept = current.join(drop, "_key", "left_anti").select(*self.columns)
        fresh = rows.select(*self.columns).where(F.year(date_col).isin(years))
        self.write_years(kept.unionByName(fresh), staging)
        remove_own(self.spark, staging)


class Store:
    """The price and prediction tables of one deployment, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prices = Table(spark, f"{self.root}/prices", PRICE_SPEC)
        self.predictions = Table(spark, f"{self.root}/predictions", PREDICTION_SPEC)

    def ensure(self) -> None:
        self.prices.ensure()
        self.predictions.ensure()

    def import_tables(self, prices: DataFrame | None, predictions: DataFrame | None) -> None:
        """Load existing tables (stored elsewhere) into the store layout, rows unchanged."""
        if prices is not None:
            self.prices.overwrite(prices, staged=False)
        if predictions is not None:
            self.predictions.overwrite(predictions, staged=False)
        self.ensure()


def stage(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` to a run-scoped ``path`` (replacing it) and read it back frozen.

    Later changes to stored tables do not change the staged rows, and the
    lineage of whatever follows starts at this copy.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
