"""Bars of every landed response, parsed once and kept in a compact table.

Responses land as files, and a file stream with a checkpoint reads each file once.
What it parses is kept as *candidates*: for each symbol, provider and date the bar that
wins so far. A bar of a page after the first may still be dropped, as a failed earlier
page of its fetch may land after it, so those bars stay apart by fetch and page, and so
do the failed pages. Taking the winner of each group again changes nothing, so the table
does not depend on how files were split into batches, on their order, or on replays.

Every batch writes a folder of its own. After a number of them one more folder takes in
all candidates so far, and earlier folders are no longer read. Only folders that
were written to the end count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwell import schemas
from barwell.operators import pages
from barwell.plans.store import complete_folders
from barwell.sources import feeds

PART, BUCKET = "part", "bucket"
# Hash buckets of the symbol within a folder; a batch reads those of its symbols.
STATE_BUCKETS = 32
FOLD_EVERY = 16
KEY = ["symbol", "provider", "date", "of_fetch", "of_page"]
ORDER = ["fetched_at", "page", "position", "body_hash", "body_length"]
CANDIDATES = T.StructType([
    *[T.StructField(name, schemas.BARS[name].dataType) for name in ("symbol", "provider", "date")],
    T.StructField("of_fetch", T.TimestampType()),
    T.StructField("of_page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("body_hash", T.LongType()),
    T.StructField("body_length", T.IntegerType()),
    *[T.StructField(name, schemas.BARS[name].dataType) for name in pages.VALUES if name in schemas.BARS.names],
    T.StructField("adj_source", T.StringType()),
    T.StructField(PART, T.StringType()),
    T.StructField(BUCKET, T.IntegerType()),
])


def landed_files(root: str) -> str:
    """Glob of the payload files of a data folder: the table and any later-landed files."""
    return f"{root.rstrip('/')}/payloads*.parquet"


def payload_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source)


def batch_name(batch_id: int) -> str:
    return f"batch-{int(batch_id):012d}"


def symbol_bucket(symbol) -> F.Column:
    """Hash bucket of a normalised symbol."""
    return F.pmod(F.xxhash64(symbol), F.lit(STATE_BUCKETS)).cast("int")


def winners(rows: DataFrame) -> DataFrame:
    """The latest row of each group of candidates, by fetch, page and place in the body."""
    best = F.max(F.struct(*ORDER, *pages.VALUES)).alias("b")
    return rows.groupBy(*KEY).agg(best).select(*KEY, "b.*")


def candidates(parsed: DataFrame) -> DataFrame:
    """Winning bars of parsed responses, and a row without a date for each failed page."""
    failed = F.coalesce(F.col("http_status") != 200, F.lit(True))
    rows = feeds.explode_records(parsed).where(failed | F.coalesce("kept", F.lit(False)))
    first_page = F.coalesce((F.col("page") == 1) & F.col("date").isNotNull(), F.lit(False))
    return winners(rows.withColumns({
        "of_fetch": F.when(~first_page, F.col("fetched_at")), "of_page": F.when(~first_page, F.col("page")),
    }))


def surviving(rows: DataFrame) -> DataFrame:
    """Candidates that no failed earlier page of their fetch drops."""
    bars = rows.where(F.col("date").isNotNull())
    failures = rows.where(F.col("date").isNull()).groupBy(*pages.FETCH).agg(F.min("page").alias("failed_page"))
    later = bars.where(F.col("of_fetch").isNotNull()).join(failures, pages.FETCH, "left").where(
        F.col("failed_page").isNull() | (F.col("page") <= F.col("failed_page"))
    )
    return bars.where(F.col("of_fetch").isNull()).unionByName(later.drop("failed_page")).drop("of_fetch", "of_page")


class LandedBars:
    """The table of candidates at ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, fold_every: int = FOLD_EVERY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fold_every = int(fold_every)

    def _write(self, rows: DataFrame, name: str) -> None:
        bucketed = rows.withColumn(BUCKET, symbol_bucket(F.col("symbol"))).hint("rebalance", F.col(BUCKET))
        bucketed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(
            f"{self.path}/{PART}={name}"
        )

    def folders(self) -> list[str]:
        """The folders that hold all candidates: the last that took in all before it, and those after."""
        found = [name.removeprefix(f"{PART}=") for name in complete_folders(self.spark, self.path)]
        folded = max((name for name in found if name.startswith("all-")), default="all-")
        return [f"{self.path}/{PART}={name}" for name in found
                if name == folded or name.startswith("batch-") and name[6:] > folded[4:]]

    def rows(self, touched: DataFrame | None = None) -> DataFrame:
        """All candidates, or those of the symbols in ``touched``."""
        folders = self.folders()
        if not folders:
            return self.spark.createDataFrame([], CANDIDATES).drop(PART, BUCKET)
        rows = self.spark.read.schema(CANDIDATES).option("basePath", self.path).parquet(*folders)
        if touched is not None:
            buckets = [r[0] for r in touched.select(symbol_bucket(F.col("symbol"))).distinct().collect()]
            rows = rows.where(F.col(BUCKET).isin(buckets)).join(touched, "symbol", "left_semi")
        return rows.drop(PART, BUCKET)

    def bars(self, touched: DataFrame | None = None) -> DataFrame:
        """Bars of all landed fetches that may win their date, as ``pages.latest_bars`` takes them."""
        return surviving(self.rows(touched))

    def symbols_of(self, batch_id: int) -> DataFrame:
        """The symbols for which a batch brought candidates; no others can change."""
        folder = f"{self.path}/{PART}={batch_name(batch_id)}"
        return self.spark.read.schema(CANDIDATES).option("basePath", self.path).parquet(folder).select("symbol").distinct()

    def add(self, parsed: DataFrame, batch_id: int) -> None:
        """Keep the candidates of a batch; the same batch again replaces them."""
        self._write(candidates(parsed), batch_name(batch_id))
        if (int(batch_id) + 1) % self.fold_every == 0:
            self._write(winners(self.rows()), f"all-{int(batch_id):012d}")

    def extend(self, source: str, files_per_trigger: int | None = None) -> None:
        """Parse the files that landed since the last call, and no others."""
        query = (
            payload_stream(self.spark, source, files_per_trigger)
            .writeStream.foreachBatch(lambda batch, batch_id: self.add(feeds.parse_payloads(batch), batch_id))
            .option("checkpointLocation", f"{self.path}-checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
