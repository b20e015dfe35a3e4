"""Importance resampling of documents towards the word distribution of a target collection.

Runs of words are hashed to buckets and counted in arrays, once over all documents and
once over the target. A bucket's gain is the logarithm of how much more common it is in
the target, and a document's weight adds up the gains of its features. A random number
drawn from the document's id is added (the Gumbel distribution makes the highest sums a
sample without replacement), and the highest scores are drawn.

The last score to be drawn is found by a distributed quickselect: each turn takes a few
random rows as pivots, counts exactly how many rows lie before and at each, and goes on
with the rows between two of them. Only the rows drawn are then sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwell.llm import texts
from barwell.llm.components import settled
from barwell.llm.ordering import numbered

BUCKETS, LONGEST_RUN = 10_000, 1
MIN_WORDS, SHARE_PERCENT = 20, 10
SCALE, SEED = 1000, 2024
PIVOTS = 31
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"
# Letters A to Z become small ones; every other ASCII character but digits and letters parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def features(found: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of each run of 1 to ``longest`` words."""
    runs = list(found)
    for n in range(2, longest + 1):
        runs += [b" ".join(found[i:i + n]) for i in range(len(found) - n + 1)]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket; every task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = features(words(text.as_py()), longest, buckets)
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    plain = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    totals = np.zeros(buckets, np.int64)
    for row in plain.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(common: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """A whole number for each bucket: 1000 times the logarithm of its smoothed share in the target over that in all."""
    n = len(common)
    in_all, in_target = float(common.sum() + n), float(wanted.sum() + n)
    return np.array([
        math.floor(SCALE * math.log((t + 1.0) * in_all / ((s + 1.0) * in_target)))
        for s, t in zip(common.tolist(), wanted.tolist())], np.int64)


def luck(doc_id: int | None, seed: int = SEED) -> int:
    """A document's random number: the same one in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def scored(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""

    def row(doc_id: int | None, text: str) -> tuple:
        found = words(text)
        chosen = features(found, longest, len(gain))
        weight = int(gain[chosen].sum())
        return doc_id, len(found), len(chosen), weight, weight + luck(doc_id, seed)

    return texts.map_rows(texts.id_and_text(docs), SCORED, lambda: row)


def order_key() -> Column:
    """Ascending in the order of drawing: by falling score, then by rising id, rows without one last."""
    last = F.lit(2 ** 63 - 1)
    return F.struct((-F.col("score")).alias("score"), F.coalesce("doc_id", last).alias("doc_id"), F.col("row"))


def key_of(row: tuple) -> Column:
    return F.struct(F.lit(row[0]).cast("long").alias("score"), F.lit(row[1]).cast("long").alias("doc_id"), F.lit(row[2]).cast("long").alias("row"))


def select_key(keys: DataFrame, k: int, pivots: int = PIVOTS) -> tuple:
    """The k-th lowest ``key``, counted from 1; ``keys`` has at least k rows, all different."""
    left, turn = keys, 0
    while True:
        tried = left.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(pivots).collect()
        tried = sorted(tuple(r.key) for r in tried)
        counts = left.agg(*[
            F.count_if(test).alias(f"{name}_{i}") for i, pivot in enumerate(tried)
            for name, test in (("before", F.col("key") < key_of(pivot)), ("at", F.col("key") == key_of(pivot)))]).first()
        low, high, passed = None, None, 0
        for i, pivot in enumerate(tried):
            before, at = counts[f"before_{i}"], counts[f"at_{i}"]
            if before < k <= before + at:
                return pivot
            if before >= k:
                high = pivot
                break
            low, passed = pivot, before + at
        if low is not None:
            left = left.where(F.col("key") > key_of(low))
        if high is not None:
            left = left.where(F.col("key") < key_of(high))
        k, turn = k - passed, turn + 1


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document.

    Of the N documents with at least ``min_words`` words, ``share_percent * N / 100``
    (rounded down) are drawn; ``rank`` counts them from 1 by falling score, and is null for
    the others. Equal scores go by rising id, documents without an id last. Repeated rows
    are drawn one by one. A null or empty text has no words and weight 0. ``target`` needs a
    ``text`` column only; without any text in it all documents of a length weigh alike.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    rows = settled(scored(docs, gain, longest, seed).withColumn("row", F.monotonically_increasing_id()))
    fit = F.col("n_words") >= min_words
    count = rows.where(fit).count() * share_percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not count:
        return rows.select(*columns, unranked)
    last = key_of(select_key(rows.where(fit).select(order_key().alias("key")), count))
    drawn = fit & (order_key() <= last)
    ranked = numbered(rows.where(drawn).withColumn("key", order_key()), "rank", F.col("key"))
    return ranked.select(*columns, "rank").unionByName(rows.where(~drawn).select(*columns, unranked))
