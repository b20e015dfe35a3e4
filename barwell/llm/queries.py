"""The document operators applied to the ``documents`` table of a data folder.

Each function takes ``(spark, root)`` and returns one row for every document (packing:
for every piece), with digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwell.llm import (
    bpe, licenses, mixing, packing, privacy, quality, repeats, resampling, secrets, simhash, sketches, texts, toxicity)

VOCABULARY_FILE = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return bpe.encoding_digests(texts.documents(spark, root), tokenizer_path())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document are left once passages seen earlier are removed."""
    left = repeats.remove_repeats(texts.documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and revealing terms in every document, with a digest of what patterns find."""
    found = privacy.find_personal_data(texts.documents(spark, root))
    return found.select("doc_id", *[f"n_{kind}" for kind in privacy.KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with a digest of those found by patterns alone."""
    found = secrets.find_secrets(texts.documents(spark, root))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_confirmed")


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how near they are."""
    return sketches.edit_report(texts.documents(spark, root))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(texts.documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, by a model of the labels outside the held-out third."""
    docs = texts.documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = toxicity.train(toxicity.examples(docs, labels))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document, with the share of the notice that it holds."""
    return licenses.find_licenses(texts.documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in training sequences of at most 4096."""
    return packing.pack(texts.documents(spark, root), tokenizer_path())


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality.ledger(texts.documents(spark, root))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v2").alias("kept"), "failures")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a curriculum takes of every document, and when, in training order."""
    return mixing.mix(texts.documents(spark, root))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the tenth drawn by that."""
    drawn = resampling.resample(texts.documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
