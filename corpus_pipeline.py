"""Preparation of a document collection for training, from raw texts to packed sequences.

``STAGES`` names the steps in their order. Each takes ``(spark, docs, root)`` and returns
the documents it keeps with their columns; the last returns the packed pieces. Documents
may share an id or have none: no stage matches rows by id alone, and only exact copies of
id and text count as one document. A null text is an empty one. ``run`` applies all steps to a folder's documents, and writes
the result of each to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwell.llm import components, packing, queries, repeats, secrets, simhash, texts, toxicity


def with_length(docs: DataFrame, columns: list[str], like: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` counted anew, in the order and types of the columns before."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the folder's labels does not call toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.train(toxicity.examples(docs, labels)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the lowest id of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier one has too."""
    return with_length(repeats.without_repeats(docs), docs.columns, docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return with_length(secrets.without_secrets(docs), docs.columns, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of a folder's documents after all stages."""
    docs = texts.documents(spark, root)
    for _, stage in STAGES:
        docs = components.settled(stage(spark, docs, root))
    return docs
