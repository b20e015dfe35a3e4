"""Words, hashes and row functions shared by the document operators.

A word is a longest run of characters other than the space and the ASCII
controls 9 to 13; ``bytes.split`` splits UTF-8 text in exactly that way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WHITE = r"\x20\x09-\x0D"
ROWS_AT_A_TIME = 500


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only ``doc_id`` (as long), ``text`` (null as empty) and ``more``, so that no other column can clash."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def words(text: str) -> list[bytes]:
    return text.encode().split()


def word_hashes(found: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64)


def window_hashes(hashes: np.ndarray, length: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive hashes, by joining runs of doubling length."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    run, run_length, out, out_length = hashes, 1, None, 0
    while True:
        if length & run_length:
            if out is None:
                out, out_length = run, run_length
            else:
                n = len(hashes) - out_length - run_length + 1
                factor = np.uint64(pow(multiplier, run_length, 1 << 64))
                out, out_length = out[:n] * factor + run[out_length:out_length + n], out_length + run_length
        if out_length == length:
            return mixed(out)
        factor = np.uint64(pow(multiplier, run_length, 1 << 64))
        n = len(run) - run_length
        run, run_length = run[:n] * factor + run[run_length:], 2 * run_length


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every output bit depending on every input bit."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def map_rows(frame: DataFrame, schema: str, start: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """One output row for each input row, computed in Arrow batches.

    ``start`` runs once in each task and returns the function of a row's values,
    so models and automata are built once and not for each batch.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                columns = [c.to_pylist() for c in batch.slice(at, ROWS_AT_A_TIME).columns]
                yield record_batch([row(*values) for values in zip(*columns)], arrow)

    return frame.mapInArrow(run, schema)


def map_batches(docs: DataFrame, start: Callable[[], Callable[[list], tuple[list | None, list | None]]]) -> DataFrame:
    """The documents with all their columns, after a function of their texts.

    For the texts of a batch (null as empty) the function gives which rows stay and
    what their texts become; none for either leaves it as it is. A null text stays null.
    """
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = start()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(at, ROWS_AT_A_TIME)
                found = batch.column(place).to_pylist()
                stay, become = change([text or "" for text in found])
                if become is not None:
                    become = [None if old is None else new for old, new in zip(found, become)]
                    batch = batch.set_column(place, batch.schema.field(place), pa.array(become, batch.schema.field(place).type))
                yield batch if stay is None else batch.filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def span_digest(spans: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` of each (start, end, kind), joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
