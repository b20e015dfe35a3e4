"""Order-preserving packing of token streams into fixed training windows.

The documents of a task form one stream of ids. Windows are consecutive
stretches of it, so each id lies in exactly one window and documents keep their
order. Dynamic programming chooses the cuts: ends of documents are free, ends of
sentences cost little, other places cost more, and every padded id costs one.
The best start of a window is the cheapest earlier cut within reach, which a
monotone queue keeps at hand, so the work grows with the number of cuts.
"""

from __future__ import annotations

import functools
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwell.llm import bpe, texts

CAPACITY = 4096
END_ID = 2
WINDOWS_AT_A_TIME = 64  # the stream is packed in stretches of so many windows
SENTENCE_COST, INSIDE_COST = 4, 32
INSIDE_STEP = 64  # a cut inside a sentence is possible at every so many ids
SENTENCE_ENDS = (".", "!", "?")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def window_cuts(at: np.ndarray, cost: np.ndarray, capacity: int) -> list[int]:
    """The cheapest cuts of a stream, from its start to its last possible cut.

    ``at`` holds the possible cuts in ascending order, the first being 0 and none
    further than ``capacity`` from the one before; ``cost`` holds their costs.
    """
    places, costs = at.tolist(), cost.tolist()
    best, came = [0], [0]  # best[i]: lowest cost of the stream up to places[i]
    queue = deque([(0, 0, 0)])  # (cost plus place, index, place), ascending in all
    for i in range(1, len(places)):
        place = places[i]
        while queue[0][2] < place - capacity:
            queue.popleft()
        key, start, _ = queue[0]
        total = key + capacity - place + costs[i]
        best.append(total)
        came.append(start)
        key = total + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i, place))
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(places[i])
        i = came[i]
    return [0, *reversed(cuts)]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, and their costs; the lowest cost of a place holds."""
    sentences = np.flatnonzero(sentence_ends[ids]) + 1
    inside = np.arange(INSIDE_STEP, len(ids) + 1, INSIDE_STEP)
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[inside], cost[sentences], cost[ends], cost[0] = INSIDE_COST, SENTENCE_COST, 0, 0
    cost[-1] = max(cost[-1], 0)
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def binary_cuts(start: int, end: int) -> list[int]:
    """Cuts of a rest into windows whose lengths are powers of two, which need no padding."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


class LibraryEncoder(bpe.WordEncoder):
    """An encoder that leaves the merging of each new word to the ``tokenizers`` library."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.model = self.library.model

    def encode_word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1").translate(self.to_characters)
        return b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(text)])


class Stream:
    """The ids of a task that are not packed yet, and the documents they belong to."""

    def __init__(self, first_sequence: int, capacity: int, sentence_ends: np.ndarray):
        self.sequence, self.capacity, self.sentence_ends = first_sequence, capacity, sentence_ends
        self.parts: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, start, ids of the document, ids
        self.held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.parts.append((doc_id, 0, len(ids), ids))
        self.held += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """The pieces of all windows that are settled; at the end, of everything."""
        if not self.held:
            return []
        ids = np.concatenate([p[3] for p in self.parts])
        ends = np.cumsum([len(p[3]) for p in self.parts])
        cuts = window_cuts(*possible_cuts(ids, ends, self.sentence_ends), self.capacity)
        # Later documents can still fill the last window; at the end it is cut into unpadded ones.
        cuts = cuts[:-1]
        if last:
            cuts += binary_cuts(cuts[-1], len(ids))
        return self.cut(cuts)

    def cut(self, cuts: list[int]) -> list[tuple]:
        pieces, rest, at, window = [], [], 0, 1
        for doc_id, start, total, ids in self.parts:
            done = 0
            while done < len(ids) and window < len(cuts):
                n = min(len(ids) - done, cuts[window] - at)
                crc = zlib.crc32(ids[done:done + n].tobytes())
                pieces.append((doc_id, start + done, n, crc, total, self.sequence, at - cuts[window - 1]))
                done, at = done + n, at + n
                if at == cuts[window]:
                    window, self.sequence = window + 1, self.sequence + 1
            if done < len(ids):
                rest.append((doc_id, start + done, total, ids[done:]))
        self.parts, self.held = rest, sum(len(p[3]) for p in rest)
        return pieces


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> LibraryEncoder:
    """The encoder, built once in each Python process."""
    return LibraryEncoder(definition)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents in sequences of at most ``capacity`` ids.

    Each document's ids are followed by ``end_id``; a null or empty text is that id
    alone. Sequences whose length is a power of two need no padding. A piece's
    ``start`` counts the ids of its document before it, and its ``offset`` those of
    its sequence. Sequence ids are unique, and the same in a repeated task. Repeated
    rows are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe.definition(tokenizer_path))
    arrow = to_arrow_schema(StructType.fromDDL(PIECES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder(shared.value)
        ends = np.zeros(1 << 17, bool)
        ends[[int.from_bytes(vocabulary.encode(x), "little") for x in SENTENCE_ENDS]] = True
        stream = Stream(TaskContext.get().partitionId() << 40, capacity, ends)
        last = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream.add(doc_id, np.concatenate([np.frombuffer(vocabulary.encode(text.as_py()), "<u4"), last]))
                if stream.held >= WINDOWS_AT_A_TIME * capacity:
                    yield texts.record_batch(stream.pack(last=False), arrow)
        yield texts.record_batch(stream.pack(last=True), arrow)

    return texts.id_and_text(docs).mapInArrow(run, PIECES)
