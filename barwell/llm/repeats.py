"""Removal of passages that repeat across and within documents.

A window is a fixed number of consecutive words; every word of a window that also
starts earlier in the corpus is removed. Documents are dealt to shards of bounded size
once. Phrases are chosen by their hash, so that every window holds one and equal windows
the same one. A phrase recurs if it is chosen twice in a shard or also in another one.
Each shard compiles an Aho-Corasick automaton of its recurring phrases and streams its
documents through it to locate every occurrence. Only windows around occurrences are
compared, within a shard and between shards, by 128-bit hashes of their words. A shard
sends each phrase and window once, so a passage in very many documents costs as many
rows as there are shards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwell.llm import texts

WINDOW, PHRASE = 20, 5
SHARD_CHARACTERS = 8_000_000
BUCKET_WINDOWS = 500_000
OTHER_MULTIPLIER = 0xC2B2AE3D27D4EB4F
SPACED_WORD = re.compile(f"[^{texts.WHITE}]+[{texts.WHITE}]*")
MESSAGE = pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), ("data", pa.binary())])
# A window by two hashes of its words, its document, and its first word's place in the shard.
WINDOWS = np.dtype([("first", "<u8"), ("second", "<u8"), ("doc_id", "<i8"), ("place", "<u4")])
HITS = np.dtype([("end", "<i8"), ("elsewhere", "<i8")])


def chosen_phrases(hashes: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """Starts of phrases that have the lowest hash in some window."""
    found = texts.window_hashes(hashes, phrase)
    reach = window - phrase + 1
    if len(found) < reach:
        return np.empty(0, np.int64)
    near = np.lib.stride_tricks.sliding_window_view(found, reach)
    return np.unique(near.argmin(1) + np.arange(len(near)))


def runs(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """For each of ``total`` places, whether a run of ``length`` from one of the starts covers it."""
    edges = np.zeros(total + length + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return edges.cumsum()[:total] > 0


def messages(shard: int, keys: np.ndarray, data: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A shard's items dealt by their hash to ``buckets``, each bucket's packed in one row."""
    place = (keys >> np.uint64(20)).astype(np.int64) % buckets
    order = np.argsort(place, kind="stable")
    used, starts = np.unique(place[order], return_index=True)
    parts = np.split(data[order], starts[1:]) if len(used) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int64()), pa.array(np.full(len(used), shard), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())], schema=MESSAGE)


def own_message(shard: int, places: np.ndarray) -> pa.RecordBatch:
    """Places that a shard sends to itself, past all buckets."""
    return texts.record_batch([(-1 - shard, shard, gaps(places))], MESSAGE)


def gaps(places: np.ndarray) -> bytes:
    """Places in a shard as distances from one to the next, which compress well."""
    return np.diff(np.sort(places.astype(np.int64)), prepend=0).astype("<u4").tobytes()


def per_bucket(sent: DataFrame, answer: Callable[[list[np.ndarray]], list[bytes]], kind) -> DataFrame:
    """What each bucket answers the shards whose items it holds, and what shards sent themselves: ``shard, data`` rows."""
    schema = pa.schema([("shard", pa.int64()), ("data", pa.binary())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table.select(["shard", "data"])
        shards = table.column("shard").to_pylist()
        answers = answer([np.frombuffer(x, kind) for x in table.column("data").to_pylist()])
        rows = [(shard, found) for shard, found in zip(shards, answers) if found]
        return pa.Table.from_batches([texts.record_batch(rows, schema)])

    return sent.groupBy("bucket").applyInArrow(run, "shard long, data binary")


def split_like(parts: list[np.ndarray], values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum([len(p) for p in parts])[:-1])


def phrases_elsewhere(parts: list[np.ndarray]) -> list[bytes]:
    """For each shard, its phrases that other shards have too."""
    _, place, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    return [part[more].tobytes() for part, more in zip(parts, split_like(parts, count[place] > 1))]


def follows_equal(ranked: np.ndarray) -> np.ndarray:
    """For each window but the first, whether the one before it has the same words."""
    return (ranked["first"][1:] == ranked["first"][:-1]) & (ranked["second"][1:] == ranked["second"][:-1])


def windows_seen_before(parts: list[np.ndarray]) -> list[bytes]:
    """For each shard, the places of its windows that start in an earlier document of another shard."""
    every = np.concatenate(parts)
    order = np.lexsort((every["doc_id"], every["second"], every["first"]))
    later = np.zeros(len(every), bool)
    later[order[1:]] = follows_equal(every[order])
    return [gaps(part["place"][more]) for part, more in zip(parts, split_like(parts, later))]


class Locator:
    """An automaton of a shard's recurring phrases, over words coded by two letters each.

    Codes of a phrase may clash; that adds windows to compare, and loses none.
    """

    def __init__(self, hashes: list[np.ndarray], window: int, phrase: int, known: np.ndarray):
        """From the word hashes of each document; ``known`` are the phrases that other shards have too."""
        self.phrase = phrase
        self.automaton = ahocorasick.Automaton()
        chosen = [chosen_phrases(h, window, phrase) for h in hashes]
        found = np.concatenate([texts.window_hashes(h, phrase)[c] for h, c in zip(hashes, chosen)])
        places = np.concatenate([c + at for c, at in zip(chosen, first_places(hashes))])
        values, first, times = np.unique(found, return_index=True, return_counts=True)
        elsewhere = among(values, known)
        code = self.coded(np.concatenate(hashes))
        # Phrases of other shards come last, so that their mark stays where codes clash.
        for mark, some in ((0, (times > 1) & ~elsewhere), (1, elsewhere)):
            for start in places[first[some]].tolist():
                self.automaton.add_word(code[2 * start:2 * (start + phrase)], mark)
        if len(self.automaton):
            self.automaton.make_automaton()

    @staticmethod
    def coded(hashes: np.ndarray) -> str:
        """Two letters of 32 for each word."""
        digits = (hashes[:, None] >> np.array([0, 5], np.uint64)) & np.uint64(31)
        return (digits.astype(np.uint8) + 64).tobytes().decode("ascii")

    def starts(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where recurring phrases start in a document, and which of them other shards have too."""
        if not len(self.automaton):
            return np.empty(0, np.int64), np.empty(0, bool)
        hits = np.fromiter(self.automaton.iter(self.coded(hashes)), HITS)
        hits = hits[hits["end"] % 2 == 1]
        return (hits["end"] + 1) // 2 - self.phrase, hits["elsewhere"] == 1


class Shard:
    """The documents of a shard by ascending id; its words are counted through in that order."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.table.column("doc_id").to_pylist()

    def texts(self) -> Iterator[str]:
        return (text.as_py() for text in self.table.column("text"))

    def hashes(self) -> list[np.ndarray]:
        """The hashes of each document's words."""
        return [texts.word_hashes(texts.words(text)) for text in self.texts()]


def first_places(documents: list[np.ndarray]) -> list[int]:
    """The place of each document's first word in its shard."""
    return [0, *np.cumsum([len(d) for d in documents]).tolist()[:-1]]


def rank(doc_id: int | None) -> int:
    """An id as a place in the order of documents; one without an id comes last."""
    return np.iinfo(np.int64).max if doc_id is None else doc_id


def received(table: pa.Table) -> list[bytes]:
    """The messages that a shard got."""
    return table.column("data").to_pylist()


def among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def without_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """The documents with all their columns, less the passages that ``remove_repeats`` removes.

    Words keep the white space after them, and a text that loses nothing stays as it is.
    A null text becomes empty.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    left = remove_repeats(docs, window, phrase, rest)
    return left.select("rest.*", F.col("kept").alias("text")).select(docs.columns)


def remove_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE, rest: Column | None = None) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every document; ``kept`` has the words left, joined by spaces.

    With ``rest``, a struct of further columns, the result has it too, and ``kept`` has the
    white space after each word.

    Earlier means a lower id, or an earlier place in the same document; rows with equal
    ids follow each other in the order of their texts. Windows are judged on the texts as
    they come. A null or empty text has no words, and one shorter than a window keeps all.
    """
    spacing = rest is not None
    plain = texts.id_and_text(docs if rest is None else docs.select("doc_id", "text", rest.alias("rest")), *["rest"] * spacing)
    characters = plain.agg(F.sum(F.char_length("text"))).first()[0] or 0
    shards = 1 + characters // SHARD_CHARACTERS
    buckets = 1 + characters // (6 * BUCKET_WINDOWS)
    dealt = plain.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    by_shard = dealt.groupBy("shard")

    def send_phrases(key: tuple, table: pa.Table) -> pa.Table:
        chosen = [texts.window_hashes(h, phrase)[chosen_phrases(h, window, phrase)] for h in Shard(table).hashes()]
        every = np.unique(np.concatenate(chosen))
        return pa.Table.from_batches([messages(key[0].as_py(), every, every, buckets)])

    def send_windows(key: tuple, table: pa.Table, recurring: pa.Table) -> pa.Table:
        shard, known = Shard(table), np.sort(np.frombuffer(b"".join(received(recurring)), np.uint64))
        documents = shard.hashes()
        locator = Locator(documents, window, phrase, known)
        found, sent = [np.empty(0, WINDOWS)], [np.empty(0, bool)]
        for doc_id, hashes, at in zip(shard.ids, documents, first_places(documents)):
            starts, elsewhere = locator.starts(hashes) if len(hashes) >= window else ([], [])
            if not len(starts):
                continue
            # Windows that hold a located phrase.
            first = np.maximum(starts - (window - phrase), 0)
            holds = lambda some: runs(some, window - phrase + 1, len(hashes) - window + 1)
            near = np.flatnonzero(holds(first))
            rows = np.empty(len(near), WINDOWS)
            rows["first"] = texts.window_hashes(hashes, window)[near]
            rows["second"] = texts.window_hashes(hashes, window, OTHER_MULTIPLIER)[near]
            rows["doc_id"], rows["place"] = rank(doc_id), near + at
            found.append(rows)
            sent.append(holds(first[elsewhere])[near])
        every = np.concatenate(found)
        # The sort is stable and places ascend, so the first of equal windows is the earliest.
        order = np.lexsort((every["second"], every["first"]))
        again = np.zeros(len(every), bool)
        again[order[1:]] = follows_equal(every[order])
        out = every[np.concatenate(sent) & ~again]
        number = key[0].as_py()
        return pa.Table.from_batches([messages(number, out["first"], out, buckets), own_message(number, every["place"][again])])

    def remove(key: tuple, table: pa.Table, before: pa.Table) -> pa.Table:
        shard = Shard(table)
        again = np.sort(np.concatenate([np.cumsum(np.frombuffer(x, "<u4"), dtype=np.int64) for x in received(before)]))
        rows, at = [], 0
        for doc_id, text in zip(shard.ids, shard.texts()):
            found = texts.words(text)
            low, high = np.searchsorted(again, [at, at + len(found)])
            gone = runs(again[low:high] - at, window, len(found))
            at += len(found)
            if spacing:
                kept = text
                if gone.any():
                    kept = "".join([part for part, out in zip(SPACED_WORD.findall(kept), gone.tolist()) if not out])
            else:
                kept = b" ".join([word for word, out in zip(found, gone.tolist()) if not out]).decode()
            rows.append((doc_id, len(found), int(gone.sum()), kept))
        out = pa.Table.from_batches([texts.record_batch(rows, RESULT)])
        return out.append_column("rest", shard.table.column("rest")) if spacing else out

    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept string")
    if spacing:
        schema = schema.add(plain.schema["rest"])
    phrases = by_shard.applyInArrow(send_phrases, "bucket long, shard long, data binary")
    recurring = per_bucket(phrases, phrases_elsewhere, np.uint64)
    sent = by_shard.cogroup(recurring.groupBy("shard")).applyInArrow(send_windows, "bucket long, shard long, data binary")
    before = per_bucket(sent, windows_seen_before, WINDOWS)
    return by_shard.cogroup(before.groupBy("shard")).applyInArrow(remove, schema)


RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
