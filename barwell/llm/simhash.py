"""Near-duplicate groups by SimHash fingerprints and a Gray-order index.

A fingerprint has a bit set where most of its shingles' hashes have it. Texts
whose fingerprints differ in few bits are linked, and linked texts form groups.

Two fingerprints within ``distance`` bits agree on all but ``distance`` of
``distance + 2`` blocks of bits, so each fingerprint is dealt under every choice
of two agreeing blocks. What meets under one choice is sorted by its rank in Gray
code, where neighbours differ little, and indexed by a tree: a node holds the bits
all fingerprints below it share, and a search adds up differences on the way down
and leaves a node once they exceed the distance. Equal fingerprints are one entry,
however many documents have them, and links are kept as a forest, so neither grows
with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwell.llm import components, texts

BITS, SEED = 64, 42
SHINGLE, DISTANCE = 3, 2
LEAF = 32  # fingerprints below a lowest node
PART = 100_000  # fingerprints of one key that meet in one task
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SHINGLES_AT_A_TIME = 50_000


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words."""
    found = text.encode().translate(LOWER).split()
    if not found:
        return 0
    n = max(1, len(found) - shingle + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_A_TIME):
        part = found[at:min(at + SHINGLES_AT_A_TIME, n) + shingle - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
        hashes = np.array([xxhash.xxh64_intdigest(x, SEED) for x in joined], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the order of the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under nodes of shared bits.

    ``levels[0]`` are the lowest nodes, each over ``LEAF`` fingerprints; every node
    above joins two. A node has the mask of bits on which all below it agree and
    those bits, without what its parent already holds.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        starts = np.arange(0, len(codes), LEAF)
        ones, some = np.bitwise_and.reduceat(self.codes, starts), np.bitwise_or.reduceat(self.codes, starts)
        levels = [(ones, some)]
        while len(ones) > 1:
            pairs = np.arange(0, len(ones), 2)
            ones, some = np.bitwise_and.reduceat(ones, pairs), np.bitwise_or.reduceat(some, pairs)
            levels.append((ones, some))
        self.levels, above = [], None
        for ones, some in reversed(levels):
            mask = ~(ones ^ some)
            own = mask if above is None else mask & ~above[np.arange(len(mask)) // 2]
            self.levels.append((own, ones & own))
            above = mask
        self.shared = above  # of the lowest nodes, with all that their parents hold

    def near(self, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(place of a query, place in ``codes``) of every pair within ``distance``, some at a time."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        differing = np.zeros(len(queries), np.int64)
        for depth, (mask, bits) in enumerate(self.levels):
            if depth:  # both children of every node that is left
                query, node, differing = np.repeat(query, 2), np.repeat(2 * node, 2), np.repeat(differing, 2)
                node[1::2] += 1
                there = node < len(mask)
                query, node, differing = query[there], node[there], differing[there]
            differing = differing + np.bitwise_count((queries[query] & mask[node]) ^ bits[node])
            left = differing <= distance
            query, node, differing = query[left], node[left], differing[left]
        for at in range(0, len(node), 4096):
            places = node[at:at + 4096, None] * LEAF + np.arange(LEAF)
            there = places < len(self.codes)
            places = np.minimum(places, len(self.codes) - 1)
            rest = np.bitwise_count((queries[query[at:at + 4096], None] ^ self.codes[places]) & ~self.shared[node[at:at + 4096], None])
            row, column = np.nonzero((differing[at:at + 4096, None] + rest <= distance) & there)
            yield query[at:at + 4096][row], places[row, column]


def links(codes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A forest over the codes: (code, lowest code of its group) wherever codes are linked through each other."""
    index = GrayIndex(codes)
    parent = np.arange(len(codes))
    for at in range(0, len(codes), 1024):
        for query, other in index.near(index.codes[at:at + 1024], distance):
            components.unite(parent, query + at, other)
    root = components.roots(parent)
    lowest = np.full(len(codes), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(lowest, root, index.codes)
    return [(int(a), int(b)) for a, b in zip(index.codes, lowest[root]) if a != b]


def block_masks(distance: int) -> list[int]:
    """Masks of the pairs of blocks, of which one at least agrees between codes within ``distance``."""
    n = distance + 2
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def fingerprint_links(codes: DataFrame, distance: int) -> DataFrame:
    """``a, b`` links of distinct ``code`` values, enough to join each group."""
    masks = block_masks(distance)
    dealt = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("code").bitwiseAND(F.lit(signed(m))).alias("agreeing")) for i, m in enumerate(masks)
    ])).alias("key")).select("code", "key.*")
    sizes = components.settled(dealt.groupBy("choice", "agreeing").agg(F.count("*").alias("n")).where("n > 1"))
    # A key with very many fingerprints is cut into parts, and each two parts meet in a task of their own.
    parts = F.ceil(F.col("n") / PART).cast("int")
    own, other = F.pmod(F.xxhash64("code"), parts), F.explode(F.sequence(F.lit(0), parts - 1))
    met = dealt.join(sizes, ["choice", "agreeing"]).select("*", own.alias("own"), other.alias("other"))
    key = ["choice", "agreeing", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")]
    held = met.groupBy(*key).agg(F.collect_list("code").alias("codes"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0):
                found = links(np.array(group.as_py(), np.int64).view(np.uint64), distance)
                yield texts.record_batch([(signed(a), signed(b)) for a, b in found], schema)

    return held.select("codes").mapInArrow(run, "a long, b long")


def first_of_groups(marked: DataFrame, first: Column, distance: int) -> DataFrame:
    """``code, first``: for each fingerprint an aggregate of its whole group, such as a lowest id."""
    codes = components.settled(marked.groupBy("code").agg(first.alias("first")))
    groups = components.connect(fingerprint_links(codes.select("code"), distance))
    named = codes.join(groups.withColumnRenamed("node", "code"), "code", "left")
    named = components.settled(named.select("code", "first", F.coalesce("root", "code").alias("root")))
    lowest = components.settled(named.groupBy("root").agg(F.min("first").alias("first")))
    return components.settled(named.drop("first").join(lowest, "root").select("code", "first"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the lowest id that links lead to. A text without words, also
    a null one, has fingerprint zero and is linked like any other. Repeated rows
    give repeated results.
    """
    def row(doc_id, text):
        return doc_id, signed(fingerprint(text, shingle))

    marked = components.settled(texts.map_rows(texts.id_and_text(docs), "doc_id long, code long", lambda: row))
    by_code = first_of_groups(marked, F.min("doc_id"), distance).withColumnRenamed("first", "component_id")
    return marked.join(by_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of ``near_duplicates``, with all its columns.

    It is the one with the lowest id; documents without an id come last. Rows are told apart
    by id and text, and of equal ones a single row stays. The texts are moved once.
    """
    def row(doc_id, text, text_hash):
        return doc_id, text_hash, signed(fingerprint(text, shingle))

    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    plain = texts.id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    marked = components.settled(texts.map_rows(plain, "doc_id long, text_hash long, code long", lambda: row))
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash"))
    kept = first_of_groups(marked, lowest, distance).select(F.xxhash64("first.doc_id", "first.last").alias("_id"), F.col("first.text_hash").alias("_text")).distinct()
    known = F.col("doc_id").cast("long")
    keyed = docs.withColumns({"_id": F.xxhash64(known, known.isNull()), "_text": text_hash})
    # The list of kept documents grows with the corpus, so it is never sent to every task.
    return keyed.join(kept.hint("merge"), ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"]).select(docs.columns)
