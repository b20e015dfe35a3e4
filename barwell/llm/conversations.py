"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn before pairs of a user's and
an assistant's turn. Rows may be kept, given another role, deleted, or joined by new
empty turns, each at a cost; the cheapest edits are found by dynamic programming.

Only the initials of the roles and the faults matter for that, so a conversation
is a string of few letters. Each letter has a transfer matrix: for every pair of
states before and after it the lowest cost and the edits, the least in ASCII order among
equally cheap ones. The strings of a batch are compressed as one grammar: the most frequent
neighbours become a new symbol again and again (Re-Pair). The matrix of a symbol is the
min-plus product of its two parts, so work on a common stretch of turns is done once for all
conversations that have it. Edits are kept as ropes, which share their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwell.llm.components import settled
from barwell.llm.ordering import ROW_BITS
from barwell.llm.texts import ROWS_AT_A_TIME, record_batch

WHITE = " \t\n\x0b\x0c\r"
# A row's letter tells the initial of its role (s, u, a, or any other) and its fault.
WHOLE, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "1234", "5678"
GONE = "x"  # all rows that must be deleted are alike
TO_GRAMMAR = str.maketrans(BLANK + DUPLICATE, GONE * 8)
TO_INITIALS = str.maketrans(TRUNCATED + BLANK + DUPLICATE, WHOLE * 3)
LEGAL = ("su", "ua", "au")
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# States are the last role so far: none, system, user, assistant. Each row has where a role leads.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
FEWEST_USES, MOST_RULES = 4, 500  # rarer pairs, or further ones, cost more to find than they save
AUDITS = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, role string, text string"
DIGESTS = "conv_id long, repaired_sha256 string"


def spelled(rope: str | tuple) -> str:
    """The letters of a rope: a string, or a pair of ropes."""
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            left += (part[1], part[0])
    return "".join(out)


def better(old: tuple | None, new: tuple | None) -> tuple | None:
    """The cheaper of two (cost, rope) entries, then the one whose letters come first.

    Two equally cheap entries between the same states never begin with one another, as the
    longer would have more insertions; so what follows them does not change their order.
    """
    if old is None or new is None:
        return old or new
    if old[0] != new[0]:
        return old if old[0] < new[0] else new
    return old if spelled(old[1]) <= spelled(new[1]) else new


def times(left: list, right: list) -> list:
    """The min-plus product of two transfer matrices."""
    out = []
    for row in left:
        steps = [(at, step) for at, step in enumerate(row) if step]
        out.append([
            reduce(better, ((step[0] + rest[0], (step[1], rest[1])) for at, step in steps if (rest := right[at][end])), None)
            for end in range(4)])
    return out


def matrix(entries: Iterable[tuple[int, int, int, str]]) -> list:
    """A transfer matrix of (state before, state after, cost, letter) entries."""
    out = [[None] * 4 for _ in range(4)]
    for start, end, cost, letter in entries:
        out[start][end] = better(out[start][end], (cost, letter))
    return out


def insertions() -> list:
    """Any useful number of new turns: none, one or two."""
    one = matrix([*((s, s, 0, "") for s in range(4)), *(
        (s, end, INSERT_COST, "I") for s in range(4) for role, end in AFTER[s].items() if role in ROLES)])
    return times(one, one)


def letter_matrix(letter: str) -> list:
    """New turns before a row, and then what may be done with it."""
    edits = [(s, s, DELETE_COST, "D") for s in range(4)]
    if letter != GONE:
        extra = TRUNCATED_COST if letter in TRUNCATED else 0
        for start in range(4):
            for role, end in AFTER[start].items():
                if role == letter.lower():
                    edits.append((start, end, extra, "K"))
                if role in ROLES:
                    edits.append((start, end, extra + REROLE_COST, "R"))
    return times(insertions(), matrix(edits))


def compress(strings: list[str]) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """The strings in a grammar that they share, and its rules in the order in which they were made."""
    rules: dict[str, tuple[str, str]] = {}
    joined = "\n".join(strings)
    while len(rules) < MOST_RULES:
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
        inside = (codes[:-1] != 10) & (codes[1:] != 10)
        pairs, counts = np.unique((codes[:-1] << np.uint64(32) | codes[1:])[inside], return_counts=True)
        if not len(pairs) or counts.max() < FEWEST_USES:
            break
        best = int(pairs[counts.argmax()])
        left, right, symbol = chr(best >> 32), chr(best & 0xFFFFFFFF), chr(0xE000 + len(rules))
        rules[symbol] = left, right
        joined = joined.replace(left + right, symbol)
    return joined.split("\n"), rules


def cheapest_edits(strings: list[str]) -> dict[str, tuple[int, str]]:
    """The lowest cost and the edits of each string of letters."""
    plain = {string: string.translate(TO_GRAMMAR) for string in strings}
    different = sorted(set(plain.values()))
    short, rules = compress(different)
    known = {letter: letter_matrix(letter) for letter in WHOLE + TRUNCATED + GONE}
    for symbol, (left, right) in rules.items():
        known[symbol] = times(known[left], known[right])
    found = {}
    for string, symbols in zip(different, short):
        parts = [known[symbol] for symbol in symbols]
        while len(parts) > 1:  # halves of like length, so that ropes stay short while they are compared
            parts = [times(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        whole = times(parts[0], insertions()) if parts else insertions()
        found[string] = min((cost, spelled(rope)) for cost, rope in (whole[0][end] for end in ENDS if whole[0][end]))
    return {string: found[letters] for string, letters in plain.items()}


def row_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def plain_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, digest``, a null role or text being empty."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def letters(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, letters`` of every different row; copies of a row add a letter each."""
    solid = F.rtrim("text", F.lit(WHITE))
    fault = F.when(solid == "", F.lit(BLANK)).when(F.right(solid, F.lit(1)).isin(".", "!", "?"), F.lit(WHOLE)).otherwise(F.lit(TRUNCATED))
    rows = turns.select("conv_id", "turn", "role", "digest", fault.alias("fault"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    first = rows.groupBy(F.col("conv_id").alias("_id"), F.col("role").alias("_role"), F.col("digest").alias("_digest")).agg(
        F.min(F.struct("turn")).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    initial = F.instr(F.lit(WHOLE[:3]), F.substring("role", 1, 1))
    at = F.when((F.col("role") != "") & (initial > 0), initial).otherwise(4)

    def letter(kind: Column) -> Column:
        return F.substring(kind, at, F.lit(1))

    again = letter(F.when(F.col("fault") == BLANK, F.lit(BLANK)).otherwise(F.lit(DUPLICATE)))
    new = F.struct("turn").eqNullSafe(F.col("first"))
    copies = F.when(new, F.concat(letter(F.col("fault")), F.repeat(again, (F.col("n") - 1).cast("int")))).otherwise(
        F.repeat(again, F.col("n").cast("int")))
    return rows.join(first, same).select("conv_id", "turn", "role", "digest", copies.alias("letters"))


def strings(rows: DataFrame) -> DataFrame:
    """``conv_id, gaps, letters`` of every conversation.

    The rows are sorted by ranges. Each range joins its letters of a conversation first, so a
    very long one meets in one task only as a few strings.
    """
    placed = settled(rows.orderBy("conv_id", *row_order()).select("conv_id", "turn", "letters", F.monotonically_increasing_id().alias("at")))

    def joined(order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "letters"))), lambda x: x["letters"]), "").alias("letters")

    parts = placed.groupBy("conv_id", F.shiftright("at", ROW_BITS).alias("part")).agg(joined("at"))
    whole = parts.groupBy("conv_id").agg(joined("part"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    spans = placed.groupBy(F.col("conv_id").alias("_id")).agg(gaps)
    return whole.join(spans, F.col("conv_id").eqNullSafe(F.col("_id"))).select("conv_id", "gaps", "letters")


def audits(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of every conversation in ``turns``.

    Rows go by ``turn``, those without one first, then by role and text. ``gaps`` counts the
    turns missing between the first and the last. A row is blank without any character but
    white space, else a duplicate if an earlier row has its role and text, else truncated
    if it does not end with ``.``, ``!`` or ``?``. ``illegal`` counts neighbours that may not follow
    each other. ``audit`` spells the cheapest edits: Keep, Rerole, Delete, Insert. A null role
    or text counts as empty, and rows without ``conv_id`` as one conversation.
    """
    schema = f"gaps long, {AUDITS}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, gaps, found = (column.to_pylist() for column in batch.columns)
            edits, rows = cheapest_edits(found), []
            for conv_id, gap, string in zip(ids, gaps, found):
                initials = string.translate(TO_INITIALS)
                legal = sum(initials.count(pair) for pair in LEGAL)
                faults = [sum(map(string.count, kind)) for kind in (BLANK, DUPLICATE, TRUNCATED)]
                rows.append((gap, conv_id, *faults, len(string) - 1 - legal, *edits[string]))
            yield record_batch(rows, arrow)

    return strings(letters(plain_turns(turns))).mapInArrow(run, schema)


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` of every turn after the edits of ``audits``, in order.

    A conversation's rows follow each other in one partition. They stream past its
    edits, so no task holds a whole conversation.
    """
    arrow = to_arrow_schema(StructType.fromDDL(REPAIRED))
    rows = plain_turns(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(found.select("conv_id", "audit"), allowMissingColumns=True)
    edits_first = F.col("audit").isNull()
    dealt = both.repartition("conv_id").sortWithinPartitions("conv_id", edits_first, *row_order()).select("conv_id", "role", "text", "audit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conv_id, audit, at, state, place = None, "", 0, 0, 0

        def put(role: str | None, text: str) -> None:
            """Add a turn; without a role, that of the only new turn possible here."""
            nonlocal state, place
            initial = role[0] if role else next(r for r in AFTER[state] if r in ROLES)
            state, place = AFTER[state][initial], place + 1
            out.append((conv_id, place, role or ROLES[initial], text))

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put(None, "")
                at += 1

        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_A_TIME):
                for row_id, role, text, edits in zip(*(c.to_pylist() for c in whole.slice(start, ROWS_AT_A_TIME).columns)):
                    if edits is not None:
                        insert()
                        conv_id, audit, at, state, place = row_id, edits, 0, 0, 0
                        continue
                    insert()
                    if audit[at] != "D":
                        put(role if audit[at] == "K" else None, text)
                    at += 1
                yield record_batch(out, arrow)
                out.clear()
        insert()
        yield record_batch(out, arrow)

    return dealt.mapInArrow(run, REPAIRED)


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of the turns of ``repaired``, as lines of ``role:text``.

    It reads them as they come, so they must not be moved in between.
    """
    arrow = to_arrow_schema(StructType.fromDDL(DIGESTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = None, None
        for batch in batches:
            out = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if total:
                        out.append((now, total.hexdigest()))
                    now, total = conv_id, hashlib.sha256()
                else:
                    total.update(b"\n")
                total.update(f"{role}:{text}".encode())
            yield record_batch(out, arrow)
        if total:
            yield record_batch([(now, total.hexdigest())], arrow)

    return turns.mapInArrow(run, DIGESTS)


def repair_report(turns: DataFrame) -> DataFrame:
    """The columns of ``audits`` and ``repaired_sha256``, a digest of each conversation after its repair."""
    found = settled(audits(turns))
    after = digests(repaired(turns, found)).withColumnRenamed("conv_id", "_id")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.join(after, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)
