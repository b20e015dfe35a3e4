"""Document fingerprints that keep every shingle hash below a fixed fraction.

A fingerprint grows with its text, so the share of a short text that lies in a long
one can be read from the two, and the union of fingerprints is the fingerprint of
the joined texts. All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwell.llm import texts

SHINGLE = 5
KEPT_BITS = 3  # one hash in 2**3 is kept
BOUNDS_AT_A_TIME = 256


def sketch(text: Column, shingle: int = SHINGLE) -> Column:
    """The kept shingle hashes of a text as distinct ascending 32-bit numbers.

    A text of fewer words is one shingle. Where no hash is low enough, the lowest
    stands for the text, so only a text without words has an empty sketch.
    """
    def hashes(found: Column) -> Column:
        last = F.greatest(F.size(found) - shingle, F.lit(0))
        at = lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(found, i + k) for k in range(shingle)]), 32)
        return F.when(F.size(found) > 0, F.transform(F.sequence(F.lit(0), last), at)).otherwise(F.array().cast("array<long>"))

    words = F.filter(F.split(text, f"[{texts.WHITE}]+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(once(words, lambda w: once(hashes(w), low))))


def low(found: Column) -> Column:
    """The hashes below the kept fraction, or the lowest where none is."""
    kept = F.filter(found, lambda h: h < 1 << (32 - KEPT_BITS))
    return F.when(F.size(kept) > 0, kept).when(F.size(found) > 0, F.array(F.array_min(found))).otherwise(kept)


def once(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def fingerprint(kept: Column) -> Column:
    """A sketch as text, eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.hex(h), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """The share of the smaller sketch that lies in the other: 1 for equal texts, also for two without words."""
    smaller = F.least(F.size(left), F.size(right))
    return F.when(smaller > 0, F.size(F.array_intersect(left, right)) / smaller).otherwise((F.size(left) == F.size(right)).cast("double"))


def merged(sketches: Column) -> Column:
    """The sketch of several texts taken together, from an array of theirs."""
    return F.array_sort(F.array_distinct(once(F.flatten(sketches), low)))


def range_bounds(docs: DataFrame, parts: int) -> list[int]:
    """At most ``parts`` ids that cut the documents into ranges of about equal numbers, the lowest id first."""
    shares = [i / parts for i in range(parts)]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 20 * parts)).first()
    return sorted({found[0], *found[1]}) if found[0] is not None else []


def blocks_of(bounds: list[int]) -> Column:
    """The bounds as an array of arrays of ``BOUNDS_AT_A_TIME``."""
    return F.array(*[F.lit(bounds[i:i + BOUNDS_AT_A_TIME]) for i in range(0, len(bounds), BOUNDS_AT_A_TIME)])


def range_of(doc_id: Column, bounds: list[int]) -> Column:
    """The number of the range that holds an id, found in two steps of a few hundred comparisons."""
    below = lambda found: F.size(F.filter(found, lambda b: b <= doc_id)) - 1
    block = below(F.lit(bounds[::BOUNDS_AT_A_TIME]))
    return once(block, lambda b: b * BOUNDS_AT_A_TIME + below(F.get(blocks_of(bounds), b)))


def bound_of(part: Column, bounds: list[int]) -> Column:
    """The lowest id of a range."""
    return F.get(F.get(blocks_of(bounds), F.floor(part / BOUNDS_AT_A_TIME).cast("int")), part % BOUNDS_AT_A_TIME)


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``doc_id, text, kept, next_text, next_kept``: each document beside the one with the next higher id.

    The last is followed by the first. Documents are dealt by ranges of ids, and the
    first of each range also goes to the range before, so texts are moved once and no
    task sees them all. Rows with equal ids follow each other in the order of their texts.
    Documents without an id come after all others; where none has an id, each stands beside itself.
    """
    plain = texts.id_and_text(docs)
    bounds = range_bounds(plain, parts or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if not bounds:
        return plain.select("*", sketch(F.col("text")).alias("kept"), F.col("text").alias("next_text")).withColumn("next_kept", F.col("kept"))
    part = F.col("part")
    before = F.when(part == 0, len(bounds) - 1).otherwise(part - 1)
    places = F.array(F.struct(part, F.lit(False).alias("guest")), F.struct(before.alias("part"), F.lit(True).alias("guest")))
    dealt = plain.withColumn("part", range_of(F.coalesce("doc_id", F.lit(bounds[-1])), bounds))
    dealt = dealt.withColumn("low", bound_of(part, bounds) == F.col("doc_id"))
    dealt = dealt.select("doc_id", "text", F.explode(F.when(F.col("low"), places).otherwise(F.slice(places, 1, 1))).alias("place"))
    dealt = dealt.select("doc_id", "text", "place.*").repartition("part").withColumn("kept", sketch(F.col("text")))
    order = Window.partitionBy("part").orderBy("guest", F.asc_nulls_last("doc_id"), "text")
    beside = dealt.select("*", F.lead("text").over(order).alias("next_text"), F.lead("kept").over(order).alias("next_kept"))
    return beside.where(~F.col("guest")).drop("part", "guest")


def edit_report(docs: DataFrame) -> DataFrame:
    """How near each document's fingerprint is to that of its edited text and of the next document.

    In the edited text the last half of the code points is replaced by as many from the
    start of the next document, or all it has. A null text is empty.
    """
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(docs).select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "kept", "next_kept")
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "kept", "next_kept", sketch(F.col("edited")).alias("edited_kept"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("kept")).alias("fingerprint"),
        fingerprint(F.col("edited_kept")).alias("edited_fingerprint"),
        likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"), likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))
