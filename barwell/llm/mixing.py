"""Mixing sources by a curriculum whose weights change in the course of training.

A schedule gives a source's weight at evenly spaced times from the start of training to
its end, with straight lines between them. Its integral is the source's share of all
words to be taken. A source may not be repeated more than a set number of times; what
this leaves over is shared among the others by weight.

The words of a source lie one after another, in an order drawn from the document ids,
and start again where the source is taken more than once. The source's demand up to a
time is the integral of its schedule up to it, so the time at which a word is due is found by
inverting that integral. Documents sorted by these times make up the training order. All
work is done by built-in functions.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwell.llm.components import settled
from barwell.llm.ordering import numbered
from barwell.llm.texts import WHITE

# Weights from the start to the end of training, dealt to the sources in turn: 3, 1 and 2 on average.
SCHEDULES = ((4.0, 3.0, 2.0), (1.0, 1.0, 1.0), (1.0, 2.0, 3.0))
SHARE, MOST_REPEATS = 1.5, 2
SEED = 7


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: sources start with ``s`` and the missing one is ``t``, so that it sorts last."""
    source = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("t"))
    size = F.coalesce(F.regexp_count("text", F.lit(f"[^{WHITE}]++")), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), source.alias("source"), size.alias("size"))


def areas(rates: tuple[float, ...]) -> list[float]:
    """The integral of a schedule up to each of its times, counted in steps between them."""
    return list(accumulate(((a + b) / 2 for a, b in pairwise(rates)), initial=0.0))


def due(part: Column, rates: Column, sums: Column) -> Column:
    """The time, from 0 to 1, up to which a schedule asks for a part of all its words."""
    area = part * F.element_at(sums, -1)
    step = F.least(F.size(F.filter(sums, lambda s: s <= area)), F.size(rates) - 1)
    first, last = F.element_at(rates, step), F.element_at(rates, step + 1)
    rest = F.greatest(area - F.element_at(sums, step), F.lit(0.0))
    # The root of first * x + (last - first) * x * x / 2 = rest, in a form that also holds for equal rates.
    root = F.sqrt(F.greatest(first * first + 2 * (last - first) * rest, F.lit(0.0)))
    inside = F.coalesce(F.try_divide(2 * rest, first + root), F.lit(0.0))
    return F.least((step - 1 + F.least(inside, F.lit(1.0))) / (F.size(rates) - 1), F.lit(1.0))


def source_targets(sizes: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """``sizes`` (``source, source_size, weight``) with each source's ``target`` of words.

    A source gets its weight times a level, but no more than its limit. The level rises
    until all words are given away: each turn adds what the sources at their limit left over.
    """
    limit = F.col("source_size") * float(most_repeats)
    wanted = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level, n_full = 0.0, -1
    while True:
        full = limit <= level * F.col("weight")
        now, given, weight = sizes.agg(
            F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if now == n_full or not weight:
            return sizes.withColumn("target", F.when(full, limit).otherwise(level * F.col("weight")))
        level, n_full = (wanted - (given or 0.0)) / weight, now


def mix(docs: DataFrame, schedules: tuple[tuple[float, ...], ...] = SCHEDULES, share: float = SHARE,
        most_repeats: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """``doc_id, size, source_size, target, taken, due`` of every document, sorted by when it is first due.

    Sources take the ``schedules`` in turn, in the order of their names, those without a name
    last. All together ask for ``share`` times the words there are, no source for more than
    ``most_repeats`` times its own. ``taken`` counts the words taken of a document, repeats
    included; the last document taken of a source is cut where its target is met. ``due`` has
    the time of each time a document is taken, from 0 to 1; a document that is not taken
    has none, and comes last. Null and empty texts have size 0 and are never taken.
    Every run gives the same result; repeated rows are separate documents.
    """
    rows = settled(measured(docs))
    sources = numbered(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "place", F.col("source"))
    turn = ((F.col("place") - 1) % len(schedules)).cast("int")
    chosen = [F.get(F.array(*[F.array(*map(F.lit, map(float, x))) for x in every]), turn)
              for every in (schedules, map(areas, schedules))]
    weight = F.element_at("sums", -1) / (F.size("rates") - 1)
    weighed = settled(sources.withColumns({"rates": chosen[0], "sums": chosen[1]}).withColumn("weight", weight))
    targets = source_targets(weighed, share, most_repeats)

    # Documents before this one: those of earlier groups of its source, and the earlier ones of its group. Groups
    # of a source and documents of a group both grow with the square root of all, so a large source fills no task.
    groups = 1 + math.isqrt(rows.count())
    drawn = F.xxhash64("doc_id", F.lit(seed))
    rows = rows.withColumn("drawn", drawn).withColumn("group", F.pmod("drawn", F.lit(groups)))
    earlier_groups = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before_group = rows.groupBy("source", "group").agg(F.sum("size").alias("n")).select(
        "source", "group", F.coalesce(F.sum("n").over(earlier_groups), F.lit(0)).alias("before_group"))
    earlier = Window.partitionBy("source", "group").orderBy("drawn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("in_group", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    placed = placed.join(before_group.join(targets, "source"), ["source", "group"])

    before, words = F.col("before_group") + F.col("in_group"), F.round("target").cast("long")
    turns = F.sequence(F.lit(0), F.lit(math.ceil(most_repeats) - 1))
    starts = F.transform(turns, lambda turn: turn * F.col("source_size") + before)
    starts = F.filter(starts, lambda start: (start < words) & (F.col("size") > 0))
    taken = F.aggregate(starts, F.lit(0).cast("long"), lambda sum_, start: sum_ + F.least(F.col("size"), words - start))
    times = F.transform(starts, lambda start: due(start / words, F.col("rates"), F.col("sums")))
    planned = settled(placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), times.alias("due")))
    return planned.orderBy(F.get("due", F.lit(0)).asc_nulls_last(), "doc_id")
