"""Importance resampling against a plain version. All texts here are made up for the test."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from barwell.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, row string, key int, rank int"  # with names used inside


def runs(text, longest):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(rows, target, longest=1, buckets=10_000):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = (Counter(bucket(run) for _, text in source for run in runs(text, longest)[1]) for source in (rows, target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = []
    for doc_id, text in rows:
        n, found = runs(text, longest)
        weight = sum(gain(bucket(run)) for run in found)
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i for i, r in enumerate(fit[:len(fit) * 10 // 100], 1)}
    return {r[0]: (*r, rank.get(r[0])) for r in out}


@pytest.mark.parametrize("longest", [1, 2])
def test_draws_equal_those_of_a_plain_version(spark, longest):
    draw = random.Random(longest)
    vocabulary = ["Alpha", "beta7", "Ünï", "日本", "x_y", "gamma-delta", "\x00", "z\x7fz", "ΑΣ", "\U0001f600"]
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for i in range(3, 1500)] + [(1, None), (2, "word " * 50_000)]
    target = [(1, "alpha beta7 " * 20), (2, None), (3, "日本")]
    frame = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA).repartition(5)
    found = resampling.resample(frame, spark.createDataFrame(target, "item_id int, text string"), longest=longest)
    assert {r.doc_id: tuple(r) for r in found.collect()} == plain_resample(rows, target, longest)


def test_ties_repeated_rows_and_missing_ids(spark):
    text = "same words " * 10
    rows = [(5, text)] * 300 + [(None, text)] * 100 + [(6, "short")]
    frame = spark.createDataFrame(rows, "doc_id int, text string").repartition(4)
    found = resampling.resample(frame, frame.limit(0)).collect()
    assert len(found) == 401
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 41))
    assert resampling.resample(frame.limit(0), frame).count() == 0


def test_every_place_is_selected(spark):
    draw = random.Random(9)
    keys = sorted({(draw.randint(-3, 3), draw.randint(0, 9), i) for i in range(200)})
    frame = spark.createDataFrame([(k,) for k in keys], "key struct<score:long,doc_id:long,row:long>")
    for k in (1, 2, 57, 199, 200):
        assert resampling.select_key(frame, k, pivots=5) == keys[k - 1]
