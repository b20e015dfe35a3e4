"""Quality rules with a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one failure bit for each rule; a policy is a named mask of the rules
it rejects by, so policies can be changed, compared and ablated by bitwise
operations on the ledger without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwell.llm import texts

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long, longest_word long"


@dataclass(frozen=True)
class Rule:
    """A document fails the rule where ``fails`` is true of its measurements."""

    name: str
    fails: Column


def rules() -> list[Rule]:
    """All rules in the order of their bits; new rules go to the end."""
    words = F.col("n_words")
    return [
        Rule("too_few_words", words < 10),
        Rule("repeated_phrases", 100 * F.col("n_repeat_words") > 20 * words),
        Rule("mean_word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 15 * words)),
        Rule("many_symbols", 10 * F.col("n_symbols") > words),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("overlong_word", F.col("longest_word") > 1000),
    ]


#: Versioned policies: the rules that each rejects by.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "mean_word_length", "many_symbols"),
    "v2": ("too_few_words", "repeated_phrases", "mean_word_length", "many_symbols", "repeated_lines", "overlong_word"),
}


def mask(policy: str) -> int:
    names = [rule.name for rule in rules()]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def measure(doc_id: int, text: str) -> tuple:
    """A document's measurements; see ``MEASURES``."""
    raw = text.encode()
    found = raw.split()
    n = len(found)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    inside = np.zeros(n + 1, np.int64)
    if n >= WINDOW:
        windows = texts.window_hashes(texts.word_hashes(found), WINDOW)
        _, group, count = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(count[group] > 1)
        np.add.at(inside, starts, 1)
        np.add.at(inside, starts + WINDOW, -1)
    joined = b"".join(found)
    return (
        doc_id, n, len(joined.decode()), len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
        len(lines), int(np.count_nonzero(np.cumsum(inside))), max(map(len, found), default=0),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failures``, the bit mask of failed rules, of every document.

    A null or empty text has no words and fails the first rule. Repeated rows give
    repeated results.
    """
    measured = texts.map_rows(texts.id_and_text(docs), MEASURES, lambda: measure)
    bits = [F.when(rule.fails, F.lit(1 << i)).otherwise(0) for i, rule in enumerate(rules())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("int"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those kept again without it."""
    all_bits = mask(policy)
    names = [rule.name for rule in rules()]
    seen = F.col("failures").bitwiseAND(F.lit(all_bits))
    counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(seen.bitwiseAND(F.lit(1 << names.index(name))) != 0).alias("n_failed"),
            F.count_if(seen == (1 << names.index(name))).alias("n_only"),
        )
        for name in POLICIES[policy]
    ]
    return rows.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
