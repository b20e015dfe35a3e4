"""Licence notices in texts, found by patience alignment with templates.

Words that occur once in a template and once in a stretch of text are anchors.
The longest run of anchors in the same order on both sides is kept, and the gaps
between them are aligned in the same way, where more words are unique. Coverage is
the share of a template's words that found a partner. Stretches are twice as long
as the template and overlap by half, so a whole notice lies in one of them. Words that
name a licence and its version must be aligned without a gap, so relatives are told apart.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from barwell.llm import license_texts, texts

MIN_COVERAGE = 0.8
SHORTEST_STEP = 12  # stretches for short notices, so that words between theirs do not matter
EDGES = ".,;:!?\"'()[]{}*#<>"
LICENSES = "doc_id long, n_licenses long, coverage double, licenses string"


def plain_words(text: str) -> list[str]:
    """Lower-case words without punctuation at their edges."""
    return [word for part in text.lower().split() if (word := part.strip(EDGES))]


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise, of pairs with rising first numbers."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(place)
            piles.append(i)
        else:
            tops[pile], piles[pile] = place, i
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, rising on both sides."""
    found, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and left[a] == right[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        here, there = Counter(left[a:b]), Counter(right[c:d])
        places = {word: i for i, word in enumerate(right[c:d], c) if there[word] == 1}
        anchors = rising([(i, places[word]) for i, word in enumerate(left[a:b], a) if here[word] == 1 and word in places])
        if not anchors:
            continue
        found += anchors
        starts = [(a, c), *((i + 1, j + 1) for i, j in anchors)]
        gaps += [(i, k, j, m) for (i, j), (k, m) in zip(starts, [*anchors, (b, d)]) if i < k and j < m]
    return sorted(found)


class Template:
    """The words of a licence text or notice, and the stretches of them that name it."""

    def __init__(self, license: str, text: str):
        self.license, self.words, self.names = license, [], []
        for i, part in enumerate(text.replace("]", "[").split("[")):
            start = len(self.words)
            self.words += plain_words(part)
            if i % 2:
                self.names.append((start, len(self.words)))
        self.counts = Counter(self.words)
        self.naming = {word for a, b in self.names for word in self.words[a:b]}

    def core(self, pairs: list[tuple[int, int]]) -> tuple[int, int] | None:
        """The aligned words that name the licence, or all if it has no such words; None if a name is torn or missing."""
        partner = dict(pairs)
        for a, b in self.names:
            if a not in partner or any(partner.get(i) != partner[a] + i - a for i in range(a, b)):
                return None
        if not self.names:
            return pairs[0][1], pairs[-1][1] + 1
        return min(partner[a] for a, _ in self.names), max(partner[b - 1] for _, b in self.names) + 1


class Scanner:
    def __init__(self, templates: list[tuple[str, str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.templates = [Template(license, text) for license, text in templates]

    def candidates(self, found: list[str]) -> Iterator[tuple[int, float, str, int, int, tuple[int, int]]]:
        """Every stretch that covers a template: (aligned words, coverage, licence, first word, end, core)."""
        present = set(found)
        for template in self.templates:
            least = self.min_coverage * len(template.words)
            # No alignment can pair more words than the text has of the template's.
            if not template.naming <= present or sum(n for word, n in template.counts.items() if word in present) < least:
                continue
            step = max(len(template.words), SHORTEST_STEP)
            for start in range(0, max(1, len(found) - step), step):
                stretch = found[start:start + 2 * step]
                here = set(stretch)
                if not template.naming <= here or sum(n for word, n in template.counts.items() if word in here) < least:
                    continue
                pairs = align(template.words, stretch)
                if len(pairs) >= least and (core := template.core(pairs)):
                    yield (len(pairs), len(pairs) / len(template.words), template.license, start + pairs[0][1],
                           start + pairs[-1][1] + 1, (start + core[0], start + core[1]))

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coverage, first word, word after the last) of each notice, by place.

        Where several templates claim the same words, the one with most aligned words counts.
        """
        taken: list[tuple[int, int]] = []
        out = []
        for _, coverage, license, first, end, (a, b) in sorted(self.candidates(plain_words(text)), key=lambda m: (-m[0], -m[1], m[2:])):
            after = bisect_left(taken, (b,))
            if after == 0 or taken[after - 1][1] <= a:
                taken.insert(after, (a, b))
                out.append((license, coverage, first, end))
        return sorted(out, key=lambda m: (m[2], m[3], m[0]))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, n_licenses, coverage, licenses`` of every document.

    ``templates`` holds (licence, text). ``licenses`` lists ``licence@first:end`` by words, and ``coverage`` is the highest
    one; a text without notices, also a null or empty one, has none and coverage 0.
    Repeated rows give repeated results.
    """
    chosen = templates or license_texts.templates()

    def start():
        scanner = Scanner(chosen, min_coverage)

        def row(doc_id, text):
            found = scanner.matches(text)
            spans = ",".join(f"{name}@{first}:{end}" for name, _, first, end in found)
            return doc_id, len(found), max((m[1] for m in found), default=0.0), spans

        return row

    return texts.map_rows(texts.id_and_text(docs), LICENSES, start)
