"""Personal data in texts, and the terms that would reveal it.

Patterns find protected entities: addresses, card and phone numbers. Hiding them is
not enough where other words give them away, so the corpus tells how much a term that
stands beside an entity says about it: the information they share, as a part of what
there is to know about the entity. Terms above the disclosure threshold are reported
wherever they occur in the document, and ``sanitised`` puts a general mark in the place of
both. All work is done by built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwell.llm import components, texts

EMAIL, IP, CARD, PHONE = "email", "ip", "card", "phone"
KINDS = (EMAIL, IP, CARD, PHONE)
TERM = "term"
# Possessive loops match the same texts without deep recursion. A match starts where its first run of
# characters starts, or where the last match ended, so long runs are read once.
PATTERNS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
SIGNS = {EMAIL: "@", PHONE: "+"}
NEAR = 48  # a term stands beside an entity if it lies within so many code points
DISCLOSURE = 0.8
WORD = r"\p{L}{2,}"
MARKS = {EMAIL: "[EMAIL]", IP: "[IP]", CARD: "[CARD]", PHONE: "[PHONE]", TERM: "[TERM]"}
SPAN = "array<struct<start:int,kind:int,end:int>>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def holds(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is one of its kind."""
    if kind == IP:
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == CARD:
        number = digits(match)
        return F.when(F.length(number).between(12, 19), passes_luhn(number)).otherwise(F.lit(False))
    if kind == PHONE:
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def placed(text: Column, pattern: Column, kind: int, is_one: Callable[[Column], Column]) -> Column:
    """The spans of a pattern's matches that pass a test; they lie between the parts of the text split by it."""
    matches, none = F.regexp_extract_all(text, pattern, F.lit(0)), F.array().cast(SPAN)

    def spans(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

        def add(state: Column, pair: Column) -> Column:
            first = state["at"] + F.char_length(pair["gap"])
            last = first + F.char_length(pair["match"])
            span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), last.alias("end"))
            kept = F.when(is_one(pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(last.alias("at"), kept.alias("spans"))

        pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        return F.aggregate(pairs, start, add, lambda state: state["spans"])

    return F.get(F.transform(F.array(matches), lambda m: F.when(F.size(m) > 0, spans(m)).otherwise(none)), F.lit(0))


def spans_of(kind: str, text: Column) -> Column:
    found = placed(text, F.lit(PATTERNS[kind]), KINDS.index(kind), lambda match: holds(kind, match))
    return F.when(F.contains(text, F.lit(SIGNS[kind])), found).otherwise(F.array().cast(SPAN)) if kind in SIGNS else found


def entities(docs: DataFrame, *more: str) -> DataFrame:
    """``row, doc_id, text, spans`` with the personal data that patterns find, by place and kind.

    ``row`` tells repeated rows apart. Only texts with personal data are kept, unless
    ``more`` columns are.
    """
    found = docs.select("doc_id", "text", *more, *[spans_of(kind, F.col("text")).alias(kind) for kind in KINDS])
    found = found.withColumn("spans", F.array_sort(F.concat(*KINDS))).drop(*KINDS)
    kept = F.col("text") if more else F.when(F.size("spans") > 0, F.col("text"))
    return components.settled(found.withColumns({"text": kept, "row": F.monotonically_increasing_id()}))


def nearby_terms(found: DataFrame) -> DataFrame:
    """``row, entity, term``: the whole words of letters beside each entity."""
    text = F.col("text")

    def beside(span: Column) -> Column:
        start, end = span["start"], span["end"]
        first = F.greatest(start - NEAR, F.lit(0))
        left, right = F.substring(text, first + 1, start - first), F.substring(text, end + 1, F.lit(NEAR))
        # A word at the far edge may be cut off, unless the text ends there.
        left = F.when(first > 0, F.regexp_replace(left, r"^\p{L}+", "")).otherwise(left)
        right = F.when(end + NEAR < F.char_length(text), F.regexp_replace(right, r"\p{L}+$", "")).otherwise(right)
        words = F.regexp_extract_all(F.lower(F.concat_ws(" ", left, right)), F.lit(WORD), F.lit(0))
        return F.struct(F.xxhash64(F.substring(text, start + 1, end - start), span["kind"]).alias("entity"), words.alias("terms"))

    sides = found.where(F.size("spans") > 0).select("row", F.explode(F.transform("spans", beside)).alias("side"))
    return sides.select("row", "side.entity", F.explode("side.terms").alias("term")).distinct()


def revealing_terms(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``entity, term`` where the term discloses the entity.

    With N documents, of which n(e) hold the entity, n(t) the term and n(e,t) both side by
    side, the term gives log(N n(e,t) / (n(e) (n(t) + 1))) of the log(N / n(e)) there is to
    know. The 1 stands for a document not seen yet, so that rare terms count as less certain.
    """
    together = near.groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    with_entity = near.groupBy("entity").agg(F.countDistinct("row").alias("n_entity"))
    # How many documents hold each term, counted over all of them by the terms' hashes.
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))
    with_term = docs.select(F.explode(words).alias("term_hash")).groupBy("term_hash").agg(F.count("*").alias("n_term"))
    total = docs.agg(F.count("*").alias("total"))
    rows = together.join(with_entity, "entity").withColumn("term_hash", F.xxhash64("term")).join(with_term, "term_hash").crossJoin(F.broadcast(total))
    known = F.log(F.col("total") / F.col("n_entity"))
    shared = F.log(F.col("total") * F.col("n_both") / (F.col("n_entity") * (F.col("n_term") + 1)))
    return rows.where((known > 0) & (shared >= DISCLOSURE * known)).select("entity", "term")


def with_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found`` with ``terms``: the spans of all revealing terms of a document's entities, outside the entities."""
    near = components.settled(nearby_terms(found))
    own = near.join(revealing_terms(docs, near), ["entity", "term"], "left_semi").groupBy("row").agg(F.collect_set("term").alias("own"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("own", "|"), F.lit(r")(?!\p{L})"))
    places = F.filter(placed(F.col("text"), pattern, len(KINDS), lambda match: F.lit(True)), lambda term: ~F.exists(
        "spans", lambda s: (s["start"] < term["end"]) & (s["end"] > term["start"])))
    terms = found.select("row", "text", "spans").join(own, "row").select("row", places.alias("terms"))
    return found.join(terms, "row", "left").withColumn("terms", F.coalesce("terms", F.array().cast(SPAN)))


def digest_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans`` of every document.

    ``base_spans`` has what patterns find and ``spans`` also the revealing terms, as
    ``kind:start:end`` in code points, end exclusive. A null or empty text has none.
    Repeated rows give repeated results.
    """
    plain = texts.id_and_text(docs)
    found = entities(plain)
    rows = with_terms(found, plain)
    counts = [count_of(kind).alias(f"n_{kind}") for kind in KINDS]
    every = F.array_sort(F.concat("spans", "terms"))
    return rows.select("doc_id", *counts, digest_text(F.col("spans"), KINDS).alias("base_spans"), digest_text(every, (*KINDS, TERM)).alias("spans"))


def sanitised(docs: DataFrame, marks: dict[str, str] = MARKS) -> DataFrame:
    """The documents with all their columns, and a mark in place of personal data and revealing terms.

    An empty mark removes what it stands for. Overlapping spans become one, with the mark of
    the first. A null text becomes empty.
    """
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    plain = texts.id_and_text(docs.select("doc_id", "text", rest), "rest")
    names = F.array(*[F.lit(marks[kind]) for kind in (*KINDS, TERM)])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        more = F.when(span["start"] >= state["at"], F.array(before, F.get(names, span["kind"]))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], more).alias("parts"))

    def joined(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring("text", state["at"] + 1, F.char_length("text")))

    rows = with_terms(entities(plain, "rest"), plain)
    text = F.aggregate(F.array_sort(F.concat("spans", "terms")), start, cut, joined)
    return rows.select("rest.*", text.alias("text")).select(docs.columns)
