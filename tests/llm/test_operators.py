"""Document operators against plain versions that follow their definitions word for word.

All texts here are made up for the tests, credentials and personal data included.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import random
import re
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwell.llm import bpe, components, license_texts, licenses, packing, privacy, quality, queries, repeats, secrets, simhash, sketches, texts, toxicity
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, code string, part int, node string"  # with names that operators use inside


def lines(*rows):
    return "\n".join(rows)


def odd_texts():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ünï", "日本", "naïve", "é", "ΑΣ", "\U0001f600", "don't", "a,b", "x" * 300]
    base = [draw.choice(vocabulary) for _ in range(400)]
    passage = " ".join(base[50:90])
    texts = [None, "", " \t\n", "one", "one two", " ".join(base), " ".join(base), passage, "pre " + passage + " post\x1cx  y",
             " ".join(base[:100] + ["changed"] + base[101:]), "spam " * 500, "<|endoftext|> hi <|startoftext|>", " ".join(base * 3),
             lines("a b", "a b", "", " ", "a b ", "c # $ |"), "ab " * 9, "last " + passage]
    return [*texts, *(" ".join(draw.choices(vocabulary[:9], k=draw.randint(15, 60))) for _ in range(30))]


@pytest.fixture(scope="module")
def rows():
    return [(3 * i + 1, text) for i, text in enumerate(odd_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def stored(spark):
    """The documents of the smallest folder, as (doc_id, text)."""
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()]


def by_id(frame):
    found = {row.doc_id: row for row in frame.collect()}
    return found


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_tokens_equal_those_of_the_tokenizers_library(docs, rows, spark, stored):
    library = Tokenizer.from_file(queries.tokenizer_path())
    plain = by_id(bpe.encode_documents(docs, queries.tokenizer_path()))
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert plain[doc_id].ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert plain[doc_id].decoded == library.decode(ids, skip_special_tokens=False)
    result = by_id(queries.encode_and_decode(spark, data_dir("sf0.001")))
    for doc_id, text in stored:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert result[doc_id].n_tokens == len(ids)
        assert result[doc_id].ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()


def test_random_words_are_merged_exactly():
    library = Tokenizer.from_file(queries.tokenizer_path())
    vocabulary = bpe.vocabulary(bpe.definition(queries.tokenizer_path()))
    draw = random.Random(1)
    tokens = [t.removesuffix("</w>") for t in library.get_vocab()]
    for i in range(4000):
        text = "".join(draw.choices("aaabcehinorstte", k=draw.randint(1, 40)) if i % 2 else draw.choices(tokens, k=draw.randint(1, 4)))
        assert vocabulary.encode(text) == b"".join(x.to_bytes(4, "little") for x in library.encode(text, add_special_tokens=False).ids)


def test_every_character_gives_the_tokens_of_the_library():
    """Also characters that only newer versions of Unicode assign, in blocks and alone."""
    library = Tokenizer.from_file(queries.tokenizer_path())
    definition = bpe.definition(queries.tokenizer_path())
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    blocks = [" ".join(f"a{c}B" for c in characters[i:i + 64]) for i in range(0, len(characters), 64)]
    new = ["\u1c89", "\ua7cb", "\u088f", "\U0001e5d0", "\U000323b0"]
    for text in [*blocks, *(f"Ab{c} cd{c}{c}1 <unk>\n{c}" for c in new)]:
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert bpe.vocabulary(definition).encode(text) == ids
        assert len(text) > 100 or packing.encoder(definition).encode(text) == ids


def test_very_long_words():
    library = Tokenizer.from_file(queries.tokenizer_path())
    vocabulary = bpe.vocabulary(bpe.definition(queries.tokenizer_path()))
    for word in ("ab" * 150_000, "".join(random.Random(2).choices("aeinrst", k=300_000))):
        assert vocabulary.encode(word) == np.array(library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


def plain_repeats(rows, window=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


@pytest.mark.parametrize("shard_characters", [4000, 10**9], ids=["many shards", "one shard"])
def test_repeated_passages_are_removed(docs, rows, stored, spark, monkeypatch, shard_characters):
    monkeypatch.setattr(repeats, "SHARD_CHARACTERS", shard_characters)
    monkeypatch.setattr(repeats, "BUCKET_WINDOWS", 700)
    expected = plain_repeats(rows)
    found = by_id(repeats.remove_repeats(docs))
    assert {i: (r.n_words, r.n_removed, r.kept) for i, r in found.items()} == expected
    assert sum(n for _, n, _ in expected.values()) > 500
    expected = plain_repeats(stored)
    found = by_id(queries.repeated_passages(spark, data_dir("sf0.001")))
    assert {i: (r.n_removed, r.kept_sha256) for i, r in found.items()} == {i: (n, digest(kept)) for i, (_, n, kept) in expected.items()}


def test_recurring_phrases_are_located():
    passage = [f"p{i}" for i in range(20)]
    found = [" ".join(x) for x in ([f"a{i}" for i in range(30)] + passage, passage + ["end"], [f"b{i}" for i in range(40)])]
    hashes = [texts.word_hashes(texts.words(x)) for x in found]
    other = texts.window_hashes(hashes[2], 5)[repeats.chosen_phrases(hashes[2], 20, 5)][:1]
    locator = repeats.Locator(hashes, 20, 5, other)
    (first, first_elsewhere), (second, _), (third, third_elsewhere) = map(locator.starts, hashes)
    assert (first - 30).tolist() == second.tolist() and len(second) == 1 and not first_elsewhere.any()
    assert len(third) == 1 and third_elsewhere.all()


def plain_fingerprint(text, shingle=3):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, distance=2):
    ids = sorted(codes)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (codes[i] ^ codes[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_simhash_groups(docs, rows, stored, spark):
    for frame, source in ((simhash.near_duplicates(docs), rows), (queries.simhash_groups(spark, data_dir("sf0.001")), stored)):
        codes = {i: plain_fingerprint(text) for i, text in source}
        found = by_id(frame)
        assert {i: r.fingerprint for i, r in found.items()} == {i: f"{c:016x}" for i, c in codes.items()}
        assert {i: r.component_id for i, r in found.items()} == plain_components(codes)


def test_chains_of_near_fingerprints_are_one_group(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 40)
    draw = random.Random(3)
    codes = [draw.getrandbits(64) for _ in range(200)]
    for start in (0, (1 << 64) - 1, codes[0]):
        for _ in range(150):
            start ^= 1 << draw.randrange(24) | 1 << draw.randrange(64)
            codes.append(start)
    codes = dict(enumerate(dict.fromkeys(codes)))
    frame = spark.createDataFrame([(simhash.signed(c),) for c in codes.values()], "code long")
    groups = {r.node: r.root for r in components.connect(simhash.fingerprint_links(frame, 2)).collect()}
    found = defaultdict(set)
    for i, code in codes.items():
        found[groups.get(simhash.signed(code), simhash.signed(code))].add(i)
    expected = defaultdict(set)
    for i, root in plain_components(codes).items():
        expected[root].add(i)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def secret_spans(text):
    patterns = {
        "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if least[kind](m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def made_up_key():
    body = b"\x02\x01\x00" + b"\x02\x20" + bytes(range(1, 33)) + b"\x04\x04abcd"
    return base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()


def made_up_token():
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    return f"{part({'alg': 'none', 'typ': 'JWT'})}.{part({'sub': 'made up'})}.c2ln"


def test_secrets(spark, stored):
    texts = [
        None, "", "password: hunter22 \U0001f600 Token='abc' api_key=ABCDEF", "AKIA" + "Z9" * 8 + " AKIA12", "0" * 23 + " " + "0f" * 12,
        f"key {made_up_key()} end", f"bearer {made_up_token()}", "A" * 60, "secret = secret = abcdefgh", "PASSWORD==x password:::123456"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(secrets.find_secrets(docs))
    assert {i: r.base_spans for i, r in found.items()} == {i: secret_spans(t) for i, t in enumerate(texts)}
    assert f"der:4:{4 + len(made_up_key())}" in found[5].spans
    assert f"jwt:7:{7 + len(made_up_token())}" in found[6].spans
    assert [found[i].n_confirmed for i in (5, 6, 7)] == [1, 1, 0]
    assert made_up_token() not in secrets.redacted(texts[6])
    result = by_id(queries.secret_scan(spark, data_dir("sf0.001")))
    assert {i: r.base_sha256 for i, r in result.items()} == {i: digest(secret_spans(t)) for i, t in stored}


def test_keys_followed_by_lines_of_text():
    field = lambda data: len(data).to_bytes(4, "big") + data
    key = base64.b64encode(field(b"ssh-ed25519") + field(bytes(range(32)))).decode().rstrip("=")
    body = b"\x02\x01\x00\x04\x20" + bytes(range(32)) + b"\x02\x01\x07" + b"\x04\x02ab"
    der = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode().rstrip("=")
    wrapped = f"{der[:44]}\n{der[44:]}"
    for text, keys in (
        (f"ssh-ed25519 {key}\nssh-ed25519 {key}\nend", [key, key]), (f"{der}\nwords follow", [der]), (f"{wrapped}\nwords", [wrapped]),
        (f"{der}\n{der}\nmore", [der, der]), (f"{'A' * 50}\n{'B' * 50}\nno key", [])):
        assert [text[start:end] for start, _, end in secrets.confirmed_spans(text)] == keys
        assert key not in secrets.redacted(text) and der not in secrets.redacted(text)


def luhn(number):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(number)))) % 10 == 0


def private_spans(text):
    numbers = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(numbers(m)) <= 19 and luhn(numbers(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(numbers(m)) <= 15)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, p, holds) in enumerate(kinds) for m in re.finditer(p, text or "") if holds(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_personal_data(spark, stored):
    texts = [
        None, "", "mail \U0001f600 a.b@c.de, x@y@z.org +d@e.f.g.", "a@b.c+d@e.f", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 010.0.0.255", "4111 1111 1111 1111",
        "4111-1111-1111-1112 12", "+49 (30) 123-4567 +1 2 +12345678901234567", "9" * 5000, "a" * 5000, "+" * 50, "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0", "x@y.z@a.b"]
    draw = random.Random(2)
    texts += ["".join(draw.choices("0123456789.+-() @abc", k=200)) for _ in range(200)]
    texts += [f"Zebulon Quillfeather wrote to zeb@quill.example about {w}." for w in ("rain", "snow", "wind", "hail", "fog")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(privacy.find_personal_data(docs))
    assert {i: r.base_spans for i, r in found.items()} == {i: private_spans(t) for i, t in enumerate(texts)}
    assert found[len(texts) - 1].spans.startswith("term:0:7,term:8:20")
    for i, text in enumerate(texts):
        kinds = Counter(span.split(":")[0] for span in private_spans(text).split(",") if span)
        assert (found[i].n_email, found[i].n_ip, found[i].n_card, found[i].n_phone) == tuple(kinds[k] for k in privacy.KINDS)
    result = by_id(queries.personal_data(spark, data_dir("sf0.001")))
    assert {i: r.base_sha256 for i, r in result.items()} == {i: digest(private_spans(t)) for i, t in stored}


def plain_terms(texts):
    """Spans of revealing terms by the definition, with a loop over all pairs."""
    word, total = re.compile(r"[^\W\d_]{2,}"), len(texts)
    holds = [set(word.findall(text.lower())) for text in texts]
    beside, holders = defaultdict(set), defaultdict(set)
    for i, text in enumerate(texts):
        for span in filter(None, private_spans(text).split(",")):
            start, end = map(int, span.split(":")[1:])
            left, right = text[max(0, start - 48):start], text[end:end + 48]
            left = re.sub(r"^[^\W\d_]+", "", left) if start > 48 else left
            right = re.sub(r"[^\W\d_]+$", "", right) if end + 48 < len(text) else right
            for term in word.findall(f"{left} {right}".lower()):
                beside[text[start:end], term].add(i)
                holders[text[start:end]].add(i)
    out = defaultdict(set)
    for (entity, term), both in beside.items():
        n, known = len(holders[entity]), math.log(total / len(holders[entity]))
        if known > 0 and math.log(total * len(both) / (n * (1 + sum(term in h for h in holds)))) >= 0.8 * known:
            for i in both:
                taken = [tuple(map(int, span.split(":")[1:])) for span in private_spans(texts[i]).split(",")]
                for m in re.finditer(rf"(?<![^\W\d_]){term}(?![^\W\d_])", texts[i].lower()):
                    if all(m.end() <= a or m.start() >= b for a, b in taken):
                        out[i].add((m.start(), m.end()))
    return out


def test_terms_that_reveal_personal_data(spark):
    draw = random.Random(11)
    words = [a + b for a in ("lor", "ip", "dol", "sit", "am", "con") for b in ("em", "um", "or", "et", "ec", "ad", "is")]
    filler = lambda n: " ".join(draw.choices(words, k=n))
    texts = [filler(40) for _ in range(150)]
    texts += [f"Zebulon {filler(3)} owns one@mail.example here. {filler(60)} ZEBULON again; {filler(30)} Quill"]
    texts += [f"{filler(draw.randint(0, 20))} user{i % 4}@mail.example {filler(9)} rare{chr(97 + i)}x +49 30 1234567{i % 3}" for i in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    expected = plain_terms(texts)
    found = {r.doc_id: {tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s.startswith("term")}
             for r in privacy.find_personal_data(docs).collect()}
    assert found == {i: expected[i] for i in range(len(texts))}
    assert len([x for x in found[150] if texts[150][slice(*x)].lower() == "zebulon"]) == 2
    clean = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert all(clean[i] == texts[i] for i in range(150))
    assert clean[150].startswith("[TERM] ") and "zebulon" not in clean[150].lower() and "[EMAIL]" in clean[150] and clean[150].endswith(" Quill")


def test_one_text_with_very_many_addresses(spark):
    text = " ".join(f"name{i}@host{i % 7}.example word" for i in range(10_000))
    found = privacy.find_personal_data(spark.createDataFrame([(1, text), (2, "other")], "doc_id int, text string")).collect()
    assert {r.doc_id: r.n_email for r in found} == {1: 10_000, 2: 0}


def plain_sketch(*found):
    """The lowest eighth of the hashes of all five-word shingles of some texts, or the lowest hash."""
    hashes = set()
    for text in found:
        words = WORD.findall(text or "")
        for i in range(max(len(words) - 4, min(len(words), 1))):
            value = 42
            for word in words[i:i + 5]:
                value = xxhash.xxh64_intdigest(word.encode(), value)
            hashes.add(value >> 32)
    return sorted(h for h in hashes if h < 2**29) or sorted(hashes)[:1]


def test_sketches_and_their_union(docs, rows):
    found = by_id(docs.select("doc_id", sketches.sketch(F.coalesce("text", F.lit(""))).alias("kept")))
    assert {i: r.kept for i, r in found.items()} == {i: plain_sketch(text) for i, text in rows}
    short, long = "a short text", " ".join(f"w{i}" for i in range(200))
    both = docs.limit(1).select(*[sketches.merged(F.array(*[sketches.sketch(F.lit(x)) for x in some])).alias(name) for name, some in (
        ("mixed", (short, long)), ("brief", (short, "another one")), ("blank", ("", " ")))]).first()
    assert both.asDict() == {"mixed": plain_sketch(short, long), "brief": plain_sketch(short, "another one"), "blank": []}


def test_documents_without_an_id_come_last(spark):
    docs = spark.createDataFrame([(None, "gamma"), (5, "beta"), (2, "alpha"), (None, "delta")], "doc_id long, text string")
    assert {r.text: r.next_text for r in sketches.with_next(docs).collect()} == {"alpha": "beta", "beta": "delta", "delta": "gamma", "gamma": "alpha"}


def test_fingerprints_of_edited_texts(docs, rows, stored, spark):
    for frame, source in ((sketches.edit_report(docs), rows), (queries.fingerprint_edits(spark, data_dir("sf0.001")), stored)):
        source = sorted((i, t or "") for i, t in source)
        found = by_id(frame)
        assert len(found) == len(source)
        kept = defaultdict(set)
        for (doc_id, text), (_, following) in zip(source, source[1:] + source[:1]):
            half = len(text) // 2
            row = found[doc_id]
            assert row.n_chars == len(text)
            assert row.edited_sha256 == digest(text[:len(text) - half] + following[:half])
            assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
            assert row.near_next == 1 or text != following
            kept[text].add(row.fingerprint)
        assert all(len(x) == 1 for x in kept.values())
    near = [r.near_edited - r.near_next for r in found.values() if r.n_chars > 2000]
    assert sum(near) / len(near) > 0.35


def test_licences(spark):
    filler = " ".join(f"word{i % 7}" for i in range(500))
    texts = [
        None, "", filler, f"{filler}. Released under the MIT License. {filler}", "Licensed under the Apache License, Version 2.0",
        "licensed under something else entirely", "free software; permission is granted to nobody"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.find_licenses(docs))
    assert [found[i].n_licenses > 0 for i in range(7)] == [False, False, False, True, True, False, False]
    assert found[3].licenses == "MIT@500:505" and found[3].coverage == 1.0


@pytest.mark.parametrize("notice,names", [
    ("Released under the BSD License.", ["BSD"]),
    ("This text is licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Released under the GNU General Public License, version 2", ["GPL-2.0"]),
    ("Licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
    ("Licensed under the Mozilla Public License, Version 2.0", ["MPL-2.0"]),
    ("Licensed under the terms of the MIT License. Licensed elsewhere too.", ["MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option", ["Apache-2.0", "MIT"]),
    ("Released under the General License", []),
    ("Licensed under the Apache License, Version 1.1", []),
])
def test_notices_name_their_own_licence(notice, names):
    scanner = licenses.Scanner(license_texts.templates(), licenses.MIN_COVERAGE)
    assert [match[0] for match in scanner.matches(notice)] == names


def test_every_licence_text_is_told_from_its_relatives():
    """Each text stands between other words and lacks every fifteenth of its own that names nothing."""
    scanner = licenses.Scanner(license_texts.templates(), licenses.MIN_COVERAGE)
    for name, text in license_texts.TEXTS:
        template = licenses.Template(name, text)
        kept = [w for i, w in enumerate(template.words) if i % 15 != 7 or any(a <= i < b for a, b in template.names)]
        found = scanner.matches(" ".join(["before", "it", *kept, "after", "it"]))
        assert [(match[0], match[2], match[3]) for match in found] == [(name, 2, 2 + len(kept))]


def longest_rise(values):
    best = []
    for i, v in enumerate(values):
        best.append(1 + max((best[j] for j in range(i) if values[j] < v), default=0))
    return max(best, default=0)


def test_alignment_keeps_order_and_finds_the_longest_rise():
    draw = random.Random(4)
    for _ in range(200):
        order = draw.sample(range(30), 20)
        assert len(licenses.rising(list(enumerate(order)))) == longest_rise(order)
        left, right = (draw.choices("abcdefgh", k=draw.randint(0, 20)) for _ in range(2))
        pairs = licenses.align(left, right)
        assert all(left[i] == right[j] for i, j in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def check_packing(frame, source):
    library = Tokenizer.from_file(queries.tokenizer_path())
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in source}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in frame.collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, own in ids.items():
        at = 0
        for row in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(own))
            assert row.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own[at:at + row.length]))
            at += row.length
        assert at == len(own)
    padding = 0
    for rows in sequences.values():
        at = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == at and row.length > 0
            at += row.length
        assert at <= 4096
        padding += 0 if at & (at - 1) == 0 else 4096 - at
    assert padding <= 0.01 * sum(map(len, ids.values()))


def test_packing(docs, rows, stored, spark):
    check_packing(packing.pack(docs, queries.tokenizer_path()), rows)
    check_packing(queries.packed_sequences(spark, data_dir("sf0.001")), stored)


def test_window_cuts_are_the_cheapest():
    import numpy as np

    draw = random.Random(6)
    for _ in range(60):
        at = [0, *sorted(draw.sample(range(1, 60), 20))]
        cost = [0, *(draw.randint(0, 9) for _ in range(20))]
        best = [0]
        for j in range(1, 21):
            best.append(min(best[i] + 25 - (at[j] - at[i]) + cost[j] for i in range(j) if at[j] - at[i] <= 25))
        cuts = packing.window_cuts(np.array(at), np.array(cost), 25)
        spent = sum(25 - (b - a) + cost[at.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert spent == best[-1] and cuts[-1] == at[-1]


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    full = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated)


def test_quality_measures_and_policies(docs, rows, stored, spark):
    found = by_id(quality.ledger(docs))
    assert {i: tuple(r)[1:5] + (r.n_repeat_words,) for i, r in found.items()} == {i: measured(t) for i, t in rows}
    result = by_id(queries.quality_ledger(spark, data_dir("sf0.001")))
    for i, text in stored:
        n, *_, again = expected = measured(text)
        assert tuple(result[i])[1:6] == expected
        assert result[i].base_failed == (n < 10 or 100 * again > 20 * n)
        assert not (result[i].base_failed and result[i].kept)
    effects = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(quality.ledger(docs), "base").collect()}
    short = {i for i, t in rows if measured(t)[0] < 10}
    again = {i for i, t in rows if 100 * measured(t)[4] > 20 * measured(t)[0]}
    assert effects == {"too_few_words": (len(short), len(short - again)), "repeated_phrases": (len(again), len(again - short))}


def test_toxicity_finds_misspelt_insults():
    draw = random.Random(8)
    plain = [f"{a}{b}" for a in ("lor", "ip", "dol", "sit", "am", "con") for b in ("em", "um", "or", "et", "ec", "ad")]
    insults = ["nincompoop", "blockheaded", "numbskull"]

    def text(toxic, words=insults):
        found = draw.choices(plain, k=draw.randint(20, 80))
        for _ in range(3 * toxic):
            found.insert(draw.randrange(len(found)), draw.choice(words))
        return " ".join(found)

    scorer = toxicity.Scorer(toxicity.train([(text(i % 2), i % 2) for i in range(400)]))
    misspelt = ["nincompoops", "blokheaded", "numbskul"]
    assert sum(scorer.score(text(1, misspelt)) >= 0.7 for _ in range(100)) > 90
    assert sum(scorer.score(text(0)) < 0.7 for _ in range(100)) > 95
    assert scorer.score("") < 0.7


def test_toxicity_scores_every_row(docs, rows, spark):
    model = toxicity.train(toxicity.examples(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert len(by_id(toxicity.score(docs, model))) == len(rows)
    held = {r.doc_id: r.held_out for r in queries.toxicity_scores(spark, data_dir("sf0.001")).collect()}
    assert held == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in held}


@pytest.mark.parametrize("apply", [
    lambda d: bpe.encode_documents(d, queries.tokenizer_path()), repeats.remove_repeats, simhash.near_duplicates, secrets.find_secrets,
    privacy.find_personal_data, sketches.edit_report, licenses.find_licenses, quality.ledger, lambda d: packing.pack(d, queries.tokenizer_path())])
def test_empty_and_repeated_rows(spark, apply):
    assert apply(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    twice = spark.createDataFrame([(1, "some text here"), (1, "some text here"), (2, None), (None, "no id")], "doc_id int, text string")
    found = apply(twice).groupBy("doc_id").count().collect()
    assert {r.doc_id for r in found} == {1, 2, None} and sum(r["count"] for r in found) >= 4


def test_pipeline_stages_keep_clean_documents(spark, stored, tmp_path):
    sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
    import corpus_pipeline

    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    frames = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, frames[-1], root).write.parquet(f"{tmp_path}/{name}")
        frames.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(f.dtypes == docs.dtypes for f in frames[:-1])
    _, clean, single, cut, safe, packed = frames
    before = {r.doc_id: r.text for r in clean.collect()}
    codes = {i: plain_fingerprint(t) for i, t in before.items()}
    assert {r.doc_id for r in single.collect()} == {i for i, root in plain_components(codes).items() if i == root}
    expected = plain_repeats([(r.doc_id, r.text) for r in single.collect()])
    assert {r.doc_id: " ".join(WORD.findall(r.text or "")) for r in cut.collect()} == {i: kept for i, (_, _, kept) in expected.items()}
    assert not any(secret_spans(r.text) for r in safe.collect())
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in safe.collect()}
    assert all(r.n_chars == len(r.text) for r in safe.collect() if r.text is not None)


def test_pipeline_stages_take_odd_rows(spark):
    """Copies with equal ids, rows without an id, null and empty texts, and an empty table."""
    sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
    import corpus_pipeline

    root, draw = data_dir("sf0.001"), random.Random(12)
    text = lambda: " ".join(draw.choices([f"word{i}" for i in range(3000)], k=60))
    first, second, third = text(), text(), text()
    rows = [(1, first, 9), (1, first, 9), (1, second, 9), (None, third, 9), (None, third, 9), (2, first + " more", 9), (None, second, 9), (3, None, 0), (4, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_chars long").repartition(3)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = components.settled(stage(spark, docs, root))
        assert docs.dtypes == [("doc_id", "int"), ("text", "string"), ("n_chars", "bigint")]
        if name == "near_duplicates":
            assert sorted(map(str, ((r.doc_id, r.text) for r in docs.collect()))) == sorted(map(str, [(1, first), (1, second), (None, third), (3, None)]))
    assert sorted((r.text or "") for r in docs.collect()) == sorted(["", first, second, third])
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert len({(r.doc_id, r.sequence_id, r.offset) for r in pieces}) == len(pieces) >= 4
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
