"""Exact byte-pair encoding in linear time, and decoding by an offset table.

An encoding is the one that merging by rank would give if and only if every
token is what merging gives for its own text and every two neighbours are
compatible: merging their joined text leaves the boundary between them. So the
encoder takes the longest token at each position, found for a whole word by one
Aho-Corasick pass, checks it against the token before, falls back to shorter
tokens, and steps back where none fits. Each position is given up at most once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from barwell.llm import texts

# White space as Unicode defines it, for use inside a character class.
UNICODE_WHITE = r"\t-\r \x85\xa0  -     　"
END_OF_WORD = 0x1000  # added to the code of a word's last character
KEPT_WORDS = 300_000
KEPT_WORD_LENGTH = 64


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Encodings(dict):
    """Word to packed ids; filled on demand and emptied when it holds ``KEPT_WORDS``."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= KEPT_WORD_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Compatibility(dict):
    """The pair-compatibility table, filled on demand; -1 stands for the start of a word."""

    def __init__(self, compatible):
        super().__init__()
        self.compatible = compatible

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= 2 * KEPT_WORDS:
            self.clear()
        self[pair] = fit = pair[0] < 0 or self.compatible(*pair)
        return fit


class UnknownCharacter(Exception):
    """A text holds a character that Python's Unicode tables do not have."""


class WordEncoder:
    """Texts as ids of a vocabulary with word ends, read from its ``tokenizers`` file.

    The file must lower-case and split words by a pattern, as its normalizer and
    pre-tokenizer say; strings of its added tokens in a text become those tokens. Python and
    the ``tokenizers`` library know different versions of Unicode, so a text with a character
    that is new to Python is split into words by the library.
    """

    def __init__(self, definition: str):
        file, self.library = json.loads(definition), Tokenizer.from_str(definition)
        pattern = file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"[^\s", f"[^{UNICODE_WHITE}")).findall
        self.special = {x["content"]: np.array([x["id"]], "<u4").tobytes() for x in file["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.to_characters = dict(enumerate(byte_characters()))
        self.encoded = Encodings(self.encode_word)
        self.chunks = Encodings(self.encode_chunk)

    def encode_word(self, word: str) -> bytes:
        """The packed ids of one word."""
        raise NotImplementedError

    def encode_chunk(self, chunk: str) -> bytes:
        """The packed ids of a normalised stretch without white space."""
        if not chunk.isprintable() and any(unicodedata.category(c) == "Cn" for c in chunk):
            raise UnknownCharacter
        return b"".join(map(self.encoded.__getitem__, self.pieces(chunk)))

    def encode_by_library_words(self, part: str) -> bytes:
        """The packed ids of a text that the library normalises and splits."""
        part = self.library.normalizer.normalize_str(part)
        spans = [span for _, span in self.library.pre_tokenizer.pre_tokenize_str(part)]
        return b"".join([self.encoded[part[start:end]] for start, end in spans])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts = self.special_split(text) if "<" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                # Each capital sigma alone becomes the usual small one, at a word's end too.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # No word crosses white space; four controls are white space to split() alone.
                apart = [plain] if any(map(plain.__contains__, "\x1c\x1d\x1e\x1f")) else plain.split()
                try:
                    out.append(b"".join(map(self.chunks.__getitem__, apart)))
                except UnknownCharacter:
                    out.append(self.encode_by_library_words(part))
        return b"".join(out)


class WordBpe(WordEncoder):
    """An encoder that merges words by itself, and the decoder that belongs to it."""

    def __init__(self, definition: str):
        super().__init__(definition)
        file = json.loads(definition)
        model, suffix = file["model"], file["model"]["end_of_word_suffix"]
        vocabulary = model["vocab"]

        # Tokens are numbered by the order in which merging makes them.
        alphabet = byte_characters()
        units = {c: c for c in alphabet} | {c + suffix: chr(ord(c) + END_OF_WORD) for c in alphabet}
        number = {name: i for i, name in enumerate(units)}
        self.halves = [(i, i) for i in range(len(units))]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in model["merges"]:
            pair, name = (number[left], number[right]), left + right
            if name not in number:
                number[name] = len(self.halves)
                self.halves.append(pair)
                units[name] = units[left] + units[right]
            self.merged.setdefault(pair, number[name])
        self.ids = [np.array([vocabulary[name]], "<u4").tobytes() for name in number]

        self.lengths = [len(units[name]) for name in number]
        whole = [True] * len(self.halves)
        for token, (left, right) in enumerate(self.halves):
            if left != token:
                whole[token] = whole[left] and whole[right] and self.compatible(left, right, token)
        by_text = {units[name]: token for name, token in number.items() if whole[token]}
        self.shorter = [next((by_text[x[:n]] for n in range(len(x) - 1, 0, -1) if x[:n] in by_text), -1) for x in (units[name] for name in number)]
        self.automaton = ahocorasick.Automaton()
        # The automaton looks through a node's branches in the order they came: the most merged, so most frequent, first.
        for text, token in sorted(by_text.items(), key=lambda x: (x[1] < len(alphabet) * 2, x[1])):
            self.automaton.add_word(text, token)
        self.automaton.make_automaton()
        self.fits = Compatibility(self.compatible)

        names = sorted([*((i, name) for name, i in vocabulary.items()), *((x["id"], x["content"]) for x in file["added_tokens"])])
        rows = [b""] * (names[-1][0] + 1)
        for i, name in names:
            rows[i] = name.encode() + b" "
        self.characters = np.frombuffer(b"".join(rows), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in rows])])

    def beside(self, token: int, side: int, end: int) -> list[tuple[int, int]]:
        """All tokens that stand at an edge (0 left, 1 right) of a token while it grows, each with the merge that ends it."""
        found = [(token, end)]
        while self.halves[token][side] != token:
            token, end = self.halves[token][side], token
            found.append((token, end))
        return found

    def compatible(self, left: int, right: int, end: int = 1 << 62) -> bool:
        """Whether merging leaves the boundary between two tokens until the merge ``end``.

        The boundary falls if two tokens that meet at it have a merge that comes before
        both of their own ends. Of equal merges the leftmost comes first, so one at the
        boundary goes before its right neighbour's and after its left neighbour's.
        """
        rights = self.beside(right, 0, end)
        for a, a_end in self.beside(left, 1, end):
            for b, b_end in rights:
                merge = self.merged.get((a, b))
                if merge is not None and merge < a_end and merge <= b_end:
                    return False
        return True

    def encode_word(self, word: str) -> bytes:
        """The packed ids of one word."""
        text = word.encode().decode("latin-1").translate(self.to_characters)
        text = text[:-1] + chr(ord(text[-1]) + END_OF_WORD)
        longest, lengths, fits = [-1] * len(text), self.lengths, self.fits
        for end, token in self.automaton.iter(text):
            longest[end + 1 - lengths[token]] = token  # later ends are longer
        tokens, given_up, at, before, token = [], set(), 0, -1, longest[0]
        while at < len(text):
            end = at + lengths[token]
            if fits[before, token] and end not in given_up:
                tokens.append(token)
                at, before = end, token
                token = longest[at] if at < len(text) else -1
                continue
            token = self.shorter[token]
            if token < 0:
                given_up.add(at)
                token = tokens.pop()
                before = tokens[-1] if tokens else -1
                at -= lengths[token]
        ids = self.ids
        return b"".join([ids[t] for t in tokens])

    def decode(self, packed: bytes) -> bytes:
        """The tokens' strings joined by spaces, in UTF-8, copied from one table by offsets."""
        ids = np.frombuffer(packed, "<u4")
        out = []
        for some in (ids[i:i + 100_000] for i in range(0, len(ids), 100_000)):
            starts = self.offsets[some]
            lengths = self.offsets[some.astype(np.int64) + 1] - starts
            before = np.cumsum(lengths) - lengths
            out.append(self.characters[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)].tobytes())
        return b"".join(out)[:-1]


@functools.lru_cache(maxsize=2)
def vocabulary(definition: str) -> WordBpe:
    """The vocabulary, built once in each Python process."""
    return WordBpe(definition)


def definition(path: str) -> str:
    """The text of a ``tokenizers`` file (a few MB, whatever the size of the corpus)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` (packed 32-bit ids) ``, decoded`` of every document.

    A null or empty text has no ids and decodes to the empty string. Repeated
    rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition(tokenizer_path))

    def start():
        bpe = vocabulary(shared.value)

        def row(doc_id, text):
            ids = bpe.encode(text)
            return doc_id, ids, bpe.decode(ids).decode()

        return row

    return texts.map_rows(texts.id_and_text(docs), "doc_id long, ids binary, decoded string", start)


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, without moving its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(definition(tokenizer_path))

    def start():
        bpe = vocabulary(shared.value)

        def row(doc_id, text):
            ids = bpe.encode(text)
            return doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

        return row

    return texts.map_rows(texts.id_and_text(docs), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", start)
