"""Secrets in texts: patterns, and encodings confirmed by their structure.

Patterns find assigned passwords, access keys and long hex runs. Beyond them,
base64 and hex runs are decoded, and only what parses is reported: keys whose
nested DER lengths fit, SSH keys whose length-prefixed fields fill them, and
signed tokens whose header is a JSON object naming an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame

from barwell.llm import texts

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")
# Lines of base64 may be wrapped; a run holds 40 characters at least.
ENCODED = re.compile(r"[A-Za-z0-9+/]{40,}(?:\r?\n[A-Za-z0-9+/]{16,})*(?:\r?\n[A-Za-z0-9+/]{1,15})?={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
KINDS = ("assign", "access", "hex", "jwt", "der", "ssh")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
SECRETS = "doc_id long, n_assign long, n_access long, n_hex long, n_confirmed long, base_spans string, spans string"


def der_length(data: bytes, at: int) -> tuple[int, int]:
    """(start, end) of the contents of the DER value at ``at``; (-1, -1) if its length is no DER length."""
    if at + 2 > len(data):
        return -1, -1
    first = data[at + 1]
    if first < 0x80:
        return at + 2, at + 2 + first
    n = first & 0x7F
    if not 1 <= n <= 4 or at + 2 + n > len(data):
        return -1, -1
    return at + 2 + n, at + 2 + n + int.from_bytes(data[at + 2:at + 2 + n], "big")


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence of two or more values that fill it, holding an integer, bit or octet string."""
    at, end = der_length(data, 0)
    if data[:1] != b"\x30" or end != len(data) or end - at < 16:
        return False
    tags = []
    while at < end:
        tags.append(data[at])
        at = der_length(data, at)[1]
        if at < 0:
            return False
    return at == end and len(tags) >= 2 and bool({2, 3, 4} & set(tags))


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are length-prefixed fields, the first of which names a key type, or an OpenSSH private key."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        n = int.from_bytes(data[at:at + 4], "big")
        fields.append(data[at + 4:at + 4 + n])
        at += 4 + n
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-"))


def decoded(run: str) -> bytes:
    """The bytes of a hex or base64 run; none if it is neither."""
    run = re.sub(r"\s", "", run)
    try:
        if re.fullmatch(r"(?:[0-9a-f]{2})+|(?:[0-9A-F]{2})+", run):
            return binascii.unhexlify(run)
        return base64.b64decode(run + "=" * (-len(run) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(header: str) -> bool:
    """Whether a token's first part is the base64url form of a JSON object that names an algorithm."""
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and "alg" in fields


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of assigned values, access keys and long hex runs."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    at = 0
    while first := LONG_HEX.search(text, at):
        at = HEX.match(text, first.start()).end()
        found.append((first.start(), 2, at))
    return sorted(found)


def key_kind(run: str) -> int | None:
    """The number of the kind of key that a whole run encodes; none if it does not parse."""
    data = decoded(run)
    return 4 if is_der_key(data) else 5 if is_ssh_key(data) else None


def encoded_keys(run: str, start: int) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of the keys in a run that begins at ``start`` of its text.

    A run may take in a word at the start of the next line. Where the whole is no key, it is
    tried without its last line, and then each line by itself.
    """
    lines = [(m.start(), m.end()) for m in re.finditer(r"[^\r\n]+", run)]
    for end in (len(run), lines[-2][1] if len(lines) > 1 else 0):
        if kind := key_kind(run[:end]):
            return [(start, kind, start + end)]
    return [(start + first, kind, start + end) for first, end in lines if (kind := key_kind(run[first:end]))]


def confirmed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of signed tokens and encoded keys that parse."""
    found = []
    if "eyJ" in text:
        found += [(m.start(), 3, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1])]
    for m in ENCODED.finditer(text):
        found += encoded_keys(m[0], m.start())
    return found


def named(spans: list[tuple[int, int, int]]) -> str:
    return texts.span_digest([(start, end, KINDS[kind]) for start, kind, end in spans])


def scan(doc_id: int, text: str) -> tuple:
    base, more = pattern_spans(text), confirmed_spans(text)
    count = [sum(kind == k for _, kind, _ in base) for k in range(3)]
    return doc_id, *count, len(more), named(base), named(sorted(base + more))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Counts and spans (``kind:start:end`` in code points, end exclusive) for every document.

    A null or empty text has none. Repeated rows give repeated results.
    """
    return texts.map_rows(texts.id_and_text(docs), SECRETS, lambda: scan)


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """The text with every found span replaced by ``mark``; overlapping spans become one."""
    out, done = [], 0
    for start, _, end in sorted(pattern_spans(text) + confirmed_spans(text)):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """The documents with a mark in place of every secret, and all their columns."""
    return texts.map_batches(docs, lambda: lambda found: (None, list(map(redacted, found))))
