"""Secrets in texts: credential patterns, and encoded keys and signed tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import fresh_name, map_texts
from tidewater.sources.tables import read_table

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "key", "token"]
BASE_KINDS = KINDS[:3]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Where a line of base64 or hex starts; the letter of a written ``\n``, ``\r`` or ``\t`` before it is no part of it.
ENCODED = re.compile(r"(?!(?<=\\)[nrt])[A-Za-z0-9+/_-]{24,}")
#: A line break inside wrapped data, real or written as ``\n`` or ``\r\n``, with the indentation around it.
BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
WRAPPED = re.compile(rf"[A-Za-z0-9+/_-]+(?:{BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
#: Runs joined by dots, looked for only where a run starts, so that a long one is read once.
DOTTED = re.compile(r"(?<![A-Za-z0-9_.-])\.*+[A-Za-z0-9_-]++(?:\.+[A-Za-z0-9_-]++)++")
RUN = re.compile(r"[A-Za-z0-9_-]+")
#: Signature lengths in bytes that a token's ``alg`` allows; RSA signatures have the length of their key.
SIGNATURE_BYTES = {"HS256": [32], "HS384": [48], "HS512": [64], "ES256": [64], "ES384": [96], "ES512": [132],
                   "EdDSA": [64, 114]} | {f"{k}{n}": [128, 256, 384, 512, 1024] for k in ("RS", "PS")
                                         for n in (256, 384, 512)}
OPENSSH = b"openssh-key-v1\0"
PEM = b"-----BEGIN "
#: Least length of an encoded key in characters, and the most bytes of one; an RSA key of 16,384 bits has 10,000.
KEY_CHARS, KEY_BYTES = 64, 1 << 15


def decode(text: str) -> bytes | None:
    """Bytes of a hex, base64 or URL-safe base64 text, or None if it is none of them."""
    text = re.sub(r"\s", "", text)
    if re.fullmatch(r"(?:[0-9a-f]{2})+|(?:[0-9A-F]{2})+", text):
        return bytes.fromhex(text)
    body = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element, or None if the lengths don't fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def stated_size(data: bytes) -> int:
    """How many bytes a key that starts with ``data`` has at least by the lengths seen so far; ``KEY_BYTES`` for PEM."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for skip in (0, 0, 0, 4, 0):  # cipher, key derivation, its options; after a count, public and private part
            at += skip + 4
            if at > len(data):
                break
            at += struct.unpack(">I", data[at - 4:at])[0]
        return at
    if data[:1] != b"\x30":
        return KEY_BYTES if data.startswith(PEM) else len(OPENSSH)
    more = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + more + (int.from_bytes(data[2:2 + more], "big") if more else data[1])


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: PKCS#1, PKCS#8, SEC 1 or OpenSSH, with all nested lengths in order."""
    if data.startswith(OPENSSH):
        return stated_size(data) == len(data)
    if data[:1] != b"\x30":
        return False
    outer = elements(data)
    if not outer or len(outer) != 1:
        return False
    parts = elements(outer[0][1])
    if not parts:
        return False
    tags = [t for t, _ in parts]
    if tags[:3] == [0x02, 0x30, 0x04] and len(parts[0][1]) == 1:  # PKCS#8: version, algorithm, key
        algorithm = elements(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags[:2] == [0x02, 0x04] and parts[0][1] == b"\x01":  # SEC 1: version 1, private key
        return len(parts[1][1]) >= 16
    return len(tags) >= 9 and tags[:9] == [0x02] * 9 and len(parts[1][1]) >= 32  # PKCS#1: version and eight numbers


def starts_key(data: bytes) -> bool:
    """Whether the first bytes are those of a private key, or of a PEM text, which may hold one."""
    if data[:1] == b"\x30" and len(data) > 8:
        return data[2 + (data[1] & 0x7F if data[1] & 0x80 else 0):][:1] == b"\x02"  # all kinds begin with a number
    return data.startswith((OPENSSH[:12], PEM))


def wrapped_run(text: str, start: int, size: int) -> tuple[str, bytes, int]:
    """Encoded data from ``start`` on for at least ``size`` bytes, if there are as many.

    Returned as it stands, with its line breaks, and decoded, with the bits that a character holds.
    """
    chars, before = 2 * size + KEY_CHARS, None
    width = 2 * chars
    while True:
        wrapped = WRAPPED.match(text, start, start + width)[0]
        plain = BREAK.sub("", wrapped) if "\n" in wrapped or "\\" in wrapped else wrapped
        if wrapped == before or len(plain) >= chars:
            break
        width, before = 2 * width, wrapped
    plain = plain.rstrip("=")
    if plain[0] in "36":
        return wrapped, bytes.fromhex(re.match(r"(?:[0-9A-Fa-f]{2})+", plain)[0]), 4
    return wrapped, decode(plain[:-1] if len(plain) % 4 == 1 else plain) or b"", 6


def key_end(text: str, start: int) -> int | None:
    """Where a private key ends whose encoded form starts at ``start``, or None if there is none.

    The key's own lengths tell its end, as words on the lines after it look like
    more of it, and no more is read than they say.  A PEM text that is encoded
    once more counts as a whole if it holds a private key.
    """
    # First characters of a key in base64 (M, b), of a PEM text in base64 (L) and of a key in hex (3, 6).
    data = decode(text[start:start + 24]) or b"" if text[start] in "MbL36" else b""
    if not starts_key(data):
        return None
    size, read = stated_size(data), 0
    while read < size <= KEY_BYTES:
        wrapped, data, bits = wrapped_run(text, start, size)
        size, read = stated_size(data), size
    if data.startswith(PEM):
        size = data.rfind(b"-----") + 5
        if not any(kind == "key" for kind, _, _ in find_keys(data[:size].decode("latin-1"))):
            return None
    elif size > min(len(data), KEY_BYTES) or not is_private_key(data[:size]):
        return None
    end = -(-size * 8 // bits)
    if end < KEY_CHARS:
        return None
    for line_end in BREAK.finditer(wrapped):
        if line_end.start() >= end:
            break
        end += len(line_end[0])
    if data.startswith(PEM):  # the line may go on with the PEM text's last line break
        end += len(re.match(r"[A-Za-z0-9+/_-]*", wrapped[end:])[0])
    rest = wrapped[end:]
    if rest.strip("=") and not BREAK.match(rest):
        return None
    return start + end + (0 if rest.strip("=") else len(rest))


def find_keys(text: str) -> list[tuple[str, int, int]]:
    """Encoded private keys of a text, as (kind, start, end)."""
    found, at = [], 0
    for line in ENCODED.finditer(text):
        if line.start() >= at and (end := key_end(text, line.start())):
            found.append(("key", line.start(), end))
            at = end
    return found


def is_signed_token(head: str, body: str, signature: str) -> bool:
    """Whether three parts are a signed JSON token: a header with a known ``alg`` and a signature of its length."""
    try:
        header, claims = json.loads(decode(head) or b""), json.loads(decode(body) or b"")
    except (ValueError, RecursionError):
        return False
    signed = decode(signature)
    return (isinstance(header, dict) and isinstance(claims, dict) and signed is not None
            and len(signed) in SIGNATURE_BYTES.get(str(header.get("alg")), []))


def find_tokens(text: str) -> list[tuple[str, int, int]]:
    """Signed tokens of a text, as (kind, start, end): three runs in a row, with one dot between them."""
    found = []
    for chain in DOTTED.finditer(text) if "." in text else ():
        runs, at = [m.span() for m in RUN.finditer(text, *chain.span())], 0
        while at + 2 < len(runs):
            (a, b), (c, d), (e, f) = runs[at:at + 3]
            if (b - a >= 16 and f - e >= 16 and d - c >= 2 and c == b + 1 and e == d + 1
                    and is_signed_token(text[a:b], text[c:d], text[e:f])):
                found.append(("token", a, f))
                at += 2
            at += 1
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in characters, by start and then kind.

    Base kinds are patterns alone.  ``key`` and ``token`` are reported only when
    the decoded candidate parses as a private key or a signed token; they may
    overlap base spans, which stay.  Null is an empty text.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += find_keys(text)
    found += find_tokens(text)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with ``secrets``: kind, start and end of each span (see ``find_secrets``).

    Repeated rows get equal rows, long texts are read whole in time in proportion
    to their length, and an empty table gives an empty result.
    """
    def work(texts: list[str | None]) -> dict[str, list]:
        return {"secrets": [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in texts]}
    return map_texts(docs, work, "secrets array<struct<kind: string, start: long, end: long>>", [doc_id], text)


def mask(text: str | None, sign: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``sign``; overlapping ones become one.  Null stays null."""
    if text is None:
        return None
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], sign]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows and columns, repeated rows included, with the secrets in ``text`` masked; null texts stay null."""
    masked = fresh_name(docs, "masked")
    done = map_texts(docs, lambda texts: {masked: [mask(t) for t in texts]}, f"{masked} string", docs.columns, text)
    return done.select(*[F.col(masked).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind, all spans, and a digest of the pattern-only ones."""
    def listed(kinds: list[str]):
        chosen = F.filter("secrets", lambda s: s.kind.isin(kinds))
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(listed(BASE_KINDS).cast("binary"), 256).alias("base_sha256"),
        listed(KINDS).alias("spans"))
