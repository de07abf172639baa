"""Secret scans: assigned credentials, access keys, long hexadecimal strings, and
passwords that would take many guesses.

Fixed patterns find the first three kinds.  Whole values that stand in a credential
context are also scored by the cost of guessing them, which finds passwords of any
characters and leaves placeholders such as "changeme" alone.  Where a fixed pattern
knows only the beginning of such a value, masking still covers all of it.  The bodies
of private keys are found by their headings.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invsync.llm.guess_cost import guess_bits

FIXED_KINDS = ("assign", "access", "hex")
KINDS = (*FIXED_KINDS, "guess", "key")
MIN_GUESS_BITS = 30.0
MASK = "[secret]"

_FLUSH_ROWS = 2_000
# The patterns for texts in lower case work on bytes, whose letters are then ASCII alone.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
# Names may have a prefix, as in DB_PASSWORD or clientSecret; "pass" and "auth" also end common words.
_CONTEXT = re.compile(
    rb"""(?:(?i:password|passwd|passphrase|passcode|passwort|pwd|secret|credentials?|token|api[_-]?key)"""
    rb"""|(?<![A-Za-z])(?i:pass|auth)|(?<=[a-z])(?:Pass|Auth))["']?\x20*(?:=>|[:=])\x20*|(://)[^\s/:@]*:"""
    rb"""|(?i:authorization["']?\x20*[:=]\x20*["']?(?:bearer|basic)\x20+)"""
)
_PRIVATE_KEY = re.compile(rb"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----([A-Za-z0-9+/=\s]{20,})")
# "The secret: patience and care" goes on as prose; a credential stands alone or has other characters.
_PROSE = re.compile(r":\x20[a-z]+(?:,?\x20[a-z]+){2}")
_QUOTED = re.compile(rb"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)')""")
# Separators, brackets and quotes belong to a value where more of it follows, but not another name or a tag.
_BARE = re.compile(
    rb"""["']?((?:[^\s"',;)<>&]|[,;&](?!\s|\Z|["']|[\w.-]+(?:=|:\x20))|<(?!\s|\Z|[/!]?[A-Za-z][^<>\n]*>)|["')>](?=[\w!#$%^*~@]))+)"""
)
_IN_URL = re.compile(rb"""([^\s/"'<>]+)@""")
# Variables, calls and bracketed names stand for a value elsewhere.
_REFERENCE = re.compile(
    rb"""[$%#]?[{(]\{?[A-Za-z_].*|\$(?:[A-Z_][A-Z0-9_]*|[A-Za-z_.>-]+)|[\[%][A-Za-z_.-]+[\]%]?|\*+|[A-Za-z_][A-Za-z_.]*\(.*"""
)


class Span(NamedTuple):
    """A finding; the secret itself goes from ``value`` to ``stop``, which may lie beyond the characters that a pattern knows."""

    start: int
    kind: int
    end: int
    value: int
    stop: int


def _credential_value(raw: bytes, context: re.Match) -> tuple[int, int] | None:
    """Where the whole value after a credential context begins and ends; None where it only refers to one."""
    if context[1]:
        value = _IN_URL.match(raw, context.end())
    elif not (value := _QUOTED.match(raw, context.end())):
        value = _BARE.match(raw, context.end())
        if value and _REFERENCE.fullmatch(value[1]):
            return None
    return value and value.span(value.lastindex)


def _byte_spans(raw: bytes) -> list[Span]:
    """Findings by start and kind, in bytes.

    Both the values in credential contexts and the findings of each fixed pattern come in order
    and without overlaps, so one pass meets each finding next to the values that touch it."""
    lower = raw.lower()
    fixed = [
        [Span(m.start(), 0, m.end(), m.start(1), m.end()) for m in _ASSIGN.finditer(lower) if m.end(1) - m.start(1) >= 6],
        [Span(m.start(), 1, m.end(), m.start(), m.end()) for m in _ACCESS.finditer(raw) if m.end() - m.start() >= 20],
        [Span(m.start(), 2, m.end(), m.start(), m.end()) for m in _HEX.finditer(raw)],
    ]
    found = [Span(m.start(1), 4, m.end(1), m.start(1), m.end(1)) for m in _PRIVATE_KEY.finditer(raw)]
    reached = [0] * len(fixed)
    position = 0 if b":" in raw or b"=" in raw else len(raw)
    while context := _CONTEXT.search(raw, position):
        position = context.end()
        if not (place := _credential_value(raw, context)):
            continue
        start, end = place
        touching = []
        for kind, spans in enumerate(fixed):
            while reached[kind] < len(spans) and spans[reached[kind]].end <= start:
                reached[kind] += 1
            at = reached[kind]
            while at < len(spans) and spans[at].start < end:
                touching.append((spans, at))
                at += 1
        if not any(spans[at].start <= start and end <= spans[at].end for spans, at in touching):
            for spans, at in touching:
                if spans[at].value < end:
                    spans[at] = spans[at]._replace(stop=max(spans[at].stop, end))
            if guess_bits(raw[start:end].decode()) < MIN_GUESS_BITS:
                # An easy value may hold another context.
                continue
            found.append(Span(start, 3, end, start, end))
        position = end
    return sorted(itertools.chain(found, *fixed))


def secret_spans(text: str | None) -> list[Span]:
    """All findings in the order of their starts and kinds, in characters; none for a null text."""
    raw = (text or "").encode("utf-8", "replace")
    found = _byte_spans(raw)
    if not found or len(raw) == len(text):
        return found
    places, last, characters = {}, 0, 0
    for byte in sorted({b for s in found for b in (s.start, s.end, s.value, s.stop)}):
        characters += len(raw[last:byte].decode())
        places[byte], last = characters, byte
    return [Span(places[s.start], s.kind, places[s.end], places[s.value], places[s.stop]) for s in found]


def mask_secrets(text: str) -> str:
    """The text with each secret value replaced by a fixed mark; prose after a credential's name stays."""
    out, done = [], 0
    is_prose = lambda s: s.kind in (0, 3) and _PROSE.match(text, s.value - 2)
    for value, end in sorted((s.value, s.stop) for s in secret_spans(text) if not is_prose(s)):
        if value >= done:
            out += [text[done:value], MASK]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, len(whole), _FLUSH_ROWS):
            batch = whole.slice(first, _FLUSH_ROWS)
            spans = [secret_spans(t.as_py()) for t in batch.column(1)]
            lists = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in found] for found in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for each document; spans hold kind, start and end in characters.

    Null and empty texts give an empty list; repeated rows are reported each."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(narrow.dtypes)["doc_id"]
    return narrow.mapInArrow(_scan, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def span_digest(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings as counts, all spans as text, and a digest of those from fixed patterns."""
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs, doc_id, text).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in FIXED_KINDS],
        F.sha2(named(F.filter("spans", lambda s: s["kind"].isin(*FIXED_KINDS))), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"),
        count("guess").alias("n_guess"),
    )


def mask_documents(docs: DataFrame, text: str = "text", n_chars: str | None = "n_chars") -> DataFrame:
    """All documents, with secrets masked in the text and the length column, if there is one, kept right."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            field, column = batch.schema.field(at), batch.column(at)
            masked = pa.array([None if not t.is_valid else mask_secrets(t.as_py()) for t in column], field.type)
            batch = batch.set_column(at, field, masked)
            if (at := batch.schema.get_field_index(n_chars or "")) >= 0:
                changed = pc.fill_null(pc.not_equal(masked, column), False)
                lengths = pc.if_else(changed, pc.utf8_length(masked).cast(batch.column(at).type), batch.column(at))
                batch = batch.set_column(at, batch.schema.field(at), lengths)
            yield batch

    return docs.mapInArrow(mask, docs.schema)
