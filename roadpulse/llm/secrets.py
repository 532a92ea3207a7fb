"""Credentials in texts: single patterns, and parts that only count together.

Three patterns stand alone: an assignment to a name such as ``password``, an
access identifier, and a long hexadecimal string. Other parts are too common to
report by themselves: a random-looking 40-character string, a user name and a
service address. These weak parts are reported when complementary parts lie in
the same scope, a stretch of ``SCOPE`` characters of one text; identifiers,
secrets and addresses are joined there by their positions.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.words import utf8

SCOPE = 300
# Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "key", "user", "endpoint")
BASE = KINDS[:3]
NAMES = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
KEY = re.compile(rb"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")
USER = re.compile(rb"""(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.IGNORECASE)
ENDPOINT = re.compile(rb"""(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqp)://[^\s"'<>]+""", re.IGNORECASE)
SPANS = "array<struct<kind:string,start:long,end:long>>"


def _near(places: list[int], at: int) -> bool:
    """Is one of the sorted ``places`` within the scope around ``at``?"""
    return bisect_left(places, at - SCOPE) < bisect_right(places, at + SCOPE)


def _linked(text: bytes, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts with complementary parts in their scope."""
    taken = sorted((start, end) for start, end, _ in strong)

    def weak(pattern: re.Pattern, kind: str) -> list[tuple[int, int, int]]:
        found = [(m.start(), m.end(), KINDS.index(kind)) for m in pattern.finditer(text)]
        covered = lambda s, e: (i := bisect_left(taken, (e,))) > 0 and taken[i - 1][1] > s
        return [x for x in found if not covered(x[0], x[1])]

    keys, users, endpoints = weak(KEY, "key"), weak(USER, "user"), weak(ENDPOINT, "endpoint")
    ids = sorted([s for s, _, k in strong if k == 1] + [s for s, _, _ in users])
    secrets = sorted([s for s, _, k in strong if k != 1] + [s for s, _, _ in keys])
    return (
        [x for x in keys if _near(ids, x[0])]
        + [x for x in users if _near(secrets, x[0])]
        + [x for x in endpoints if _near(ids, x[0]) and _near(secrets, x[0])]
    )


def find_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Spans of a UTF-8 text as (start, end, index of the kind), in code points."""
    lower = text.lower()
    strong = []
    if any(name in lower for name in NAMES):
        strong += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        strong += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    strong += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    # Every weak part needs an identifier and a secret, one of which may be weak too.
    alone = not strong and not (b"user" in lower or b"login" in lower or b"account" in lower or b"client_id" in lower)
    spans = strong if alone else strong + _linked(text, strong)
    if spans and not text.isascii():
        place = np.concatenate([[0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)])
        spans = [(int(place[s]), int(place[e]), k) for s, e, k in spans]
    return sorted(spans, key=lambda x: (x[0], x[2]))


def _scan(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in rows:
        spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in find_spans(text)] for text in utf8(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], names=["id", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id`` and ``spans`` (kind, start, end in code points,
    end exclusive), ordered by start and then by kind.

    Null and empty texts have no spans. Ids may be null or repeat; other columns
    are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(_scan, f"id long, spans {SPANS}")
