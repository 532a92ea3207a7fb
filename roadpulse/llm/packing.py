"""Packing of tokenised documents into sequences of equal length.

Full windows are cut from long documents at once. What remains of each document
waits in a pool, and each further window is filled by a subset-sum search over
the multiset of waiting lengths: bit ``n`` of an integer says that ``n`` tokens can
be reached, and walking back over the steps gives how many remainders of each
length to take. Each task packs what it reads, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END_ID = 1
POOL = 1024
CACHED_WORDS = 400_000
# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where a space between white space joins its neighbours, words can't be encoded alone.
JOINED = re.compile(r"\s (?:\s|\Z)")
# Runs this long are beyond the depth or speed of the fast encoder.
LONG_RUN = re.compile(r"\s{2000}|\S{2000}")
SCHEMA = "id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class _Words(dict):
    """Ids of words with the space before them, as little-endian 32-bit numbers."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = self.encode(" " + word)
        return ids


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes, ranks: bytes):
    """Function from a text to its token ids in bytes. Words repeat, so they are
    encoded once; texts with special tokens take the tokenizer's own path."""
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(vocabulary.decode())
    special = [t.content for t in whole.get_added_tokens_decoder().values()]
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    ids = lambda found: struct.pack(f"<{len(found)}I", *found)

    def direct(text: str) -> bytes:
        return ids(whole.encode(text, add_special_tokens=False).ids if LONG_RUN.search(text) else fast.encode_ordinary(text))

    words = _Words(direct)

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return ids(whole.encode(text, add_special_tokens=False).ids)
        if JOINED.search(text):
            return direct(text)
        first, *rest = text.split(" ")
        return direct(first) + b"".join(map(words.__getitem__, rest))

    return encode


def best_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that the sum comes closest to
    ``capacity`` without passing it."""
    mask = (1 << (capacity + 1)) - 1
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        if reach >> capacity & 1:
            break
        left, take = counts[length], 1
        while left and not reach >> capacity & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left, take = left - take, take * 2
    at, chosen = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += take
            at -= length * take
    return chosen


class _Packer:
    """Sequences of one task. A piece is (id, start, tokens, tokens of the document)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.pool: dict[int, list] = defaultdict(list)
        self.waiting = self.size = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, tokens, total in pieces:
            n = len(tokens) // 4
            self.rows.append((doc, start, n, tokens, total, self.next_id, offset))
            offset += n
        self.next_id += 1

    def _wait(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        self.pool[n].append(piece)
        self.waiting, self.size = self.waiting + 1, self.size + n

    def _take(self, n: int) -> tuple:
        piece = self.pool[n].pop()
        if not self.pool[n]:
            del self.pool[n]
        self.waiting, self.size = self.waiting - 1, self.size - n
        return piece

    def add(self, doc: int | None, tokens: bytes) -> None:
        total, step = len(tokens) // 4, 4 * self.capacity
        full = len(tokens) // step * step
        for at in range(0, full, step):
            self._emit([(doc, at // 4, tokens[at : at + step], total)])
        if full < len(tokens):
            self._wait((doc, full // 4, tokens[full:], total))
        while self.waiting > POOL:
            self._fill(self.capacity)

    def _fill(self, size: int) -> None:
        """One sequence of ``size`` tokens; a remainder is cut if no sum fits."""
        lengths = best_fill({n: len(p) for n, p in self.pool.items()}, size)
        pieces = [self._take(n) for n, count in lengths.items() for _ in range(count)]
        gap = size - sum(len(p[2]) // 4 for p in pieces)
        if gap:
            doc, start, tokens, total = self._take(max(self.pool))
            pieces.append((doc, start, tokens[: 4 * gap], total))
            self._wait((doc, start + gap, tokens[4 * gap :], total))
        self._emit(pieces)

    def close(self) -> None:
        while self.size:
            self._fill(min(self.capacity, 1 << self.size.bit_length() - 1))

    def batch(self) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*self.rows)) or [[]] * len(types)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in SCHEMA.split(", ")])


def pack_sequences(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Cut all documents into pieces and lay the pieces into sequences.

    A document is its token ids and an end id (1); a null or empty text is the end
    id alone. Returns one row per piece: ``id, start`` (ids of the document before
    it), ``length, tokens`` (little-endian 32-bit ids), ``doc_tokens, sequence_id,
    offset``. Every sequence is full but the last few of each task, whose lengths
    are powers of two. ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and its ranks,
    ``byte_bpe_50k.tiktoken``; the files are read where this is called. Ids may be
    null or repeat; other columns are ignored.
    """
    files = []
    for name in ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken"):
        with open(os.path.join(tokenizer_dir, name), "rb") as f:
            files.append(f.read())
    shared = docs.sparkSession.sparkContext.broadcast(tuple(files))
    end = struct.pack("<I", END_ID)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(*shared.value)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in rows:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, encode(text.as_py() or "") + end)
                if len(packer.rows) >= 2000:
                    yield packer.batch()
        packer.close()
        yield packer.batch()

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return texts.mapInArrow(run, SCHEMA)
