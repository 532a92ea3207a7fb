"""Vectorised word splitting and hashing over UTF-8 bytes.

A word is a longest run of characters outside U+0020 and U+0009 to U+000D.
Texts are hashed together in one buffer, so the cost per word is a few array
operations and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

U64 = np.uint64
_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=U64)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of several texts in order: 64-bit hash, index of the text, and
    for each text its first word (``first[i] .. first[i + 1]``)."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``width`` words from each word on, and whether they lie
        in one text. Both arrays are as long as ``hashes``."""
        n = len(self.hashes)
        out = np.zeros(n, dtype=U64)
        whole = np.zeros(n, dtype=bool)
        if n >= width:
            m = n - width + 1
            acc = np.full(m, U64(width))
            for k in range(width):
                acc = acc * U64(_BASE) + self.hashes[k : k + m]
            out[:m] = mix(acc)
            whole[:m] = self.text[:m] == self.text[width - 1 :]
        return out, whole


def hash_words(texts: list[bytes], fold_case: bool = False) -> Words:
    """Hash the words of UTF-8 texts; ``fold_case`` makes A-Z equal to a-z."""
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    edge = np.diff(np.concatenate([[True], _GAP[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    total = np.zeros(len(data) + 1, dtype=U64)
    letters = _BYTE[(_LOWER if fold_case else _SAME)[data]]
    np.cumsum(letters * _power(_BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    first = np.searchsorted(starts, begins)
    return Words(hashes, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def batches(texts: list[bytes], most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``most_bytes`` together; a
    longer text stands alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most_bytes:
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def utf8(column) -> list[bytes]:
    """Texts of an Arrow string column as UTF-8; null becomes empty."""
    import pyarrow as pa

    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()
