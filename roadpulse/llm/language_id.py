"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to ``ORDER`` bytes long, with counts of
the bytes that followed. A byte's probability is its share in the longest context that
knows it; a context that doesn't passes on with its escape probability to the next
shorter one, where the bytes already ruled out don't count (method C with exclusions).
With frozen counts, a text's code length under a language is a sum over its bytes, and
the language with the shortest code is predicted.

The trees are fitted on a bounded sample of the labelled text, so they can be sent to
every task: pieces of ``_PIECE`` bytes, drawn by a hash from all labelled texts, each
language with an equal share of ``sample_bytes``. Documents are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.joins import broadcast_if_small

ORDER = 4
SAMPLE_BYTES = 8_000_000
_PIECE = 4096
_START = b"\n" * ORDER
_U64 = np.uint64
# Bytes of text that are scored together, and of the table of known costs.
_RUN, _TABLE_BYTES = 1 << 20, 64 << 20


def _grams(data: bytes) -> np.ndarray:
    """For each byte after the first ``ORDER`` ones, it and the bytes before it as one number."""
    at = np.frombuffer(data, dtype=np.uint8).astype(_U64)
    n = len(at) - ORDER
    grams = np.zeros(n, dtype=_U64)
    for k in range(ORDER + 1):
        grams = (grams << _U64(8)) | at[k : k + n]
    return grams


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` hold the wanted ones, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Tree:
    """Contexts of one language by length: ``grams[k]`` are contexts of ``k`` bytes with
    the byte after them, and ``counts[k]`` how often they occurred. ``contexts[k]`` are
    the contexts alone, with the number of bytes after them and of different ones,
    first in all (``total``, ``kinds``), then in the next shorter context without the
    bytes that this one knows (``rest``, ``rest_kinds``)."""

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    total: list[np.ndarray]
    kinds: list[np.ndarray]
    rest: list[np.ndarray]
    rest_kinds: list[np.ndarray]


def build_tree(grams: np.ndarray, counts: np.ndarray) -> Tree:
    """The tree that follows from how often each longest context met each byte."""
    tree = Tree([], [], [], [], [], [], [])
    for k in range(ORDER + 1):
        keys, at = np.unique(grams & _U64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        n = np.bincount(at, weights=counts, minlength=len(keys)).astype(np.int64)
        contexts, of = np.unique(keys >> _U64(8), return_inverse=True)
        total, kinds = np.bincount(of, weights=n).astype(np.int64), np.bincount(of)
        rest, rest_kinds = np.zeros_like(total), np.zeros_like(kinds)
        if k:
            mask = _U64((1 << 8 * k) - 1)
            known = np.bincount(of, weights=tree.counts[-1][np.searchsorted(tree.grams[-1], keys & mask)]).astype(np.int64)
            below = np.searchsorted(tree.contexts[-1], contexts & (mask >> _U64(8)))
            rest, rest_kinds = tree.total[-1][below] - known, tree.kinds[-1][below] - kinds
        for column, value in zip(vars(tree).values(), (keys, n, contexts, total, kinds, rest, rest_kinds)):
            column.append(value)
    return tree


def code_lengths(tree: Tree, grams: np.ndarray) -> np.ndarray:
    """Bits that the last byte of each gram costs after the bytes before it."""
    bits = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    # Bytes and kinds of bytes that the current context offers, once a longer one was left.
    offered, kinds = np.full(len(grams), -1), np.full(len(grams), -1)
    for k in range(ORDER, -1, -1):
        gram = grams[open_] & _U64((1 << 8 * (k + 1)) - 1)
        context, known = _find(tree.contexts[k], gram >> _U64(8))
        first = known & (offered[open_] < 0)
        offered[open_[first]], kinds[open_[first]] = tree.total[k][context[first]], tree.kinds[k][context[first]]
        at, seen = _find(tree.grams[k], gram)
        size = offered[open_] + kinds[open_]
        hit = open_[seen]
        bits[hit] += np.log2(size[seen] / tree.counts[k][at[seen]])
        # A context without any further byte is passed at no cost.
        left = known & ~seen & (size > 0)
        bits[open_[left]] += np.log2(size[left] / kinds[open_[left]])
        move = known & ~seen
        offered[open_[move]], kinds[open_[move]] = tree.rest[k][context[move]], tree.rest_kinds[k][context[move]]
        open_ = open_[~seen]
    # Bytes that the language never showed share what is left equally.
    bits[open_] += np.log2(256 - len(tree.grams[0]))
    return bits


class Scorer:
    """Code lengths of texts under several trees. Costs of grams are kept in a table of
    fixed size, in which a new gram takes the place of another with the same slot."""

    def __init__(self, trees: list[Tree]):
        self.trees = trees
        self.shift = _U64(64 - int(np.log2(_TABLE_BYTES / (8 + 4 * len(trees)))))
        slots = 1 << (64 - int(self.shift))
        self.keys = np.full(slots, ~_U64(0), dtype=_U64)
        self.costs = np.zeros((slots, len(trees)), dtype=np.float32)

    def _bits(self, grams: np.ndarray) -> np.ndarray:
        slot = (grams * _U64(0x9E3779B97F4A7C15)) >> self.shift
        bits = self.costs[slot]
        missing = np.flatnonzero(self.keys[slot] != grams)
        if len(missing):
            new, at = np.unique(grams[missing], return_inverse=True)
            costs = np.stack([code_lengths(tree, new) for tree in self.trees], axis=1).astype(np.float32)
            bits[missing] = costs[at]
            slot = (new * _U64(0x9E3779B97F4A7C15)) >> self.shift
            # Of new grams with one slot, the same one must give both key and costs.
            slot, of = np.unique(slot, return_index=True)
            self.keys[slot], self.costs[slot] = new[of], costs[of]
        return bits

    def lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text under each tree; a long text is read in runs."""
        out = np.zeros((len(texts), len(self.trees)))
        waiting: list[tuple[int, bytes]] = []

        def finish() -> None:
            if waiting:
                sizes = np.array([len(run) - ORDER for _, run in waiting])
                begins = np.cumsum(sizes + ORDER) - sizes - ORDER
                own = np.ones(int((sizes + ORDER).sum()), dtype=bool)
                own[(begins[:, None] + np.arange(ORDER)).ravel()] = False
                # Grams that reach back into the text before are left out.
                bits = self._bits(_grams(b"".join(run for _, run in waiting))[own[ORDER:]])
                np.add.at(out, [i for i, _ in waiting], np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.float64))
                waiting.clear()

        size = 0
        for i, text in enumerate(texts):
            for begin in range(0, len(text), _RUN):
                run = text[begin - ORDER if begin else 0 : begin + _RUN]
                waiting.append((i, run if begin else _START + run))
                size += len(run)
                if size >= _RUN:
                    finish()
                    size = 0
        finish()
        return out


def _count(batches):
    """Counts of the grams in the drawn pieces, by language. ``share`` is the part of
    the pieces that is drawn."""
    for batch in batches:
        drawn: dict[str, list[np.ndarray]] = {}
        for lang, share, seed, text in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode()
            pieces = np.arange(-(-len(data) // _PIECE), dtype=_U64)
            # A hash of the text's seed and the piece's number, as a fraction.
            x = (pieces + _U64(seed & (1 << 62) - 1)) * _U64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> _U64(32))) * _U64(0xD6E8FEB86659FD93)
            for piece in np.flatnonzero((x >> _U64(11)) < share * 2.0**53).tolist():
                begin = piece * _PIECE
                before = data[begin - ORDER : begin] if piece else _START
                drawn.setdefault(lang, []).append(_grams(before + data[begin : begin + _PIECE]))
        for lang, grams in drawn.items():
            keys, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> dict[str, Tree]:
    """Context trees of the languages in a table of ``lang, text``. Rows without
    either teach nothing. The trees together hold at most ``sample_bytes`` contexts of
    each length, on average over draws."""
    known = labelled.select("lang", "text").where("lang is not null and text != ''")
    sizes = known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).checkpoint()
    share = F.lit(sample_bytes / max(1, sizes.count())) / F.col("size")
    drawn = known.join(broadcast_if_small(sizes), "lang").select("lang", share.alias("share"), F.xxhash64("text").alias("seed"), "text")
    counts = drawn.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return {lang: build_tree(own["gram"].to_numpy().astype(_U64), own["n"].to_numpy()) for lang, own in counts.groupby("lang")}


def predict_language(
    docs: DataFrame,
    labelled: DataFrame,
    text_col: str = "text",
    out: str = "language",
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """``docs`` with a column ``out``: the predicted language of each text, ``lang``, and
    its probability among all languages learned from ``labelled``, ``score``.

    Texts that are null or have no letter, and all texts if nothing was learned, get
    the language ``und`` with score 0. Equal code lengths go to the first language by
    name. Only the text decides; repeated rows get equal results. Very long texts are
    read whole, a megabyte at a time. An empty table gives no rows. All other columns
    come back as they were; one named ``out`` is replaced.
    """
    trees = fit_languages(labelled, sample_bytes)
    names, shared = list(trees), docs.sparkSession.sparkContext.broadcast(list(trees.values()))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            bits = scorer.lengths([(t or "").encode() for t in texts])
            best = bits.argmin(axis=1)
            odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pd.DataFrame({"lang": [names[i] for i in best], "score": 1 / odds})

    text = F.col(f"`{text_col}`")
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not names:
        return docs.withColumn(out, unknown)
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn(out, F.when(lettered, predict(F.when(lettered, text))).otherwise(unknown))
