"""Removal of word passages that already occur in an earlier document.

A passage is a window of ``WIDTH`` words. Hashing every window of every document
would move the corpus several times over, so windows are first looked for by
anchors: runs of ``ANCHOR`` words that start at positions whose remainder modulo
``PERIOD`` lies in a difference cover. For any two positions the cover holds a
common shift below ``PERIOD``, so two equal windows always share an anchor that
is aligned in both documents. Only windows around anchors that occur again are
hashed in full and compared.

Documents are worked on in blocks of bounded size. A block asks about each
distinct hash once, in arrays dealt to hash shards, and gets back one bit per
question; a passage that a third of all documents share costs one question per
block.
"""

from __future__ import annotations

import itertools
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from roadpulse.llm.words import U64, batches, hash_words, utf8

WIDTH = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WIDTH - PERIOD + 1
BLOCK_CHARS = 2_000_000
LAST = np.iinfo(np.int64).max
QUESTIONS = "shard int, block int, keys binary, ids binary"
ANSWERS = QUESTIONS + ", bits binary"


def _hashed(texts: list[bytes]):
    """For runs of texts: their range, words, anchor hashes (and where an anchor
    starts), window hashes (and where a window starts)."""
    for begin, end in batches(texts):
        words = hash_words(texts[begin:end])
        place = np.arange(len(words.hashes)) - words.first[words.text]
        anchor, starts = words.windows(ANCHOR)
        yield begin, end, words, anchor, starts & np.isin(place % PERIOD, COVER), *words.windows(WIDTH)


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("id").combine_chunks().fill_null(LAST).to_numpy()


def _questions(block: int, shards: int, keys: np.ndarray, ids: np.ndarray | None = None) -> pa.Table:
    """Sorted distinct ``keys`` cut into one row per shard."""
    cuts = np.searchsorted((keys >> U64(32)) * U64(shards) >> U64(32), np.arange(shards + 1, dtype=U64))
    used = np.flatnonzero(np.diff(cuts))
    cut = lambda x: [x[cuts[i] : cuts[i + 1]].tobytes() for i in used]
    return pa.table(
        {
            "shard": pa.array(used, pa.int32()),
            "block": pa.array([block] * len(used), pa.int32()),
            "keys": pa.array(cut(keys), pa.binary()),
            "ids": pa.array(cut(ids) if ids is not None else [None] * len(used), pa.binary()),
        }
    )


def _answered(answers: pa.Table, n: int) -> np.ndarray:
    """The bits of all shards, in the order of the block's sorted keys."""
    rows = sorted(zip(answers.column("shard").to_pylist(), answers.column("bits").to_pylist()))
    return np.concatenate([np.frombuffer(b, dtype=bool) for _, b in rows]) if rows else np.zeros(n, dtype=bool)


def _answer(table):
    """For each key that a block asks about: does another block ask for it too or,
    if ids came along, does another block know a smaller id? Questions with ids
    come back with their answers."""
    keys = [np.frombuffer(k, dtype=U64) for k in table.column("keys").to_pylist()]
    all_keys, ids = np.concatenate(keys), table.column("ids").to_pylist()
    order = np.argsort(all_keys, kind="stable")
    first = np.flatnonzero(np.diff(all_keys[order], prepend=~all_keys[order[:1]]))
    size = np.diff(np.append(first, len(order)))
    bits = np.empty(len(order), dtype=bool)
    if ids[0] is None:
        bits[order] = np.repeat(size > 1, size)
    else:
        known = np.frombuffer(b"".join(ids), dtype=np.int64)[order]
        bits[order] = np.repeat(np.minimum.reduceat(known, first), size) < known
    ends = np.cumsum([0, *map(len, keys)])
    return pa.table(
        {
            "shard": table.column("shard"),
            "block": table.column("block"),
            "keys": table.column("keys") if ids[0] is not None else pa.nulls(len(keys), pa.binary()),
            "ids": table.column("ids"),
            "bits": pa.array([bits[a:b].tobytes() for a, b in itertools.pairwise(ends)], pa.binary()),
        }
    )


def _distinct_anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    found = [anchor[at] for _, _, _, anchor, at, _, _ in _hashed(texts)]
    return np.unique(np.concatenate([np.empty(0, U64), *found]), return_counts=True)


def _ask_anchors(shards: int):
    def run(key, docs):
        return _questions(key[0].as_py(), shards, _distinct_anchors(utf8(docs.column("text")))[0])

    return run


def _ask_windows(shards: int):
    def run(key, docs, answers):
        texts, ids = utf8(docs.column("text")), _ids(docs)
        anchors, count = _distinct_anchors(texts)
        again = anchors[_answered(answers, len(anchors)) | (count > 1)]
        keys, owners = [np.empty(0, U64)], [np.empty(0, np.int64)]
        for begin, _, words, anchor, at, window, whole in _hashed(texts):
            hit = np.concatenate([[0], np.cumsum(at & np.isin(anchor, again))])
            start = np.flatnonzero(whole)
            start = start[hit[np.minimum(start + PERIOD, len(whole))] > hit[start]]
            keys.append(window[start])
            owners.append(ids[begin + words.text[start]])
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        return _questions(key[0].as_py(), shards, keys[new], owners[new])

    return run


def _cut(docs, answers):
    texts, ids = utf8(docs.column("text")), _ids(docs)
    asked = sorted(zip(*(answers.column(c).to_pylist() for c in ("shard", "keys", "ids"))))
    keys = np.frombuffer(b"".join(k for _, k, _ in asked), dtype=U64)
    least = np.frombuffer(b"".join(i for _, _, i in asked), dtype=np.int64)
    least = np.where(_answered(answers, len(keys)), np.iinfo(np.int64).min, least)
    kept, total, removed = [], [], []
    for begin, end, words, _, _, window, whole in _hashed(texts):
        gone = np.zeros(len(window) + 1, dtype=np.int64)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, window), len(keys) - 1)
            start = np.flatnonzero(whole & (keys[at] == window) & (least[at] < ids[begin + words.text]))
            np.add.at(gone, start, 1)
            np.add.at(gone, start + WIDTH, -1)
        stays = np.cumsum(gone[:-1]) == 0
        for i in range(end - begin):
            mine = stays[words.first[i] : words.first[i + 1]]
            parts = texts[begin + i].split()
            kept.append(b" ".join(parts if mine.all() else itertools.compress(parts, mine)))
            total.append(len(mine))
            removed.append(len(mine) - int(mine.sum()))
    return pa.table({"id": docs.column("id"), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Remove every word covered by a window of 13 words that also starts in a
    document with a smaller id. Windows are judged on the texts as given.

    Returns one row per input row: ``id, n_words, n_removed, text`` (the kept words
    joined by one space). Null and blank texts have no words. A null id counts as
    larger than all others. Rows with equal ids do not remove each other's words.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = ceil((size + 1) / block_chars)
    shards = ceil(n_blocks / 4)
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(n_blocks)).cast("int")).groupBy("block")

    def answers(questions: DataFrame) -> GroupedData:
        return questions.groupBy("shard").applyInArrow(_answer, ANSWERS).groupBy("block")

    shared = answers(blocks.applyInArrow(_ask_anchors(shards), QUESTIONS))
    known = answers(blocks.cogroup(shared).applyInArrow(_ask_windows(shards), QUESTIONS))
    return blocks.cogroup(known).applyInArrow(_cut, "id long, n_words long, n_removed long, text string")
