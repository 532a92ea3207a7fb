"""Ranked lexical search of many items at once, with shared parts computed once.

Items that share terms share work. The terms of all items are paired again and again
where at least two items hold both, as in grammar compression. Each pair becomes a node
with a partial score of its own, so the nodes form a graph in which every item is the
sum of a few of them. A document's partial scores are computed once along that graph,
however many items use them.

Items are a stated set of queries. They are taken in blocks of bounded size, and each
block reads the documents once: one pass counts the block's terms in every document and
stores the counts, the next one scores the stored rows. A task keeps only its best rows
of each item, so a shuffle carries ``k`` rows per item and task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.sources.storage import materialize, scratch_dir

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z is
# lower-cased. Every other byte becomes a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Items and UTF-8 bytes of items in one block, on average.
BLOCK_ITEMS, BLOCK_BYTES = 1000, 1_000_000
_PIECE = 1 << 20
_CELLS = 1 << 21


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of about a megabyte of text."""
    folded, begin = text.translate(_TERM_BYTES), 0
    while begin < len(folded):
        end = folded.find(b" ", begin + _PIECE) if begin + _PIECE < len(folded) else -1
        end = len(folded) if end < 0 else end
        yield folded[begin:end].split()
        begin = end


@dataclass
class Plan:
    """How the scores of a block's items follow from those of its terms.

    Node ``i`` below ``len(terms)`` is a term. ``levels`` holds further nodes, each the
    sum of a ``left`` and a ``right`` one from levels before it. ``items`` are the ids of
    the items, ``nodes`` what each adds up, from ``first`` on."""

    terms: list[bytes]
    levels: list[tuple[np.ndarray, np.ndarray]]
    items: list
    nodes: np.ndarray
    first: np.ndarray


def share_terms(items: dict[object, set[bytes]]) -> Plan:
    """Find the term sets that items have in common, and build the graph of them.

    Terms of an item are put in one order for all items, those of many items first.
    Neighbours that stand together in two or more items become one node, until there
    are none; so a set shared by many items is found as a hierarchy of pairs."""
    held = Counter(t for own in items.values() for t in own)
    order = sorted(held, key=lambda t: (-held[t], t))
    number = {t: i for i, t in enumerate(order)}
    rows = [sorted(map(number.__getitem__, own)) for own in items.values()]
    count, levels = len(order), []
    while True:
        together = Counter(pair for row in rows for pair in zip(row, row[1:]))
        node: dict[tuple[int, int], int] = {}
        for at, row in enumerate(rows):
            merged, i = [], 0
            while i < len(row):
                pair = tuple(row[i : i + 2])
                # Leave a pair to its right neighbour if that is the more common one.
                if together[pair] > 1 and together[pair] >= together[tuple(row[i + 1 : i + 3])]:
                    merged.append(node.setdefault(pair, count + len(node)))
                    i += 2
                else:
                    merged.append(row[i])
                    i += 1
            rows[at] = merged
        if not node:
            break
        left, right = np.array(list(node), dtype=np.int64).T
        levels.append((left, right))
        count += len(node)
    sizes = np.array([len(row) for row in rows], dtype=np.int64)
    nodes = np.array([n for row in rows for n in row], dtype=np.int64)
    return Plan(order, levels, list(items), nodes, np.cumsum(sizes) - sizes)


def _count(vocabulary):
    """Of every document: number of terms, and which of the vocabulary it holds how often."""

    def count(batches):
        number = {t: i for i, t in enumerate(vocabulary.value)}
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").cast(pa.large_binary()):
                n, own = 0, Counter()
                for words in terms(text.as_py() or b""):
                    n += len(words)
                    own.update(number[w] for w in words if w in number)
                sizes.append(n)
                found.append(own)
            held = [pa.array([list(f) for f in found], pa.list_(pa.int32())), pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *held], names=["id", "n", "terms", "tf"])

    return count


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each item, in order."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    place = np.arange(len(item)) - np.searchsorted(item, item)
    order = order[place < k]
    return item[place < k], doc[order], score[order]


# A null id ranks before all others, as in an ascending sort.
_NULL = np.iinfo(np.int64).min


def _score(shared, weights: np.ndarray, documents: int, length: int, k: int):
    """Scores of stored documents for the items of a plan; the best of each task."""

    def score(batches):
        plan = shared.value
        nodes = len(plan.terms) + sum(len(left) for left, _ in plan.levels)
        step = max(1, _CELLS // nodes)
        best = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
        floor = np.ones(len(plan.items), dtype=np.int64)
        for batch in batches:
            ids = batch.column("id").fill_null(_NULL).to_numpy(zero_copy_only=False)
            # Python integers, as the product can pass 64 bits.
            slack = np.array([8 * (100 - 90 + 90 * n * documents // length) for n in batch.column("n").to_pylist()], dtype=np.int64)
            ends = np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
            term, tf = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("terms", "tf"))
            for begin in range(0, len(ids), step):
                end = min(len(ids), begin + step)
                lo, hi = ends[begin - 1] if begin else 0, ends[end - 1]
                doc = np.searchsorted(ends, np.arange(lo, hi), side="right") - begin
                part = np.zeros((nodes, end - begin), dtype=np.int64)
                t, f = term[lo:hi], tf[lo:hi]
                part[t, doc] = weights[t] * (1_000_000_000 * f // (1000 * f + slack[begin:end][doc]))
                at = len(plan.terms)
                for left, right in plan.levels:
                    np.add(part[left], part[right], out=part[at : at + len(left)])
                    at += len(left)
                total = np.add.reduceat(part[plan.nodes], plan.first, axis=0)
                item, doc = np.nonzero(total >= floor[:, None])
                if len(item):
                    new = item, ids[begin:end][doc], total[item, doc]
                    best = _best(*(np.concatenate(both) for both in zip(best, new)), k)
                    full = np.flatnonzero(np.bincount(best[0], minlength=len(floor)) == k)
                    # Below the last score kept, a document can't enter any more.
                    floor[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        item, doc, score = best
        found = [pa.array(item, pa.int64()), pa.array(doc, pa.int64(), mask=doc == _NULL), pa.array(score, pa.int64())]
        yield pa.RecordBatch.from_arrays(found, names=["item", "doc_id", "score"])

    return score


def _search_block(docs: DataFrame, items: dict[object, set[bytes]], k: int, folder: str) -> DataFrame:
    spark, plan = docs.sparkSession, share_terms(items)
    vocabulary = spark.sparkContext.broadcast(plan.terms)
    counted = materialize(docs.mapInArrow(_count(vocabulary), "id long, n long, terms array<int>, tf array<long>"), f"{folder}/counted")
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(plan.terms), dtype=np.int64)
    # One row per term of the block.
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    score = _score(spark.sparkContext.broadcast(plan), weights, documents, max(1, length), k)
    found = counted.where(F.size("terms") > 0).mapInArrow(score, "item long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    best = materialize(ranked.where(F.col("rank") <= k), f"{folder}/best")
    names = spark.createDataFrame([(i, item) for i, item in enumerate(plan.items)], f"item long, item_id {best.schema['doc_id'].dataType.simpleString()}")
    return names.join(best, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item, as
    ``item_id, rank, doc_id, score``; equal scores rank by ascending id, null first.

    The score of a document sums, over the distinct terms of the item, the term's
    weight times a share that grows with its occurrences and shrinks with the
    document's length against the mean; both ids are whole numbers. Terms, lengths and
    weights cover all documents, each with its whole text.

    A null or empty text has no terms: such documents match nothing, such items get no
    rows. Rows of ``items`` with the same id are one item with the terms of all; repeated
    rows of ``docs`` are documents of their own. A very long text is split into terms a
    megabyte at a time. Empty tables give no rows. Other columns are not read.
    """
    folder = scratch_dir(docs.sparkSession, "search")
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    asked = items.select(F.col(f"`{item_col}`").cast("long").alias("item"), F.col(f"`{item_text_col}`").alias("text")).where("text is not null")
    number, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-number // block_items), -(-size // BLOCK_BYTES))
    found = None
    for block in range(blocks):
        held: dict[object, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toLocalIterator():
            for words in terms(text.encode()):
                held.setdefault(item, set()).update(words)
        held = {item: own for item, own in sorted(held.items(), key=lambda x: (x[0] is not None, x[0])) if own}
        if held:
            best = _search_block(docs, held, k, f"{folder}/{block}")
            found = best if found is None else found.unionByName(best)
    return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found
