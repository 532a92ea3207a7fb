"""Near-duplicate documents by one-permutation MinHash.

1. One pass over the texts hashes every document's distinct word shingles once.
   The hash's top bits choose one of ``BINS`` bins, and each bin keeps its
   smallest value. Empty bins borrow from bins that a fixed random order names
   (optimal densification), so every document has a full signature.
2. Documents with equal shingle sets become one representative (smallest id).
3. Signatures are cut into bands. Within a bucket, every member is compared only
   with the bucket's hub, the member that meets the most others over all its
   bands, so a bucket of m members gives m - 1 candidates.
4. Candidates are confirmed on the full shingle sets.
5. Members that share a bucket but are still in different components are dealt
   into finer buckets of two and three bands each, each with a few hubs drawn by hash, and are
   compared again, so that links do not depend on one choice of hubs.

Candidates therefore grow with the number of documents, not with the square of a
group. Bands are as long as they can be for a pair at the asked similarity to share none
with a probability of at most ``MISSED``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.words import U64, batches, hash_words, mix, utf8
from roadpulse.operators.components import connected_components

BINS = 256
MISSED = 2.5e-4
DRAWN_HUBS = 4


def _shingles(texts: list[bytes], width: int, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles as (index of the text, hash), sorted by both. A text
    with fewer than ``width`` words has one shingle, its whole word sequence."""
    words = hash_words(texts, fold_case)
    hashes, whole = words.windows(width)
    text, found = words.text[whole], hashes[whole]
    count = np.diff(words.first)
    for n in range(1, width):
        short = np.flatnonzero(count == n)
        if len(short):
            text = np.concatenate([text, short])
            found = np.concatenate([found, words.windows(n)[0][words.first[short]]])
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]


def signatures(n: int, text: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Signature of each of ``n`` texts, ``BINS`` values a row (zeros for a text
    without shingles)."""
    slot = text * BINS + (found >> U64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    flat = np.zeros(n * BINS, dtype=U64)
    full = np.zeros(n * BINS, dtype=bool)
    flat[slot[first]], full[slot[first]] = found[first], True
    flat, full = flat.reshape(n, BINS), full.reshape(n, BINS)
    used = full.sum(axis=1)
    one = used == 1
    flat[one] = flat[one].max(axis=1, keepdims=True)
    row, bin_ = np.nonzero(~full & (used > 1)[:, None])
    out, attempt = flat.copy(), 0
    while len(row):
        attempt += 1
        source = (mix(bin_.astype(U64) + U64(attempt * BINS)) % U64(BINS)).astype(np.int64)
        hit = full[row, source]
        out[row[hit], bin_[hit]] = flat[row[hit], source[hit]]
        row, bin_ = row[~hit], bin_[~hit]
    return out


def band_rows(percent: int) -> int:
    """Bins in a band for links of ``percent`` % or more; one if even that misses too many."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (BINS // rows)
    return max((rows for rows in range(1, BINS + 1) if missed(rows) <= MISSED), default=1)


def _bands(signature: np.ndarray, size: int) -> np.ndarray:
    bands = BINS // size
    rows = signature[:, : bands * size].reshape(len(signature), bands, size)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=U64), rows.shape[:2]).copy()
    for k in range(size):
        key = mix(key ^ rows[:, :, k]) * U64(0x9E3779B97F4A7C15)
    return key.view(np.int64)


def _grouped(batch: pa.RecordBatch, width: int, fold_case: bool):
    """For runs of rows: their range, and where each row's shingles begin."""
    texts = utf8(batch.column(1))
    for begin, end in batches(texts):
        text, found = _shingles(texts[begin:end], width, fold_case)
        yield begin, end, text, found, np.searchsorted(text, np.arange(end - begin + 1))


def _sign(width: int, fold_case: bool, size: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin, end, text, found, first in _grouped(batch, width, fold_case):
                n = end - begin
                keys = _bands(signatures(n, text, found), size)
                sets = [hashlib.blake2b(found[first[i] : first[i + 1]].tobytes(), digest_size=16).digest() for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[begin:end],
                        pa.array(np.diff(first)),
                        pa.array(sets, pa.binary()),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel()),
                    ],
                    names=["id", "n_shingles", "shingle_set", "bands"],
                )

    return run


def _full_sets(width: int, fold_case: bool):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin, end, _, found, first in _grouped(batch, width, fold_case):
                sets = [found[first[i] : first[i + 1]].tobytes() for i in range(end - begin)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def _similar(percent: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), dtype=U64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _members(keys: DataFrame) -> DataFrame:
    """The rows of buckets that hold two or more, with the bucket's ``size``."""
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return keys.join(sizes, "bucket")


def _hub(order: Column) -> Column:
    return F.max(F.struct(order.alias("order"), "rep", "component"))


def _stars(members: DataFrame, *orders: Column) -> DataFrame:
    """Candidate pairs ``(a, b)``: each member of a bucket with those hubs of the
    bucket that are in another component. The hubs are the members that come last
    by each of ``orders``."""
    hubs = members.groupBy("bucket").agg(F.array(*map(_hub, orders)).alias("hubs"))
    apart = F.filter("hubs", lambda hub: hub["component"] != F.col("component"))
    met = members.join(hubs, "bucket").select(F.col("rep").alias("a"), apart.alias("hubs")).where(F.size("hubs") > 0)
    return met.select("a", F.explode("hubs.rep").alias("b")).distinct()


def _joined_bands(bands: Column, count: int) -> Column:
    """Keys of two and of three bands each: finer buckets, which only closer
    documents share."""

    def key(i: Column) -> Column:
        step = 1 + (i / count).cast("int")
        second = bands[((i + step) % count).cast("int")]
        third = F.when(step > 4, bands[((i + 2 * step + 1) % count).cast("int")])
        return F.xxhash64(i, bands[(i % count).cast("int")], second, third)

    return F.transform(F.sequence(F.lit(0), F.lit(12 * count - 1)), key)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    x, y = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    return pairs.join(x, "a").join(y, "b").select("a", "b", "a_set", "b_set").mapInArrow(_similar(percent), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5, fold_case: bool = True
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by at least
    ``percent`` % of their union.

    Returns one row per input row: ``id, n_shingles, component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (``id = component_id``).
    Null, empty and blank texts have no shingles and link with nothing; so do rows
    with a null id, whose component is null and which are kept. Rows that repeat
    an id count as one document. Other columns are ignored.
    """
    size = band_rows(percent)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    signed = texts.mapInArrow(_sign(width, fold_case, size), "id long, n_shingles long, shingle_set binary, bands array<long>").checkpoint()

    known = signed.where("id is not null and n_shingles > 0")
    copies = known.groupBy("shingle_set").agg(F.min("id").alias("rep"), F.first("bands").alias("bands"))
    members = _members(copies.select("rep", F.explode("bands").alias("bucket"))).checkpoint()
    star = _stars(members.withColumn("component", F.col("rep")).join(members.groupBy("rep").agg(F.sum("size").alias("met")), "rep"), F.col("met"))
    sets = texts.join(members.select(F.col("rep").alias("id")).distinct(), "id", "left_semi").mapInArrow(_full_sets(width, fold_case), "id long, shingles binary").checkpoint()
    links = _confirmed(star, sets, percent).checkpoint()

    placed = members.join(connected_components(links).withColumnRenamed("id", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    rest = placed.join(split, "bucket", "left_semi").select("rep", "component").distinct().checkpoint()
    finer = copies.join(rest, "rep").select("rep", "component", F.explode(_joined_bands(F.col("bands"), BINS // size)).alias("bucket"))
    apart = _stars(_members(finer), *[F.xxhash64("bucket", "rep", F.lit(i)) for i in range(DRAWN_HUBS)])
    late = _confirmed(apart, sets, percent)

    same = known.join(copies.select("shingle_set", "rep"), "shingle_set").select(F.col("id").alias("a"), F.col("rep").alias("b"))
    component = connected_components(links.unionByName(late).unionByName(same))
    placed = signed.select("id", "n_shingles").join(component, "id", "left")
    return placed.select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
