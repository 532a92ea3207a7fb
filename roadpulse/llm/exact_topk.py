"""Exact largest inner products, with candidates grouped by length.

Candidates are cut into buckets of similar length and bounded size. A first pass
over the longest vectors gives every query a score that its last place must beat.
For each bucket this score, divided by the lengths of the query and of the
bucket's longest vector, is a local cosine threshold:

* above 1, no vector of the bucket can qualify and the bucket is skipped;
* if it is high, the query's largest coordinate bounds that coordinate of every
  qualifying vector (coordinate pruning);
* otherwise vectors too short to reach the score are left out (length pruning).

The products of what remains are computed in full. Queries are packed in blocks,
and every bucket meets every block once.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048
HIGH_COSINE = 0.7
SCORES = "query_id long, vec_id long, score long"


def _packed(vectors: DataFrame, key: str) -> DataFrame:
    """One row per group of rows: their ids, and their components in one array."""

    def pack(group):
        column = group.column("v").combine_chunks()
        return pa.table(
            {
                key: group.column(key)[:1],
                "width": pa.array([len(column[0])], pa.int32()),
                "ids": pa.array([group.column("id").to_numpy().astype(np.int64).tobytes()], pa.binary()),
                "data": pa.array([column.flatten().to_numpy().astype(np.float64).tobytes()], pa.binary()),
            }
        )

    return vectors.select(key, "width", "id", "v").groupBy(key, "width").applyInArrow(pack, f"{key} long, width int, ids binary, data binary")


def _matrix(ids: pa.Scalar, data: pa.Scalar, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids.as_py(), dtype=np.int64), np.frombuffer(data.as_py(), dtype=np.float64).reshape(-1, width)


def _candidates(query: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, least: float) -> np.ndarray:
    """Indices of the bucket's vectors that may score ``least`` or more."""
    length = np.sqrt(query @ query)
    if least <= 0 or not length:
        return np.arange(len(vectors))
    cosine = least / (length * max(lengths.max(), 1.0)) * (1 - 1e-9)
    if cosine > 1:
        return np.empty(0, dtype=np.int64)
    fits = lengths * length >= least * (1 - 1e-9)
    if cosine >= HIGH_COSINE:
        focus = np.argmax(np.abs(query))
        share, spare = query[focus] / length, np.sqrt(1 - cosine**2)
        rest = np.sqrt(max(0.0, 1 - share**2))
        low = share * cosine - rest * spare if share > -cosine else -1.0
        high = share * cosine + rest * spare if share < cosine else 1.0
        at = vectors[:, focus] / np.maximum(lengths, 1e-300)
        fits &= (at >= low - 1e-9) & (at <= high + 1e-9)
    return np.flatnonzero(fits)


def _score(k: int):
    def run(rows):
        for batch in rows:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row] for name in batch.schema.names}
                width = cell["width"].as_py()
                ids, vectors = _matrix(cell["ids"], cell["data"], width)
                asking, queries = _matrix(cell["q_ids"], cell["q_data"], width)
                least = np.frombuffer(cell["least"].as_py(), dtype=np.float64) if cell["least"].is_valid else np.full(len(asking), -np.inf)
                lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
                out = []
                for i, query in enumerate(queries):
                    at = _candidates(query, vectors, lengths, least[i])
                    at = at[ids[at] != asking[i]]
                    scores = vectors[at] @ query
                    if len(at) > k:
                        last = np.partition(scores, len(at) - k)[len(at) - k]
                        near = scores >= last
                        at, scores = at[near], scores[near]
                    best = np.lexsort((ids[at], -scores))[:k]
                    out.append((np.full(len(best), asking[i]), ids[at[best]], scores[best].astype(np.int64)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return run


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """For each row chosen by ``is_query``, the ``k`` other rows with the largest
    inner product of components ``floor(scale * x)``; ties go to the smaller id.

    Returns ``query_id, rank, vec_id, score``. Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do rows with a null id. Vectors are
    compared with those of equal width. A query is not compared with rows of its
    own id; if a queried id repeats, one of its rows asks.
    """
    raw = F.col(f"`{vector_col}`")
    number = lambda x: x.cast("double")
    usable = raw.isNotNull() & (F.size(raw) > 0) & F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < float("inf")))
    known = vectors.where(usable & F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.transform(raw, lambda x: F.floor(number(x) * scale).cast("double")).alias("v"), F.size(raw).alias("width"), is_query.alias("asks")
    )
    known = known.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))
    # Buckets of similar length: steps of a tenth, dealt further to keep each small.
    step = F.floor(F.log(F.greatest("length", F.lit(1.0))) / F.log(F.lit(1.1)))
    known = known.withColumn("step", step.cast("long"))
    sizes = known.groupBy("step").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = known.join(sizes, "step").withColumn("bucket", F.col("step") * (1 << 32) + F.pmod(F.xxhash64("id"), "parts"))
    buckets = _packed(dealt, "bucket").checkpoint()

    asking = known.where("asks").dropDuplicates(["id"])
    blocks = ceil(max(1, asking.count()) / (BLOCK // 4))
    queries = _packed(asking.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "block").select("block", "width", F.col("ids").alias("q_ids"), F.col("data").alias("q_data")).checkpoint()

    def scores(part: DataFrame, asked: DataFrame) -> DataFrame:
        each = part.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(asked, ["block", "width"])
        return each.select("width", "ids", "data", "q_ids", "q_data", "least").mapInArrow(_score(k), SCORES)

    longest = buckets.groupBy("width").agg(F.max("bucket").alias("bucket"))
    first = scores(buckets.join(longest, ["width", "bucket"], "left_semi"), queries.withColumn("least", F.lit(None).cast("binary")))
    bars = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))

    def with_bars(group, found):
        bar = dict(zip(found.column("query_id").to_pylist(), found.column("bar").to_pylist()))
        least = [np.array([-np.inf if (b := bar.get(i)) is None else b for i in np.frombuffer(ids, dtype=np.int64).tolist()]).tobytes() for ids in group.column("q_ids").to_pylist()]
        return group.append_column("least", pa.array(least, pa.binary()))

    bars = bars.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    asked = queries.groupBy("block").cogroup(bars.groupBy("block")).applyInArrow(with_bars, "block long, width int, q_ids binary, q_data binary, least binary")
    return _best(scores(buckets, asked), k).select("query_id", "rank", "vec_id", "score")
