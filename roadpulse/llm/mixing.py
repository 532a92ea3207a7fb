"""Mixing of sources by temperature.

A source with the token share ``p`` gets a weight in proportion to ``p ** a``. The
exponent ``a`` lies between 0 (all sources alike) and 1 (as they come) and is found
by bisection: the smallest one at which no source is repeated more often than
allowed, or the largest one at which the weights reach an entropy.

Weights become documents by block permutations. Every source is dealt into blocks
by hash; each pass over a source has an order of its own over blocks and
documents, and the last pass ends where the source's budget is used up. Only block
totals are sorted, and documents of the one block in which the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.joins import broadcast_if_small

BLOCKS = 4096
SPLIT = 32


def exponent(sizes: DataFrame, repeat_limit: float, entropy: float | None = None) -> float:
    """The exponent for sources with ``tokens``. Each step tries ``SPLIT`` parts of
    the interval in one aggregation, so the driver sees totals only."""
    largest = sizes.agg(F.max("tokens")).first()[0]
    if not largest:
        return 1.0
    share = F.col("tokens") / largest
    low, high = 0.0, 1.0
    for _ in range(4):
        tried = [low + (high - low) * i / SPLIT for i in range(SPLIT + 1)]
        weights = [F.pow(share, F.lit(a)) for a in tried]
        if entropy is None:
            passes = sizes.agg(*[F.max(w / share) for w in weights]).first()
            at = next((i for i, x in enumerate(passes) if x <= repeat_limit), SPLIT)
            low, high = tried[max(0, at - 1)], tried[at]
        else:
            sums = sizes.agg(*[F.sum(w) for w in weights], *[F.sum(w * F.ln(w)) for w in weights]).first()
            reached = [math.log(s) - e / s >= entropy for s, e in zip(sums[: SPLIT + 1], sums[SPLIT + 1 :])]
            at = max((i for i, x in enumerate(reached) if x), default=0)
            low, high = tried[at], tried[min(SPLIT, at + 1)]
    return low if entropy else high


def mix_sources(
    docs: DataFrame,
    repeat_limit: float = 1.5,
    entropy: float | None = None,
    budget: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    out: str = "mix",
) -> DataFrame:
    """``docs`` repeated or thinned out so that sources have their tempered weights.

    ``entropy`` (in nats) takes the place of ``repeat_limit`` if given. ``budget`` is the
    number of tokens to deliver; by default the largest source is used once, so
    every document appears at least once. Tokens are words and one end mark per
    document. The column ``out`` holds ``pass`` (0 for the first use of a document),
    ``block_place`` and ``place``; sorting by the three gives the mixed order. Null
    sources are one source. Null and empty texts count one token. All other columns
    are returned as they came; rows that repeat an id stay together.
    """
    # The row as it came travels in one column, so its names never clash.
    row = F.col("row")
    tokens = F.coalesce(F.regexp_count(row[text_col], F.lit(r"\S+")), F.lit(0)) + 1
    source = F.coalesce(F.concat(F.lit("="), row[source_col].cast("string")), F.lit(""))
    place = F.xxhash64(row[id_col])
    keyed = docs.select(F.struct("*").alias("row")).select("row", source.alias("_source"), place.alias("_place"), F.pmod(place, F.lit(BLOCKS)).alias("_block"))
    blocks = keyed.select("_source", "_block", tokens.alias("tokens")).groupBy("_source", "_block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    sizes = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    power = exponent(sizes, repeat_limit, entropy)
    largest, total = sizes.agg(F.max("tokens"), F.sum(F.pow("tokens", F.lit(power)))).first()
    scale = budget / total if budget is not None and total else float(largest or 1) ** (1 - power)
    # A rounding error must not drop a document of a source that is used once.
    passes = F.pow("tokens", F.lit(power - 1)) * scale + 1e-9
    plan = sizes.select("_source", F.floor(passes).alias("_passes"), ((passes - F.floor(passes)) * F.col("tokens")).alias("_rest"))

    order = F.xxhash64("_block", "_passes")
    upto = F.sum("tokens").over(Window.partitionBy("_source").orderBy(order, "_block"))
    ends = blocks.join(broadcast_if_small(plan), "_source").withColumn("_upto", upto).where((F.col("_upto") > F.col("_rest")) & (F.col("_upto") - F.col("tokens") <= F.col("_rest")))
    ends = ends.select("_source", "_passes", F.col("_block").alias("_end"), (F.col("_rest") - F.col("_upto") + F.col("tokens")).alias("_rest")).checkpoint()
    ends = broadcast_if_small(ends)

    inside = keyed.select("_source", "_place", "_block", tokens.alias("tokens")).join(ends, "_source").where("_block = _end")
    upto = F.sum("tokens").over(Window.partitionBy("_source").orderBy("_place"))
    last = inside.withColumn("_upto", upto).where("_upto <= _rest").groupBy("_source").agg(F.max("_place").alias("_last")).checkpoint()
    rules = broadcast_if_small(ends.join(last, "_source", "left"))

    end_order = F.xxhash64("_end", "_passes")
    more = (order < end_order) | ((F.col("_block") == F.col("_end")) & (F.col("_place") <= F.col("_last")))
    uses = F.col("_passes") + F.coalesce(more, F.lit(False)).cast("int")
    used = keyed.join(rules, "_source").withColumn("_pass", F.explode(F.filter(F.sequence(F.lit(0).cast("long"), uses), lambda i: i < uses)))
    mix = F.struct(F.col("_pass").cast("int").alias("pass"), F.xxhash64("_block", "_pass").alias("block_place"), F.xxhash64("_place", "_pass").alias("place"))
    return used.select(*[row[c].alias(c) for c in docs.columns if c != out], mix.alias(out))
