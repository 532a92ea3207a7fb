"""Connected components by alternating star contractions.

Every round links each node to the smallest node among its neighbours (first for
its larger neighbours, then for its smaller ones), which halves paths instead of
walking them. Groupings only take minima, so a node with very many neighbours is
combined before the shuffle, and joins on it are split by adaptive execution.
Each round ends in a checkpoint; the driver sees one row of totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links`` (first two columns, any
    order, repeats allowed); ``component`` is the smallest id that can be reached.
    Links that hold a null are ignored; a node linked only to itself is left out."""
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        small = large.join(_smallest(large), "u")
        edges = small.select("u", F.col("m").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")).distinct().checkpoint()
