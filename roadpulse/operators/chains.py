"""Following pointers to where they end.

Every round replaces a node's pointer by its target's pointer, which doubles the
distance covered, so a chain of n nodes takes log2(n) rounds of one equi-join each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chain_ends(pointers: DataFrame, longest: int) -> DataFrame:
    """``(id, end)`` for every node of ``pointers`` (``id``, ``next``; one row per id).

    ``end`` is the first node on the way that points nowhere. A way that runs into a
    circle ends at the circle's smallest id. ``longest`` bounds the number of nodes on
    any way; it only decides when what still moves must be a circle."""
    moving = pointers.select("id", F.col("next").alias("end"), F.col("id").alias("low")).checkpoint()
    covered = 1
    while True:
        ahead = moving.select(F.col("id").alias("end"), F.col("end").alias("then"), F.col("low").alias("then_low"))
        met = moving.join(ahead, "end", "left")
        if covered >= longest or moving.join(ahead, "end", "left_semi").isEmpty():
            # The smallest id on the way from a node of the circle is that of the circle.
            return met.select("id", F.coalesce("then_low", "end").alias("end"))
        moving = met.select("id", F.coalesce("then", "end").alias("end"), F.least("low", "then_low").alias("low")).checkpoint()
        covered *= 2
