"""Shortest paths and reachability on the road network, as iterative joins.

The search is a semi-naive Bellman-Ford. The state holds the best known
distance per ``(origin, node)`` and marks the rows that improved in the last
round (the frontier). A round joins only the frontier with the edge list
(fan-out = out-degree of a node, so rows never pair up beyond a node's
out-edges), and folds the candidates into the state with one grouped minimum.
The search stops when no row improves.

Each round ends by writing the state to a fresh folder below the session's
checkpoint folder and reading it back: one job per round that cuts the lineage
(the plan stays one round deep), and a lost executor recomputes at most one
round. The edge list is the road network,
a fixed-size input whose row count is checked before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadpulse.operators.joins import broadcast_if_small
from roadpulse.sources.storage import materialize, scratch_dir


# Edges a path may grow by within one round, before the round's single write.
HOPS_PER_ROUND = 4


def _extend(paths: DataFrame, edges: DataFrame, g: list[str]) -> DataFrame:
    """Paths one edge longer: join on the path's last node."""
    cond = [F.col(f"f.{c}") == F.col(f"e.{c}") for c in g] + [F.col("f.node") == F.col("e.src")]
    return paths.alias("f").join(edges.alias("e"), cond).select(
        *[F.col(f"f.{c}").alias(c) for c in g],
        F.col("f.origin").alias("origin"),
        F.col("e.dst").alias("node"),
        (F.col("f.dist") + F.col("e.w")).alias("dist"),
    )


def _write_round(state: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write one round's state; the number of improved rows is observed while
    writing, so the convergence test costs no extra job."""
    seen = Observation()
    written = materialize(state.observe(seen, F.count_if(F.col("fresh")).alias("fresh")), folder)
    return written, int(seen.get["fresh"])


def shortest_paths(
    edges: DataFrame,
    group_cols: Sequence[str] = (),
    origins: DataFrame | None = None,
    hops_per_round: int = HOPS_PER_ROUND,
) -> DataFrame:
    """Minimum total weight from every origin to every reachable node.

    ``edges`` has columns ``group_cols + [src, dst, w]`` with non-negative
    weights; each group (for example a run day) is a separate graph. ``origins``
    optionally restricts the starting nodes (columns ``group_cols + [origin]``).
    Returns ``group_cols + [origin, node, dist]`` over paths of one edge or more,
    so ``origin == node`` appears only through a cycle.
    """
    g = list(group_cols)
    work = scratch_dir(edges.sparkSession, "shortest_paths")
    edges = edges.select(*g, "src", "dst", F.col("w").cast("double").alias("w"))
    edges = materialize(edges.groupBy(*g, "src", "dst").agg(F.min("w").alias("w")), f"{work}/edges")
    side = broadcast_if_small(edges)

    start = edges.select(*g, F.col("src").alias("origin"), F.col("dst").alias("node"), F.col("w").alias("dist"))
    if origins is not None:
        start = start.join(origins.select(*g, "origin").distinct(), [*g, "origin"], "left_semi")
    state = start.groupBy(*g, "origin", "node").agg(F.min("dist").alias("dist")).withColumn("fresh", F.lit(True))
    state, fresh_rows = _write_round(state, f"{work}/round=0")
    rounds = 0
    while fresh_rows > 0:
        rounds += 1
        # Extend the frontier by up to ``hops_per_round`` edges in one plan (each
        # step fans out by a node's out-degree), then fold once.
        step = state.where("fresh").select(*g, "origin", "node", "dist")
        reached = []
        for _ in range(hops_per_round):
            step = _extend(step, side, g)
            reached.append(step)
        cand = reached[0]
        for more in reached[1:]:
            cand = cand.unionByName(more)
        cand = cand.withColumn("is_cand", F.lit(True))
        known = state.select(*g, "origin", "node", "dist", F.lit(False).alias("is_cand"))
        merged = known.unionByName(cand).groupBy(*g, "origin", "node").agg(
            F.min("dist").alias("dist"),
            F.min(F.when(~F.col("is_cand"), F.col("dist"))).alias("_old"),
        )
        fresh = F.col("_old").isNull() | (F.col("dist") < F.col("_old"))
        state, fresh_rows = _write_round(merged.select(*g, "origin", "node", "dist", fresh.alias("fresh")), f"{work}/round={rounds}")
    return state.drop("fresh")


def all_pairs(edges: DataFrame, group_cols: Sequence[str] = (), origins: DataFrame | None = None) -> DataFrame:
    """Shortest distances between distinct nodes (cycles back to the origin are dropped)."""
    best = shortest_paths(edges, group_cols, origins)
    return best.where(F.col("origin") != F.col("node"))
