"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the vectors of a label by random directions until a node is
small. The cut lies where few vectors are, and vectors near the cut go to both
sides (spill), so that close pairs rarely part; several trees make up for those
that do. A node that no direction can cut, such as thousands of near-copies of one
vector, stays whole and is compared in blocks of bounded size.

Vectors are compared in full within leaves. A pair that meets in several leaves is
counted in the first one only, so counts are exact without writing pairs out, and
each leaf reports its components as stars.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.components import connected_components
from roadpulse.sources.storage import materialize, scratch_dir

TREES, LEVELS, LEAF = 4, 32, 1000
SHARES = [0.2, 0.35, 0.5, 0.65, 0.8]


def _project(batches):
    """Each vector's place along the directions of every tree."""
    kind = pa.list_(pa.float32())
    for batch in batches:
        values = [np.asarray(v, dtype=np.float64) for v in batch.column(2).to_pylist()]
        sizes = np.array([len(v) for v in values])
        for width in np.unique(sizes):
            at = np.flatnonzero(sizes == width)
            unit = np.stack([values[i] for i in at])
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            for tree in range(TREES):
                way = np.random.default_rng([int(width), tree]).normal(size=(int(width), LEVELS))
                places = unit @ (way / np.linalg.norm(way, axis=0)) * np.sqrt(width)
                columns = [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array([int(width)] * len(at), pa.int32()), pa.array([tree] * len(at), pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(list(places.astype(np.float32)), kind)], names=["id", "label", "width", "tree", "places"])


def _leaves(vectors: DataFrame, margin: float) -> DataFrame:
    """``(id, node)``: the leaves that hold each vector."""
    rows = vectors.select("id", "label", "v").mapInArrow(_project, "id long, label long, width int, tree int, places array<float>")
    rows = rows.select("id", F.xxhash64("label", "width", "tree").alias("node"), "places").checkpoint()
    done, work = rows.select("id", "node").limit(0), scratch_dir(vectors.sparkSession, "trees")
    for level in range(LEVELS):
        place = F.col("places")[level]
        nodes = rows.groupBy("node").agg(F.count("*").alias("n"), F.percentile_approx(place, SHARES, 1000).alias("q")).where(F.col("n") > LEAF)
        # Of three places for the cut, the one with the fewest vectors around it.
        cuts = F.array(*[F.struct((F.col("q")[i + 1] - F.col("q")[i - 1]).alias("gap"), F.col("q")[i].alias("cut")) for i in (1, 2, 3)])
        nodes = nodes.select("node", F.array_max(cuts).alias("best")).select("node", F.when(F.col("best.gap") > 2 * margin, F.col("best.cut")).alias("cut"))
        # Read from a file, the cuts have a known size. Estimates of a join multiply,
        # so they would otherwise double their digits at every level.
        nodes = materialize(nodes, f"{work}/{level}")
        if nodes.where("cut is not null").isEmpty():
            break
        sides = F.filter(F.array(F.when(place <= F.col("cut") + margin, 0), F.when(place > F.col("cut") - margin, 1)), lambda x: x.isNotNull())
        done = done.unionByName(rows.join(nodes, "node", "left_anti").select("id", "node").checkpoint())
        split = rows.join(nodes, "node").withColumn("side", F.explode(F.when(F.col("cut").isNull(), F.array(F.lit(-1))).otherwise(sides)))
        rows = split.select("id", F.when(F.col("side") < 0, F.col("node")).otherwise(F.xxhash64("node", "side")).alias("node"), "places").checkpoint()
    return done.unionByName(rows.select("id", "node"))


def _compare(least: float):
    def run(key, rows):
        node, left, right = (k.as_py() for k in key)
        ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
        part, nodes = rows.column("part").to_numpy(), rows.column("nodes").to_pylist()
        unit = np.stack([np.asarray(v, dtype=np.float64) for v in rows.column("v").to_pylist()])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= part[:, None] != part[None, :]
        some = np.flatnonzero(linked.any(axis=1))
        linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
        earlier: dict[int, int] = {}
        cells = [(i, earlier.setdefault(n, len(earlier))) for i, row in enumerate(some) for n in nodes[row] if n < node]
        held = np.zeros((len(some), len(earlier)), dtype=np.float32)
        if cells:
            held[tuple(np.array(cells).T)] = 1
        counted = linked & (held @ held.T == 0)
        group, before = ids.copy(), None
        while before is None or (group != before).any():
            before = group
            group = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        return pa.table({"id": pa.array(ids), "links": pa.array(counted @ copies), "least": pa.array(group)})

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: ``id, n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept``. Vectors
    that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do those with a null label or id; they are kept. Other columns are
    ignored.
    """
    raw = F.col(f"`{vector_col}`")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), F.transform(raw, lambda x: x.cast("double")).alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    known = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & sound)
    # Equal vectors are compared once and counted with their number.
    single = known.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()

    # The usual distance of a pair at the limit, along a random direction: to part at
    # a cut, a pair must lie twice as far apart, with the cut in the middle.
    margin = float(np.sqrt(2 - 2 * cosine))
    leaves = _leaves(single, margin).checkpoint()
    parts = leaves.groupBy("node").agg(F.ceil(F.count("*") / (2 * LEAF)).cast("int").alias("parts"))
    held = leaves.groupBy("id").agg(F.collect_set("node").alias("nodes"))
    placed = single.join(held, "id").withColumn("node", F.explode("nodes")).join(parts, "node").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = met.select("node", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "id", "copies", "part", "nodes", "v")
    found = met.groupBy("node", "left", "right").applyInArrow(_compare(cosine), "id long, links long, least long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    same = known.join(single.select("label", "v", F.col("id").alias("rep"), "copies"), ["label", "v"]).select("id", "rep", "copies").checkpoint()
    group = connected_components(found.select("id", "least")).withColumnRenamed("id", "rep")
    counted = same.join(links.withColumnRenamed("id", "rep"), "rep", "left").join(group, "rep", "left")
    counted = counted.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id")).dropDuplicates(["id"])
    out = rows.select("id").join(counted, "id", "left")
    out = out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
