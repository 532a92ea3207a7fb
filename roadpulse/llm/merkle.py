"""Merkle manifest of a dataset: one tree of digests per group, one root over all.

The rows of a group, in order, are the leaves of its tree. While a tree has several
nodes, every two consecutive ones become the digest of both (a last single one that
of itself). The roots of the groups, in the order of the groups, are the leaves of
the tree above them, whose root stands for the whole table.

The leaves are cut into superblocks of ``2 ** bits`` consecutive ones. Each superblock is
reduced to its top node in one task, and so are the superblocks of these nodes, until
the root is known. On the way back, every superblock meets the digests beside the path
from its top node to the root, in one cogrouped step that reduces it again, joins the
two parts of each proof and folds each row's claimed digest along it. A task holds one
superblock at a time, so one group may hold all rows.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.joins import broadcast_if_small
from roadpulse.sources.storage import materialize, scratch_dir

# A superblock of 4,096 rows is a quick task, and its nodes take under a megabyte.
BLOCK_BITS = 12
_NODE = "tree long, size long, rank long, node string"
_OUTER = "tree long, rank long, path array<string>, subroot string, root string"


def row_digest(*columns: str | Column) -> Column:
    """Lower-case hex SHA-256 of a row's values: ``-`` for null, otherwise the
    number of UTF-8 bytes, a colon and the value, all joined."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _reduce(nodes: list[str], size: int, bits: int) -> list[list[str]]:
    """The levels of one superblock from its nodes up; ``size`` counts the whole tree's nodes."""
    levels = [nodes]
    for _ in range(min(bits, (size - 1).bit_length())):
        last = levels[-1]
        levels.append([_digest(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return levels


def _beside(levels: list[list[str]], at: int) -> list[str]:
    """The digest beside the path from node ``at`` upwards on each level: ``<`` and the
    digest if it stands to the left, ``>`` if to the right, empty if there is none."""
    path = []
    for level in levels[:-1]:
        other = at ^ 1
        path.append(("<" if other < at else ">") + level[other] if other < len(level) else "")
        at >>= 1
    return path


def _fold(node: str, path: list[str]) -> str:
    """The root that follows from a node and the digests beside its path."""
    for other in path:
        node = _digest(other[1:], node) if other[:1] == "<" else _digest(node, other[1:])
    return node


def _numbered(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """``rows`` with the tree of each row (a number that ascends with ``group``, null
    first), the tree's size and the row's rank in it, from 0.

    Rows are range-partitioned by group and order, so a large group lies in many
    partitions; positions are counted within partitions and shifted by the number of
    rows before them."""
    sort = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("at", F.monotonically_increasing_id())
    placed = materialize(placed.withColumn("part", F.shiftright("at", 33)), f"{folder}/placed")
    whole = Window.partitionBy("tree_of")
    parts = placed.groupBy(F.col(group).alias("tree_of"), F.col("part").alias("in_part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.coalesce(F.sum("n").over(whole.orderBy("in_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree_of", "in_part", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"), (before - F.col("first")).alias("shift"))
    parts = materialize(parts, f"{folder}/parts")
    met = placed.join(broadcast_if_small(parts), F.col(group).eqNullSafe(F.col("tree_of")) & (F.col("part") == F.col("in_part")))
    return met.select(*rows.columns, "tree", "size", (F.col("at") + F.col("shift")).alias("rank"))


def _tops(nodes: DataFrame, bits: int) -> DataFrame:
    """The top node of every superblock, as nodes of the next level."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        tree, size, rank = (int(block[c].iat[0]) for c in ("tree", "size", "rank"))
        node = _reduce(block.sort_values("rank")["node"].tolist(), size, bits)[-1][0]
        return pd.DataFrame([(tree, -(-size >> bits), rank >> bits, node)], columns=["tree", "size", "rank", "node"])

    return nodes.select("tree", "size", "rank", "node").groupBy("tree", F.shiftright("rank", bits)).applyInPandas(top, _NODE)


def _climb(nodes: DataFrame, bits: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every level of superblocks, and the roots above them."""
    size, levels = nodes.agg(F.max("size")).first()[0] or 1, []
    while not levels or size > 1:
        levels.append(nodes)
        nodes = materialize(_tops(nodes, bits), f"{folder}/level{len(levels)}")
        size = -(-size >> bits)
    return levels, nodes


def _meet(nodes: DataFrame, outer: DataFrame, bits: int, finish, schema: str) -> DataFrame:
    """Cogroup every superblock with the proof of its top node. ``finish`` takes the
    nodes in order, the path of each up to the root, and the outer row."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("rank"), above.iloc[0]
        levels = _reduce(block["node"].tolist(), int(block["size"].iat[0]), bits)
        paths = [_beside(levels, at) + list(above["path"]) for at in range(len(block))]
        return finish(block, paths, above)

    return nodes.groupBy("tree", F.shiftright("rank", bits)).cogroup(outer.groupBy("tree", "rank")).applyInPandas(join, schema)


def _paths(nodes: DataFrame, outer: DataFrame, bits: int) -> DataFrame:
    """The whole path of every node, as outer rows of the level below."""

    def finish(block, paths, above):
        return pd.DataFrame({"tree": block["tree"], "rank": block["rank"], "path": paths, "subroot": above["subroot"], "root": above["root"]})

    return _meet(nodes.select("tree", "size", "rank", "node"), outer, bits, finish, _OUTER)


def _proofs(leaves: DataFrame, outer: DataFrame, bits: int) -> DataFrame:
    def finish(block, paths, above):
        return pd.DataFrame(
            {
                "id": block["id"],
                "leaf": block["node"],
                "subroot": above["subroot"],
                "root": above["root"],
                "proof_sha256": [_digest(*(other[1:] for other in path)) for path in paths],
                "folded_root": [_fold(*both) for both in zip(block["claimed"], paths)],
            }
        )

    return _meet(leaves, outer, bits, finish, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def merkle_manifest(
    rows: DataFrame,
    leaf: Column,
    claimed: Column | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Digest, proof and verification of every row.

    ``leaf`` is the digest of a row as stored (see ``row_digest``), ``claimed`` the
    digest of what someone presents as that row; by default both are the same. Returns
    ``id, leaf, subroot, root, proof_sha256, folded_root, verified`` for each row:
    ``proof_sha256`` is the digest of the digests beside the row's path, from the leaf
    to the root; ``folded_root`` follows from the claimed digest and those; a row is
    verified if it equals the root.

    A null group is a group of its own and comes first. Rows of a group ascend by id,
    null first, then by digest, so repeated rows stand side by side and each has its own
    proof. Rows without text are leaves like all others, and long texts are digested
    where they are read. An empty table gives no rows. Other columns are not read.
    """
    folder = scratch_dir(rows.sparkSession, "merkle")
    kind = rows.schema[id_col].dataType
    own = rows.select(F.col(f"`{group_col}`").alias("in_group"), F.col(f"`{id_col}`").alias("id"), leaf.alias("node"), (leaf if claimed is None else claimed).alias("claimed"))
    leaves = _numbered(own, "in_group", ["id", "node", "claimed"], f"{folder}/rows")
    leaves = leaves.select("tree", "size", "rank", "node", "claimed", F.col("id").cast("string").alias("id"))
    lower, subroots = _climb(leaves, bits, f"{folder}/rows")
    groups = _numbered(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("of"), "node"), "all", ["of"], f"{folder}/groups")
    upper, root = _climb(groups, bits, f"{folder}/groups")
    outer = root.select("tree", "rank", F.array().cast("array<string>").alias("path"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(upper):
        outer = _paths(nodes, outer, bits)
    outer = outer.drop("tree", "subroot").join(groups.select("rank", "of", "node"), "rank")
    outer = outer.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("rank"), "path", F.col("node").alias("subroot"), "root")
    for nodes in reversed(lower[1:]):
        outer = _paths(nodes, outer, bits)
    found = _proofs(leaves, outer, bits)
    return found.withColumn("id", F.col("id").cast(kind)).withColumn("verified", F.col("folded_root") == F.col("root"))
