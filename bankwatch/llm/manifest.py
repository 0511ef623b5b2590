"""A Merkle tree over all documents, with a proof for each, built by a butterfly exchange.

The leaves of a group (a language, say) are numbered and dealt to aligned blocks
of a few thousand leaves. Every block hashes its own subtree. Then blocks swap roots
in rounds: first neighbours, then neighbours of neighbours, always in aligned
sets of ``FANOUT``. Each block hashes the common parent itself, so after the last
round it knows the root and all siblings on its way there, and nothing has to be
sent back down the tree. The groups' roots form a tree of their own in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.common import frozen, running_totals, small_side

FANOUT = 2
# Levels of the tree that one block hashes by itself.
BLOCK_LEVELS = 12


def record_hash(columns: list[Column]) -> Column:
    """SHA-256 of a record: each value as its length in bytes, a colon and itself, a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level from the leaves up, until one is left or ``levels`` are done."""
    tree = [nodes]
    while len(tree[-1]) > 1 and len(tree) <= levels:
        below = tree[-1]
        tree.append([_hash(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return tree


def _lift(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """A block's levels; in a group of several blocks every block goes up all the way."""
    tree = _levels(nodes, levels)
    while size > FANOUT ** levels and len(tree) <= levels:
        tree.append([_hash(tree[-1])])
    return tree


def _block_root(levels: int):
    def run(key: tuple, leaves: pd.DataFrame) -> pd.DataFrame:
        size = int(leaves["size"].iloc[0])
        root = _lift(leaves.sort_values("number")["leaf"].tolist(), size, levels)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "size": [size], "root": [root]})
    return run


def butterfly(blocks: DataFrame) -> DataFrame:
    """``tree, block, blocks, root, path`` from ``tree, block, blocks, root``: each block's way to its tree's root.

    ``blocks`` is how many the tree has, numbered from 0. ``path`` lists each
    round's siblings to the ``left`` and ``right`` of the block's node, either of
    which may be empty. In a round, a block meets the blocks at its own place
    under the neighbouring nodes, so no exchange has more than ``FANOUT``
    partners. An incomplete last node has too few blocks for that; its blocks
    stand in for the missing ones.
    """
    state = frozen(blocks.select("tree", "block", "blocks", "root",
                                 F.array().cast("array<struct<left:string,right:string>>").alias("path")))
    most = state.agg(F.max("blocks")).first()[0] or 1
    width = 1
    while width < most:
        node, slot = F.floor(F.col("block") / width), F.col("block") % width
        under = F.least(F.lit(width), F.col("blocks") - node * width)
        offers = (state.where(F.col("blocks") > width)
                  .select("*", node.alias("node"), slot.alias("_own"), F.explode(F.sequence(slot, F.lit(width - 1), under)).alias("slot")))
        member = F.struct("node", "root", F.when(F.col("slot") == F.col("_own"), F.struct("block", "blocks", "path")).alias("own"))
        met = offers.groupBy("tree", F.floor(F.col("node") / FANOUT).alias("set"), "slot").agg(
            F.sort_array(F.collect_list(member)).alias("nodes"))

        def roots(wanted):
            return F.array_join(F.transform(F.filter("nodes", wanted), lambda n: n["root"]), "")

        sides = F.struct(roots(lambda n: n["node"] < F.col("me.node")).alias("left"),
                         roots(lambda n: n["node"] > F.col("me.node")).alias("right"))
        lifted = met.select("tree", "nodes", F.explode("nodes").alias("me")).where("me.own is not null").select(
            "tree", "me.own.block", "me.own.blocks", F.sha2(roots(lambda n: F.lit(True)), 256).alias("root"),
            F.concat("me.own.path", F.array(sides)).alias("path"))
        state = frozen(state.where(F.col("blocks") <= width).unionByName(lifted))
        width *= FANOUT
    return state


def _siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    """Left and right siblings of a leaf, level by level."""
    out = []
    for nodes in tree[:-1]:
        first = at - at % FANOUT
        out.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + FANOUT])))
        at //= FANOUT
    return out


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for left, right in path:
        leaf = sha256(f"{left}{leaf}{right}".encode()).hexdigest()
    return leaf


def _prove(keep: list[str], levels: int):
    """Per block: each leaf's proof from the block's own tree and the way up from its root."""
    def run(leaves: pd.DataFrame, ways: pd.DataFrame) -> pd.DataFrame:
        leaves, way = leaves.sort_values("number"), ways.iloc[0]
        tree = _lift(leaves["leaf"].tolist(), int(leaves["size"].iloc[0]), levels)
        above = [(s["left"], s["right"]) for s in way["path"]]
        paths = [_siblings(tree, i) + above for i in range(len(leaves))]
        return leaves[keep].assign(
            subroot=way["subroot"], root=way["root"],
            proof_sha256=[_hash([side for step in p for side in step]) for p in paths],
            folded_root=[fold(leaf, p) for leaf, p in zip(leaves["found"], paths, strict=True)])
    return run


def prove_documents(docs: DataFrame, leaf: Column, found: Column | None = None, group_column: str = "lang",
                    id_column: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    ``leaf`` is the hash under which a document enters the tree, ``found`` the
    one that is checked against it now. Within a group leaves are in order of
    id, groups in order of name; null comes first in both, ties go by leaf.
    ``proof_sha256`` is the hash of all siblings from the leaf to the root,
    ``folded_root`` what ``found`` and these siblings give, and ``verified``
    whether that is the root. No documents give no rows. Other columns are ignored.
    """
    block = FANOUT ** block_levels
    rows = docs.select(F.col(id_column).alias("id"), F.col(group_column).cast("string").alias("_group"), leaf.alias("leaf"),
                       (leaf if found is None else found).alias("found"))
    rows = frozen(rows)
    sizes = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("size")).select(
        F.col("_group").isNotNull().alias("_known"), "_group", "size")
    groups = frozen(running_totals(sizes, ["_known", "_group"], "size").select(
        "_group", "size", F.col("place").alias("tree"), F.col("before").alias("_first")))
    order = rows.select(F.col("_group").isNotNull().alias("_known"), "_group", F.col("id").isNotNull().alias("_has_id"),
                        "id", "leaf", "found", F.lit(1).alias("_one"))
    few = small_side(groups)
    placed = running_totals(order, ["_known", "_group", "_has_id", "id", "leaf", "found"], "_one")
    leaves = frozen(placed.join(few, placed["_group"].eqNullSafe(few["_group"]))
                    .select("tree", "size", "id", "leaf", "found", (F.col("place") - F.col("_first")).alias("number"))
                    .withColumn("block", F.floor(F.col("number") / block)))
    blocks = leaves.groupBy("tree", "block").applyInPandas(_block_root(block_levels), "tree long, block long, size long, root string")
    within = butterfly(blocks.select("tree", "block", F.ceil(F.col("size") / block).alias("blocks"), "root"))
    tops = frozen(within.where("block = 0").select(F.col("tree").alias("block"), "root"))
    over = butterfly(tops.select(F.lit(0).cast("long").alias("tree"), "block", F.lit(tops.count()).cast("long").alias("blocks"), "root"))
    ways = within.select("tree", "block", F.col("root").alias("subroot"), F.col("path").alias("_inner")).join(
        over.select(F.col("block").alias("tree"), "root", F.col("path").alias("_outer")), "tree").select(
        "tree", "block", "subroot", "root", F.concat("_inner", "_outer").alias("path"))
    schema = leaves.select("id", "leaf", *[F.lit("").alias(c) for c in ("subroot", "root", "proof_sha256", "folded_root")]).schema
    proven = (leaves.groupBy("tree", "block").cogroup(frozen(ways).groupBy("tree", "block"))
              .applyInPandas(_prove(["id", "leaf"], block_levels), schema))
    return proven.select(F.col("id").alias(id_column), "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
