"""Client link graph and its connected components.

Clients are linked when versions of theirs share a non-null phone or passport,
or when one account's versions name both. Links are written as a star per
shared value (every client to the group's smallest client), so a value shared
by a million clients yields a million edges, never all the pairs.

Components come from two alternating steps that only rewrite edges: every
node links its larger neighbours, then its smaller ones, to the smallest node
it knows. Long chains fold up in a logarithmic number of rounds. Every round is
checkpointed to the cluster's checkpoint folder, which cuts the lineage and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.session import shared_dir


def star_links(pairs: DataFrame, node: str, value: str) -> DataFrame:
    """Edges ``(src, dst)`` joining every node sharing ``value`` to the value's smallest node."""
    members = pairs.where(F.col(node).isNotNull() & F.col(value).isNotNull()).select(
        node, value).distinct()
    hub = members.groupBy(value).agg(F.min(node).alias("hub"))
    return (members.join(hub, value, "inner")
            .where(F.col(node) != F.col("hub"))
            .select(F.col(node).alias("src"), F.col("hub").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label`` with ``label`` the smallest node of its component.

    Edges that touch no listed node still count as links. The rounds go on
    until the edges no longer change, however long the chains are.
    """
    shared_dir(nodes.sparkSession)
    links = _canonical(edges.select("src", "dst")).checkpoint()
    state = _fingerprint(links)
    while state[0]:
        links = _canonical(_to_smallest(_to_smallest(links, larger=True), larger=False)).checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            break
    # What is left is one star per component, with its smallest node at the centre.
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
            .distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges: their number and an order-free sum of hashes."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link a node's larger (or its smaller) neighbours to the smallest among them and itself."""
    if larger:
        seen = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        seen = edges
    # Stored, so that both sides of the join are plain and adaptive execution can split a node with many links.
    low = (seen.groupBy("src").agg(F.min("dst").alias("_low"))
           .select("src", F.least("src", "_low").alias("_low")).checkpoint())
    joined = seen.join(low, "src")
    if larger:
        return joined.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    own = low.select("src", F.col("_low").alias("dst"))
    return _canonical(joined.select(F.col("dst").alias("src"), F.col("_low").alias("dst")).unionByName(own))


def linked_client_groups(clients: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clients in link groups of two or more: ``client_id, group_id, group_size``."""
    nodes = clients.select(F.col("client_id").alias("node")).where(F.col("node").isNotNull())
    known = nodes.distinct()
    # Account owners unknown to the client history are not nodes, so they are
    # dropped before the star is built and cannot act as hubs.
    owners = (accounts.select(F.col("client").alias("client_id"), "account_num")
              .join(known.withColumnRenamed("node", "client_id"), "client_id", "left_semi"))
    edges = (star_links(clients, "client_id", "phone")
             .unionByName(star_links(clients, "client_id", "passport_num"))
             .unionByName(star_links(owners, "client_id", "account_num")))
    labels = connected_components(known, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = labels.join(sizes, "label").where(F.col("group_size") >= 2)
    return out.select(F.col("node").alias("client_id"), F.col("label").alias("group_id"),
                      "group_size")
