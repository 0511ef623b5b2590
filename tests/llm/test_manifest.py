"""The Merkle tree against one built by hand from all leaves."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bankwatch.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def by_hand(nodes):
    """The root, and per leaf its siblings from left to right, level by level."""
    owners, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, above_owners = [], []
        for i in range(0, len(nodes), manifest.FANOUT):
            run = range(i, min(i + manifest.FANOUT, len(nodes)))
            for j in run:
                for leaf in owners[j]:
                    siblings[leaf].append([(nodes[k], k < j) for k in run if k != j])
            above.append(h(*(nodes[k] for k in run)))
            above_owners.append([leaf for k in run for leaf in owners[k]])
        nodes, owners = above, above_owners
    return nodes[0], siblings


def expected(rows):
    """Per (group, id, leaf) its subroot, root and proof."""
    groups = {}
    for group, i, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((i, leaf))
    trees = [(g, leaves, *by_hand([x for _, x in leaves])) for g, leaves in groups.items()]
    root, above = by_hand([t[2] for t in trees])
    return {(i, leaf): (sub, root, h(*(node for level in own + up for node, _ in level)))
            for (_, leaves, sub, inner), up in zip(trees, above, strict=True)
            for (i, leaf), own in zip(leaves, inner, strict=True)}


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_same_as_by_hand(spark, levels):
    sizes = {None: 1, "a": 13, "b": 8, "é": 5, "z": 2}
    rows = [(i * 10 + n, g, f"{g} {i}") for n, (g, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "b", "no id"), (10, "b", "again"), (10, "b", "again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, root string").repartition(3)
    leaf = F.sha2("text", 256)
    changed = F.when(F.col("doc_id") == 21, F.sha2(F.lit("changed"), 256)).otherwise(leaf)
    got = manifest.prove_documents(docs, leaf, changed, block_levels=levels).collect()
    want = expected([(g, i, h(t)) for i, g, t in rows])
    assert len(got) == len(rows)
    for r in got:
        if r.leaf != h("again"):  # equal leaves have different places
            assert (r.subroot, r.root, r.proof_sha256) == want[r.doc_id, r.leaf]
        assert r.verified == (r.doc_id != 21) == (r.folded_root == r.root)


def test_record_hash_and_no_documents(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a int, b string, c string, d string")
    assert row.select(manifest.record_hash([F.col(c) for c in row.columns])).first()[0] == h("1:7", "-", "2:é", "0:")
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.prove_documents(none, F.sha2("text", 256)).collect() == []
