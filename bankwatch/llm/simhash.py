"""Near duplicates by SimHash fingerprints searched with vantage-point trees.

A vantage-point tree splits fingerprints at a Hamming distance from one of
them. By the triangle inequality, fingerprints within ``distance`` of each other
can fall on different sides only if both lie near the split, so only those near
it go to both sides. The upper levels of the tree deal the fingerprints out to
shards; inside a shard the tree goes on until a few hundred are left, which are
compared with each other. Each shard returns its groups as stars, never as all
pairs, and the stars are joined to groups over all shards.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankwatch.llm.common import frozen, keep_rows, row_key, whole_text
from bankwatch.operators.graph import connected_components

SEED = 42
# Fingerprints per shard on average, and per set that is compared directly.
SHARD_SIZE = 50_000
DIRECT_SIZE = 512
# A set that no vantage point splits is compared in blocks up to this size.
DENSE_SIZE = 50_000
# Fingerprints looked at to choose vantage points; the choice affects speed, not results.
SAMPLE_SIZE = 20_000

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8) * 256


def simhash(text: str, words_per_shingle: int) -> int:
    """The 64-bit fingerprint of one text: each bit as in over half of its shingles' XXH64."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False)) if len(
        words) >= words_per_shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for some in np.array_split(hashes, n // 65_536 + 1):
        seen = np.bincount((some.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
        counts += np.einsum("pv,vb->pb", seen.reshape(8, 256), _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) of every document's whole text."""
    rows = docs.select(F.col(id_column), whole_text(text_column).alias("text"))
    schema = rows.select(id_column, F.lit(0).cast("long").alias("fingerprint")).schema

    def run(batches):
        for batch in batches:
            marks = np.fromiter((simhash(t.as_py(), words_per_shingle) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))],
                                             names=[id_column, "fingerprint"])

    return rows.mapInArrow(run, schema)


def _split(marks: np.ndarray, distance: int) -> tuple[int, int] | None:
    """A vantage point and the distance to split at, or None if no split makes the sets much smaller."""
    best, choice = 0.8 * len(marks) ** 2, None
    some = marks[:: len(marks) // 4096 + 1]
    for point in marks[np.linspace(0, len(marks) - 1, 8).astype(int)]:
        below = np.cumsum(np.bincount(np.bitwise_count(some ^ point), minlength=65 + distance)) / len(some)
        for at in range(65):
            near = below[at - distance] if at >= distance else 0.0
            cost = (below[at] ** 2 + (1 - near) ** 2) * len(marks) ** 2
            if below[at] < 1 and cost < best:
                best, choice = cost, (int(point), at)
    return choice


def _sides(marks: np.ndarray, point: int, at: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    away = np.bitwise_count(marks ^ np.uint64(point))
    return away <= at, away.astype(np.int64) > at - distance


def upper_tree(sample: np.ndarray, levels: int, distance: int):
    """Nested ``(point, at, inner, outer)`` nodes, with None for a shard."""
    node = _split(sample, distance) if levels and len(sample) > 8 else None
    if node is None:
        return None
    inner, outer = _sides(sample, *node, distance)
    return (*node, upper_tree(sample[inner], levels - 1, distance), upper_tree(sample[outer], levels - 1, distance))


def shards_of(marks: np.ndarray, tree, distance: int, path: int = 1):
    """The shards of an array's fingerprints: pairs of a shard number and the fingerprints in it."""
    if tree is None or not len(marks):
        yield path, marks
        return
    point, at, inner, outer = tree
    left, right = _sides(marks, point, at, distance)
    yield from shards_of(marks[left], inner, distance, 2 * path)
    yield from shards_of(marks[right], outer, distance, 2 * path + 1)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a, b`` join it to."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _links(marks: np.ndarray, where: np.ndarray, distance: int):
    """Links ``(a, b)`` that join everything in ``marks[where]`` that lies within ``distance``."""
    own = marks[where]
    if len(own) > DIRECT_SIZE and (node := _split(own, distance)):
        for side in _sides(own, *node, distance):
            yield from _links(marks, where[side], distance)
        return
    if len(own) > DENSE_SIZE:
        # Too dense to split and too many for all pairs: look up every fingerprint a few bits away.
        for flipped in range(1, distance + 1):
            for bits in combinations(range(64), flipped):
                wanted = own ^ np.uint64(sum(1 << b for b in bits))
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                hit = np.flatnonzero(own[at] == wanted)
                yield where[hit], where[at[hit]]
        return
    for lo in range(0, len(own), DIRECT_SIZE):
        for up in range(lo, len(own), 16 * DIRECT_SIZE):
            x, y = np.nonzero(np.bitwise_count(own[lo:lo + DIRECT_SIZE, None] ^ own[None, up:up + 16 * DIRECT_SIZE]) <= distance)
            later = x + lo < y + up
            if later.any():
                root = _roots(len(own), x[later] + lo, y[later] + up)
                joined = np.flatnonzero(root != np.arange(len(own)))
                yield where[joined], where[root[joined]]


def stars(marks: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints that have others within ``distance``, each with its group's smallest."""
    marks = np.unique(marks)
    found = list(_links(marks, np.arange(len(marks)), distance))
    if not found:
        return marks[:0], marks[:0]
    root = _roots(len(marks), *(np.concatenate(side) for side in zip(*found, strict=True)))
    joined = np.flatnonzero(root != np.arange(len(marks)))
    return marks[joined], marks[root[joined]]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """``src, dst`` links whose groups are those of all fingerprints within ``distance``."""
    count = distinct.count()
    levels = max(0, int(np.ceil(np.log2(max(count, 1) / SHARD_SIZE))))
    tree = None
    if levels:
        share = min(1.0, SAMPLE_SIZE / count)
        some = distinct.sample(share, seed=SEED).limit(2 * SAMPLE_SIZE).toPandas()["fingerprint"]
        tree = upper_tree(np.sort(some.to_numpy(np.int64).view(np.uint64)), levels + 2, distance)

    def deal(batches):
        for batch in batches:
            for shard, marks in shards_of(batch["fingerprint"].to_numpy(np.int64).view(np.uint64), tree, distance):
                yield pd.DataFrame({"shard": shard, "fingerprint": marks.view(np.int64)})

    def connect(shard: pd.DataFrame) -> pd.DataFrame:
        src, dst = stars(shard["fingerprint"].to_numpy(np.int64).view(np.uint64), distance)
        return pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return (distinct.mapInPandas(deal, "shard long, fingerprint long")
            .groupBy("shard").applyInPandas(connect, "src long, dst long"))


def find_near_copies(docs: DataFrame, words_per_shingle: int = 3, distance: int = 2,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits), ``component_id``.

    Fingerprints link at ``distance`` or fewer differing bits, and links are
    followed on; ``component_id`` is the smallest id in the group, the
    document's own if it has no near copy. Texts of fewer words than a shingle
    are one shingle; null, empty and blank texts have fingerprint zero and link
    like any other. Repeated rows stay, rows without an id join a group but
    never name it. No documents give no rows. Other columns are ignored.
    """
    rows = frozen(fingerprints(docs, words_per_shingle, id_column, text_column))
    distinct = frozen(rows.groupBy("fingerprint").agg(F.min(id_column).alias("_first")))
    marks = distinct.select("fingerprint")
    links = near_links(marks, distance)
    groups = connected_components(marks.withColumnRenamed("fingerprint", "node"), links)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"]).select("fingerprint", "label", "_first")
    names = named.groupBy("label").agg(F.min("_first").alias("component_id"))
    found = named.join(names, "label").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select(
        F.col(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, words_per_shingle: int = 3, distance: int = 2,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group that ``find_near_copies`` finds: the one with the smallest id.

    Rows without an id stay only if no near copy has one. Of rows with the same
    id and text one stays.
    """
    keyed = docs.withColumn("_key", row_key(id_column, text_column))
    found = find_near_copies(keyed, words_per_shingle, distance, "_key", text_column)
    return keep_rows(keyed, found.withColumn("kept", F.col("_key") == F.col("component_id")), "_key").select(*docs.columns)
