"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash

from bankwatch.llm import exact_dedup, simhash


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_golomb_codes_round_trip():
    draw = np.random.default_rng(3)
    for n, top in ((0, 5), (1, 1), (500, 600), (4000, 1 << 45)):
        values = np.unique(draw.integers(1000, 1000 + top, n))
        for shift in (0, 3, 30):
            if top < 1000 or shift == 30:
                coded = exact_dedup.golomb_encode(values, 1000, shift)
                assert (exact_dedup.golomb_decode(*coded, len(values), 1000, shift) == values).all()


def test_exact_copies_of_odd_rows(odd_docs, no_docs):
    found = exact_dedup.find_exact_copies(odd_docs).collect()
    texts = [(r.doc_id, normal(r.text)) for r in odd_docs.collect()]
    assert len(found) == len(texts)
    digest = {}
    for i, t in texts:
        digest.setdefault(hashlib.sha256(t.encode()).hexdigest(), []).append(i)
    for r in found:
        ids = digest[r.text_sha256]
        keep = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size) == (keep, len(ids)) and (not r.kept or r.doc_id == keep)
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(digest)
    assert exact_dedup.find_exact_copies(no_docs).count() == 0


REPEATED = [(1, "a b", "x"), (1, "a b", "x"), (2, "a  b", "y"), (2, "c", "y"), (None, "c", "y"), (None, "d", "z"),
            (None, "d", "z"), (3, "e", None), (4, None, None), (5, "", None), (5, "f", "z")]


def test_one_row_of_equal_texts_stays(make_docs):
    docs = make_docs(REPEATED)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == [
        ("1", "a b"), ("2", "c"), ("3", "e"), ("4", ""), ("5", "f"), ("None", "d")]
    flags = [(r.text_sha256, r.kept) for r in exact_dedup.find_exact_copies(docs).collect()]
    assert len(flags) == len(REPEATED) and sum(k for _, k in flags) == len(dict(flags)) == 6


def test_one_row_of_each_near_group_stays(make_docs):
    long = " ".join(f"w{i % 97}x{i % 89}" for i in range(3000))
    docs = make_docs([*REPEATED, (8, long, "x"), (7, long + " end", "x"), (None, long, "x"), (7, long + " end", "x")])
    groups = {}
    for r in docs.collect():
        groups.setdefault(plain_simhash(r.text, 3), []).append((r.doc_id is None, r.doc_id, r.text))
    kept = sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in simhash.drop_near_copies(docs).collect())
    near = [m for m in groups if bin(m ^ plain_simhash(long, 3)).count("1") <= 2]
    assert len(kept) == len(groups) - len(near) + 1 and (False, 7, long + " end") in kept


def plain_simhash(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(max(1, len(words) - n + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    found = simhash.find_near_copies(odd_docs).collect()
    marks = sorted(f"{plain_simhash(r.text, 3):016x}" for r in odd_docs.collect())
    assert sorted(r.fingerprint for r in found) == marks
    group = {r.doc_id: r.component_id for r in found}
    assert group[1] == group[2] == group[3] == 1 and group[5] == group[6] == group[10] == 5
    assert simhash.find_near_copies(no_docs).count() == 0


def test_tree_finds_every_near_pair():
    draw = np.random.default_rng(1)
    lone = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    near = lone ^ (np.uint64(1) << draw.integers(0, 64, 3000).astype(np.uint64))
    dense = np.zeros(3000, np.uint64)
    for _ in range(3):
        dense |= np.uint64(1) << draw.integers(0, 64, 3000).astype(np.uint64)
    marks = np.unique(np.concatenate([lone, near, dense]))
    tree = simhash.upper_tree(marks, 4, 2)
    a, b = zip(*(simhash.stars(own, 2) for _, own in simhash.shards_of(marks, tree, 2)), strict=True)
    got = simhash._roots(len(marks), np.searchsorted(marks, np.concatenate(a)), np.searchsorted(marks, np.concatenate(b)))
    pairs = np.nonzero(np.bitwise_count(marks[:, None] ^ marks) <= 2)
    assert tree and (got == simhash._roots(len(marks), *pairs)).all()


def test_dense_sets_are_looked_up(monkeypatch):
    monkeypatch.setattr(simhash, "DENSE_SIZE", 600)
    monkeypatch.setattr(simhash, "_split", lambda marks, distance: None)
    draw = np.random.default_rng(2)
    marks = np.unique(draw.integers(0, 1 << 14, 900).astype(np.uint64))
    x, y = np.nonzero(np.bitwise_count(marks[:, None] ^ marks) <= 2)
    src, dst = simhash.stars(marks, 2)
    root = simhash._roots(len(marks), x, y)
    assert (marks[root[np.searchsorted(marks, src)]] == dst).all() and len(src) == (root != np.arange(len(marks))).sum()
