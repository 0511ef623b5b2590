"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from bankwatch.llm import periodic


def brute_force(words):
    """Maximal stretches of each period; of equal stretches the smallest period counts."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def periodic_words(draw):
    words = []
    for _ in range(draw.randrange(0, 7)):
        words += [draw.choice("abcdefgh") for _ in range(draw.randrange(0, 12))]
        part = [draw.choice("ab" if draw.random() < 0.5 else "abcdefgh") for _ in range(draw.randrange(1, 23))]
        words += (part * 9)[:draw.randrange(1, 8 * len(part))]
    return words


def test_all_runs():
    draw = random.Random(11)
    texts = [periodic_words(draw) for _ in range(400)]
    texts += [["a"] * n for n in (0, 1, 5, 6, 100)] + [["a", "b"] * 300, texts[0]]
    found = periodic.runs_of_texts([" ".join(t).encode() for t in texts])
    for words, (runs, collapsed) in zip(texts, found, strict=True):
        assert runs == brute_force(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_wavelet_tree():
    draw = np.random.default_rng(2)
    values = draw.permutation(1000)
    tree = periodic.WaveletTree(values)
    lo = draw.integers(0, 1000, 200)
    hi = draw.integers(lo + 1, 1001)
    rank = draw.integers(0, hi - lo)
    at = tree.at_rank(lo, hi, rank)
    assert [int(x) for x in at] == [sorted(values[a:b])[r] for a, b, r in zip(lo, hi, rank, strict=True)]
    assert (tree.smaller(lo, hi, at) == rank).all()


def test_documents(odd_docs, no_docs, make_docs):
    rows = {r.doc_id: r for r in periodic.collapse_runs(odd_docs).collect()}
    assert len(rows) == 12 and periodic.collapse_runs(odd_docs).count() == odd_docs.count()
    assert rows[1].collapsed == rows[2].collapsed == rows[3].collapsed == "" and rows[6].collapsed == "one two"
    assert periodic.collapse_runs(no_docs).collect() == []
    (row,) = periodic.collapse_runs(make_docs([(None, "é \t x y\nx y x y x  y z", None)])).collect()
    assert row.collapsed == "é x y z" and [tuple(r) for r in row.runs] == [(1, 8, 2)]
