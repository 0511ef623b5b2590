"""Repeated passages against a brute-force search over all starts."""

from __future__ import annotations

import random
from collections import Counter

from bankwatch.llm import repeats
from bankwatch.llm.repeats import SPAN


def brute_force(texts):
    """Per text the kept bytes and the maximal removed stretches."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + SPAN] for d in data for i in range(len(d) - SPAN + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - SPAN + 1):
            if seen[d[i:i + SPAN]] > 1:
                gone[i:i + SPAN] = b"\1" * SPAN
        edges = [i for i in range(len(d) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(d) else 0)]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def found(docs):
    return {r.doc_id: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}


def texts_with_shared_parts(draw):
    def prose(n):
        return "".join(draw.choice("abcdefgh éß ") for _ in range(n))

    shared = [prose(n) for n in (250, 390, 398, 400, 401, 430, 700, 1500)]
    texts = []
    for _ in range(60):
        parts = [prose(draw.randrange(0, 500))]
        for _ in range(draw.randrange(0, 4)):
            whole = draw.choice(shared)
            cut = draw.randrange(0, 60) if draw.random() < 0.5 else 0
            parts += [whole[cut:len(whole) - draw.choice([0, 0, 7])], prose(draw.randrange(0, 300))]
        texts.append("".join(parts))
    changed = list(texts[5])
    changed[len(changed) // 2:len(changed) // 2 + 1] = "#"
    return [*texts, texts[3], texts[3], "".join(changed), " " * 1500, "ab" * 450 + "x", "x" * 399, "x" * 400, None, "", "short"]


def test_same_as_all_starts(make_docs):
    texts = texts_with_shared_parts(random.Random(5))
    docs = make_docs([(i, t, None) for i, t in enumerate(texts)])
    got = found(docs.repartition(5))
    for i, expected in enumerate(brute_force(texts)):
        assert got[i] == expected, i


def test_repeated_and_missing_ids(make_docs, no_docs):
    long = " ".join(str(i) for i in range(300))
    docs = make_docs([(None, long, None), (7, "x" + long, None), (7, "x" + long, None), (8, "short", None)])
    rows = repeats.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.kept.decode()) for r in rows) == [(0, ""), (7, ""), (7, ""), (8, "short")]
    assert repeats.remove_repeats(no_docs).collect() == []
