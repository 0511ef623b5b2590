"""What users call: each query and the whole pipeline, on small made-up tables with repeated and missing ids."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bankwatch.llm import personal_data, queries
from bankwatch.session import fresh_work_dir
from tests.llm.test_dedup import normal, plain_simhash
from tests.llm.test_repeats import brute_force
from tests.llm.test_texts import invented, plain_spans

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def documents():
    """Rows of the documents table; every tenth text holds the invented insults."""
    draw = random.Random(21)
    rows = [(i, invented(draw, rude=i % 10 == 0), draw.choice(["en", "de", None]), draw.choice("aaab")) for i in range(1, 301)]
    rows += [(1000 + i, rows[5 * i][1], "en", "b") for i in range(1, 20)]  # copies
    rows += [(2000 + i, rows[5 * i + 1][1] + " end", "en", "b") for i in range(1, 20)]  # near copies
    rows += [(2, rows[1][1], "en", "a"), (None, "no id at all", None, None), (None, rows[0][1], None, "a"), (3000, None, "en", None),
             (3001, "", "en", "a"), (3002, "Mail ann@example.org or +49 (30) 555-0143 from 10.0.0.1.", "de", "b")]
    return [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]


@pytest.fixture(scope="module")
def tables(spark, documents):
    folder = fresh_work_dir(spark, "test-corpus")
    spark.createDataFrame(documents, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 10 == 0)) for i in range(1, 301)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(1, "u", "<nav>Home</nav><article><h1>Head</h1><p>Some text, and more.</p></article>"), (2, "v", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, tables, documents):
    found = queries.exact_duplicates(spark, tables).collect()
    groups = defaultdict(list)
    for i, text, *_ in documents:
        groups[digest(normal(text))].append(i)
    assert Counter(r.text_sha256 for r in found) == {k: len(ids) for k, ids in groups.items()}
    assert all(r.keep_id == min((i for i in groups[r.text_sha256] if i is not None), default=None) for r in found)
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(groups)


def test_near_duplicates(spark, tables, documents):
    marks = {plain_simhash(t, 3) for _, t, *_ in documents}
    group = {m: m for m in marks}
    while True:
        step = {m: min(group[o] for o in marks if bin(m ^ o).count("1") <= 2) for m in marks}
        if step == group:
            break
        group = step
    first = {}
    for i, text, *_ in documents:
        label = group[plain_simhash(text, 3)]
        first[label] = min(first.get(label, 1 << 40), (1 << 40) if i is None else i)
    for r in queries.near_duplicates(spark, tables).collect():
        # A group in which no row has an id has no name.
        assert (r.component_id or 1 << 40) == first[group[int(r.fingerprint, 16)]]


def test_source_mix_takes_sources_in_a_fixed_order(spark, tables, documents):
    found = queries.source_mix(spark, tables).collect()
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source_size] += r.size
        taken[r.source_size] += r.taken
        assert r.size == 0 or r.taken in (0, r.size, 2 * r.size)
    targets = {r.source_size: r.target for r in found}
    assert sorted(sizes) == sorted(sizes.values()) and all(abs(taken[s] - targets[s]) <= 400 for s in sizes)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))


def test_page_texts(spark, tables):
    assert {tuple(r) for r in queries.page_texts(spark, tables).collect()} == {
        (1, "u", "Head\nSome text, and more.", 25), (2, "v", "", 0)}


def test_personal_data_spans(spark, tables, documents):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, tables).collect()}
    for i, text, *_ in documents:
        if i is not None:
            spans = plain_spans(text or "")
            written = ",".join(f"{personal_data.KINDS[k]}:{s}:{e}" for s, k, e in spans)
            counts = Counter(k for _, k, _ in spans)
            assert tuple(found[i])[1:6] == (*(counts[k] for k in range(4)), digest(written))
            assert set(filter(None, written.split(","))) <= set(found[i].spans.split(","))


def test_document_shards(spark, tables, documents):
    found = queries.document_shards(spark, tables).collect()
    assert sorted((r["size"], r.text_crc32) for r in found) == sorted(
        (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t, *_ in documents)
    slots = defaultdict(list)
    for r in found:
        assert (r.law, r.grown_shard) == ("bytes", None)
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and set(slots) <= set(range(24))


def test_repeated_passages(spark, tables, documents):
    expected = Counter()
    for (i, text, *_), (spans, kept) in zip(documents, brute_force([t for _, t, *_ in documents]), strict=True):
        size = len((text or "").encode())
        expected[i, size, size - len(kept), len(spans), sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, queries.repeated_passages(spark, tables).collect())) == expected


def test_pipeline_keeps_clean_documents_once(spark, tables, documents):
    pieces = corpus_pipeline.run(spark, tables).collect()
    tokens, starts = defaultdict(list), Counter()
    for r in sorted(pieces, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.piece)):
        starts[r.doc_id] += r.piece == 0
        if r.piece == 0:
            tokens[r.doc_id] = []
        tokens[r.doc_id] += r.ids
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    texts = defaultdict(set)
    for i, text, *_ in documents:
        texts[i].add(text or "")
    kept = {}
    for i, ids in tokens.items():
        text = tokenizer.decode(ids[:-1], skip_special_tokens=False)
        assert text in texts[i] and ids[-1] == queries.END_OF_DOCUMENT and starts[i] <= 2
        kept[i] = normal(text)
    assert len(set(kept.values())) == len(kept)
    rude = re.compile("grumpf|blarg|zonk")
    assert sum(bool(rude.search(t)) for t in kept.values()) <= 2
