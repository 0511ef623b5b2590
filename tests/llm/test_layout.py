"""Mixing, packing, sharding and conversations: budgets kept, nothing lost."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankwatch.llm import common, mixing, packing, quotes, shards


def test_running_totals(spark):
    draw = random.Random(1)
    rows = [(draw.choice([None, 1, 2, 3]), i, draw.randrange(9)) for i in range(200)]
    found = common.running_totals(spark.createDataFrame(rows, "a int, b int, n int"), ["a", "b"], "n").collect()
    before = 0
    for place, (a, b, n) in enumerate(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))):
        (row,) = [r for r in found if (r.a, r.b) == (a, b)]
        assert (row.before, row.place, row.total) == (before, place, sum(r[2] for r in rows))
        before += n


def level_targets(sizes, weights, budget):
    """Targets by sharing out what is left until no source is above twice its size."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = {}
    while True:
        open_ = [s for s in sizes if s not in full]
        if not open_:
            return full
        level = (budget - sum(full.values())) / sum(weight[s] for s in open_)
        over = {s: 2 * sizes[s] for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not over:
            return full | {s: weight[s] * level for s in open_}
        full |= over


def test_mix_meets_targets(make_docs):
    draw = random.Random(3)
    rows = [(i, " ".join("w" * draw.randrange(1, 9)), draw.choice(["a", "a", "a", "b", "é", None])) for i in range(3000)]
    docs = make_docs(rows)
    found = mixing.mix_sources(docs, [5, 2, 1]).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets = level_targets(sizes, [5, 2, 1], 1.5 * sum(sizes.values()))
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(target)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 16
    assert {r.copies for r in found} <= {0, 1, 2}
    again = mixing.mix_sources(docs.repartition(7), [5, 2, 1]).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in found}
    mixed = mixing.mixed_documents(docs, [5, 2, 1])
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)


def test_mix_of_odd_rows(odd_docs, no_docs):
    assert mixing.mix_sources(odd_docs, [5, 2, 1]).count() == odd_docs.count()
    assert mixing.mix_sources(no_docs, [5, 2, 1]).count() == 0


def test_shards_are_contiguous_and_even(make_docs, odd_docs, no_docs):
    draw = random.Random(7)
    docs = make_docs([(i, "é" * draw.randrange(50), "a") for i in range(2000)])
    found = sorted(shards.assign_shards(docs, 24).collect(), key=lambda r: r.doc_id)
    assert [r.shard for r in found] == sorted(r.shard for r in found)
    total = sum(r.size for r in found)
    for shard in range(24):
        own = [r for r in found if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 24) <= 108
    assert shards.assign_shards(odd_docs, 24).count() == odd_docs.count()
    assert shards.assign_shards(no_docs, 24).count() == 0


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_round_trip(odd_docs, no_docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = packing.pack_documents(odd_docs, tokenizer_path, length=100, end_id=2).collect()
    documents = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id or 0, r.piece)):
        if r.doc_id != 10:  # the id that two rows share
            assert r.start == len(documents.setdefault(r.doc_id, []))
            documents[r.doc_id] += r.ids
    for r in odd_docs.collect():
        if r.doc_id != 10:
            assert documents[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
    sequences = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 100
    assert len([1 for r in pieces if r.doc_id == 10]) == 2
    assert packing.pack_documents(no_docs, tokenizer_path).count() == 0


def test_ids_of_extreme_texts(tokenizer_path):
    encode, tokenizer = packing.byte_tokenizer(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    texts = [" " * 1_000_000 + "x", "\n" * 1_000_000 + "x", "abcdefgh" * 50_000, "a <|endoftext|> b<|endoftext|>", "<|endoftext",
             "x" + " \t\n" * 9_999 + "y", ("ab" + " " * 9_999) * 20, "é\u2003" * 10_000 + "\u2003" * 20_000]
    for text in texts:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def packed_by_hand(sizes, length):
    """Each piece goes where the squared counts of open sequences per remaining room add up to the least."""
    rooms, count = [], {}
    for size in sizes:
        best = None
        for room in sorted({r for r in rooms if r >= size}):
            after = dict(count)
            after[room] -= 1
            if room > size:
                after[room - size] = after.get(room - size, 0) + 1
            cost = sum(n * n for n in after.values())
            if best is None or cost < best[0]:
                best = cost, room
        room = best[1] if best else length
        if best:
            count[room] -= 1
            rooms.remove(room)
        if room > size:
            rooms.append(room - size)
            count[room - size] = count.get(room - size, 0) + 1
        yield length - room


def test_sum_of_squares_against_all_counts():
    draw = random.Random(4)
    for _ in range(20):
        sizes = [draw.randrange(1, 25) for _ in range(60)]
        packer = packing.SumOfSquares(24)
        assert [packer.place(size)[1] for size in sizes] == list(packed_by_hand(sizes, 24))


def test_sum_of_squares_wastes_little():
    draw = random.Random(9)
    sizes = sorted((draw.randrange(1, 1025) for _ in range(3000)), reverse=True)
    packer = packing.SumOfSquares(1024)
    for size in sizes:
        packer.place(size)
    assert packer.made <= 1.02 * sum(sizes) / 1024 + 1


def test_conversations_from_quotes(spark):
    # Invented mails that quote each other.
    rows = [
        ("t", 0, "Shall we meet?\nOn Monday."), ("t", 1, "> Shall we meet?\n> On Monday.\nYes."),
        ("t", 2, "On Monday Ann wrote:\n> Yes.\n>> shall  we MEET?\nGood, at ten."), ("t", 3, "A new subject"),
        ("t", 4, "> On Monday.\nI cannot."), ("t", 4, "> On Monday.\nI cannot."), ("u", 0, "> never sent\nHm"),
        ("u", None, None)]
    found = quotes.build_conversations(spark.createDataFrame(rows, "conv_id string, turn int, text string")).collect()
    got = {(r.conv_id, r.turn): (r.text, r.first_turn, r.reply_to, r.depth, r.position) for r in found}
    assert len(found) == 7 and got == {
        ("t", 0): ("Shall we meet?\nOn Monday.", 0, None, 0, 0), ("t", 1): ("Yes.", 0, 0, 1, 1),
        ("t", 2): ("Good, at ten.", 0, 1, 2, 3), ("t", 3): ("A new subject", 3, None, 0, 0),
        ("t", 4): ("I cannot.", 0, 0, 1, 2), ("u", 0): ("Hm", 0, None, 0, 0), ("u", None): ("", -1, None, 0, 0)}


def test_quotes_link_to_the_latest_message_that_holds_them(spark):
    # Invented mails: a revised text, a repeated answer, and quotes with lines left out or in another order.
    rows = [
        (0, "A\nB\nC"), (1, "A\nB\nD"), (2, "> A\n> B\n> D\nGood."), (3, "> A\n> B\n> C\nBetter."), (4, "Yes"), (5, "Yes"),
        (6, "> Yes\nFine."), (7, "D\nB\nA"), (8, "> A\n> B\nBoth."), (9, "> A\n>\n> C\nShort."), (10, "> B\n> D\nEnd."),
        (11, "x\nB\n> Yes\nD\ny"), (12, "> B\n> D\n> y\nLast.")]
    found = quotes.replies(spark.createDataFrame(rows, "message int, text string").selectExpr("'t' thread", "message", "text"))
    assert {r.message: r.parent for r in found.collect()} == {2: 1, 3: 0, 6: 5, 8: 1, 9: 0, 10: 1, 11: 5, 12: 11}


def test_messages_without_a_thread_stay_apart(spark):
    # Invented mails.
    rows = [(None, 0, "Shall we meet?"), (None, 1, "> Shall we meet?\nYes."), ("", 0, "Hello"), ("", 1, "> Hello\nHi")]
    found = quotes.build_conversations(spark.createDataFrame(rows, "conv_id string, turn int, text string")).collect()
    assert {(r.conv_id, r.turn): r.reply_to for r in found} == {(None, 0): None, (None, 1): None, ("", 0): None, ("", 1): 0}


def test_shards_of_huge_tables(spark):
    # Sizes whose product with the number of shards exceeds a long.
    rows = spark.range(4).selectExpr("id", "id as size").withColumn("size", F.lit(25_000_000_000_000).cast("long"))
    placed = common.running_totals(rows, ["id"], "size")
    assert [r.shard for r in shards.cut(placed, 200_000).orderBy("id").collect()] == [25_000, 75_000, 125_000, 175_000]
